"""Keep the newest version of every artwork in a table that only grows.

Arriving versions are appended, tagged with the batch they came in, and the
newest one per artwork is picked when the table is read. So a merge writes in
proportion to its own rows, and rows written again by a repeated batch change
nothing. `compact` drops the versions that newer ones have replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key
from tessera.plans.silver import newest_per_id
from tessera.plans.warehouse import Warehouse

BATCH = "batch"
BEFORE_ALL_BATCHES = -1


def add_versions(warehouse: Warehouse, layer: str, table: str, rows: DataFrame, batch: int = BEFORE_ALL_BATCHES) -> None:
    """Append the newest of the given bronze rows per id; rows without an id are left out."""
    tagged = newest_per_id(rows).withColumn(BATCH, F.lit(batch).cast("long"))
    warehouse.append_table(tagged, layer, table)


def newest_stored(warehouse: Warehouse, layer: str, table: str, columns: Sequence[str]) -> DataFrame:
    """The newest version per id, with the given bronze columns; an older one that came later doesn't count."""
    return newest_per_id(warehouse.table(layer, table).select(*columns))


def versions_around(warehouse: Warehouse, layer: str, table: str, batch: int) -> DataFrame:
    """The artworks of one batch as they stood before it (`side` -1) and after it (`side` 1)."""
    versions = warehouse.table(layer, table).where(F.col(BATCH) <= batch)
    touched = versions.where(F.col(BATCH) == batch).select("id").distinct()
    known = versions.join(touched, "id", "left_semi")
    sides = F.when(F.col(BATCH) < batch, F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(1)))
    placed = known.withColumn("side", F.explode(sides)).drop(BATCH)
    return latest_per_key(placed, ["id", "side"], [F.col("_extracted_at").desc()])


def compact(warehouse: Warehouse, layer: str, table: str) -> DataFrame:
    """Replace the table by one that holds only the newest version per id. Run it while no stream writes."""
    stored = warehouse.table(layer, table)
    kept = newest_per_id(stored.drop(BATCH)).withColumn(BATCH, F.lit(BEFORE_ALL_BATCHES).cast("long"))
    return warehouse.replace_table(kept, layer, table)
