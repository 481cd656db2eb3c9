"""Keep bronze, silver and all gold tables current while archived records arrive, in any order.

Loading runs in order gives a new artwork the version of its oldest run. When a line of an older run
arrives late, the version stored so far is replaced, so bronze, silver and gold change for that artwork.
Every micro-batch decides only about the artworks it has lines of, adds a part to each table, and
publishes the gold tables:

* ``artworks_arrived`` has the rows that bronze gained, and ``artworks_replaced`` names those that an older run
  took the place of; the bronze view leaves these out;
* ``silver_changes`` has the silver rows of changed artworks before (side -1) and after (side 1) the batch;
* ``value_counts`` has what these changes add to the gold summaries and take from them.

Parts are catalog partitions that show once they are complete, and a batch that is repeated after a stop
leaves its finished parts as they are. So a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tessera.functions.runs import ntz_literal
from tessera.operators.schema import align_to_columns, key_occurrences, stamp_lineage
from tessera.plans.archive import ARCHIVE_COLUMNS
from tessera.plans.bronze import DEFAULT_SOURCE_HOST, batch_order
from tessera.plans.gold_counts import SUMMARIES, added_up, summary_of, value_counts
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, SILVER_COLUMNS, clean, newest_per_id
from tessera.plans.transform import SILVER_TABLE
from tessera.plans.warehouse import LINEAGE_COLUMNS, STORED_ROWS, Warehouse, quote
from tessera.sources.records import parse_lines, with_lookup_id

ARRIVED, REPLACED, KEYS, QUARANTINE = "artworks_arrived", "artworks_replaced", "record_keys", "quarantined_lines"
CHANGES, COUNTS = "silver_changes", "value_counts"
BEFORE_ALL = -1

#: Where an arrived row belongs: its artwork ('' without an id), the id as text, and its run.
_PLACE = ("artwork", "lookup_id", "run_id", "extracted_at")

#: After this many batches the counts are written once in full, so that later ones needn't read all changes.
BATCHES_PER_TOTAL = 32

#: Artworks of one micro-batch that are sent to every task when their stored rows are looked up.
FEW_ARTWORKS = 1_000_000


def _earlier(warehouse: Warehouse, layer: str, table: str, batch: int) -> DataFrame | None:
    """What the batches before this one have written."""
    return warehouse.table(layer, table).where(F.col("batch") < batch) if warehouse.exists(layer, table) else None


def start_tables(warehouse: Warehouse, stored: str) -> None:
    """Begin with the bronze files at ``stored``: silver and the counts over them. Does nothing after a restart."""
    if not warehouse.exists("bronze", STORED_ROWS):
        warehouse.point_table("bronze", STORED_ROWS, stored)
    rows = _as_bronze_view(warehouse.table("bronze", STORED_ROWS))
    silver = clean(newest_per_id(rows)).withColumn("side", F.lit(1))
    warehouse.add_part(silver, "silver", CHANGES, BEFORE_ALL)
    written = warehouse.table("silver", CHANGES).where(F.col("batch") == BEFORE_ALL)
    warehouse.add_part(value_counts(written, F.col("side")), "gold", COUNTS, BEFORE_ALL)
    _show_silver(warehouse)


def _as_bronze_view(rows: DataFrame) -> DataFrame:
    columns = [F.col(c).cast("timestamp_ntz").alias(c) if c == "_extracted_at" else F.col(c) for c in BRONZE_VIEW_COLUMNS]
    return rows.select(*columns)


def _decided(warehouse: Warehouse, lines: DataFrame, batch: int) -> tuple[DataFrame, DataFrame]:
    """The batch's lines with ``inserted``, and the stored rows of its artworks with ``replaced``.

    The columns ``artwork`` (the id as text, '' without one) and ``first`` (its oldest run) are added to both.
    """
    lines = with_lookup_id(lines).withColumn("artwork", F.coalesce("lookup_id", F.lit("")))
    firsts = lines.groupBy("artwork").agg(F.min(batch_order()).alias("arrived_first")).checkpoint()
    few = firsts.limit(FEW_ARTWORKS + 1).count() <= FEW_ARTWORKS
    touched = F.broadcast(firsts.select("artwork")) if few else firsts.select("artwork")

    stored = warehouse.table("bronze", STORED_ROWS).select(F.col("id").alias("artwork"))
    known = stored.join(touched, "artwork", "left_semi").distinct().withColumn("stored", F.lit(True))
    held = _earlier(warehouse, "bronze", ARRIVED, batch)
    if held is None:
        held = lines.limit(0).select("artwork", "lookup_id", *[F.col(c) for c in ("run_id", "extracted_at")])
        held = held.select("*", *[F.lit(None).cast("string").alias(c) for c in BRONZE_VIEW_COLUMNS if c not in LINEAGE_COLUMNS],
                           F.lit(None).cast("timestamp_ntz").alias("_extracted_at"), F.lit(None).cast("string").alias("_source"))
    else:
        held = _without_replaced(held, _earlier(warehouse, "bronze", REPLACED, batch))
        held = held.select("artwork", "lookup_id", "run_id", "extracted_at", *BRONZE_VIEW_COLUMNS)
    held = held.join(touched, "artwork", "left_semi").checkpoint()
    oldest = held.groupBy("artwork").agg(F.min(batch_order()).alias("held_first"))

    # one row per artwork of the batch; lines without an id may be many, so they are decided by a side that fits every task
    facts = firsts.join(known, "artwork", "left").join(oldest, "artwork", "left").select(
        "artwork", "stored", F.least("arrived_first", "held_first").alias("first")
    ).checkpoint()
    facts = F.broadcast(facts) if few else facts
    wins = F.col("stored").isNull() & (batch_order() == F.col("first"))
    lines = lines.join(facts, "artwork").withColumn("inserted", F.col("lookup_id").isNull() | wins)
    held = held.join(facts, "artwork").withColumn("replaced", F.col("lookup_id").isNotNull() & (batch_order() != F.col("first")))
    return lines.drop("stored", "first").checkpoint(), held.drop("stored", "first")


def _without_replaced(rows: DataFrame, replaced: DataFrame | None) -> DataFrame:
    return rows if replaced is None else rows.join(replaced.select("lookup_id", "run_id"), ["lookup_id", "run_id"], "left_anti")


def _load(warehouse: Warehouse, lines: DataFrame, batch: int, source_host: str) -> None:
    """Add a batch to bronze, silver and the counts."""
    parsed = parse_lines(lines.select(*ARCHIVE_COLUMNS)).checkpoint()
    rejected = parsed.where("problem IS NOT NULL").select("run_id", "pos", "record", F.col("problem").alias("reason"))
    warehouse.add_part(rejected, "bronze", QUARANTINE, batch)
    objects = parsed.where("problem IS NULL").drop("problem", "record")

    keys = key_occurrences(objects).groupBy("key").agg(F.min(batch_order()).alias("first")).select("key", "first.*")
    warehouse.add_part(keys, "bronze", KEYS, batch)
    names = [row.key for row in warehouse.table("bronze", KEYS).where(F.col("batch") == batch).select("key").collect()]
    known = warehouse.table("bronze", ARRIVED).columns if warehouse.exists("bronze", ARRIVED) else []
    payload = [c for c in dict.fromkeys([*BRONZE_VIEW_COLUMNS, *known, *sorted(names)]) if c not in (*_PLACE, *LINEAGE_COLUMNS, "batch")]

    decided, held = _decided(warehouse, objects, batch)
    lineage = stamp_lineage(F.col("extracted_at"), source_host) | {c: F.col(c) for c in _PLACE}
    new = align_to_columns(decided.where("inserted"), [*_PLACE, *payload, *LINEAGE_COLUMNS], lineage)
    warehouse.add_part(new, "bronze", ARRIVED, batch)
    new = warehouse.table("bronze", ARRIVED).where(F.col("batch") == batch)
    gone = held.where("replaced").select("lookup_id", "run_id").distinct()
    warehouse.add_part(gone, "bronze", REPLACED, batch)

    changed = new.select("artwork").distinct()
    nameless = warehouse.table("bronze", STORED_ROWS).where("id = ''")
    before = _as_bronze_view(held.join(changed, "artwork", "left_semi")).unionByName(_as_bronze_view(nameless))
    kept = _as_bronze_view(held.where("NOT replaced").join(changed, "artwork", "left_semi")).unionByName(_as_bronze_view(nameless))
    sides = [
        clean(newest_per_id(rows)).withColumn("side", F.lit(side))
        for side, rows in ((-1, before), (1, kept.unionByName(_as_bronze_view(new))))
    ]
    warehouse.add_part(sides[0].unionByName(sides[1]), "silver", CHANGES, batch)
    written = warehouse.table("silver", CHANGES).where(F.col("batch") == batch)
    counts = value_counts(written, F.col("side"))
    if batch % BATCHES_PER_TOTAL == BATCHES_PER_TOTAL - 1:
        counts = added_up(_counts(warehouse, batch - 1).unionByName(counts))
    warehouse.add_part(counts, "gold", COUNTS, batch)


def _counts(warehouse: Warehouse, batch: int) -> DataFrame:
    """The counts of all summaries after a batch: the last ones written in full and the changes since."""
    full = (batch + 1) // BATCHES_PER_TOTAL * BATCHES_PER_TOTAL - 1
    parts = warehouse.table("gold", COUNTS).where(F.col("batch").between(full, batch))
    return added_up(parts.drop("batch"))


def _show_silver(warehouse: Warehouse) -> None:
    """The silver view: of every artwork the row of its last change."""
    columns = ", ".join(map(quote, SILVER_COLUMNS))
    last = f"SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch DESC) AS nth FROM {warehouse.name('silver', CHANGES)} WHERE side = 1"
    warehouse.create_view("silver", SILVER_TABLE, f"SELECT {columns} FROM ({last}) WHERE nth = 1")


def bronze(warehouse: Warehouse) -> DataFrame:
    """Bronze as it stands: the stored rows and those that arrived and weren't replaced.

    Keys that the stored table lacks follow its columns, in the order of the runs that first have them. Rows of
    older runs read NULL there.
    """
    if not warehouse.exists("bronze", ARRIVED):
        return warehouse.table("bronze", STORED_ROWS)
    firsts = warehouse.table("bronze", KEYS).groupBy("key").agg(F.min(batch_order()).alias("first")).select("key", "first.*")
    since = {row.key: row for row in sorted(firsts.collect(), key=lambda row: (row.extracted_at, row.run_id, row.key))}
    stored = warehouse.table("bronze", STORED_ROWS)
    added = [key for key in since if key not in stored.columns]

    def arrived(name: str) -> Column:
        if name in LINEAGE_COLUMNS:
            return F.col(quote(name))
        text = F.coalesce(F.col(quote(name)), F.lit("")) if name in columns else F.lit("")
        if name not in added:
            return text.alias(name)
        first = F.struct(ntz_literal(since[name].extracted_at).alias("extracted_at"), F.lit(since[name].run_id).alias("run_id"))
        return F.when(batch_order() >= first, text).alias(name)

    rows = warehouse.table("bronze", ARRIVED)
    columns = set(rows.columns)
    rows = _without_replaced(rows, warehouse.table("bronze", REPLACED))
    old = [F.col(quote(c)).cast("timestamp_ntz").alias(c) if c == "_extracted_at" else F.col(quote(c)) for c in stored.columns]
    old += [F.lit(None).cast("string").alias(c) for c in added]
    return stored.select(*old).unionByName(rows.select(*[arrived(c) for c in (*stored.columns, *added)]))


def publish_gold(warehouse: Warehouse, batch: int) -> None:
    """Replace the gold tables by those of the counts after a batch."""
    counts = _counts(warehouse, batch).checkpoint()
    warehouse.namespace("gold")
    with ThreadPoolExecutor(max_workers=len(SUMMARIES)) as pool:
        written = [pool.submit(warehouse.replace_table, summary_of(counts, name), "gold", name) for name in SUMMARIES]
        for table in written:
            table.result()


def start_refresh(lines: DataFrame, warehouse: Warehouse, source_host: str = DEFAULT_SOURCE_HOST) -> DataStreamWriter:
    """Load arriving archive lines into bronze, silver and gold, after `start_tables`."""

    def apply(arrived: DataFrame, batch: int) -> None:
        _load(warehouse, warehouse.take(arrived), batch, source_host)
        publish_gold(warehouse, batch)

    return lines.writeStream.foreachBatch(apply)


def table_counts(warehouse: Warehouse) -> DataFrame:
    """Rows and artworks of every table: output, row_count, artworks."""
    tables = {"bronze": bronze(warehouse), "silver": warehouse.table("silver", SILVER_TABLE)}
    found = [
        rows.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("artworks"))
        for name, rows in tables.items()
    ]
    for name in SUMMARIES:
        rows = warehouse.table("gold", name)
        total = F.coalesce(F.sum("total_artworks"), F.lit(0)).alias("artworks")
        found.append(rows.agg(F.lit(name.replace("gold_artworks_", "gold_")).alias("output"), F.count(F.lit(1)).alias("row_count"), total))
    out = found[0]
    for part in found[1:]:
        out = out.union(part)
    return out
