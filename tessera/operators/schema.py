"""Schema handling for records whose keys vary: key discovery and layout in table columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import value_text


def key_occurrences(objects: DataFrame, obj: str = "obj") -> DataFrame:
    """One row per (line, top-level key) with whether the value is JSON null."""
    return objects.select(
        "*", F.explode(F.map_entries(F.col(obj))).alias("__entry")
    ).select("*", F.col("__entry.key").alias("key"), F.is_variant_null(F.col("__entry.value")).alias("is_null")).drop("__entry")


def discover_keys(objects: DataFrame, obj: str = "obj") -> DataFrame:
    """Every top-level key with the lines having it and the lines where it is null, in code-point order."""
    return (
        key_occurrences(objects.select(obj), obj)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_null").cast("long").alias("null_records"))
        .orderBy("key")
    )


def new_columns(existing: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Keys that are not yet columns (exact, case-sensitive), in code-point order."""
    have = set(existing)
    return sorted({k for k in keys if k not in have})


def bronze_value(obj: Column, key: str) -> Column:
    """Bronze text of one key of a record map ('' when absent or null)."""
    return value_text(obj[key])


def stamp_lineage(extracted_at: Column, source_host: str) -> dict[str, Column]:
    """The lineage columns of a loaded row: its batch's load instant and the source host."""
    return {"_extracted_at": extracted_at.cast("timestamp_ntz"), "_source": F.lit(source_host)}


def align_to_columns(
    objects: DataFrame,
    columns: Sequence[str],
    lineage: dict[str, Column],
    obj: str = "obj",
    added_after: dict[str, Column] | None = None,
) -> DataFrame:
    """Lay records out in table column order as bronze text.

    `lineage` gives the expressions of non-payload columns (for example the load
    instant and the source host). `added_after` maps a column to a condition
    that is true for rows loaded before the column existed; such rows read NULL
    there, like stored rows after the column is added.
    """
    added_after = added_after or {}
    out = []
    for name in columns:
        if name in lineage:
            out.append(lineage[name].alias(name))
            continue
        text = bronze_value(F.col(obj), name)
        if name in added_after:
            text = F.when(~added_after[name], text)
        out.append(text.alias(name))
    return objects.select(*out)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate batches whose records have different columns; duplicates are kept.

    Columns missing from a batch read NULL in its rows.
    """
    if not batches:
        raise ValueError("at least one batch is needed")
    out = batches[0]
    for batch in batches[1:]:
        out = out.unionByName(batch, allowMissingColumns=True)
    return out
