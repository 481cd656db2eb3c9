"""Archived records kept whole, in one column without a fixed layout.

Bronze needs a column for every key. This side table keeps each record as one VARIANT value instead, so a
new or nested key changes no table and can be read by its path at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import OBJECT_TYPE, parse_json_text
from tessera.operators.dedup import with_column_once
from tessera.plans.warehouse import Warehouse
from tessera.sources.records import parse_lines

TABLE = "free_records"
#: The step that an array adds to the path of its elements.
ELEMENTS = "[]"


def keep_records(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Store the archive's JSON objects as (run_id, pos, record), record being a VARIANT; the stored table."""
    valid = parse_lines(warehouse.take(archive).select("run_id", "pos", "record")).where("problem IS NULL")
    return warehouse.replace_table(valid.select("run_id", "pos", parse_json_text(F.col("record")).alias("record")), "bronze", TABLE)


def value_at(record: Column, *path: str) -> Column:
    """The value at a path of exact keys, as a VARIANT; NULL where the record has none."""
    return reduce(lambda value, key: value.try_cast(OBJECT_TYPE)[key], path, record)


def _kind(value: Column) -> Column:
    name = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .when(name == "STRING", "string")
        .when(name == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def path_profile(records: DataFrame) -> DataFrame:
    """Every path inside the records with the types of its values: path, type, value_count, record_count.

    The values of one level are counted, and those that hold others are opened for the next one, until none is
    left. So the number of passes is the depth of the deepest record.
    """
    level = records.select(
        F.monotonically_increasing_id().alias("line"), F.array().cast("array<string>").alias("path"),
        F.lit("object").alias("type"), F.col("record").alias("value"),
    ).checkpoint()
    found = []
    while True:
        keys = level.where("type = 'object'").select("line", "path", F.explode(F.col("value").try_cast(OBJECT_TYPE)).alias("step", "inner"))
        elements = level.where("type = 'array'").select(
            "line", "path", F.lit(ELEMENTS).alias("step"), F.explode(F.col("value").try_cast("array<variant>")).alias("inner")
        )
        inner = with_column_once(keys.unionByName(elements), "type", _kind(F.col("inner")))
        inner = inner.select("line", F.array_append("path", F.col("step")).alias("path"), "type", F.col("inner").alias("value"))
        per_line = inner.groupBy("line", "path", "type").agg(F.count(F.lit(1)).alias("values"))
        found.append(per_line.groupBy("path", "type").agg(F.sum("values").alias("value_count"), F.count(F.lit(1)).alias("record_count")))
        level = inner.where("type IN ('object', 'array')").checkpoint()
        if level.isEmpty():
            return reduce(DataFrame.unionByName, found)
