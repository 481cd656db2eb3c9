"""Archived record lines: one JSON text per line, tagged with its run and position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import as_object, id_text, parse_json_text, present_id_text
from tessera.operators.dedup import with_column_once

# Reasons a line is set aside.
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"


def parse_lines(lines: DataFrame, text: str = "record") -> DataFrame:
    """Add `obj` (the line's object as map<string, variant>) and `problem` (NULL when valid)."""
    parsed = with_column_once(lines, "__v", parse_json_text(F.col(text)))
    return (
        with_column_once(parsed, "obj", as_object(F.col("__v")))
        .withColumn(
            "problem",
            F.when(F.col("__v").isNull(), F.lit(NOT_JSON)).when(F.col("obj").isNull(), F.lit(NOT_OBJECT)),
        )
        .drop("__v")
    )


def object_lines(lines: DataFrame, text: str = "record") -> DataFrame:
    """Lines that are JSON objects, with `obj` added."""
    return parse_lines(lines, text).where(F.col("problem").isNull()).drop("problem")


def quarantined_lines(lines: DataFrame, text: str = "record") -> DataFrame:
    """Lines that are not JSON objects, unchanged, with the reason in `reason`."""
    return parse_lines(lines, text).where(F.col("problem").isNotNull()).drop("obj").withColumnRenamed("problem", "reason")


def with_lookup_id(lines: DataFrame) -> DataFrame:
    """Add `lookup_id`: the id as text ('' when absent, NULL when JSON null)."""
    return lines.withColumn("lookup_id", id_text(F.col("obj")))


def with_present_id(lines: DataFrame, alias: str = "id") -> DataFrame:
    """Add the id as text, NULL when it is absent or JSON null."""
    return lines.withColumn(alias, present_id_text(F.col("obj")))
