"""Data-quality checks that report failures as rows and never raise."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

REPORT_SCHEMA = "check_name string, column_name string, failures bigint, passed boolean"


def duplicated_values(df: DataFrame, column: str, count_alias: str = "occurrences") -> DataFrame:
    """Non-null values of a column stored on more than one row, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias(count_alias))
        .where(F.col(count_alias) > 1)
    )


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def quality_report(df: DataFrame, unique: tuple[str, ...] = ("id",), not_null: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per declared check: failures counted, passed when there are none.

    unique counts distinct non-null values on more than one row; not_null counts
    NULL rows. Both checks of a column come from one grouping by that column:
    the NULL group holds the null rows, and non-null groups with more than one
    row are the duplicated values.
    """
    parts = []
    for column in dict.fromkeys(unique + not_null):
        c = F.col(column)
        groups = df.groupBy(c).agg(F.count(F.lit(1)).alias("n"))
        counts = groups.agg(
            F.count_if(c.isNotNull() & (F.col("n") > 1)).cast("long").alias("unique"),
            F.coalesce(F.sum(F.when(c.isNull(), F.col("n"))), F.lit(0)).cast("long").alias("not_null"),
        )
        checks = [name for name, columns in (("unique", unique), ("not_null", not_null)) if column in columns]
        rows = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failures")) for name in checks]))
        parts.append(counts.select(rows.alias("r")).select("r.check_name", F.lit(column).alias("column_name"), "r.failures"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.withColumn("passed", F.col("failures") == 0)


def warn_on_failures(report_rows) -> None:
    """Log a warning for each failed check of a collected report; never raises."""
    for row in report_rows:
        if not row["passed"]:
            log.warning("check %s on %s failed: %s rows", row["check_name"], row["column_name"], row["failures"])
