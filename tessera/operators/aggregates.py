"""Grouped summaries used by the gold tables.

Measures are written so Spark can aggregate partially before each shuffle:
counts, conditional counts, exact unit sums, min and max. Shares of a total
are computed over the aggregated rows (one per group), never over the artworks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import measure_units, rounded_mean, share_pct


def count_rows(alias: str) -> Column:
    """Rows in the group."""
    return F.count(F.lit(1)).alias(alias)


def count_true(flag: str, alias: str) -> Column:
    """Rows where a boolean column is true; 0 when none."""
    return F.count_if(F.col(flag)).cast("long").alias(alias)


def min_max_span(start: str, end: str, first_alias: str, last_alias: str) -> list[Column]:
    """Smallest start and largest end of a group, ignoring NULLs; NULL when the group has none."""
    return [F.min(start).alias(first_alias), F.max(end).alias(last_alias)]


def mean_parts(measure: str, prefix: str, scale: int = 4) -> list[Column]:
    """Exact partial sums for a rounded mean: integer units and non-null count."""
    return [
        F.sum(measure_units(F.col(measure), scale)).alias(f"{prefix}__units"),
        F.count(F.col(measure)).alias(f"{prefix}__n"),
    ]


def finish_mean(prefix: str, alias: str, scale: int = 4, places: int = 2) -> Column:
    """Rounded mean from the columns made by mean_parts."""
    return rounded_mean(F.col(f"{prefix}__units"), F.col(f"{prefix}__n"), scale, places).alias(alias)


def with_share_of_total(
    grouped: DataFrame, count_col: str, alias: str, places: int = 2, few_groups: bool = True
) -> DataFrame:
    """Add count × 100 / (sum of all group counts), rounded half away from zero.

    With few_groups (categories such as types, periods or departments, whose
    number does not grow with the artworks), the total is a window over the
    aggregated rows: they meet in one task, one row per group, and a following
    sort needs no further exchange. Otherwise the total is a scalar subquery,
    which keeps the groups spread out but evaluates the grouping a second time.
    """
    if few_groups:
        total = F.sum(count_col).over(Window.partitionBy())
    else:
        total = grouped.select(F.sum(count_col)).scalar()
    # bound to a column once: the exact rounding refers to the total several times,
    # and each reference to a subquery expression would be planned separately
    bound = "__total"
    with_total = grouped.withColumn(bound, total)
    return with_total.withColumn(alias, share_pct(F.col(count_col), F.col(bound), places)).drop(bound)


def label_null(key: str, label: str, alias: str) -> Column:
    """Show a NULL group key as a display label."""
    return F.coalesce(F.col(key), F.lit(label)).alias(alias)


def largest_first(count_col: str, key: str) -> list[Column]:
    """Largest group first; equal counts ordered by the raw key, NULL last."""
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows under `order`; each partition keeps only its own top k."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)
