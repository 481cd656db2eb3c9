"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[Column],
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the whole first row per key under `order` (for example newest first).

    Ties under `order` are broken by `tie_breakers` (ascending, NULL first), by
    default every other column, so the result does not depend on partitioning.
    Spark plans this as a partial top-1 before the shuffle and a final top-1
    after it, so a key holding a large share of the rows still sends at most one
    row per input partition across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if tie_breakers is None:
        tie_breakers = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_first() for c in tie_breakers])
    rank = "__rank"
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def distinct_with_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with how many rows it stands for."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose (expensive) expression is evaluated exactly once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that uses it, so a JSON parse referenced by a filter and by
    several derived columns would run once per reference. A generator's
    output cannot be substituted, so producing the value through a
    one-element explode pins it to a single evaluation.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
