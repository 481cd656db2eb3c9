"""Gold summaries kept as counts that can go down again.

A distinct count or a year range can't be corrected when an artwork leaves a group: another one may
share its value. So each summary is kept as counts per (group, value), where the count of a value is the
artworks that have it. Counts of changes add up, the value of an artwork that moved is subtracted, and
values with a count above zero are those that the group has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import measure_units
from tessera.plans import gold

COUNT_KEYS = ("summary", "name", "part", "value")


@dataclass(frozen=True)
class Summary:
    """A gold table: its group column, the flags it counts, and the values whose number or range it shows."""

    key: str
    flags: dict[str, str]
    distinct: dict[str, str]
    spans: dict[str, tuple[str, str]]
    finish: Callable[[DataFrame], DataFrame]


_PUBLIC = {"is_public_domain": "total_public_domain"}

SUMMARIES = {
    "gold_artworks_by_type": Summary("artwork_type_title", _PUBLIC, {}, {}, gold.finish_by_type),
    "gold_artworks_by_period": Summary(
        "historical_period", _PUBLIC, {},
        {"earliest_year": ("min", "date_start"), "latest_year": ("max", "date_end")}, gold.finish_by_period,
    ),
    "gold_artworks_by_department": Summary(
        "department_title", {**_PUBLIC, "is_on_view": "currently_on_view"}, {"artist_title": "total_artists"}, {},
        gold.finish_by_department,
    ),
    "gold_top_artists": Summary(
        "artist_title", _PUBLIC, {"department_title": "departments_count", "artwork_type_title": "types_count"},
        {"earliest_work": ("min", "date_start"), "latest_work": ("max", "date_end")}, gold.finish_top_artists,
    ),
}


def _entries(name: str, summary: Summary) -> list[Column]:
    """What one artwork adds to a summary: rows of part, value and amount."""

    def entry(part: str, amount: Column, value: Column | None = None) -> Column:
        text = F.lit(None).cast("string") if value is None else value.cast("string")
        return F.struct(
            F.lit(name).alias("summary"), F.col(summary.key).alias("name"), F.lit(part).alias("part"),
            text.alias("value"), F.coalesce(amount.cast("decimal(38,0)"), F.lit(0)).alias("amount"),
        )

    color = F.col("colorfulness")
    values = [*summary.distinct, *[column for _, column in summary.spans.values()]]
    return [
        entry("total_artworks", F.lit(1)),
        entry("c__units", measure_units(color)),
        entry("c__n", color.isNotNull().cast("int")),
        *[entry(alias, F.col(flag).cast("int")) for flag, alias in summary.flags.items()],
        *[entry(column, F.col(column).isNotNull().cast("int"), F.col(column)) for column in values],
    ]


def added_up(counts: DataFrame) -> DataFrame:
    """Counts per group and value; what has come to nothing goes."""
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("amount").cast("decimal(38,0)").alias("amount")).where("amount != 0")


def value_counts(silver: DataFrame, side: Column) -> DataFrame:
    """The counts that silver rows add to all summaries (``side`` 1) or take from them (``side`` -1)."""
    entries = F.array(*[entry for name, summary in SUMMARIES.items() for entry in _entries(name, summary)])
    rows = silver.select(side.alias("side"), F.explode(entries).alias("entry")).select("side", "entry.*")
    return added_up(rows.where("amount != 0").withColumn("amount", F.col("amount") * F.col("side")))


def summary_of(counts: DataFrame, name: str) -> DataFrame:
    """A gold table from the counts of its groups."""
    summary = SUMMARIES[name]

    def total(part: str, alias: str, kind: str = "long") -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == part, F.col("amount"))), F.lit(0)).cast(kind).alias(alias)

    def span(how: str, column: str) -> Column:
        year = F.when(F.col("part") == column, F.col("value").cast("int"))
        return F.min(year) if how == "min" else F.max(year)

    measures: Sequence[Column] = [
        total("total_artworks", "total_artworks"),
        *[F.count_if(F.col("part") == column).cast("long").alias(alias) for column, alias in summary.distinct.items()],
        *[span(how, column).alias(alias) for alias, (how, column) in summary.spans.items()],
        *[total(alias, alias) for alias in summary.flags.values()],
        total("c__units", "c__units", "decimal(38,0)"),
        total("c__n", "c__n"),
    ]
    groups = counts.where(F.col("summary") == name).groupBy(F.col("name").alias(summary.key)).agg(*measures)
    return summary.finish(groups.where("total_artworks > 0"))
