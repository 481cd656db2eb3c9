"""Analyses over silver: cross-tabulations, rankings, term counts, duplicates, estimates, history.

All are grouped aggregations that Spark combines partially before each shuffle.
Shares within a group use a window over the already-aggregated rows, which
hold one row per (group, sub-group) pair, never one per artwork.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import share_pct
from tessera.functions.periods import decade
from tessera.functions.runs import ntz_literal
from tessera.operators.aggregates import (
    count_rows,
    count_true,
    finish_mean,
    label_null,
    largest_first,
    mean_parts,
    min_max_span,
    with_share_of_total,
)
from tessera.plans.gold import UNKNOWN_DEPARTMENT
from tessera.plans.silver import silver_artworks


# The silver columns each analysis reads.
MATRIX_INPUTS = ("department_title", "historical_period", "is_public_domain")
RANKING_INPUTS = ("department_title", "artist_title")
TYPE_PERIOD_INPUTS = ("historical_period", "artwork_type_title", "colorfulness")
DECADE_INPUTS = ("date_start", "is_on_view", "is_public_domain", "colorfulness")
TERM_INPUTS = ("id", "department_title", "term_titles")
TWIN_INPUTS = ("id", "title", "artist_title", "date_start", "date_end", "medium_display")
PLACE_INPUTS = (
    "place_of_origin", "department_title", "date_start", "date_end", "is_on_view", "is_public_domain", "colorfulness",
)
COLOR_INPUTS = ("artwork_type_title", "colorfulness")
DELTA_INPUTS = ("department_title", "is_on_view")


def department_period_matrix(silver: DataFrame) -> DataFrame:
    """Artworks per (department, period) with the period's share within the department."""
    pairs = silver.groupBy("department_title", "historical_period").agg(
        count_rows("artworks"), count_true("is_public_domain", "public_domain")
    )
    department = F.sum("artworks").over(Window.partitionBy("department_title"))
    return pairs.select(
        "department_title",
        "historical_period",
        "artworks",
        share_pct(F.col("artworks"), department).alias("share_in_department"),
        "public_domain",
    )


def top_artists_per_department(silver: DataFrame, k: int = 5) -> DataFrame:
    """Artists ranked by artworks within each department; every artist with rank <= k, ties kept."""
    counts = (
        silver.where(F.col("department_title").isNotNull() & F.col("artist_title").isNotNull())
        .groupBy("department_title", "artist_title")
        .agg(count_rows("artworks"))
    )
    rank = F.rank().over(Window.partitionBy("department_title").orderBy(F.col("artworks").desc()))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "department_title", "artist_title", "rank", "artworks"
    )


def type_share_by_period(silver: DataFrame) -> DataFrame:
    """Artworks per (period, type) with the share of the period and the mean colorfulness."""
    pairs = silver.groupBy("historical_period", "artwork_type_title").agg(
        count_rows("artworks"), *mean_parts("colorfulness", "c")
    )
    period = F.sum("artworks").over(Window.partitionBy("historical_period"))
    return pairs.select(
        "historical_period",
        "artwork_type_title",
        "artworks",
        share_pct(F.col("artworks"), period).alias("pct_of_period"),
        finish_mean("c", "avg_colorfulness"),
    )


def works_per_decade(silver: DataFrame) -> DataFrame:
    """Artworks per decade of the start year, with on-view, public-domain and mean colorfulness."""
    return (
        silver.where(F.col("date_start").isNotNull())
        .groupBy(decade(F.col("date_start")).alias("decade"))
        .agg(
            count_rows("artworks"),
            count_true("is_on_view", "on_view"),
            count_true("is_public_domain", "public_domain"),
            *mean_parts("colorfulness", "c"),
        )
        .select("decade", "artworks", "on_view", "public_domain", finish_mean("c", "avg_colorfulness"))
    )


def works_by_place_of_origin(silver: DataFrame) -> DataFrame:
    """Per place of origin (NULL as its own group): artworks, share of all artworks, departments,
    year range, on-view and public-domain counts and mean colorfulness, largest first.

    Places are geographic names, at most thousands however large the collection,
    so the total for the shares is a window over the aggregated rows (one per
    place) and silver is evaluated once.
    """
    key = "place_of_origin"
    grouped = silver.groupBy(key).agg(
        count_rows("total_artworks"),
        F.count_distinct("department_title").alias("departments_count"),
        *min_max_span("date_start", "date_end", "earliest_year", "latest_year"),
        count_true("is_on_view", "currently_on_view"),
        count_true("is_public_domain", "total_public_domain"),
        *mean_parts("colorfulness", "c"),
    )
    shared = with_share_of_total(grouped, "total_artworks", "pct_of_total")
    return shared.orderBy(*largest_first("total_artworks", key)).select(
        key,
        "total_artworks",
        "pct_of_total",
        "departments_count",
        "earliest_year",
        "latest_year",
        "currently_on_view",
        "total_public_domain",
        finish_mean("c", "avg_colorfulness"),
    )


def subject_terms(term_titles: Column) -> Column:
    """Distinct string elements of a JSON array text; empty for '', NULL or non-array text."""
    items = F.try_parse_json(term_titles).try_cast("array<variant>")
    strings = F.filter(items, lambda v: F.schema_of_variant(v) == F.lit("STRING"))
    return F.coalesce(F.array_distinct(F.transform(strings, lambda v: v.cast("string"))), F.array().cast("array<string>"))


def term_title_counts(silver: DataFrame) -> DataFrame:
    """Per subject term: artworks carrying it and distinct departments among them."""
    return (
        silver.select("department_title", F.explode(subject_terms(F.col("term_titles"))).alias("term"))
        .groupBy("term")
        .agg(count_rows("artworks"), F.count_distinct("department_title").alias("departments"))
    )


def cross_id_duplicates(silver: DataFrame) -> DataFrame:
    """Groups of artworks with equal lower-cased title, artist, years and medium but different ids."""
    key = [
        F.lower("title").alias("title_key"),
        F.col("artist_title"),
        F.col("date_start"),
        F.col("date_end"),
        F.col("medium_display"),
    ]
    complete = silver.where(
        F.col("title").isNotNull()
        & F.col("artist_title").isNotNull()
        & F.col("date_start").isNotNull()
        & F.col("date_end").isNotNull()
        & F.col("medium_display").isNotNull()
    )
    groups = complete.groupBy(*key).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return groups.where(F.size("ids") >= 2).select(
        "title_key", "artist_title", "date_start", "ids", F.size("ids").cast("long").alias("n")
    )


# Descriptive silver fields a complete catalogue entry carries.
CATALOGUE_FIELDS = (
    "title", "artist_title", "date_start", "date_end", "medium_display", "artwork_type_title",
    "place_of_origin", "style_title", "classification_title", "dimensions", "credit_line", "colorfulness",
)


def catalogue_completeness(silver: DataFrame, fields: tuple[str, ...] = CATALOGUE_FIELDS) -> DataFrame:
    """Per department and descriptive field: artworks, how many lack the field, and the missing share.

    All fields are counted in one grouped pass (partial counts before the
    shuffle); the per-department counts are then unpivoted to one row per
    field, which touches only one row per department.
    """
    counts = silver.groupBy("department_title").agg(
        count_rows("artworks"), *[F.count_if(F.col(f).isNull()).cast("long").alias(f) for f in fields]
    )
    per_field = counts.unpivot(["department_title", "artworks"], list(fields), "field", "missing")
    return per_field.select(
        "department_title",
        "field",
        "artworks",
        "missing",
        share_pct(F.col("missing"), F.col("artworks")).alias("pct_missing"),
    )


def approx_distinct_artists_by_department(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct artists per department (HyperLogLog++), with exact artwork counts."""
    return silver.groupBy("department_title").agg(
        count_rows("artworks"), F.approx_count_distinct("artist_title", rsd).cast("double").alias("artists_estimate")
    ).select(label_null("department_title", UNKNOWN_DEPARTMENT, "department"), "artworks", "artists_estimate")


def approx_colorfulness_quantiles_by_type(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of colorfulness per artwork type."""
    q = F.percentile_approx("colorfulness", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("colorfulness").isNotNull())
        .groupBy("artwork_type_title")
        .agg(count_rows("n"), q.alias("q"))
        .select("artwork_type_title", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def frequent_artists(silver: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Artists holding at least min_share percent of attributed artworks, with their share.

    Counts are exact: with partial aggregation before the shuffle they cost one
    pass, like a frequency sketch, and the shares carry no estimation error.
    """
    attributed = silver.where(F.col("artist_title").isNotNull())
    counts = attributed.groupBy("artist_title").agg(count_rows("n"))
    total = counts.select(F.sum("n")).scalar()
    share = (F.col("n") * 100.0 / total).alias("share_estimate")
    return counts.select("artist_title", share).where(F.col("share_estimate") >= min_share)


def sampled_gold_by_period(silver: DataFrame, fraction: float = 0.1, seed: int | None = None) -> DataFrame:
    """Period split from an independent per-row sample, scaled up by 1 / fraction."""
    sample = silver.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("historical_period").agg(count_rows("sampled_rows")).select(
        "historical_period", "sampled_rows", F.round(F.col("sampled_rows") / fraction).cast("long").alias("estimated_total")
    )


def silver_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Silver as it stood after the last load at or before `as_of` (filter reaches the scan)."""
    return silver_artworks(bronze.where(F.col("_extracted_at") <= ntz_literal(as_of)))


def department_delta(bronze: DataFrame, before: datetime, after: datetime | None = None) -> DataFrame:
    """Per department: silver rows and on-view rows at two load instants, and the change."""

    def split(at, suffix: str) -> DataFrame:
        rows = silver_artworks(bronze.where(F.col("_extracted_at") <= at), DELTA_INPUTS)
        return rows.groupBy("department_title").agg(
            count_rows(f"artworks_{suffix}"), count_true("is_on_view", f"on_view_{suffix}")
        )

    after_at = ntz_literal(after) if after else bronze.select(F.max("_extracted_at")).scalar()
    b = split(ntz_literal(before), "before")
    a = split(after_at, "after")
    both = b.join(a, b["department_title"].eqNullSafe(a["department_title"]), "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        F.coalesce(b["department_title"], a["department_title"]).alias("department_title"),
        F.coalesce("artworks_before", zero).alias("artworks_before"),
        F.coalesce("artworks_after", zero).alias("artworks_after"),
        (F.coalesce("artworks_after", zero) - F.coalesce("artworks_before", zero)).alias("change"),
        F.coalesce("on_view_before", zero).alias("on_view_before"),
        F.coalesce("on_view_after", zero).alias("on_view_after"),
    )
