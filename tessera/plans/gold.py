"""Gold summaries over silver: splits by type, period and department, and top artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.aggregates import (
    count_rows,
    count_true,
    finish_mean,
    label_null,
    largest_first,
    mean_parts,
    min_max_span,
    top_k,
    with_share_of_total,
)
from tessera.plans.silver import silver_sql

# Display labels for NULL groups (output data, in the collection's language).
UNCLASSIFIED_TYPE = "Não Classificado"
UNKNOWN_DEPARTMENT = "Não Informado"
UNKNOWN_ARTIST = "Desconhecido / Anônimo"

TOP_ARTISTS = 100

# The silver columns each summary reads.
TYPE_INPUTS = ("artwork_type_title", "is_public_domain", "colorfulness")
PERIOD_INPUTS = ("historical_period", "date_start", "date_end", "is_public_domain", "colorfulness")
DEPARTMENT_INPUTS = ("department_title", "artist_title", "is_on_view", "is_public_domain", "colorfulness")
ARTIST_INPUTS = (
    "artist_title", "department_title", "artwork_type_title", "date_start", "date_end", "is_public_domain", "colorfulness",
)


def by_type_parts(silver: DataFrame, *keys: str) -> DataFrame:
    """Additive per-type measures (rows, public-domain rows, colorfulness units and count).

    Parts of disjoint sets of artworks add up, so a summary can be kept from
    parts computed separately, for example per batch.
    """
    return silver.groupBy(*keys, "artwork_type_title").agg(
        count_rows("total_artworks"),
        count_true("is_public_domain", "total_public_domain"),
        *mean_parts("colorfulness", "c"),
    )


def add_type_parts(parts: DataFrame, sign: Column | int = 1) -> DataFrame:
    """Sum parts per type, each multiplied by its sign."""
    sign = F.lit(sign) if isinstance(sign, int) else sign
    measures = ("total_artworks", "total_public_domain", "c__units", "c__n")
    return parts.groupBy("artwork_type_title").agg(*[F.sum(F.col(c) * sign).alias(c) for c in measures])


def finish_by_type(parts: DataFrame) -> DataFrame:
    """The by-type summary from per-type parts: share, labels, rounded mean, largest first."""
    key = "artwork_type_title"
    shared = with_share_of_total(parts, "total_artworks", "pct_of_total")
    return shared.orderBy(*largest_first("total_artworks", key)).select(
        label_null(key, UNCLASSIFIED_TYPE, "artwork_type"),
        F.col("total_artworks").cast("long").alias("total_artworks"),
        "pct_of_total",
        F.col("total_public_domain").cast("long").alias("total_public_domain"),
        finish_mean("c", "avg_colorfulness"),
    )


def gold_by_type(silver: DataFrame) -> DataFrame:
    """Rows, share, public-domain count and mean colorfulness per artwork type, largest first."""
    return finish_by_type(by_type_parts(silver))


def gold_by_period(silver: DataFrame) -> DataFrame:
    """Rows, share, year range, public-domain count and mean colorfulness per period.

    Ordered by earliest valid year, NULL last.
    """
    key = "historical_period"
    grouped = silver.where(F.col(key).isNotNull()).groupBy(key).agg(
        count_rows("total_artworks"),
        *min_max_span("date_start", "date_end", "earliest_year", "latest_year"),
        count_true("is_public_domain", "total_public_domain"),
        *mean_parts("colorfulness", "c"),
    )
    return finish_by_period(grouped)


def finish_by_period(grouped: DataFrame) -> DataFrame:
    """The by-period summary from the measures of each period."""
    key = "historical_period"
    shared = with_share_of_total(grouped, "total_artworks", "pct_of_total")
    return shared.orderBy(F.col("earliest_year").asc_nulls_last(), F.col(key).asc()).select(
        key,
        "total_artworks",
        "pct_of_total",
        "earliest_year",
        "latest_year",
        "total_public_domain",
        finish_mean("c", "avg_colorfulness"),
    )


def gold_by_department(silver: DataFrame) -> DataFrame:
    """Rows, share, distinct artists, on-view and public-domain counts, mean colorfulness per department."""
    key = "department_title"
    grouped = silver.groupBy(key).agg(
        count_rows("total_artworks"),
        F.count_distinct("artist_title").alias("total_artists"),
        count_true("is_on_view", "currently_on_view"),
        count_true("is_public_domain", "total_public_domain"),
        *mean_parts("colorfulness", "c"),
    )
    return finish_by_department(grouped)


def finish_by_department(grouped: DataFrame) -> DataFrame:
    """The by-department summary from the measures of each department."""
    key = "department_title"
    shared = with_share_of_total(grouped, "total_artworks", "pct_of_total")
    return shared.orderBy(*largest_first("total_artworks", key)).select(
        label_null(key, UNKNOWN_DEPARTMENT, "department"),
        "total_artworks",
        "pct_of_total",
        "total_artists",
        "currently_on_view",
        "total_public_domain",
        finish_mean("c", "avg_colorfulness"),
    )


def gold_top_artists(silver: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """The k artist groups with most rows (NULL competes as the unknown artist), largest first."""
    key = "artist_title"
    grouped = silver.groupBy(key).agg(
        count_rows("total_artworks"),
        F.count_distinct("department_title").alias("departments_count"),
        F.count_distinct("artwork_type_title").alias("types_count"),
        *min_max_span("date_start", "date_end", "earliest_work", "latest_work"),
        count_true("is_public_domain", "total_public_domain"),
        *mean_parts("colorfulness", "c"),
    )
    return finish_top_artists(grouped, k)


def finish_top_artists(grouped: DataFrame, k: int = TOP_ARTISTS) -> DataFrame:
    """The largest k artist groups from the measures of each artist."""
    key = "artist_title"
    return top_k(grouped, k, largest_first("total_artworks", key)).select(
        label_null(key, UNKNOWN_ARTIST, "artist"),
        "total_artworks",
        "departments_count",
        "types_count",
        "earliest_work",
        "latest_work",
        "total_public_domain",
        finish_mean("c", "avg_colorfulness"),
    )


def _duck_mean(column: str) -> str:
    units = f"CAST(round({column} * 10000) AS HUGEINT)"
    n = f"count({column})"
    return f"CASE WHEN {n} > 0 THEN CAST((2 * sum({units}) + {n} * 100) // (2 * {n} * 100) AS DOUBLE) / 100 END"


def _duck_share(part: str, whole: str) -> str:
    return f"CAST(({part} * 20000 + {whole}) // (2 * {whole}) AS DOUBLE) / 100"


_TOTAL = "sum(count(*)) OVER ()"

# Reference SQL (DuckDB) of the by-type split over raw_artworks.
GOLD_BY_TYPE_SQL = f"""
WITH silver AS ({silver_sql(columns=TYPE_INPUTS)})
SELECT coalesce(artwork_type_title, '{UNCLASSIFIED_TYPE}') AS artwork_type,
       count(*) AS total_artworks,
       {_duck_share('count(*)', _TOTAL)} AS pct_of_total,
       CAST(count_if(is_public_domain) AS BIGINT) AS total_public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver GROUP BY artwork_type_title
"""

# Reference SQL (DuckDB) of the by-period split over raw_artworks.
GOLD_BY_PERIOD_SQL = f"""
WITH silver AS ({silver_sql(columns=PERIOD_INPUTS)})
SELECT historical_period,
       count(*) AS total_artworks,
       {_duck_share('count(*)', _TOTAL)} AS pct_of_total,
       min(date_start) AS earliest_year,
       max(date_end) AS latest_year,
       CAST(count_if(is_public_domain) AS BIGINT) AS total_public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver WHERE historical_period IS NOT NULL GROUP BY historical_period
"""

# Reference SQL (DuckDB) of the by-department split over raw_artworks.
GOLD_BY_DEPARTMENT_SQL = f"""
WITH silver AS ({silver_sql(columns=DEPARTMENT_INPUTS)})
SELECT coalesce(department_title, '{UNKNOWN_DEPARTMENT}') AS department,
       count(*) AS total_artworks,
       {_duck_share('count(*)', _TOTAL)} AS pct_of_total,
       count(DISTINCT artist_title) AS total_artists,
       CAST(count_if(is_on_view) AS BIGINT) AS currently_on_view,
       CAST(count_if(is_public_domain) AS BIGINT) AS total_public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver GROUP BY department_title
"""

# Reference SQL (DuckDB) of the top artists over raw_artworks; ties at the cut go by name, NULL last.
GOLD_TOP_ARTISTS_SQL = f"""
WITH silver AS ({silver_sql(columns=ARTIST_INPUTS)})
SELECT coalesce(artist_title, '{UNKNOWN_ARTIST}') AS artist,
       count(*) AS total_artworks,
       count(DISTINCT department_title) AS departments_count,
       count(DISTINCT artwork_type_title) AS types_count,
       min(date_start) AS earliest_work,
       max(date_end) AS latest_work,
       CAST(count_if(is_public_domain) AS BIGINT) AS total_public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver GROUP BY artist_title
ORDER BY total_artworks DESC, artist_title ASC NULLS LAST
LIMIT {TOP_ARTISTS}
"""
