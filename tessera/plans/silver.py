"""Silver: one typed, cleaned row per artwork id from the all-string bronze table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import (
    MAX_YEAR,
    MIN_YEAR,
    NUMERAL_PATTERN,
    TRUE_FLAGS,
    parse_flag,
    parse_measure,
    parse_year,
    year_in_range,
)
from tessera.functions.periods import HISTORICAL_PERIODS, LATEST_PERIOD, UNKNOWN_PERIOD, bucket_period
from tessera.functions.text import SPACE_SEPARATORS, blank_to_null
from tessera.operators.dedup import latest_per_key

# The fixed bronze projection that silver reads: 19 payload columns, then lineage.
BRONZE_VIEW_COLUMNS = (
    "id", "title", "artist_title", "artist_display", "date_start", "date_end", "date_display",
    "medium_display", "artwork_type_title", "department_title", "place_of_origin",
    "is_public_domain", "is_on_view", "colorfulness", "style_title", "classification_title",
    "term_titles", "dimensions", "credit_line", "_extracted_at", "_source",
)

# Free-text columns: trimmed of space separators, empty becomes NULL.
TEXT_COLUMNS = (
    "title", "artist_title", "artist_display", "date_display", "medium_display",
    "artwork_type_title", "department_title", "place_of_origin", "style_title",
    "classification_title", "dimensions", "credit_line",
)

SILVER_COLUMNS = (
    "id", "title", "artist_title", "artist_display", "date_start", "date_end", "date_display",
    "medium_display", "artwork_type_title", "department_title", "place_of_origin", "style_title",
    "classification_title", "dimensions", "credit_line", "is_public_domain", "is_on_view",
    "colorfulness", "term_titles", "historical_period", "_extracted_at", "_source",
)

SILVER_SCHEMA = (
    "id string, title string, artist_title string, artist_display string, date_start int, "
    "date_end int, date_display string, medium_display string, artwork_type_title string, "
    "department_title string, place_of_origin string, style_title string, "
    "classification_title string, dimensions string, credit_line string, "
    "is_public_domain boolean, is_on_view boolean, colorfulness double, term_titles string, "
    "historical_period string, _extracted_at timestamp_ntz, _source string"
)


def bronze_inputs(columns: Sequence[str] = SILVER_COLUMNS) -> list[str]:
    """The bronze columns that the given silver columns are made from, with those that decide which row is newest."""
    needed = {"date_start" if c == "historical_period" else c for c in columns} | {"id", "_extracted_at"}
    return [c for c in BRONZE_VIEW_COLUMNS if c in needed]


def newest_per_id(bronze: DataFrame) -> DataFrame:
    """Drop NULL ids ('' is an id) and keep the row with the newest _extracted_at per id.

    Ties at the newest instant are broken by the other columns of `bronze`, ascending, so select the
    columns in need first: any of the tied rows may stand for the artwork.
    """
    rows = bronze.where(F.col("id").isNotNull())
    return latest_per_key(rows, "id", [F.col("_extracted_at").desc()])


def clean(rows: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Type and clean deduplicated bronze rows into the given silver columns."""
    c = F.col
    cleaned = {name: blank_to_null(c(name)) for name in TEXT_COLUMNS}
    cleaned |= {
        "date_start": year_in_range(parse_year(c("date_start"))),
        "date_end": year_in_range(parse_year(c("date_end"))),
        "is_public_domain": parse_flag(c("is_public_domain")),
        "is_on_view": parse_flag(c("is_on_view")),
        "colorfulness": parse_measure(c("colorfulness"), 4),
        "historical_period": bucket_period(parse_year(c("date_start"))),
        "_extracted_at": c("_extracted_at").cast("timestamp_ntz"),
    }
    return rows.select(*[cleaned.get(name, c(name)).alias(name) for name in columns])


def silver_artworks(bronze: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Deduplicate, type and clean bronze into one row per artwork id, with the given silver columns.

    Only the bronze columns behind them are read and shuffled, and parsing runs
    after deduplication, once per kept row.
    """
    return clean(newest_per_id(bronze.select(*bronze_inputs(columns))), columns)


def _duck_trim(column: str) -> str:
    return f"trim({column}, '{SPACE_SEPARATORS}')"


def _duck_year(column: str) -> str:
    t = _duck_trim(column)
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMERAL_PATTERN}') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18))) AS INTEGER) END"
    )


def _duck_flag(column: str) -> str:
    spellings = ", ".join(f"'{s}'" for s in TRUE_FLAGS)
    return f"coalesce(lower({_duck_trim(column)}) IN ({spellings}), false)"


def _duck_measure(column: str) -> str:
    t = _duck_trim(column)
    exact = f"TRY_CAST({t} AS DECIMAL(38,18))"
    approx = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_full_match({t}, '{NUMERAL_PATTERN}') THEN coalesce("
        f"CASE WHEN {exact} >= 0 THEN CAST(round({exact}, 4) AS DOUBLE) END, "
        f"CASE WHEN {exact} IS NULL AND {approx} >= 0 THEN round({approx}, 4) END) END"
    )


def _duck_period(year: str) -> str:
    arms = " ".join(f"WHEN {year} < {bound} THEN '{label}'" for bound, label in HISTORICAL_PERIODS)
    return f"CASE WHEN {year} IS NULL THEN '{UNKNOWN_PERIOD}' {arms} ELSE '{LATEST_PERIOD}' END"


def tie_order_sql(columns: Sequence[str]) -> str:
    """Order (DuckDB) among an artwork's rows of the newest instant, by the bronze columns read."""
    return "".join(f", {c} NULLS FIRST" for c in columns if c not in ("id", "_extracted_at"))


def silver_sql(source: str = "raw_artworks", columns: Sequence[str] = SILVER_COLUMNS) -> str:
    """Reference SQL (DuckDB) of some silver columns over a bronze-shaped relation."""
    cleaned = {c: f"nullif({_duck_trim(c)}, '')" for c in TEXT_COLUMNS}
    cleaned |= {c: f"CASE WHEN {c}_read BETWEEN {MIN_YEAR} AND {MAX_YEAR} THEN {c}_read END" for c in ("date_start", "date_end")}
    cleaned |= {c: _duck_flag(c) for c in ("is_public_domain", "is_on_view")}
    cleaned |= {
        "colorfulness": _duck_measure("colorfulness"),
        "historical_period": _duck_period("date_start_read"),
        "_extracted_at": "CAST(_extracted_at AS TIMESTAMP)",
    }
    return f"""
SELECT {", ".join(f"{cleaned.get(c, c)} AS {c}" for c in columns)}
FROM (
    SELECT DISTINCT ON (id) *, {_duck_year("date_start")} AS date_start_read, {_duck_year("date_end")} AS date_end_read
    FROM {source} WHERE id IS NOT NULL ORDER BY id, _extracted_at DESC{tie_order_sql(bronze_inputs(columns))}
)
"""


# Reference SQL (DuckDB) of silver over the stored bronze table raw_artworks.
SILVER_ARTWORKS_SQL = silver_sql()

# Reference SQL (DuckDB) of the fixed bronze view over the stored table.
BRONZE_VIEW_SQL = f"SELECT {', '.join(BRONZE_VIEW_COLUMNS)} FROM raw_artworks"

# Reference SQL (DuckDB) of the declared checks evaluated on silver.
QUALITY_REPORT_SQL = f"""
WITH silver AS ({SILVER_ARTWORKS_SQL}), groups AS (SELECT id, count(*) AS n FROM silver GROUP BY id)
SELECT 'unique' AS check_name, 'id' AS column_name, CAST(count_if(id IS NOT NULL AND n > 1) AS BIGINT) AS failures,
       count_if(id IS NOT NULL AND n > 1) = 0 AS passed FROM groups
UNION ALL
SELECT 'not_null', 'id', CAST(count_if(id IS NULL) AS BIGINT), count_if(id IS NULL) = 0 FROM silver
"""
