"""Reference SQL (DuckDB) for the analyses and bronze profiles, over the stored tables."""

from tessera.functions.numbers import FALSE_FLAGS, NUMERAL_PATTERN, TRUE_FLAGS
from tessera.functions.text import SPACE_SEPARATORS, WHITESPACE
from tessera.plans.analytics import (
    CATALOGUE_FIELDS,
    DECADE_INPUTS,
    DELTA_INPUTS,
    MATRIX_INPUTS,
    PLACE_INPUTS,
    RANKING_INPUTS,
    TERM_INPUTS,
    TWIN_INPUTS,
    TYPE_PERIOD_INPUTS,
)
from tessera.plans.gold import UNKNOWN_DEPARTMENT, _duck_mean, _duck_share
from tessera.plans.profiling import CLEANED_COLUMNS, GALLERY_COLUMNS
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, silver_sql, tie_order_sql

_ALL_FLAGS = ", ".join(f"'{s}'" for s in TRUE_FLAGS + FALSE_FLAGS)
_TRUE = ", ".join(f"'{s}'" for s in TRUE_FLAGS)


def _silver(*columns: str) -> str:
    return f"silver AS ({silver_sql(columns=columns)})"


def _trim(column: str) -> str:
    return f"trim({column}, '{SPACE_SEPARATORS}')"


# Artworks per department and period, with the period's share of the department.
DEPARTMENT_PERIOD_MATRIX_SQL = f"""
WITH {_silver(*MATRIX_INPUTS)}, pairs AS (
    SELECT department_title, historical_period, count(*) AS artworks,
           CAST(count_if(is_public_domain) AS BIGINT) AS public_domain
    FROM silver GROUP BY department_title, historical_period
)
SELECT department_title, historical_period, artworks,
       {_duck_share('artworks', 'sum(artworks) OVER (PARTITION BY department_title)')} AS share_in_department,
       public_domain
FROM pairs
"""

# Artists of each department with rank at most 5 (rank = 1 + artists with strictly more rows).
TOP_ARTISTS_PER_DEPARTMENT_SQL = f"""
WITH {_silver(*RANKING_INPUTS)}, counts AS (
    SELECT department_title, artist_title, count(*) AS artworks FROM silver
    WHERE department_title IS NOT NULL AND artist_title IS NOT NULL
    GROUP BY department_title, artist_title
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY department_title ORDER BY artworks DESC) AS INTEGER) AS rank FROM counts
)
SELECT department_title, artist_title, rank, artworks FROM ranked WHERE rank <= 5
"""

# Artwork types within each period: counts, share of the period, mean colorfulness.
TYPE_SHARE_BY_PERIOD_SQL = f"""
WITH {_silver(*TYPE_PERIOD_INPUTS)}, pairs AS (
    SELECT historical_period, artwork_type_title, count(*) AS artworks, {_duck_mean('colorfulness')} AS avg_colorfulness
    FROM silver GROUP BY historical_period, artwork_type_title
)
SELECT historical_period, artwork_type_title, artworks,
       {_duck_share('artworks', 'sum(artworks) OVER (PARTITION BY historical_period)')} AS pct_of_period,
       avg_colorfulness
FROM pairs
"""

# Artworks per decade of the start year.
WORKS_PER_DECADE_SQL = f"""
WITH {_silver(*DECADE_INPUTS)}
SELECT CAST(floor(date_start / 10) * 10 AS INTEGER) AS decade, count(*) AS artworks,
       CAST(count_if(is_on_view) AS BIGINT) AS on_view, CAST(count_if(is_public_domain) AS BIGINT) AS public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver WHERE date_start IS NOT NULL GROUP BY 1
"""

# Artworks and departments per subject term (string elements of the term_titles JSON array).
TERM_TITLE_COUNTS_SQL = f"""
WITH {_silver(*TERM_INPUTS)}, arrays AS (
    SELECT id, department_title,
           CASE WHEN json_valid(term_titles) AND json_type(CAST(term_titles AS JSON)) = 'ARRAY'
                THEN CAST(CAST(term_titles AS JSON) AS JSON[]) END AS arr
    FROM silver
), elements AS (SELECT id, department_title, unnest(arr) AS el FROM arrays),
terms AS (SELECT DISTINCT id, department_title, el ->> '$' AS term FROM elements WHERE json_type(el) = 'VARCHAR')
SELECT term, count(*) AS artworks, count(DISTINCT department_title) AS departments FROM terms GROUP BY term
"""

# Groups of silver rows with equal lower-cased title, artist, years and medium under several ids.
CROSS_ID_DUPLICATES_SQL = f"""
WITH {_silver(*TWIN_INPUTS)}, groups AS (
    SELECT lower(title) AS title_key, artist_title, date_start, list_sort(list(DISTINCT id)) AS ids
    FROM silver
    WHERE title IS NOT NULL AND artist_title IS NOT NULL AND date_start IS NOT NULL
      AND date_end IS NOT NULL AND medium_display IS NOT NULL
    GROUP BY lower(title), artist_title, date_start, date_end, medium_display
)
SELECT title_key, artist_title, date_start, ids, CAST(len(ids) AS BIGINT) AS n FROM groups WHERE len(ids) >= 2
"""

# Artworks on view per gallery, from each id's newest bronze row.
GALLERY_ON_VIEW_COUNTS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC{tie_order_sql(GALLERY_COLUMNS)}) AS rn
    FROM raw_artworks WHERE id IS NOT NULL
)
SELECT nullif({_trim('gallery_title')}, '') AS gallery_title, count(*) AS on_view,
       CAST(count_if(nullif({_trim('image_id')}, '') IS NULL) AS BIGINT) AS without_image
FROM ranked WHERE rn = 1 AND lower({_trim('is_on_view')}) IN ({_TRUE})
GROUP BY 1
"""

# What each load put into bronze.
LOAD_HISTORY_BY_RUN_SQL = """
WITH firsts AS (SELECT id, min(_extracted_at) AS first_at FROM raw_artworks WHERE id IS NOT NULL GROUP BY id)
SELECT strftime(r._extracted_at, '%Y%m%dT%H%M%SZ') AS run_id, r._extracted_at AS extracted_at, count(*) AS rows,
       count(DISTINCT r.id) AS distinct_ids,
       (SELECT count(*) FROM firsts f WHERE f.first_at = r._extracted_at) AS new_ids,
       CAST(count_if(r.id = '') AS BIGINT) AS empty_ids, CAST(count_if(r.id IS NULL) AS BIGINT) AS null_ids
FROM raw_artworks r GROUP BY r._extracted_at
"""


def _nulled(raw: str, parsed: str) -> str:
    return f"CAST(count_if(nullif({_trim(raw)}, '') IS NOT NULL AND {parsed} IS NULL) AS BIGINT)"


def _odd_flag(raw: str) -> str:
    return f"(nullif({_trim(raw)}, '') IS NOT NULL AND lower({_trim(raw)}) NOT IN ({_ALL_FLAGS}))"


# Every bronze row accounted for on its way to silver, and values the cleaning nulled or defaulted.
STAGE_LOSS_RECONCILIATION_SQL = f"""
WITH {_silver("id", *CLEANED_COLUMNS)}, kept AS (
    SELECT s.id, s.date_start, s.date_end, s.colorfulness, r.date_start AS raw_start, r.date_end AS raw_end,
           r.colorfulness AS raw_colorfulness, r.is_public_domain AS raw_pd, r.is_on_view AS raw_view
    FROM silver s JOIN (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC{tie_order_sql(CLEANED_COLUMNS)}) AS rn
        FROM raw_artworks WHERE id IS NOT NULL
    ) r ON r.id = s.id AND r.rn = 1
)
SELECT (SELECT count(*) FROM raw_artworks) AS bronze_rows,
       (SELECT count(*) FROM raw_artworks WHERE id IS NULL) AS null_id_rows,
       (SELECT count(*) FROM raw_artworks WHERE id IS NOT NULL) - count(*) AS superseded_rows,
       count(*) AS silver_rows,
       {_nulled('raw_start', 'date_start')} AS start_year_nulled,
       {_nulled('raw_end', 'date_end')} AS end_year_nulled,
       {_nulled('raw_colorfulness', 'colorfulness')} AS colorfulness_nulled,
       CAST(count_if({_odd_flag('raw_pd')} OR {_odd_flag('raw_view')}) AS BIGINT) AS flags_defaulted
FROM kept
"""

# NULL, blank and filled rows of every bronze column except _extracted_at.
FIELD_FILL_RATES_SQL = f"""
WITH src AS (SELECT * EXCLUDE (_extracted_at) FROM raw_artworks),
u AS (SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
c AS (
    SELECT column_name, count(*) AS rows, CAST(count_if(v IS NULL) AS BIGINT) AS null_rows,
           CAST(count_if({_trim('v')} = '') AS BIGINT) AS blank_rows
    FROM u GROUP BY column_name
)
SELECT column_name, rows, null_rows, blank_rows, rows - null_rows - blank_rows AS filled_rows,
       {_duck_share('(rows - null_rows - blank_rows)', 'rows')} AS fill_pct
FROM c
"""

# Trimmed values silver cannot read as a year, number or flag.
UNPARSABLE_VALUE_COUNTS_SQL = f"""
WITH src AS (SELECT date_start, date_end, colorfulness, is_public_domain, is_on_view FROM raw_artworks),
u AS (SELECT * FROM src UNPIVOT (v FOR column_name IN (COLUMNS(*)))),
t AS (SELECT column_name, {_trim('v')} AS raw_value FROM u)
SELECT column_name, raw_value, count(*) AS rows FROM t
WHERE raw_value <> '' AND CASE WHEN column_name IN ('date_start', 'date_end', 'colorfulness')
                               THEN NOT regexp_full_match(raw_value, '{NUMERAL_PATTERN}')
                               ELSE lower(raw_value) NOT IN ({_ALL_FLAGS}) END
GROUP BY column_name, raw_value
"""

# Artist names stored under more than one artist id.
ARTIST_ID_NAME_CONFLICTS_SQL = f"""
WITH r AS (
    SELECT nullif({_trim('artist_title')}, '') AS artist_title, nullif({_trim('artist_id')}, '') AS artist_id
    FROM raw_artworks
)
SELECT artist_title, list_sort(list(DISTINCT artist_id)) AS artist_ids, count(*) AS rows
FROM r WHERE artist_title IS NOT NULL AND artist_id IS NOT NULL
GROUP BY artist_title HAVING count(DISTINCT artist_id) > 1
"""

# Titles stripped of surrounding white space and cut to 1000 characters.
SANITIZE_TEXT_SQL = f"""
SELECT _extracted_at, id, title, substring(trim(title, '{WHITESPACE}'), 1, 1000) AS clean_title FROM raw_artworks
"""

# One row per distinct stored row with its number of copies.
BRONZE_EXACT_DEDUP_SQL = """
SELECT *, count(*) AS copies FROM raw_artworks GROUP BY ALL
"""

# Silver over the bronze rows loaded at or before 2025-01-01.
SILVER_AS_OF_RUN_SQL = (
    "WITH as_of AS (SELECT * FROM raw_artworks WHERE _extracted_at <= TIMESTAMP '2025-01-01 00:00:00') "
    f"SELECT * FROM ({silver_sql('as_of')})"
)

# Department split at 2025-01-01 and at the newest load.
GOLD_DEPARTMENT_DELTA_SQL = f"""
WITH b AS (SELECT * FROM raw_artworks WHERE _extracted_at <= TIMESTAMP '2025-01-01 00:00:00'),
sb AS ({silver_sql('b', DELTA_INPUTS)}),
sa AS ({silver_sql(columns=DELTA_INPUTS)}),
gb AS (SELECT department_title, count(*) AS n, CAST(count_if(is_on_view) AS BIGINT) AS v FROM sb GROUP BY 1),
ga AS (SELECT department_title, count(*) AS n, CAST(count_if(is_on_view) AS BIGINT) AS v FROM sa GROUP BY 1)
SELECT coalesce(gb.department_title, ga.department_title) AS department_title,
       coalesce(gb.n, 0) AS artworks_before, coalesce(ga.n, 0) AS artworks_after,
       coalesce(ga.n, 0) - coalesce(gb.n, 0) AS change,
       coalesce(gb.v, 0) AS on_view_before, coalesce(ga.v, 0) AS on_view_after
FROM gb FULL OUTER JOIN ga ON gb.department_title IS NOT DISTINCT FROM ga.department_title
"""

# Distinct artists per department (exact; the estimate must lie within 5%).
EXACT_ARTISTS_BY_DEPARTMENT_SQL = f"""
WITH {_silver(*RANKING_INPUTS)}
SELECT coalesce(department_title, '{UNKNOWN_DEPARTMENT}') AS department, count(*) AS artworks,
       CAST(count(DISTINCT artist_title) AS DOUBLE) AS artists_estimate
FROM silver GROUP BY department_title
"""

# Stored rows per id form.
ID_FORMAT_ANOMALIES_SQL = """
WITH f AS (
    SELECT id, CASE WHEN id IS NULL THEN 'missing' WHEN id = '' THEN 'empty'
                    WHEN id <> trim(id) THEN 'padded'
                    WHEN regexp_full_match(id, '0[0-9]+') THEN 'leading_zero'
                    WHEN regexp_full_match(id, '[0-9]+') THEN 'canonical' ELSE 'non_digit' END AS id_form
    FROM raw_artworks
)
SELECT id_form, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(id) AS example_id FROM f GROUP BY id_form
"""

_PAYLOAD = [c for c in BRONZE_VIEW_COLUMNS if c not in ("id", "_extracted_at", "_source")]

# Ids stored on several rows whose payload columns differ.
STORED_VERSION_CONFLICTS_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT ({', '.join(_PAYLOAD)})) AS distinct_versions,
       count(DISTINCT _extracted_at) AS loads, min(_extracted_at) AS first_loaded, max(_extracted_at) AS last_loaded
FROM raw_artworks WHERE id IS NOT NULL GROUP BY id
HAVING count(DISTINCT ({', '.join(_PAYLOAD)})) > 1
"""

# Per department and descriptive field: artworks, artworks lacking the field, missing share.
CATALOGUE_COMPLETENESS_SQL = f"""
WITH {_silver("department_title", *CATALOGUE_FIELDS)}, counts AS (
    SELECT department_title, count(*) AS artworks,
           {', '.join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in CATALOGUE_FIELDS)}
    FROM silver GROUP BY department_title
)
SELECT department_title, field, artworks, missing, {_duck_share('missing', 'artworks')} AS pct_missing
FROM counts UNPIVOT (missing FOR field IN ({', '.join(CATALOGUE_FIELDS)}))
"""

# Artworks per place of origin with share, departments, year range, on-view, public-domain and mean colorfulness.
WORKS_BY_PLACE_OF_ORIGIN_SQL = f"""
WITH {_silver(*PLACE_INPUTS)}
SELECT place_of_origin,
       count(*) AS total_artworks,
       {_duck_share('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total,
       count(DISTINCT department_title) AS departments_count,
       min(date_start) AS earliest_year,
       max(date_end) AS latest_year,
       CAST(count_if(is_on_view) AS BIGINT) AS currently_on_view,
       CAST(count_if(is_public_domain) AS BIGINT) AS total_public_domain,
       {_duck_mean('colorfulness')} AS avg_colorfulness
FROM silver GROUP BY place_of_origin
"""
