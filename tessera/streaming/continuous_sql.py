"""Reference SQL (DuckDB) for the final results of the streaming jobs, over the stored tables."""

# Records of each page's latest successful fetch, for every run, with no stop rule.
STREAM_PAGE_EXTRACT_SQL = """
WITH latest AS (
    SELECT run_id, page, body, row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC) AS rn
    FROM api_pages WHERE status = 200
), arrays AS (
    SELECT run_id, page, TRY_CAST(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END -> '$.data' AS JSON[]) AS arr
    FROM latest WHERE rn = 1
)
SELECT run_id, page, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, CAST(unnest(arr) AS VARCHAR) AS record
FROM arrays
"""

# The archive as archived: every line once.
STREAM_SNAPSHOT_ARCHIVE_SQL = "SELECT run_id, pos, record FROM raw_records"

# Lines, object lines and distinct present id texts per run.
STREAM_RUN_LINE_COUNTS_SQL = """
WITH parsed AS (
    SELECT run_id, CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j FROM raw_records
), ids AS (
    SELECT run_id, j,
           CASE WHEN json_type(j -> '$.id') IS NULL OR json_type(j -> '$.id') = 'NULL' THEN NULL
                WHEN json_type(j -> '$.id') = 'BOOLEAN' THEN CASE WHEN j ->> '$.id' = 'true' THEN 'True' ELSE 'False' END
                ELSE j ->> '$.id' END AS id
    FROM parsed
)
SELECT run_id, count(*) AS lines, CAST(count_if(json_type(j) = 'OBJECT') AS BIGINT) AS object_lines,
       count(DISTINCT CASE WHEN json_type(j) = 'OBJECT' THEN id END) AS distinct_ids
FROM ids GROUP BY run_id
"""

# Requests, failures and distinct pages per run in ten-minute windows of request time.
STREAM_FETCH_HEALTH_SQL = """
SELECT run_id, time_bucket(INTERVAL '10 minutes', requested_at) AS window_start, count(*) AS requests,
       CAST(count_if(status <> 200) AS BIGINT) AS failed, count(DISTINCT page) AS pages
FROM api_pages GROUP BY run_id, time_bucket(INTERVAL '10 minutes', requested_at)
"""
