"""Reference SQL (DuckDB) for the fetch-log queries, over api_pages."""

# Per run and page, the latest status-200 response and its parsed envelope.
_LATEST_ANSWERS = """
latest AS (
    SELECT run_id, page, body,
           row_number() OVER (PARTITION BY run_id, page ORDER BY requested_at DESC) AS rn
    FROM api_pages WHERE status = 200 {run_filter}
), answered AS (
    SELECT run_id, page, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM latest WHERE rn = 1
)
"""


def paged_walk_sql(max_pages: int = 0, newest_only: bool = True) -> str:
    """Records of a page-by-page read: stop after the first page without a next page,
    or after max_pages answered pages when it is positive."""
    run_filter = "AND run_id = (SELECT max(run_id) FROM api_pages)" if newest_only else ""
    cap = f"max(CASE WHEN k <= {max_pages} THEN page END)" if max_pages > 0 else "NULL"
    return f"""
WITH {_LATEST_ANSWERS.format(run_filter=run_filter)}, flagged AS (
    SELECT *, coalesce(length(j ->> '$.pagination.next_url') > 0, false) AS has_next,
           row_number() OVER (PARTITION BY run_id ORDER BY page) AS k
    FROM answered
), bounds AS (
    SELECT run_id, min(CASE WHEN NOT has_next THEN page END) AS stop_page, {cap} AS cap_page
    FROM flagged GROUP BY run_id
), walked AS (
    SELECT f.run_id, f.page, TRY_CAST(f.j -> '$.data' AS JSON[]) AS arr
    FROM flagged f JOIN bounds b USING (run_id)
    WHERE (b.stop_page IS NULL OR f.page <= b.stop_page) AND (b.cap_page IS NULL OR f.page <= b.cap_page)
)
SELECT run_id, page, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos, CAST(unnest(arr) AS VARCHAR) AS record
FROM walked
"""


# Records of the newest run, read until its last page.
PAGED_EXTRACT_SQL = paged_walk_sql(0, True)

# Records of every run, reading at most three answered pages per run.
PAGED_SOURCE_LIMIT_SQL = paged_walk_sql(3, False)

# The newest run's batch numbered 0, 1, ... in page order, then position in the page.
RAW_SNAPSHOT_SINK_SQL = f"""
WITH records AS ({PAGED_EXTRACT_SQL})
SELECT run_id, row_number() OVER (ORDER BY page, pos) - 1 AS pos, record FROM records
"""

# Per run and page: attempts, latest status, any success, latest successful body.
PAGED_SOURCE_SCAN_SQL = """
SELECT run_id, page, count(*) AS attempts,
       arg_max(status, requested_at) AS last_status,
       bool_or(status = 200) AS ok,
       arg_max(body, requested_at) FILTER (WHERE status = 200) AS body
FROM api_pages GROUP BY run_id, page
"""

# Every record of every status-200 response.
ENVELOPE_UNNEST_SQL = """
WITH parsed AS (
    SELECT run_id, page, requested_at,
           TRY_CAST(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END -> '$.data' AS JSON[]) AS arr
    FROM api_pages WHERE status = 200
)
SELECT run_id, page, requested_at, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS pos,
       CAST(unnest(arr) AS VARCHAR) AS record
FROM parsed
"""

# Per run: progress, whether it finished, and the smallest unanswered page at or after its first page.
EXTRACT_RESUME_AFTER_STOP_SQL = """
WITH ok AS (SELECT DISTINCT run_id, page FROM api_pages WHERE status = 200),
fin AS (
    SELECT run_id,
           bool_or(NOT coalesce(length(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END
                                       ->> '$.pagination.next_url') > 0, false)) AS finished
    FROM api_pages WHERE status = 200 GROUP BY run_id
), runs AS (
    SELECT run_id, min(page) AS first_page,
           count(DISTINCT page) FILTER (WHERE status = 200) AS pages_done,
           count(*) FILTER (WHERE status <> 200) AS failed_requests,
           max(requested_at) AS last_requested_at
    FROM api_pages GROUP BY run_id
), candidates AS (
    SELECT run_id, first_page AS page FROM runs
    UNION ALL SELECT run_id, page + 1 FROM ok
), resume AS (
    SELECT c.run_id, min(c.page) AS resume_page
    FROM candidates c JOIN runs r USING (run_id)
    WHERE c.page >= r.first_page AND NOT EXISTS (SELECT 1 FROM ok WHERE ok.run_id = c.run_id AND ok.page = c.page)
    GROUP BY c.run_id
)
SELECT r.run_id, r.first_page, r.pages_done, r.failed_requests, r.last_requested_at,
       coalesce(f.finished, false) AS finished,
       CASE WHEN coalesce(f.finished, false) THEN NULL ELSE s.resume_page END AS resume_page
FROM runs r LEFT JOIN fin f USING (run_id) LEFT JOIN resume s USING (run_id)
"""

# Per run and status: requests, distinct pages, first and last request.
FETCH_ATTEMPT_SUMMARY_SQL = """
SELECT run_id, status, count(*) AS requests, count(DISTINCT page) AS pages,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM api_pages GROUP BY run_id, status
"""

# Broken paging rules of the latest successful envelope of each run and page.
PAGE_ENVELOPE_VALIDATION_SQL = f"""
WITH {_LATEST_ANSWERS.format(run_filter="")}, p AS (
    SELECT run_id, page, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS e FROM answered
), d AS (
    SELECT *, json_type(e -> '$.data') AS data_type,
           CASE WHEN json_type(e -> '$.data') = 'ARRAY' THEN json_array_length(e -> '$.data') END AS n,
           TRY_CAST(e ->> '$.pagination.limit' AS BIGINT) AS lim
    FROM p
)
SELECT run_id, page, 'not_json' AS rule FROM d WHERE e IS NULL
UNION ALL SELECT run_id, page, 'no_data' FROM d WHERE e IS NOT NULL AND coalesce(data_type, 'NULL') = 'NULL'
UNION ALL SELECT run_id, page, 'empty_data' FROM d WHERE e IS NOT NULL AND n = 0
UNION ALL SELECT run_id, page, 'no_total_pages' FROM d
    WHERE e IS NOT NULL AND coalesce(json_type(e -> '$.pagination.total_pages'), 'NULL') = 'NULL'
UNION ALL SELECT run_id, page, 'page_mismatch' FROM d
    WHERE e IS NOT NULL AND TRY_CAST(e ->> '$.pagination.current_page' AS BIGINT) IS DISTINCT FROM page
UNION ALL SELECT run_id, page, 'short_page' FROM d
    WHERE e IS NOT NULL AND n > 0 AND n < lim AND coalesce(length(e ->> '$.pagination.next_url') > 0, false)
"""

# Records added, removed or changed between the first and last successful fetch of a page.
RESTART_PAGE_DIFFERENCES_SQL = """
WITH ok AS (SELECT * FROM api_pages WHERE status = 200),
b AS (
    SELECT run_id, page, min(requested_at) AS f, max(requested_at) AS l
    FROM ok GROUP BY run_id, page HAVING count(*) >= 2
), sides AS (
    SELECT DISTINCT ok.run_id, ok.page, 'first' AS side, ok.body FROM ok JOIN b USING (run_id, page) WHERE ok.requested_at = b.f
    UNION ALL
    SELECT DISTINCT ok.run_id, ok.page, 'last' AS side, ok.body FROM ok JOIN b USING (run_id, page) WHERE ok.requested_at = b.l
), arrays AS (
    SELECT run_id, page, side,
           TRY_CAST(CASE WHEN json_valid(body) THEN CAST(body AS JSON) END -> '$.data' AS JSON[]) AS arr
    FROM sides
), elements AS (
    SELECT run_id, page, side, generate_subscripts(arr, 1) AS k, unnest(arr) AS el FROM arrays
), ids AS (
    SELECT run_id, page, side, k, el,
           CASE WHEN json_type(el -> '$.id') IS NULL OR json_type(el -> '$.id') = 'NULL' THEN NULL
                WHEN json_type(el -> '$.id') = 'BOOLEAN' THEN CASE WHEN el ->> '$.id' = 'true' THEN 'True' ELSE 'False' END
                ELSE el ->> '$.id' END AS id
    FROM elements WHERE json_type(el) = 'OBJECT'
), last_of_id AS (
    SELECT run_id, page, side, id, arg_max(CAST(el AS VARCHAR), k) AS el FROM ids WHERE id IS NOT NULL
    GROUP BY run_id, page, side, id
), o AS (SELECT * FROM last_of_id WHERE side = 'first'), n AS (SELECT * FROM last_of_id WHERE side = 'last')
SELECT coalesce(o.run_id, n.run_id) AS run_id, coalesce(o.page, n.page) AS page, coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM o FULL OUTER JOIN n ON o.run_id = n.run_id AND o.page = n.page AND o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR CAST(o.el AS JSON) <> CAST(n.el AS JSON)
"""
