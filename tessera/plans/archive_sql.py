"""Reference SQL (DuckDB) for the archive queries, over raw_records and raw_artworks."""

# Object lines of the archive with the parsed JSON and the id as text:
# '' when the id key is absent, NULL when it is JSON null, booleans as True/False.
ARCHIVE_OBJECTS_SQL = """
parsed AS (
    SELECT run_id, extracted_at, pos, record,
           CASE WHEN json_valid(record) THEN CAST(record AS JSON) END AS j
    FROM raw_records
), objects AS (
    SELECT *,
           CASE WHEN json_type(j -> '$.id') IS NULL THEN ''
                WHEN json_type(j -> '$.id') = 'NULL' THEN NULL
                WHEN json_type(j -> '$.id') = 'BOOLEAN' THEN CASE WHEN j ->> '$.id' = 'true' THEN 'True' ELSE 'False' END
                ELSE j ->> '$.id' END AS lookup_id
    FROM parsed WHERE json_type(j) = 'OBJECT'
)
"""

# Lines whose id text is not among the stored non-null ids; JSON-null ids are always kept.
ANTI_JOIN_NEW_RECORDS_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}
SELECT run_id, pos, lookup_id AS id FROM objects
WHERE lookup_id IS NULL OR lookup_id NOT IN (SELECT id FROM raw_artworks WHERE id IS NOT NULL)
"""

# Newest line per present id; ties go to the later run id, then the later line.
LATEST_PER_KEY_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, ranked AS (
    SELECT lookup_id AS id, run_id, pos, record,
           row_number() OVER (PARTITION BY lookup_id ORDER BY extracted_at DESC, run_id DESC, pos DESC) AS rn
    FROM objects WHERE lookup_id IS NOT NULL AND lookup_id <> '' OR (lookup_id = '' AND json_type(j -> '$.id') IS NOT NULL)
)
SELECT id, run_id, pos, record FROM ranked WHERE rn = 1
"""

# Top-level keys with the lines having them and the lines where they are null.
DISCOVER_KEYS_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, keyed AS (
    SELECT unnest(json_keys(j)) AS key, j FROM objects
)
SELECT key, count(*) AS records,
       CAST(count_if(json_type(json_extract(j, '$."' || replace(key, '"', '\\"') || '"')) = 'NULL') AS BIGINT) AS null_records
FROM keyed GROUP BY key
"""

# Lines that are not JSON objects, with the reason.
RECORD_QUARANTINE_SQL = """
SELECT run_id, pos, record,
       CASE WHEN json_valid(record) THEN 'not_object' ELSE 'not_json' END AS reason
FROM raw_records
WHERE CASE WHEN json_valid(record) THEN json_type(CAST(record AS JSON)) <> 'OBJECT' ELSE true END
"""

# First and last run carrying each top-level key, and how many runs do.
SCHEMA_DRIFT_BY_RUN_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, keyed AS (SELECT DISTINCT unnest(json_keys(j)) AS key, run_id, extracted_at FROM objects)
SELECT key, arg_min(run_id, (extracted_at, run_id)) AS first_run_id, min(extracted_at) AS first_extracted_at,
       arg_max(run_id, (extracted_at, run_id)) AS last_run_id, count(DISTINCT run_id) AS runs
FROM keyed GROUP BY key
"""

# Ids on more than one line of a run, with the number of distinct versions.
IN_BATCH_DUPLICATES_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, present AS (
    SELECT run_id, lookup_id AS id, j FROM objects
    WHERE json_type(j -> '$.id') IS NOT NULL AND json_type(j -> '$.id') <> 'NULL'
)
SELECT run_id, id, count(*) AS lines, count(DISTINCT CAST(j AS VARCHAR)) AS distinct_versions
FROM present GROUP BY run_id, id HAVING count(*) > 1
"""

# Per run: lines, invalid lines, id forms, distinct ids and ids not stored in bronze.
RUN_SNAPSHOT_SUMMARY_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, present AS (
    SELECT run_id, lookup_id AS id FROM objects
    WHERE json_type(j -> '$.id') IS NOT NULL AND json_type(j -> '$.id') <> 'NULL'
), ids AS (
    SELECT run_id, count(DISTINCT id) AS distinct_ids,
           count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM raw_artworks WHERE id IS NOT NULL)) AS unseen_ids
    FROM present GROUP BY run_id
), kinds AS (
    SELECT run_id,
           CAST(count_if(json_type(j -> '$.id') = 'NULL') AS BIGINT) AS null_ids,
           CAST(count_if(json_type(j -> '$.id') IS NULL) AS BIGINT) AS absent_ids,
           CAST(count_if(json_type(j -> '$.id') = 'VARCHAR') AS BIGINT) AS string_ids
    FROM objects GROUP BY run_id
), lines AS (
    SELECT run_id, min(extracted_at) AS extracted_at, count(*) AS lines FROM parsed GROUP BY run_id
), objs AS (SELECT run_id, count(*) AS object_lines FROM objects GROUP BY run_id)
SELECT l.run_id, l.extracted_at, l.lines, l.lines - coalesce(o.object_lines, 0) AS bad_lines,
       coalesce(k.null_ids, 0) AS null_ids, coalesce(k.absent_ids, 0) AS absent_ids,
       coalesce(k.string_ids, 0) AS string_ids, coalesce(i.distinct_ids, 0) AS distinct_ids,
       coalesce(i.unseen_ids, 0) AS unseen_ids
FROM lines l LEFT JOIN objs o USING (run_id) LEFT JOIN kinds k USING (run_id) LEFT JOIN ids i USING (run_id)
"""

# Keys whose value differs between an id's version in a run and its version in the previous run.
RECORD_CHANGE_HISTORY_SQL = f"""
WITH {ARCHIVE_OBJECTS_SQL}, present AS (
    SELECT lookup_id AS id, run_id, extracted_at, pos, j FROM objects
    WHERE json_type(j -> '$.id') IS NOT NULL AND json_type(j -> '$.id') <> 'NULL'
), versions AS (
    SELECT id, run_id, extracted_at, arg_max(j, pos) AS j FROM present GROUP BY id, run_id, extracted_at
), paired AS (
    SELECT id, run_id, j AS new, lag(j) OVER (PARTITION BY id ORDER BY extracted_at, run_id) AS old FROM versions
), keyed AS (
    SELECT id, run_id, old, new, unnest(list_distinct(list_concat(json_keys(old), json_keys(new)))) AS key
    FROM paired WHERE old IS NOT NULL
), valued AS (
    SELECT id, run_id, key,
           json_extract(old, '$."' || replace(key, '"', '\\"') || '"') AS o,
           json_extract(new, '$."' || replace(key, '"', '\\"') || '"') AS n
    FROM keyed
)
SELECT id, run_id, key, CAST(o AS VARCHAR) AS old_value, CAST(n AS VARCHAR) AS new_value
FROM valued WHERE o IS DISTINCT FROM n
"""
