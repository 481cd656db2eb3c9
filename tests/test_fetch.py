"""Fetch-log queries against their reference SQL."""

import pytest

from tessera import jobs
from tessera.plans import fetch_sql

from tests.helpers import assert_matches_sql

CASES = [
    ("paged_extract", fetch_sql.PAGED_EXTRACT_SQL, ("record",)),
    ("paged_source_limit", fetch_sql.PAGED_SOURCE_LIMIT_SQL, ("record",)),
    ("raw_snapshot_sink", fetch_sql.RAW_SNAPSHOT_SINK_SQL, ("record",)),
    ("paged_source_scan", fetch_sql.PAGED_SOURCE_SCAN_SQL, ()),
    ("envelope_unnest", fetch_sql.ENVELOPE_UNNEST_SQL, ("record",)),
    ("extract_resume_after_stop", fetch_sql.EXTRACT_RESUME_AFTER_STOP_SQL, ()),
    ("fetch_attempt_summary", fetch_sql.FETCH_ATTEMPT_SUMMARY_SQL, ()),
    ("page_envelope_validation", fetch_sql.PAGE_ENVELOPE_VALIDATION_SQL, ()),
    ("restart_page_differences", fetch_sql.RESTART_PAGE_DIFFERENCES_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_columns", CASES, ids=[c[0] for c in CASES])
def test_fetch_query(spark, tables_dir, name, sql, json_columns):
    assert_matches_sql(getattr(jobs, name)(spark, tables_dir), sql, tables_dir, json_columns=json_columns)


def test_field_selection(spark, sf001):
    import json

    full = {(r.page, r.pos): json.loads(r.record) for r in jobs.paged_extract(spark, sf001).collect()}
    for r in jobs.paged_source_fields(spark, sf001).collect():
        want = {k: v for k, v in full[(r.page, r.pos)].items() if k in jobs.FIELD_SELECTION}
        assert json.loads(r.record) == want


def test_page_cap_never_exceeds_walk(spark, sf001):
    capped = jobs.paged_source_limit(spark, sf001).groupBy("run_id").agg({"page": "max"}).collect()
    for row in capped:
        pages = jobs.paged_source_limit(spark, sf001).where(f"run_id = '{row.run_id}'").select("page").distinct().count()
        assert pages <= 3
