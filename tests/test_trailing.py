"""Distinct artworks over trailing runs against exact counts."""

import json

import pytest

from tessera import jobs
from tessera.functions.text import SPACE_SEPARATORS
from tessera.plans.trailing import trailing_artworks
from tessera.sources.tables import read_table


def test_trailing_counts_are_near_the_exact_ones(spark, tables_dir):
    runs = {}
    for row in read_table(spark, tables_dir, "raw_records").collect():
        try:
            record = json.loads(row.record)
        except ValueError:
            continue
        if isinstance(record, dict) and record.get("id") is not None:
            department = (record.get("department_title") or "").strip(SPACE_SEPARATORS) or None
            runs.setdefault(row.run_id, []).append((department, str(record["id"])))
    order, want = sorted(runs), {}
    for k, run in enumerate(order):
        window = order[max(0, k - 11) : k + 1]
        for department, artwork in (line for name in window for line in runs[name]):
            first, lines, ids = want.setdefault((run, department), (window[0], [], set()))
            lines.append(1)
            ids.add(artwork)
    found = jobs.approx_distinct_artworks_trailing_runs(spark, tables_dir).collect()
    assert len(found) == len(want)
    for row in found:
        first, lines, ids = want[row.run_id, row.department_title]
        assert (row.first_run_id, row.line_count) == (first, len(lines))
        assert row.artworks_estimate == pytest.approx(len(ids), rel=0.05)


def test_without_summaries_there_are_no_windows(spark):
    empty = spark.createDataFrame([], "run_id string, department_title string, line_count long, ids binary")
    assert trailing_artworks(empty).count() == 0
