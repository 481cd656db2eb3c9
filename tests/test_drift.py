"""Differences between loads against exact shares, and a shifted column. The small tables are made up."""

from datetime import datetime
from math import sqrt

import pytest

from tessera import jobs
from tessera.plans.drift import COLUMNS, drift_report, load_summaries
from tessera.plans.silver import clean
from tessera.sources.tables import read_table


def test_distances_are_near_the_exact_ones(spark, tables_dir):
    rows = clean(read_table(spark, tables_dir, "raw_artworks"), ("_extracted_at", *COLUMNS)).collect()
    loads = {}
    for row in rows:
        loads.setdefault(row["_extracted_at"], []).append(row)
    found = {(row.extracted_at, row.column_name): row for row in jobs.load_drift_report(spark, tables_dir).collect()}
    assert len(found) == len(loads) * len(COLUMNS)
    for column in COLUMNS:
        before = None
        for load in sorted(loads):
            values = [row[column] for row in loads[load] if row[column] is not None]
            row = found[load, column]
            assert (row.row_count, row.value_count) == (len(loads[load]), len(values))
            assert (row.previous_at, row.previous_count) == ((before[0], len(before[1])) if before else (None, None))
            if before and values:
                old = before[1]
                exact = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in values) / len(values)) for x in {*old, *values})
                assert row.distance == pytest.approx(exact, abs=0.02)
                assert row.drifted == (row.distance > 0.05 + 1.63 * sqrt(1 / len(values) + 1 / len(old)))
            else:
                assert row.distance is None and not row.drifted
            before = (load, values) if values else before


def test_only_the_shifted_column_drifts(spark):
    rows = [(datetime(2024, load, 1), str(1500 + k % 300 + 200 * (load - 1)), str(1900 + k % 50), str(k % 97)) for load in (1, 2) for k in range(600)]
    bronze = spark.createDataFrame(rows, "_extracted_at timestamp_ntz, date_start string, date_end string, colorfulness string")
    assert [row.column_name for row in drift_report(load_summaries(bronze)).where("drifted").collect()] == ["date_start"]
    assert drift_report(load_summaries(bronze.limit(0))).count() == 0
