"""Archive loads against a batch-by-batch loop; archive queries against reference SQL."""

from collections import Counter

from tessera import jobs
from tessera.plans import archive_sql
from tessera.sources.tables import read_table

from tests.brute import norm_cell, parse_object, read_rows, sequential_load
from tests.helpers import assert_matches_sql, assert_same_rows


def _rows_as(df, columns):
    return Counter(tuple(norm_cell(r[c]) for c in columns) for r in df.collect())


def _expected_as(rows, columns):
    return Counter(tuple(norm_cell(r.get(c)) for c in columns) for r in rows)


def test_incremental_load_matches_sequential_loop(spark, tables_dir):
    stored = read_rows(f"{tables_dir}/raw_artworks.parquet")
    stored_columns = list(stored[0].keys())
    columns, appended, _ = sequential_load(read_rows(f"{tables_dir}/raw_records.parquet"), stored, stored_columns)
    df = jobs.bronze_incremental_load(spark, tables_dir)
    assert df.columns == columns
    # rows appended before a key became a column read NULL there, like rows the loop wrote earlier
    assert _rows_as(df, columns) == _expected_as(appended, columns)


def test_replay_rebuild_matches_sequential_loop(spark, tables_dir):
    columns, appended, _ = sequential_load(read_rows(f"{tables_dir}/raw_records.parquet"), None, None)
    df = jobs.snapshot_replay_rebuild(spark, tables_dir)
    assert df.columns == columns
    assert _rows_as(df, columns) == _expected_as(appended, columns)


def test_replay_adds_null_column_values_for_older_rows(spark, sf001):
    df = jobs.snapshot_replay_rebuild(spark, sf001)
    first_seen = {}
    for row in df.collect():
        for c in df.columns:
            if row[c] is not None:
                first_seen[c] = min(first_seen.get(c, row["_extracted_at"]), row["_extracted_at"])
    for row in df.collect():
        for c in df.columns:
            if row[c] is None:
                assert row["_extracted_at"] < first_seen[c]


def test_load_counts_match_sequential_loop(spark, tables_dir):
    stored = read_rows(f"{tables_dir}/raw_artworks.parquet")
    _, _, counts = sequential_load(read_rows(f"{tables_dir}/raw_records.parquet"), stored, list(stored[0].keys()))
    got = [tuple(r) for r in jobs.load_counts(spark, tables_dir).collect()]
    assert_same_rows(got, counts)


def test_anti_join(spark, tables_dir):
    assert_matches_sql(jobs.anti_join_new_records(spark, tables_dir), archive_sql.ANTI_JOIN_NEW_RECORDS_SQL, tables_dir)


def test_latest_per_key(spark, tables_dir):
    assert_matches_sql(jobs.latest_per_key(spark, tables_dir), archive_sql.LATEST_PER_KEY_SQL, tables_dir)


def test_discover_keys(spark, tables_dir):
    assert_matches_sql(jobs.discover_keys(spark, tables_dir), archive_sql.DISCOVER_KEYS_SQL, tables_dir)


def test_record_quarantine(spark, tables_dir):
    assert_matches_sql(jobs.record_quarantine(spark, tables_dir), archive_sql.RECORD_QUARANTINE_SQL, tables_dir)


def test_evolve_schema(spark, sf001):
    rows = jobs.evolve_schema(spark, sf001).collect()
    stored = list(read_rows(f"{sf001}/raw_artworks.parquet")[0].keys())
    assert [r["column_name"] for r in rows[: len(stored)]] == stored
    added = [r["column_name"] for r in rows if r["added"]]
    assert added == sorted(added) and "alt_titles" in added
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_align_records(spark, sf001):
    df = jobs.align_records_to_bronze(spark, sf001)
    stored_columns = list(read_rows(f"{sf001}/raw_artworks.parquet")[0].keys())
    assert df.columns == stored_columns + ["alt_titles"]
    from tests.brute import batches, text_of

    expected = []
    for ts, _, recs in batches(read_rows(f"{sf001}/raw_records.parquet")):
        for _, r in recs:
            row = {c: text_of(r.get(c)) for c in df.columns}
            row["_extracted_at"], row["_source"] = ts, "collection.example.org"
            expected.append(row)
    assert _rows_as(df, df.columns) == _expected_as(expected, df.columns)


def test_version_history_matches_a_plain_walk(spark, tables_dir):
    import json

    from tests.helpers import canonical_json

    newest = {}
    for row in read_table(spark, tables_dir, "raw_records").collect():
        obj = parse_object(row.record)
        if obj is not None and obj.get("id") is not None:
            key = (str(obj["id"]), row.extracted_at)
            if key not in newest or newest[key][0] < row.pos:
                newest[key] = (row.pos, obj)
    want = {}
    for (id_, at), (_, obj) in sorted(newest.items()):
        # as text, since True equals 1 in Python but not in JSON
        state = repr(canonical_json(json.dumps({k: v for k, v in obj.items() if k != "id"})))
        states = want.setdefault(id_, [])
        if states and states[-1][1] == state:
            states[-1][2] += 1
        else:
            states.append([at, state, 1])
    found = {}
    for row in jobs.artwork_version_history(spark, tables_dir).orderBy("id", "valid_from").collect():
        record = {k: v for k, v in parse_object(row.record).items() if k != "id"}
        found.setdefault(row.id, []).append([row.valid_from, repr(canonical_json(json.dumps(record))), row.runs, row.valid_to])
    ends = {id_: [s[0] for s in states[1:]] + [None] for id_, states in want.items()}
    assert found == {id_: [[*s, end] for s, end in zip(states, ends[id_])] for id_, states in want.items()}


def test_a_state_that_returns_is_a_new_state(spark):
    from datetime import datetime

    from tessera.plans.archive import version_history

    records = ['{"id": 1, "a": 1}', '{"id": "1", "a": 1.0}', '{"id": 1, "a": null}', '{"id": 1}', '{"id": 1, "a": 1}']
    rows = [(str(i), datetime(2024, 1, i + 1), 0, record) for i, record in enumerate(records)]
    lines = spark.createDataFrame(rows, "run_id string, extracted_at timestamp_ntz, pos long, record string")
    found = sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.runs) for r in version_history(lines).collect())
    assert found == [(1, 3, 2), (3, 4, 1), (4, 5, 1), (5, None, 1)]


def test_a_second_load_inserts_only_records_with_a_null_id(spark, tables_dir):
    nulls, received = {}, {}
    for row in read_table(spark, tables_dir, "raw_records").select("run_id", "record").collect():
        obj = parse_object(row.record)
        received[row.run_id] = received.get(row.run_id, 0) + (obj is not None)
        nulls[row.run_id] = nulls.get(row.run_id, 0) + (obj is not None and "id" in obj and obj["id"] is None)
    pages = jobs.paged_extract(spark, tables_dir).collect()
    for row in pages:
        obj = parse_object(row.record)
        received[row.run_id] = received.get(row.run_id, 0) + (obj is not None)
        nulls[row.run_id] = nulls.get(row.run_id, 0) + (obj is not None and "id" in obj and obj["id"] is None)
    found = jobs.archive_replay_after_refresh(spark, tables_dir).orderBy("run_id").collect()
    assert {r.run_id: (r.received, r.inserted, r.inserted_with_id) for r in found} == {
        run: (received[run], nulls[run], 0) for run in received
    }
    totals = [r.total_rows for r in found]
    assert totals[-1] - totals[0] == sum(r.inserted for r in found[1:])
