"""Edge cases on rows built here: paging, empty and key-only loads, top-k cut, checks."""

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tessera.operators.quality import duplicated_values, null_rows, quality_report
from tessera.plans.archive import load_archive
from tessera.plans.gold import gold_top_artists
from tessera.plans.warehouse import Warehouse
from tessera.sources.pages import extract_records

LOG_SCHEMA = "run_id string, page long, requested_at timestamp_ntz, status int, body string"


def _envelope(ids, next_url, with_data=True):
    body = {"pagination": {"total_pages": 4, "next_url": next_url}}
    if with_data:
        body["data"] = [{"id": i} for i in ids]
    return json.dumps(body)


def test_walk_continues_past_a_page_without_data_and_stops_after_the_last(spark):
    at = datetime(2024, 1, 1)
    rows = [
        ("r", 1, at, 200, _envelope([1, 2], "p2")),
        ("r", 2, at, 200, _envelope([], "p3", with_data=False)),
        ("r", 3, at, 503, '{"status": 503}'),
        ("r", 3, datetime(2024, 1, 1, 0, 1), 200, _envelope([3], None)),
        ("r", 4, at, 200, _envelope([4], "p5")),
    ]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = sorted((r.page, r.pos, json.loads(r.record)["id"]) for r in extract_records(log, "r").collect())
    assert got == [(1, 0, 1), (1, 1, 2), (3, 0, 3)]
    capped = sorted(r.page for r in extract_records(log, "r", max_pages=2).collect())
    assert capped == [1, 1]


def test_bare_strings_keep_their_quotes(spark):
    body = '{"data": ["id", "12", 12, null, {"b": 1}]}'
    log = spark.createDataFrame([("r", 1, datetime(2024, 1, 1), 200, body)], LOG_SCHEMA)
    got = [r.record for r in extract_records(log, "r").orderBy("pos").collect()]
    assert got == ['"id"', '"12"', "12", "null", '{"b":1}']


def _lines(spark, run_id, at, records):
    return spark.createDataFrame(
        [(run_id, at, i, r) for i, r in enumerate(records)], "run_id string, extracted_at timestamp_ntz, pos long, record string"
    )


def test_empty_first_batch_creates_no_table(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-edge-"), prefix="edge_empty_")
    load_archive(wh, _lines(spark, "a", datetime(2024, 1, 1), []))
    assert not wh.bronze_exists()


def test_known_ids_with_a_new_key_add_a_column_and_no_rows(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-edge-"), prefix="edge_keys_")
    load_archive(wh, _lines(spark, "a", datetime(2024, 1, 1), ['{"id": 1, "title": "x"}']))
    done = load_archive(wh, _lines(spark, "b", datetime(2024, 1, 2), ['{"id": "1", "title": "y", "gallery": "G1"}']))
    assert done.lines.where("inserted").count() == 0
    assert wh.bronze_columns() == ["id", "title", "_extracted_at", "_source", "gallery"]
    assert [tuple(r) for r in wh.bronze().select("id", "title", "gallery").collect()] == [("1", "x", None)]


def test_top_artists_cut_at_one_hundred(spark):
    rows = [(f"Artist {i:03d}", False, None, None, None, None, None) for i in range(101)]
    silver = spark.createDataFrame(
        rows, "artist_title string, is_public_domain boolean, colorfulness double, department_title string, "
        "artwork_type_title string, date_start int, date_end int"
    )
    top = gold_top_artists(silver).collect()
    assert len(top) == 100 and top[0]["artist"] == "Artist 000" and top[-1]["artist"] == "Artist 099"


def test_checks_report_failures_without_raising(spark):
    df = spark.createDataFrame([("1",), ("1",), ("2",), (None,), (None,)], "id string")
    report = {(r.check_name, r.column_name): (r.failures, r.passed) for r in quality_report(df).collect()}
    assert report == {("unique", "id"): (1, False), ("not_null", "id"): (2, False)}
    assert [tuple(r) for r in duplicated_values(df, "id").collect()] == [("1", 2)]
    assert null_rows(df, "id").count() == 2
    clean = spark.createDataFrame([("1",), ("2",)], "id string")
    assert all(r.passed for r in quality_report(clean).collect())


def test_nested_values_and_lineage_in_bronze(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-edge-"), prefix="edge_text_")
    # made-up record for the test
    record = '{"id": 5, "flag": false, "terms": ["óleo", "tela"], "color": {"h": 1}, "n": null, "x": 1e-05}'
    load_archive(wh, _lines(spark, "a", datetime(2024, 3, 4, 5, 6, 7), [record]))
    row = wh.bronze().first()
    assert (row["id"], row["flag"], row["n"]) == ("5", "False", "")
    assert json.loads(row["terms"]) == ["óleo", "tela"] and "óleo" in row["terms"]
    assert json.loads(row["color"]) == {"h": 1} and float(row["x"]) == 1e-05
    assert (row["_extracted_at"], row["_source"]) == (datetime(2024, 3, 4, 5, 6, 7), "collection.example.org")
    assert wh.bronze().select(F.col("_extracted_at")).schema.fields[0].dataType.simpleString() == "timestamp_ntz"


def test_empty_fetch_log_loads_nothing(spark, sf001):
    from tessera import jobs
    from tessera.plans import extract

    warehouse = jobs._warehouse(spark, "empty_fetch_log")
    row = extract.extract_and_load(warehouse, jobs._fetch_log(spark, sf001).limit(0)).first()
    assert (row.run_id, row.received, row.inserted, row.total_rows) == (None, 0, 0, 0)
    assert not warehouse.bronze_exists()


def test_versions_without_ids_are_left_out_and_repeats_change_nothing(spark, sf001):
    from tessera import jobs
    from tessera.plans import merge
    from tessera.plans.silver import BRONZE_VIEW_COLUMNS

    warehouse = jobs._warehouse(spark, "artwork_versions")
    rows = jobs._bronze(spark, sf001).select(*BRONZE_VIEW_COLUMNS)
    merge.add_versions(warehouse, "silver", "versions", rows.where("id IS NULL"))
    assert warehouse.table("silver", "versions").count() == 0
    for _ in range(2):
        merge.add_versions(warehouse, "silver", "versions", rows)
    artworks = rows.where("id IS NOT NULL").select("id").distinct().count()
    assert merge.newest_stored(warehouse, "silver", "versions", BRONZE_VIEW_COLUMNS).count() == artworks
    assert merge.compact(warehouse, "silver", "versions").count() == artworks


def test_the_type_summary_follows_changes_late_versions_and_repeated_batches(spark):
    from tessera import jobs
    from tessera.streaming import continuous

    class Stream:
        """Hands the batch function to the test."""

        writeStream = property(lambda self: self)

        def foreachBatch(self, apply):
            return apply

    warehouse = jobs._warehouse(spark, "type_summary")
    apply = continuous.start_gold_by_type_upkeep(Stream(), warehouse)
    schema = "id string, artwork_type_title string, is_public_domain string, colorfulness string, _extracted_at timestamp_ntz"
    day = [datetime(2024, 1, d) for d in range(1, 5)]
    batches = [
        [("1", "Print", "True", "2", day[1]), ("2", "Print", "", "4", day[1]), (None, "Print", "", "", day[1])],
        [(None, "Vase", "", "", day[1])],
        [("1", "Vase", "True", "3", day[2]), ("2", "Vase", "", "", day[0])],
    ]
    seen = []
    for number, rows in enumerate(batches):
        for _ in range(2):
            apply(spark.createDataFrame(rows, schema), number)
        table = continuous.published_gold_by_type(warehouse)
        seen.append(sorted((r.artwork_type, r.total_artworks, r.total_public_domain, r.avg_colorfulness) for r in table.collect()))
    assert seen == [[("Print", 2, 1, 3.0)], [("Print", 2, 1, 3.0)], [("Print", 1, 0, 4.0), ("Vase", 1, 1, 3.0)]]


def test_keys_that_differ_by_case_are_two_columns(spark):
    from tessera import jobs
    from tessera.plans import archive

    warehouse = jobs._warehouse(spark, "case_sensitive_keys")
    rows = [("20240101T000000Z", 0, '{"id": 1, "title": "a"}'), ("20240102T000000Z", 0, '{"id": 2, "title": "b", "Title": "B"}')]
    lines = spark.createDataFrame(rows, "run_id string, pos long, record string").selectExpr(
        "run_id", "to_timestamp_ntz(substr(run_id, 1, 8), 'yyyyMMdd') AS extracted_at", "pos", "record"
    )
    archive.load_archive(warehouse, lines, quarantine_location=f"{warehouse.root}/quarantine")
    found = {row["id"]: (row["title"], row["Title"]) for row in warehouse.bronze().collect()}
    assert found == {"1": ("a", None), "2": ("b", "B")}


def test_lines_that_go_on_after_their_object_are_damaged(spark):
    from tessera.sources.records import parse_lines

    lines = ['{"id": 1},{"id": 2}]', '{"id": 1}, 5]', '{"id": 1}]', '{"id": 1} x', '{"id": 1}', '[1, 2]', ' {"id": 1}\n']
    parsed = parse_lines(spark.createDataFrame([(line,) for line in lines], "record string"))
    assert [row.problem for row in parsed.collect()] == ["not_json"] * 4 + [None, "not_object", None]
