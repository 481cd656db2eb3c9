"""Streaming jobs end where their batch counterparts end, also after stops and late runs."""

import os
import random
import shutil
import tempfile

import pytest

from tessera import jobs
from tessera.plans import archive, gold
from tessera.plans.silver import silver_artworks
from tessera.plans.warehouse import Warehouse
from tessera.sources.tables import read_table
from tessera.streaming import continuous
from tessera.streaming import continuous_sql as sql
from tessera.streaming.sources import run_available, stream_files

from tests.brute import norm_cell
from tests.helpers import assert_matches_sql, assert_same_rows

CASES = [
    ("stream_page_extract", sql.STREAM_PAGE_EXTRACT_SQL, ("record",)),
    ("stream_snapshot_archive", sql.STREAM_SNAPSHOT_ARCHIVE_SQL, ()),
    ("stream_run_line_counts", sql.STREAM_RUN_LINE_COUNTS_SQL, ()),
    ("stream_fetch_health", sql.STREAM_FETCH_HEALTH_SQL, ()),
]


@pytest.mark.parametrize("name,query,json_columns", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_reference(spark, tables_dir, name, query, json_columns):
    assert_matches_sql(getattr(jobs, name)(spark, tables_dir), query, tables_dir, json_columns=json_columns)


def _cells(df):
    return [tuple(norm_cell(v) for v in row) for row in df.collect()]


def test_stream_bronze_load_equals_ordered_batch_load(spark, tables_dir):
    streamed = jobs.stream_bronze_load(spark, tables_dir)
    batch = jobs.bronze_incremental_load(spark, tables_dir)
    assert streamed.columns == batch.columns
    assert_same_rows(_cells(streamed), _cells(batch))


def test_stream_silver_equals_silver_over_all_versions(spark, tables_dir):
    streamed = jobs.stream_silver_latest(spark, tables_dir)
    expected = silver_artworks(archive.archived_rows(read_table(spark, tables_dir, "raw_records")))
    assert streamed.columns == expected.columns
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()])


def test_stream_gold_by_type_equals_batch(spark, tables_dir):
    streamed = jobs.stream_gold_by_type(spark, tables_dir)
    assert_matches_sql(streamed, gold.GOLD_BY_TYPE_SQL, tables_dir)


def _split_archive(spark, tables_dir, parts: int, folder: str) -> list[str]:
    """Write the archive as several files, runs shuffled so older runs arrive late."""
    lines = read_table(spark, tables_dir, "raw_records")
    runs = sorted(r[0] for r in lines.select("run_id").distinct().collect())
    random.Random(7).shuffle(runs)
    chunks = [runs[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = f"{folder}/incoming/part{i}"
        lines.where(lines.run_id.isin(chunk)).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streams_survive_restarts_and_late_runs(spark, sf001):
    root = tempfile.mkdtemp(prefix="tessera-stream-test-")
    paths = _split_archive(spark, sf001, 3, root)
    schema = read_table(spark, sf001, "raw_records").schema
    source = f"{root}/source"
    wh = Warehouse(spark, f"{root}/wh", prefix="restart_")
    wh.adopt_bronze(f"{sf001}/raw_artworks.parquet")
    os.makedirs(source)
    for i, path in enumerate(paths):
        # a new file lands in the source folder, then the queries run and stop again
        for name in [n for n in os.listdir(path) if n.endswith(".parquet")]:
            shutil.copy(f"{path}/{name}", f"{source}/part{i}-{name}")
        stream = stream_files(spark, source, schema, pattern="*.parquet")
        run_available(continuous.start_archive(stream, f"{root}/archive"), f"{root}/cp/archive")
        run_available(continuous.start_staging(stream, f"{root}/staged"), f"{root}/cp/staged")
        run_available(continuous.start_line_counts(stream, wh), f"{root}/cp/lines")
        run_available(continuous.start_distinct_ids(stream, wh), f"{root}/cp/ids")
        arrived = archive.load_counts(continuous.staged_objects(spark, f"{root}/staged"), wh.bronze())
        assert continuous.arrived_rows(wh, f"{root}/staged").count() == sum(r.inserted for r in arrived.collect()) > 0

    archived = continuous.archived_lines(spark, f"{root}/archive")
    assert_matches_sql(archived, sql.STREAM_SNAPSHOT_ARCHIVE_SQL, sf001)
    assert_matches_sql(continuous.run_line_counts(wh), sql.STREAM_RUN_LINE_COUNTS_SQL, sf001)
    expected = _cells(jobs.bronze_incremental_load(spark, sf001))
    for _ in range(2):
        assert_same_rows(_cells(continuous.arrived_rows(wh, f"{root}/staged")), expected)


def test_upkeep_streams_survive_restarts(spark, sf001):
    """Several micro-batches, runs out of order: silver upkeep and the by-type summary end as the batch jobs."""
    root = tempfile.mkdtemp(prefix="tessera-upkeep-test-")
    paths = _split_archive(spark, sf001, 3, root)
    schema = read_table(spark, sf001, "raw_records").schema
    source = f"{root}/source"
    os.makedirs(source)
    wh = Warehouse(spark, f"{root}/wh", prefix="upkeep_")
    for i, path in enumerate(paths):
        for name in [n for n in os.listdir(path) if n.endswith(".parquet")]:
            shutil.copy(f"{path}/{name}", f"{source}/part{i}-{name}")
        stream = stream_files(spark, source, schema, pattern="*.parquet")
        run_available(continuous.start_silver_upkeep(stream, wh), f"{root}/cp/silver")
    streamed = continuous.current_silver(wh)
    expected = silver_artworks(archive.archived_rows(read_table(spark, sf001, "raw_records")))
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in expected.collect()])

    bronze = read_table(spark, sf001, "raw_artworks")
    bronze_source = f"{root}/bronze"
    gold_wh = Warehouse(spark, f"{root}/gold_wh", prefix="upkeep_gold_")
    for i, chunk in enumerate([bronze.where("_extracted_at < '2025-01-01'"), bronze.where("_extracted_at >= '2025-01-01'")]):
        chunk.coalesce(1).write.parquet(f"{bronze_source}/part{i}")
        stream = stream_files(spark, f"{bronze_source}/*", bronze.schema)
        run_available(continuous.start_gold_by_type_upkeep(stream, gold_wh), f"{root}/cp/gold")
    assert_matches_sql(continuous.published_gold_by_type(gold_wh), gold.GOLD_BY_TYPE_SQL, sf001)


def test_an_emptied_page_loses_its_records(spark, tmp_path):
    from datetime import datetime

    import pyarrow.parquet as pq

    from tessera import jobs

    full, empty = '{"pagination": {"total": 1}, "data": [{"id": 1}]}', '{"pagination": {"total": 0}, "data": []}'
    rows = [
        ("r1", 1, datetime(2024, 1, 1, 1), 200, full),
        ("r1", 1, datetime(2024, 1, 1, 2), 200, empty),
        ("r1", 2, datetime(2024, 1, 1, 1), 200, empty),
        ("r1", 2, datetime(2024, 1, 1, 2), 200, full),
        ("r1", 3, datetime(2024, 1, 1, 1), 200, full),
        ("r1", 3, datetime(2024, 1, 1, 2), 200, "<html>maintenance</html>"),
    ]
    schema = "run_id string, page long, requested_at timestamp_ntz, status int, body string"
    pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{tmp_path}/api_pages.parquet")
    found = jobs.stream_page_extract(spark, str(tmp_path)).collect()
    assert sorted((row.page, row.pos, row.record) for row in found) == [(2, 0, '{"id":1}')]


def test_a_repeated_key_keeps_its_last_value(spark, tmp_path):
    from tessera.functions.json import parse_object
    from tessera.sources.tables import read_for_parsing

    spark.createDataFrame([('{"id": 1, "id": 2}',)], "record string").write.parquet(f"{tmp_path}/lines.parquet")
    lines = read_for_parsing(spark, str(tmp_path), "lines")
    assert lines.select(parse_object(lines.record)["id"].cast("string")).first()[0] == "2"


STREAMS = [
    "stream_page_extract", "stream_snapshot_archive", "stream_bronze_load", "stream_silver_latest",
    "stream_gold_by_type", "stream_run_line_counts", "stream_fetch_health",
]


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    """The smallest tables, each stored as a folder of several part files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("api_pages", "raw_records", "raw_artworks"):
        read_table(spark, f"{data_root}/sf0.001", name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_a_table_in_several_files_streams_like_a_single_file(spark, data_root, split_tables, name):
    single = _cells(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert single
    assert_same_rows(_cells(getattr(jobs, name)(spark, split_tables)), single)


def test_the_callers_session_keeps_its_settings(spark, data_root):
    before = spark.conf.getAll
    jobs.quality_report(spark, f"{data_root}/sf0.001").collect()
    jobs.record_quarantine(spark, f"{data_root}/sf0.001").collect()
    assert spark.conf.getAll == before
