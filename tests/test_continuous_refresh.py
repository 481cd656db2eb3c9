"""The continuous refresh ends as a batch refresh of all lines, in any order and after a stop."""

from datetime import datetime

import pytest

from tessera import jobs
from tessera.plans import gold
from tessera.plans.gold_counts import SUMMARIES
from tessera.plans.silver import silver_artworks
from tessera.plans.warehouse import Warehouse
from tessera.sources.tables import read_table
from tessera.streaming import medallion
from tessera.streaming.sources import run_available, stream_files

from tests.brute import norm_cell
from tests.helpers import assert_same_rows

MODELS = {
    "gold_artworks_by_type": gold.gold_by_type,
    "gold_artworks_by_period": gold.gold_by_period,
    "gold_artworks_by_department": gold.gold_by_department,
    "gold_top_artists": gold.gold_top_artists,
}


def _cells(df):
    return [tuple(norm_cell(v) for v in row) for row in df.collect()]


def _arrive(spark, folder, chunks, stored, name, per_batch=1, stop_at=None, monkeypatch=None):
    """Stream the chunks, one file each; ``stop_at`` names a step that fails once in the second batch."""
    wh = Warehouse(spark, f"{folder}/wh", prefix=name)
    for k, chunk in enumerate(chunks):
        chunk.coalesce(1).write.parquet(f"{folder}/parts/{k}")
    schema = chunks[0].schema
    medallion.start_tables(wh, stored)
    stream = stream_files(wh.spark, f"{folder}/parts/*", schema, max_files_per_trigger=per_batch)
    if stop_at:
        calls, step = [], getattr(medallion, stop_at)

        def failing(*args):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("made-up failure for the test")
            return step(*args)

        with monkeypatch.context() as patch:
            patch.setattr(medallion, stop_at, failing)
            with pytest.raises(Exception, match="made-up failure"):
                run_available(medallion.start_refresh(stream, wh), f"{folder}/checkpoint")
        medallion.start_tables(wh, stored)
    run_available(medallion.start_refresh(stream, wh), f"{folder}/checkpoint")
    return wh


def _assert_refreshed(spark, wh, tables, batch_rows):
    stored = read_table(spark, tables, "raw_artworks")
    found = medallion.bronze(wh)
    assert found.columns == batch_rows.columns
    want = stored.unionByName(batch_rows, allowMissingColumns=True).select(*batch_rows.columns)
    assert_same_rows(_cells(found), _cells(want))
    silver = silver_artworks(found)
    assert_same_rows(_cells(wh.table("silver", "silver_artworks")), _cells(silver))
    for name in SUMMARIES:
        assert_same_rows(_cells(wh.table("gold", name)), _cells(MODELS[name](silver)))


@pytest.mark.parametrize("newest_first,stop_at", [(True, "value_counts"), (False, "publish_gold")])
def test_any_order_and_a_stop_end_as_the_batch_refresh(spark, data_root, tmp_path, newest_first, stop_at, monkeypatch):
    tables = f"{data_root}/sf0.001"
    lines = read_table(spark, tables, "raw_records")
    runs = sorted(row.run_id for row in lines.select("run_id").distinct().collect())
    halves = [runs[1::2], runs[0::2]] if newest_first else [runs[: len(runs) // 2], runs[len(runs) // 2 :]]
    chunks = [lines.where(lines.run_id.isin(part)) for part in (halves[::-1] if newest_first else halves)]
    name = f"continuous_{stop_at}_"
    wh = _arrive(spark, str(tmp_path), chunks, f"{tables}/raw_artworks.parquet", name, stop_at=stop_at, monkeypatch=monkeypatch)
    _assert_refreshed(spark, wh, tables, jobs.bronze_incremental_load(spark, tables))


def test_a_late_older_version_takes_the_place_of_a_newer_one(spark, tmp_path, monkeypatch):
    """Distinct counts and year ranges go down, also over a batch that writes the counts in full."""
    monkeypatch.setattr(medallion, "BATCHES_PER_TOTAL", 2)
    record = '{{"id": {}, "artist_title": "{}", "department_title": "{}", "date_start": {}, "date_end": {}}}'
    lines = [
        [("r3", datetime(2024, 3, 1), 0, record.format(1, "A", "D", 1900, 1950)), ("r3", datetime(2024, 3, 1), 1, record.format(2, "B", "D", 1800, 1810))],
        [("r2", datetime(2024, 2, 1), 0, record.format(1, "B", "D", 1805, 1806)), ("r2", datetime(2024, 2, 1), 1, '{"title": "no id"}')],
        [("r1", datetime(2024, 1, 1), 0, '{"id": null, "title": "older"}'), ("r1", datetime(2024, 1, 1), 1, "damaged")],
    ]
    schema = "run_id string, extracted_at timestamp_ntz, pos long, record string"
    columns = "id title artist_title artist_display date_start date_end date_display medium_display artwork_type_title department_title place_of_origin is_public_domain is_on_view colorfulness style_title classification_title term_titles dimensions credit_line".split()
    stored = f"{tmp_path}/stored"
    spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + ", _extracted_at timestamp_ntz, _source string").write.parquet(stored)
    chunks = [spark.createDataFrame(part, schema) for part in lines]
    wh = _arrive(spark, str(tmp_path), chunks, stored, "continuous_late_")
    rows = {(row.id, row.artist_title, row.title) for row in medallion.bronze(wh).collect()}
    assert rows == {("1", "B", ""), ("2", "B", ""), ("", "", "older")}
    department = [row for row in wh.table("gold", "gold_artworks_by_department").collect() if row.department == "D"]
    assert [(row.total_artworks, row.total_artists) for row in department] == [(2, 1)]
    artist = [row for row in wh.table("gold", "gold_top_artists").collect() if row.artist == "B"]
    assert [(row.total_artworks, row.earliest_work, row.latest_work) for row in artist] == [(2, 1800, 1810)]
    assert wh.table("bronze", medallion.QUARANTINE).count() == 1
