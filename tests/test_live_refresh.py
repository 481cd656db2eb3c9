"""Live reads of runs that grow, shrink or fail, and refreshes that stop after any step. All pages are made up."""

import json
from collections import Counter

import pytest

from tessera.plans import extract, live
from tessera.plans.listing import completed_run_records
from tessera.plans.silver import BRONZE_VIEW_COLUMNS
from tessera.plans.warehouse import LINEAGE_COLUMNS, Warehouse
from tessera.sources import api

NO_WAIT = {"min_wait": 0, "max_wait": 0, "pages_per_partition": 1}


def _page(ids, total, more):
    return json.dumps({"pagination": {"total_pages": total, "next_url": "more" if more else None}, "data": [{"id": i, "title": f"t{i}"} for i in ids]})


def _serve(folder, run, pages, statuses=None):
    (folder / run).mkdir(parents=True, exist_ok=True)
    for page, body in pages.items():
        (folder / run / f"page-{page}.json").write_text(body, encoding="utf-8")
    for page, text in (statuses or {}).items():
        (folder / run / f"page-{page}.status").write_text(text, encoding="utf-8")


def test_only_completed_runs_give_records_whatever_the_announced_total(spark, tmp_path):
    _serve(tmp_path, "grows", {1: _page([1], 1, True), 2: _page([2], 1, True), 3: _page([3], 3, False)})
    _serve(tmp_path, "shrinks", {1: _page([1], 4, True), 2: _page([2], 2, False)})
    _serve(tmp_path, "fails", {1: _page([1], 3, True), 2: _page([2], 3, True), 3: _page([3], 3, False)}, {2: "503,502,500"})
    _serve(tmp_path, "recovers", {1: _page([1], 2, True), 2: _page([2], 2, False)}, {2: "503,429,200"})
    _serve(tmp_path, "never", {1: _page([1], 2, True)}, {1: "500"})
    runs = ["grows", "shrinks", "fails", "recovers", "never"]
    log = extract.fetch_runs(spark, f"file://{tmp_path}/{{run_id}}", runs, f"{tmp_path}/log", **NO_WAIT)
    found = Counter(row.run_id for row in completed_run_records(log).collect())
    assert found == {"grows": 3, "shrinks": 2, "recovers": 2}
    requests = Counter((row.run_id, row.page) for row in log.collect())
    assert max(requests.values()) == 3 and requests["fails", 2] == requests["recovers", 2] == 3


def test_a_failed_run_raises_on_the_driver(spark, tmp_path):
    _serve(tmp_path, "r", {1: _page([1], 2, True)}, {2: "500"})
    with pytest.raises(api.FetchError, match="last status 500"):
        extract.fetch_run(Warehouse(spark, f"{tmp_path}/wh", prefix="live_fails_"), f"file://{tmp_path}/r", "r", **NO_WAIT)


RUNS = ["20260105T020000Z", "20260105T030000Z", "20260205T020000Z"]


def _refresh_all(spark, folder, pages, name):
    wh = Warehouse(spark, f"{folder}/{name}", prefix=f"live_{name}_")
    if not wh.bronze_exists():
        wh.create_bronze([column for column in BRONZE_VIEW_COLUMNS if column not in LINEAGE_COLUMNS])
    url = f"file://{pages}/{{run_id}}"
    return wh, [live.refresh_from_source(wh, month, runs, url, **NO_WAIT) for month, runs in (("01", RUNS[:2]), ("02", RUNS[2:]))]


@pytest.fixture(scope="module")
def served(spark, tmp_path_factory):
    """Two refreshes; the first run of the first one fails. One record has no id, so it is loaded by every run."""
    folder = tmp_path_factory.mktemp("served")
    nameless = '{"pagination": {}, "data": [{"id": null, "title": "x"}, {"id": 3, "Title": "y"}]}'
    _serve(folder, RUNS[0], {1: _page([1, 2], 2, True)}, {2: "500"})
    _serve(folder, RUNS[1], {1: _page([1, 2], 2, True), 2: nameless})
    _serve(folder, RUNS[2], {1: _page([2, 4], 2, True), 2: nameless})
    wh, rows = _refresh_all(spark, folder, folder, "plain")
    return folder, rows, sorted(map(str, wh.bronze().collect()))


def test_refreshes_report_what_they_loaded(served):
    assert served[1] == [("01", RUNS[1], 2, 4, 4, 4, 22, 4), ("02", RUNS[2], 1, 4, 2, 6, 22, 5)]


@pytest.mark.parametrize("step", ["_fetch", "_archive", "_load", "_publish"])
def test_a_refresh_that_stopped_goes_on_where_it_was(spark, served, tmp_path, step, monkeypatch):
    """The step does its work, but the job ends before it is noted."""
    work = getattr(live, step)

    def ends(*args):
        work(*args)
        raise RuntimeError("made-up failure for the test")

    with monkeypatch.context() as patch:
        patch.setattr(live, step, ends)
        with pytest.raises(RuntimeError, match="made-up"):
            _refresh_all(spark, tmp_path, served[0], f"stop{step}")
    wh, rows = _refresh_all(spark, tmp_path, served[0], f"stop{step}")
    assert rows == served[1]
    assert sorted(map(str, wh.bronze().collect())) == served[2]
    steps = wh.table("bronze", live.JOURNAL).groupBy("run_id", "step").count()
    assert steps.where("count > 1").isEmpty()
