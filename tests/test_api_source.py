"""The live paged source over page files: paging, caps, field requests and retries."""

import json
import os
import tempfile

import pytest

from tessera import jobs
from tessera.sources.api import FetchError, PagedApiReader, Settings, fetch_page, read_pages
from tessera.sources.pages import extract_records

from tests.helpers import assert_same_rows


def _page_folder(spark, tables_dir, failures: dict[int, str] | None = None) -> str:
    """Page files of the newest run, built from its latest successful responses."""
    folder = tempfile.mkdtemp(prefix="tessera-pages-")
    log = jobs._fetch_log(spark, tables_dir)
    run = log.agg({"run_id": "max"}).first()[0]
    latest = {}
    for r in log.where(f"run_id = '{run}' AND status = 200").collect():
        if r.page not in latest or r.requested_at > latest[r.page][0]:
            latest[r.page] = (r.requested_at, r.body)
    for page, (_, body) in latest.items():
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as f:
            f.write(body)
    for page, statuses in (failures or {}).items():
        with open(os.path.join(folder, f"page-{page}.status"), "w", encoding="utf-8") as f:
            f.write(statuses)
    return folder


def _records(df):
    return [(r.page, r.pos, json.loads(r.record)) for r in df.collect()]


def test_live_read_matches_logged_extract(spark, sf001):
    folder = _page_folder(spark, sf001, failures={2: "503,200"})
    log = read_pages(spark, f"file://{folder}", min_wait=0, max_wait=0, pages_per_partition=2)
    rows = log.collect()
    assert sum(1 for r in rows if r.page == 2) == 2
    assert {r.status for r in rows if r.page == 2} == {503, 200}
    live = extract_records(log, None)
    logged = jobs.paged_extract(spark, sf001)
    assert_same_rows([(p, q, json.dumps(x, sort_keys=True)) for p, q, x in _records(live)],
                     [(p, q, json.dumps(x, sort_keys=True)) for p, q, x in _records(logged)])


@pytest.mark.parametrize("cap", [0, 1, 2, 9])
def test_page_caps(spark, sf001, cap):
    folder = _page_folder(spark, sf001)
    log = read_pages(spark, f"file://{folder}", min_wait=0, max_wait=0, max_pages=cap)
    pages = {r.page for r in extract_records(log, None, cap).collect()}
    total = len([n for n in os.listdir(folder) if n.endswith(".json")])
    assert len(pages) == (min(cap, total) if cap > 0 else total)


def test_page_failing_every_attempt_raises(spark, sf001):
    folder = _page_folder(spark, sf001, failures={1: "500,502,503"})
    settings = Settings(url=f"file://{folder}", min_wait=0, max_wait=0, run_id="20240102T030405Z")
    with pytest.raises(FetchError):
        fetch_page(settings, 1)


def test_page_failing_twice_is_read_once(sf001):
    folder = tempfile.mkdtemp(prefix="tessera-pages-")
    with open(os.path.join(folder, "page-1.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps({"data": [{"id": 1}], "pagination": {"total_pages": 1}}))
    with open(os.path.join(folder, "page-1.status"), "w", encoding="utf-8") as f:
        f.write("429,503,200")
    rows = fetch_page(Settings(url=f"file://{folder}", min_wait=0, max_wait=0, run_id="r"), 1)
    assert [r[3] for r in rows] == [429, 503, 200]


def test_live_refresh_counts_match_logged_refresh(spark, sf001):
    from tessera.plans.extract import refresh_from_api
    from tessera.plans.warehouse import Warehouse

    folder = _page_folder(spark, sf001, failures={3: "500,200"})
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-live-"), prefix="live_")
    wh.adopt_bronze(f"{sf001}/raw_artworks.parquet")
    live = dict(refresh_from_api(wh, f"file://{folder}", attempts=2, wait_seconds=0, min_wait=0, max_wait=0).collect())
    logged = dict(jobs.medallion_refresh(spark, sf001).collect())
    assert live == logged


def test_failed_try_starts_again_with_a_new_attempt():
    from tessera.plans.extract import with_retries

    seen = []

    def step(attempt):
        seen.append(attempt)
        if attempt == 1:
            raise FetchError("made-up failure for the test")
        return "done"

    assert with_retries(step, attempts=3, wait_seconds=0) == "done"
    assert seen == [1, 2]
    with pytest.raises(FetchError):
        with_retries(lambda attempt: (_ for _ in ()).throw(FetchError("made-up failure for the test")), attempts=2, wait_seconds=0)


def _write_pages(folder, bodies):
    for page, body in bodies.items():
        (folder / f"page-{page}.json").write_text(body, encoding="utf-8")


def _made_up_page(page, total, more):
    return json.dumps({"pagination": {"total_pages": total, "next_url": "more" if more else None}, "data": [{"id": page}]})


def test_pages_added_during_the_read_are_followed(spark, tmp_path):
    _write_pages(tmp_path, {page: _made_up_page(page, 2, page < 5) for page in range(1, 6)})
    options = {"min_wait": 0, "max_wait": 0, "pages_per_partition": 1}
    assert {r.page for r in read_pages(spark, f"file://{tmp_path}", **options).collect()} == {1, 2, 3, 4, 5}
    assert {r.page for r in read_pages(spark, f"file://{tmp_path}", max_pages=4, **options).collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("page", [1, 2])
def test_an_answer_that_is_no_json_is_a_failed_attempt(tmp_path, page, monkeypatch):
    _write_pages(tmp_path, {page: "<html>maintenance</html>"})
    settings = Settings.from_options({"url": f"file://{tmp_path}", "min_wait": "0", "max_wait": "0"})
    with pytest.raises(FetchError):
        fetch_page(settings, page)
    answers = iter([(200, "<html>maintenance</html>"), (200, '["no object"]'), (200, _made_up_page(page, 3, True))])
    monkeypatch.setattr("tessera.sources.api._request", lambda *_: next(answers))
    assert len(fetch_page(settings, page)) == 3


def _clock(monkeypatch):
    """A clock of the test's own, which only waits move on."""
    now = [0.0]
    monkeypatch.setattr("tessera.sources.api.time.monotonic", lambda: now[0])
    monkeypatch.setattr("tessera.sources.api.time.sleep", lambda seconds: now.__setitem__(0, now[0] + seconds))
    return now


def test_pages_that_wait_do_not_hold_up_the_others(tmp_path, monkeypatch):
    _write_pages(tmp_path, {page: _made_up_page(page, 40, page < 40) for page in range(1, 41)})
    for page in range(2, 41, 4):
        (tmp_path / f"page-{page}.status").write_text("503,200", encoding="utf-8")
    now = _clock(monkeypatch)
    settings = Settings(url=f"file://{tmp_path}", run_id="r", pages_per_partition=40)
    reader = PagedApiReader(settings)
    rows = [row for part in reader.partitions() for row in reader.read(part)]
    assert sorted((row[1], row[5]) for row in rows if row[3] == 200) == [(p, 2 if p % 4 == 2 else 1) for p in range(1, 41)]
    assert 2 <= now[0] <= 4


def test_tasks_share_the_pages_that_exist_when_too_many_are_announced(tmp_path, monkeypatch):
    _write_pages(tmp_path, {page: _made_up_page(page, 1000, page < 20) for page in range(1, 21)})
    _clock(monkeypatch)
    reader = PagedApiReader(Settings(url=f"file://{tmp_path}", run_id="r", max_partitions=4))
    found = [sorted(row[1] for row in reader.read(part) if row[3] == 200) for part in reader.partitions()]
    assert found == [list(range(first, 21, 4)) for first in range(1, 5)]
