"""Completed runs and withdrawn artworks, against a plain walk over the answers."""

import json
from collections import Counter

from tessera import jobs
from tessera.sources.tables import read_table

from tests.helpers import canonical_json


def _plain_pages(rows):
    """Records per page of every completed run."""
    answers = {}
    for row in sorted(rows, key=lambda r: (r.run_id, r.page, r.attempt)):
        pages = answers.setdefault(row.run_id, {})
        pages.setdefault(row.page, None)
        try:
            body = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        if row.status == 200 and isinstance(body, dict) and pages[row.page] is None:
            pages[row.page] = body
    runs = {}
    for run, pages in answers.items():
        walked = {}
        for page in sorted(pages):
            if pages[page] is None:
                break
            walked[page] = pages[page].get("data") or []
            if not (pages[page].get("pagination") or {}).get("next_url"):
                runs[run] = walked
                break
        else:
            runs[run] = walked
    return runs


def _plain_runs(rows):
    """Ids per completed run."""
    return {
        run: {str(r["id"]) for records in pages.values() for r in records if isinstance(r, dict) and r.get("id") is not None}
        for run, pages in _plain_pages(rows).items()
    }


def test_a_newest_run_without_records_withdraws_everything(spark):
    from tessera.plans.listing import withdrawn_artworks

    page, empty = '{"pagination": {}, "data": [{"id": 7}]}', '{"pagination": {}, "data": []}'
    rows = [("r1", 1, 1, 200, page), ("r2", 1, 1, 200, empty), ("r3", 1, 1, 503, "down")]
    responses = spark.createDataFrame(rows, "run_id string, page long, attempt int, status int, body string")
    bronze = spark.createDataFrame([("7",), (None,)], "id string")
    assert [tuple(row) for row in withdrawn_artworks(responses, bronze).collect()] == [("7", "r1", True)]
    assert withdrawn_artworks(responses.limit(0), bronze).count() == 0


def test_withdrawn_artworks_match_a_plain_walk(spark, tables_dir):
    runs = _plain_runs(read_table(spark, tables_dir, "source_responses").collect())
    stored = {row.id for row in read_table(spark, tables_dir, "raw_artworks").select("id").collect()}
    newest = max(runs)
    last = {id_: run for run in sorted(runs) for id_ in runs[run]}
    want = {(id_, run, id_ in stored) for id_, run in last.items() if run < newest}
    found = jobs.withdrawn_artworks(spark, tables_dir).collect()
    assert want and len(found) == len(want)
    assert {tuple(row) for row in found} == want


def test_archive_audit_matches_a_plain_count(spark, tables_dir):
    runs = _plain_pages(read_table(spark, tables_dir, "source_responses").collect())
    lines = {}
    for row in read_table(spark, tables_dir, "source_archive").collect():
        lines.setdefault(row.run_id, []).append(repr(canonical_json(row.record)))
    want = set()
    for run in runs.keys() | lines.keys():
        pages = {page: [repr(canonical_json(json.dumps(r))) for r in records] for page, records in runs.get(run, {}).items()}
        records = [r for page in pages.values() for r in page]
        archived = lines.get(run, [])
        if not records and not archived:
            continue
        matched = sum((Counter(records) & Counter(archived)).values())
        lost = sum(1 for page in pages.values() if page and not set(page) & set(archived))
        want.add((run, len(records), len(archived), matched, len(records) - matched, len(archived) - matched, lost))
    found = [tuple(row) for row in jobs.fetch_archive_audit(spark, tables_dir).collect()]
    assert len(found) == len(want) and set(found) == want
