"""Plain-Python statements of the archive loads, run batch by batch, for comparison."""

from __future__ import annotations

import json

import pyarrow.parquet as pq

LINEAGE = ["_extracted_at", "_source"]
SOURCE_HOST = "collection.example.org"


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def parse_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def text_of(value) -> str:
    if value is None:
        return ""
    if isinstance(value, (list, dict)):
        return json.dumps(value, ensure_ascii=False)
    return str(value)


def lookup_of(record: dict):
    if "id" not in record:
        return ""
    return None if record["id"] is None else text_of(record["id"])


def batches(archive_rows: list[dict]) -> list[tuple]:
    runs: dict[tuple, list] = {}
    for row in sorted(archive_rows, key=lambda r: r["pos"]):
        obj = parse_object(row["record"])
        if obj is not None:
            runs.setdefault((row["extracted_at"], row["run_id"]), []).append((row["pos"], obj))
    return [(ts, run, recs) for (ts, run), recs in sorted(runs.items())]


def sequential_load(archive_rows: list[dict], stored_rows: list[dict] | None, stored_columns: list[str] | None):
    """Load batches one after another; returns (columns, appended rows as dicts, per-batch counts)."""
    columns = list(stored_columns or [])
    stored_ids = {r["id"] for r in (stored_rows or []) if r["id"] is not None}
    total = len(stored_rows or [])
    appended, counts = [], []
    for ts, run, recs in batches(archive_rows):
        keys = sorted({k for _, r in recs for k in r})
        if not columns:
            columns = keys + LINEAGE
        else:
            columns += [k for k in keys if k not in columns]
        new = [r for _, r in recs if lookup_of(r) not in stored_ids]
        for r in new:
            stored_ids.add(lookup_of(r) or "")
        for r in new:
            row = {c: text_of(r.get(c)) for c in columns if c not in LINEAGE}
            row["_extracted_at"] = ts
            row["_source"] = SOURCE_HOST
            appended.append(row)
        total += len(new)
        counts.append((run, ts, len(recs), len(new), total))
    return columns, appended, counts


def norm_cell(value):
    """Compare bronze text by meaning: numbers and JSON by parsed value."""
    if not isinstance(value, str) or value in ("True", "False", ""):
        return value
    try:
        parsed = json.loads(value)
    except ValueError:
        return value
    if isinstance(parsed, bool):
        return value
    if isinstance(parsed, (int, float)):
        return ("num", float(parsed))
    if isinstance(parsed, (list, dict)):
        return ("json", json.dumps(parsed, sort_keys=True, ensure_ascii=False))
    return value
