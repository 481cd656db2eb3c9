"""Refreshes driven by the live source that can be stopped at any step and started again.

A refresh reads a run of the source, archives its records, loads the unseen ones into bronze and rebuilds silver
and gold. A run with a page that never answered is given up, and the refresh starts again as its next run.
Every finished step is noted in a journal table with what later steps need. A restarted refresh passes over
the noted steps, so no run is fetched, archived or loaded twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from tessera.functions.runs import ntz_literal, parse_run_id
from tessera.plans import extract, transform
from tessera.plans.bronze import DEFAULT_SOURCE_HOST
from tessera.plans.listing import completed_run_records
from tessera.plans.warehouse import Warehouse

JOURNAL = "refresh_steps"
REFRESH_SCHEMA = (
    "refresh string, run_id string, runs bigint, received bigint, inserted bigint, bronze_rows bigint, "
    "bronze_columns int, silver_rows bigint"
)


class Journal:
    """The finished steps of one refresh and their results."""

    def __init__(self, warehouse: Warehouse, refresh: str):
        self.warehouse, self.refresh = warehouse, refresh
        known = warehouse.exists("bronze", JOURNAL)
        rows = warehouse.table("bronze", JOURNAL).where(F.col("refresh") == refresh).collect() if known else []
        self.results = {(row.run_id, row.step): json.loads(row.result) for row in rows}

    def once(self, run_id: str, step: str, work: Callable[[], dict]) -> dict:
        """The result of a step, which is done only if the journal doesn't have it."""
        if (run_id, step) not in self.results:
            result = work()
            row = [(self.refresh, run_id, step, json.dumps(result))]
            rows = self.warehouse.spark.createDataFrame(row, "refresh string, run_id string, step string, result string")
            self.warehouse.append_table(rows, "bronze", JOURNAL)
            self.results[run_id, step] = result
        return self.results[run_id, step]


def _fetch(warehouse: Warehouse, url: str, run_id: str, options: dict) -> dict:
    location = f"{warehouse.root}/fetch_log/{run_id}-{uuid.uuid4().hex[:8]}"
    log = extract.fetch_runs(warehouse.given_session, url, [run_id], location, **options)
    return {"log": location, "completed": not extract.completed_run_pages(log).isEmpty()}


def _archive(warehouse: Warehouse, log: str, run_id: str) -> dict:
    """Archive all records of a run, repeated ones too, in a folder named by the run."""
    root = f"{warehouse.root}/snapshots/{uuid.uuid4().hex[:8]}"
    records = completed_run_records(warehouse.spark.read.parquet(log))
    extract.write_snapshot(extract.batch_positions(records), root, run_id)
    return {"archive": root}


def _of_run(warehouse: Warehouse, run_id: str) -> int:
    if not warehouse.bronze_exists():
        return 0
    return warehouse.bronze().where(F.col("_extracted_at") == ntz_literal(parse_run_id(run_id))).count()


def _load(warehouse: Warehouse, archive: str, run_id: str, before: int, source_host: str) -> dict:
    """Load a run's archive, unless its rows are in bronze already because the last try stopped right after."""
    snapshot = extract.read_snapshots(warehouse.spark, archive, run_id)
    appended = _of_run(warehouse, run_id) - before
    if appended:
        return {"received": snapshot.count(), "inserted": appended}
    received, inserted = extract.load_snapshot(warehouse, snapshot, run_id, source_host)
    return {"received": received, "inserted": inserted}


def _publish(warehouse: Warehouse) -> dict:
    """Rebuild silver and gold and check them; a failed check is logged and stops nothing."""
    transform.transform_and_check(warehouse)
    return _sizes(warehouse)


def _sizes(warehouse: Warehouse) -> dict:
    bronze = warehouse.bronze()
    silver = warehouse.table("silver", transform.SILVER_TABLE)
    return {"bronze_rows": bronze.count(), "bronze_columns": len(bronze.columns), "silver_rows": silver.count()}


def refresh_from_source(
    warehouse: Warehouse, refresh: str, run_ids: Sequence[str], url: str, source_host: str = DEFAULT_SOURCE_HOST, **options
) -> tuple:
    """One refresh over its runs, in order, up to the first that completes; a row of REFRESH_SCHEMA.

    ``{run_id}`` in the url is replaced by the run. Without a completed run nothing is archived or loaded.
    """
    journal = Journal(warehouse, refresh)
    for started, run_id in enumerate(sorted(run_ids), 1):
        fetched = journal.once(run_id, "fetched", lambda run=run_id: _fetch(warehouse, url, run, options))
        if not fetched["completed"]:
            continue
        archived = journal.once(run_id, "archived", lambda run=run_id, log=fetched["log"]: _archive(warehouse, log, run))
        start = journal.once(run_id, "load started", lambda run=run_id: {"rows": _of_run(warehouse, run)})
        loaded = journal.once(
            run_id, "loaded", lambda run=run_id, at=archived, rows=start: _load(warehouse, at["archive"], run, rows["rows"], source_host)
        )
        sizes = journal.once(run_id, "published", lambda: _publish(warehouse))
        return (refresh, run_id, started, loaded["received"], loaded["inserted"], *sizes.values())
    if not warehouse.bronze_exists():
        return (refresh, None, len(run_ids), 0, 0, 0, 0, 0)
    sizes = _sizes(warehouse) if warehouse.exists("silver", transform.SILVER_TABLE) else _publish(warehouse)
    return (refresh, None, len(run_ids), 0, 0, *sizes.values())
