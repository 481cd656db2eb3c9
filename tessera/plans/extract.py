"""Extract and load: read a run's pages, archive the batch, append unseen records to bronze.

The batch is archived before deduplication as JSON lines in a folder named by
the run id, each line holding the record and its position in the batch. The
bronze load then reads the archive, not the source, so a second read of the
source can never disagree with what was loaded.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json import parse_json_text
from tessera.functions.runs import ntz_literal, parse_run_id
from tessera.operators.dedup import with_column_once
from tessera.plans.bronze import DEFAULT_SOURCE_HOST, apply_load, plan_load
from tessera.plans.transform import build_gold, build_silver, evaluate_checks
from tessera.plans.warehouse import Warehouse
from tessera.plans.listing import completed_run_pages
from tessera.session import record_session, task_slots
from tessera.sources.api import DEFAULT_MAX_PARTITIONS, FetchError, read_pages
from tessera.sources.pages import OK, answered_pages, unnest_records, walk_pages
from tessera.sources.records import parse_lines

log = logging.getLogger(__name__)

T = TypeVar("T")


PAGES_PER_BLOCK = 4096


def page_offsets(sizes: DataFrame, block: int = PAGES_PER_BLOCK) -> DataFrame:
    """Offset of each page in its run: the total size of the run's earlier pages.

    A two-level prefix sum, so no task holds all pages of a run: pages are
    grouped in blocks of consecutive page numbers, block totals get a running
    sum over one row per block, and pages a running sum within their block.
    """
    blocked = sizes.withColumn("block", F.floor(F.col("page") / block))
    totals = blocked.groupBy("run_id", "block").agg(F.sum("size").alias("block_size"))
    before_block = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_starts = totals.select(
        "run_id", "block", F.coalesce(F.sum("block_size").over(before_block), F.lit(0)).alias("block_start")
    )
    before_page = Window.partitionBy("run_id", "block").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.select(
        "run_id", "block", "page", F.coalesce(F.sum("size").over(before_page), F.lit(0)).alias("within")
    )
    return within.join(block_starts, ["run_id", "block"]).select(
        "run_id", "page", (F.col("block_start") + F.col("within")).alias("offset")
    )


def batch_positions(records: DataFrame) -> DataFrame:
    """Number a run's records 0, 1, ... in page order, then position within the page.

    Records are placed by a join with the page offsets, not by a global sort.
    """
    sizes = records.groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("size"))
    return records.join(page_offsets(sizes), ["run_id", "page"]).select(
        "run_id", (F.col("offset") + F.col("pos")).cast("long").alias("pos"), "record"
    )


def snapshot_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{run_id}"


def write_snapshot(positioned: DataFrame, root: str, run_id: str) -> str:
    """Write one run's batch as UTF-8 JSON lines {"pos": n, "record": {...}}; fails if the run exists.

    A text that is not JSON is kept as a JSON string. An empty batch still creates the run's folder.
    """
    folder = snapshot_folder(root, run_id)
    listed = F.to_json(F.array("record"))
    as_string = F.substring(listed, F.lit(2), F.length(listed) - 2)
    embedded = F.when(parse_json_text(F.col("record")).isNotNull(), F.col("record")).otherwise(as_string)
    lines = positioned.select(
        F.concat(F.lit('{"pos": '), F.col("pos").cast("string"), F.lit(', "record": '), embedded, F.lit("}")).alias("value")
    )
    lines.write.mode("errorifexists").text(folder)
    return folder


def read_snapshots(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Archived lines read back: run_id (from the folder name), pos and record text."""
    path = snapshot_folder(root, run_id) if run_id else f"{root.rstrip('/')}/*"
    raw = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    parsed = with_column_once(raw, "line", F.parse_json("value"))
    return parsed.select(
        F.regexp_extract("file", r"/([^/]+)/[^/]+$", 1).alias("run_id"),
        F.variant_get("line", "$.pos", "long").alias("pos"),
        F.to_json(F.variant_get("line", "$.record", "variant")).alias("record"),
    )


def archive_batch(records: DataFrame, root: str, run_id: str) -> DataFrame:
    """Archive a run's extracted records and return the archive read back."""
    write_snapshot(batch_positions(records), root, run_id)
    return read_snapshots(records.sparkSession, root, run_id)


def archive_run(fetch_log: DataFrame, root: str, run_id: str, max_pages: int = 0) -> DataFrame:
    """Extract one run from the fetch log and archive it; the archive read back.

    The answered pages and the extracted records each feed two branches (the
    page walk's stop point and the position numbering), so both are kept for
    the duration of the write instead of parsing every body again per branch.
    """
    pages = answered_pages(fetch_log.where(F.col("run_id") == run_id)).persist(StorageLevel.MEMORY_AND_DISK)
    records = unnest_records(walk_pages(pages, max_pages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.count()
        return archive_batch(records, root, run_id)
    finally:
        records.unpersist()
        pages.unpersist()


def newest_run_id(fetch_log: DataFrame) -> str | None:
    """The newest run id in the fetch log (a single value reaches the driver).

    Used as a literal, the run filter reaches the Parquet scan, where a
    scalar subquery would not.
    """
    return fetch_log.agg(F.max("run_id")).first()[0]


def extract_and_load(
    warehouse: Warehouse,
    fetch_log: DataFrame,
    run_id: str | None = None,
    max_pages: int = 0,
    source_host: str = DEFAULT_SOURCE_HOST,
) -> DataFrame:
    """Extract a run (default: the newest), archive it, load unseen records into bronze.

    Returns one row: run_id, received, inserted, total_rows, columns. Without any run, nothing is
    written and no table created.
    """
    spark, fetch_log = warehouse.spark, warehouse.take(fetch_log)
    run = run_id or newest_run_id(fetch_log)
    counts = "run_id string, received bigint, inserted bigint, total_rows bigint, columns int"
    if run is None:
        total = warehouse.bronze().count() if warehouse.bronze_exists() else 0
        return spark.createDataFrame([(None, 0, 0, total, len(warehouse.bronze_columns()))], counts)
    snapshot = archive_run(fetch_log, f"{warehouse.root}/snapshots", run, max_pages)
    before = warehouse.bronze().count() if warehouse.bronze_exists() else 0
    received, inserted = load_snapshot(warehouse, snapshot, run, source_host)
    columns = len(warehouse.bronze_columns())
    return spark.createDataFrame([(run, received, inserted, before + inserted, columns)], counts)


def load_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, run: str, source_host: str = DEFAULT_SOURCE_HOST
) -> tuple[int, int]:
    """Append an archived run's unseen records to bronze; the lines received and the rows inserted."""
    instant = parse_run_id(run)
    batch = snapshot.withColumn("extracted_at", ntz_literal(instant))
    stored = warehouse.bronze() if warehouse.bronze_exists() else None
    parsed = parse_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        received = parsed.count()
        objects = parsed.where("problem IS NULL").drop("problem")
        load = plan_load(
            objects,
            warehouse.bronze_columns(),
            stored.select("id") if stored is not None else None,
            source_host,
        )
        done = apply_load(warehouse, load)
    finally:
        parsed.unpersist()
    return received, done.lines.where("inserted").count()


def with_retries(step: Callable[[int], T], attempts: int = 3, wait_seconds: float = 10.0) -> T:
    """Run step(attempt), starting it again after a failure; the last error is raised."""
    for attempt in range(1, attempts + 1):
        try:
            return step(attempt)
        except Exception:
            if attempt == attempts:
                raise
            log.warning("attempt %d of %d failed; starting again", attempt, attempts, exc_info=True)
            time.sleep(wait_seconds)
    raise ValueError("attempts must be at least 1")


def medallion_refresh(warehouse: Warehouse, fetch_log: DataFrame, max_pages: int = 0) -> DataFrame:
    """Extract, archive and load the newest run, rebuild silver and gold, evaluate the checks.

    Returns the row count of every output after the run. A failing check is
    logged and reported; it does not stop the refresh.
    """
    loaded = extract_and_load(warehouse, fetch_log, max_pages=max_pages).first()
    silver = build_silver(warehouse)
    gold = build_gold(warehouse, silver)
    report = evaluate_checks(warehouse, silver)
    counts = [
        ("snapshot", loaded["received"]),
        ("bronze", warehouse.bronze().count() if warehouse.bronze_exists() else 0),
        ("silver", silver.count()),
    ]
    short = {
        "gold_artworks_by_type": "gold_by_type",
        "gold_artworks_by_period": "gold_by_period",
        "gold_artworks_by_department": "gold_by_department",
        "gold_top_artists": "gold_top_artists",
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        sizes = {name: pool.submit(df.count) for name, df in gold.items()}
        counts += [(short[name], sizes[name].result()) for name in gold]
    counts.append(("quality_report", report.count()))
    return warehouse.spark.createDataFrame(counts, "output string, row_count bigint")


def fetch_runs(spark: SparkSession, url: str, run_ids: Sequence[str], location: str, **options) -> DataFrame:
    """Read one or more runs from the live API once and keep their fetch log; later steps read the kept log.

    Each action on a live source would fetch again and might see other data,
    so the log is written first and everything downstream reads it. A run is read by as many tasks as
    run at once, so that none waits for a slot while others wait for the source.
    """
    options.setdefault("max_partitions", task_slots(spark, DEFAULT_MAX_PARTITIONS))
    read_pages(spark, url, run_id=",".join(run_ids), **options).write.mode("errorifexists").parquet(location)
    return record_session(spark).read.parquet(location)


def fetch_run(warehouse: Warehouse, url: str, run_id: str, **options) -> DataFrame:
    """The fetch log of one live run; raises when one of its pages had no answer."""
    log = fetch_runs(warehouse.given_session, url, [run_id], f"{warehouse.root}/fetch_log/{run_id}", **options)
    if completed_run_pages(log).isEmpty():
        last = log.where(f"status != {OK}").orderBy(F.col("requested_at").desc()).first()
        raise FetchError(f"run {run_id} has a page without an answer" + (f"; last status {last.status}" if last else ""))
    return log


def refresh_from_api(warehouse: Warehouse, url: str, attempts: int = 3, wait_seconds: float = 10.0, **options) -> DataFrame:
    """The whole refresh against the live API; a failed try starts again from page 1 with a new run instant."""
    from tessera.functions.runs import run_id_of, utc_now

    def attempt(number: int) -> DataFrame:
        run_id = run_id_of(utc_now())
        log = fetch_run(warehouse, url, run_id, **options)
        return medallion_refresh(warehouse, log, max_pages=int(options.get("max_pages") or 0))

    return with_retries(attempt, attempts, wait_seconds)
