"""Streaming jobs: page records, record archive, bronze load, silver and gold upkeep, run and fetch counts.

Every `start_*` function takes a streaming DataFrame and an output folder and
returns a DataStreamWriter ready to start with a checkpoint; the matching
reader function returns the current result from the output. Nothing is
collected to the driver except, per micro-batch, the batch id.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tessera.functions.json import present_id_text
from tessera.operators.dedup import with_column_once
from tessera.plans.archive import ARCHIVE_COLUMNS, archived_rows
from tessera.plans.bronze import DEFAULT_SOURCE_HOST, plan_load, with_layout
from tessera.plans.gold import TYPE_INPUTS, add_type_parts, by_type_parts, finish_by_type
from tessera.plans.merge import add_versions, newest_stored, versions_around
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, bronze_inputs, clean
from tessera.plans.warehouse import Warehouse
from tessera.session import record_session
from tessera.sources.pages import OK, parse_envelope, unnest_records
from tessera.sources.records import object_lines, parse_lines

# page records

PAGE_RECORDS = "run_id string, page bigint, requested_at timestamp_ntz, pos int, record string"
STAGED_LINES = "run_id string, extracted_at timestamp_ntz, pos bigint, record string, reason string, kind string"


def start_page_records(fetch_log: DataFrame, out: str) -> DataStreamWriter:
    """Records of every successful response as it arrives, tagged with its request time.

    A response without records leaves a row too, so that it replaces the page's earlier records.
    """
    ok = with_column_once(fetch_log.where(F.col("status") == OK), "envelope", parse_envelope(F.col("body")))
    records = unnest_records(ok, keep=("run_id", "page", "requested_at"), keep_empty=True)
    return records.writeStream.format("parquet").option("path", out)


def page_records(spark: SparkSession, out: str) -> DataFrame:
    """Each page's records from its latest successful fetch seen so far; later fetches replace earlier ones."""
    rows = spark.read.schema(PAGE_RECORDS).parquet(out)
    latest = rows.groupBy("run_id", "page").agg(F.max("requested_at").alias("requested_at"))
    current = rows.join(latest, ["run_id", "page", "requested_at"]).where(F.col("pos").isNotNull())
    return current.select("run_id", "page", "pos", "record")


# record archive


def start_archive(lines: DataFrame, out: str) -> DataStreamWriter:
    """Append arriving lines, unchanged, to one folder per run (exactly once through the sink's log)."""
    return (
        lines.select("run_id", "pos", "record")
        .writeStream.format("json")
        .partitionBy("run_id")
        .option("path", out)
    )


def archived_lines(spark: SparkSession, out: str) -> DataFrame:
    """The archive read back (committed files only)."""
    return spark.read.schema("pos bigint, record string, run_id string").json(out).select("run_id", "pos", "record")


# staged lines for the bronze load


def start_staging(lines: DataFrame, out: str) -> DataStreamWriter:
    """Stage arriving archive lines exactly once: object lines and quarantined lines in separate folders."""
    parsed = parse_lines(lines.select(*ARCHIVE_COLUMNS)).drop("obj")
    kind = F.when(F.col("problem").isNull(), F.lit("objects")).otherwise(F.lit("quarantine"))
    staged = parsed.withColumn("kind", kind).withColumnRenamed("problem", "reason")
    return staged.writeStream.format("parquet").partitionBy("kind").option("path", out)


def staged_objects(spark: SparkSession, out: str) -> DataFrame:
    """Committed object lines of the staging folder."""
    return record_session(spark).read.schema(STAGED_LINES).parquet(out).where(F.col("kind") == "objects").select(*ARCHIVE_COLUMNS)


def staged_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Committed quarantined lines with their reason."""
    return spark.read.schema(STAGED_LINES).parquet(out).where(F.col("kind") == "quarantine").select("run_id", "pos", "record", "reason")


def arrived_rows(warehouse: Warehouse, out: str, source_host: str = DEFAULT_SOURCE_HOST) -> DataFrame:
    """The rows that the lines arrived so far add to the stored bronze table, with the columns of their new keys.

    Lines of an older run may arrive after those of newer runs and then take precedence, so which line
    of an id counts is decided when reading. Each micro-batch only appends its lines, bronze is current
    after every one of them, and reading again adds nothing.
    """
    stored = warehouse.bronze()
    load = plan_load(object_lines(staged_objects(warehouse.spark, out)), stored.columns, stored.select("id"), source_host)
    return with_layout(replace(load, lines=load.lines.checkpoint()), stored.columns).rows()


# newest version per id (silver upkeep and the by-type summary)

VERSIONS = "artwork_versions"
TYPE_CHANGES = "by_type_changes"


def start_silver_upkeep(lines: DataFrame, warehouse: Warehouse, source_host: str = DEFAULT_SOURCE_HOST) -> DataStreamWriter:
    """Add the archived versions of each artwork as their lines arrive."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_versions(warehouse, "silver", VERSIONS, archived_rows(batch, source_host), batch_id)

    return lines.writeStream.foreachBatch(apply)


def current_silver(warehouse: Warehouse) -> DataFrame:
    """Silver rules applied to the newest version of each id."""
    return clean(newest_stored(warehouse, "silver", VERSIONS, BRONZE_VIEW_COLUMNS))


def start_gold_by_type_upkeep(bronze_rows: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Add arriving bronze rows and republish the by-type summary after each batch.

    A batch adds what it changes in the measures of each type: its artworks as they stand after it,
    less the same artworks before it. The summary is the sum of these changes, a few rows per batch.
    A repeated batch writes the same changes again, and equal ones of a batch count once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_versions(warehouse, "silver", VERSIONS, batch.select(*bronze_inputs(TYPE_INPUTS)), batch_id)
        around = versions_around(warehouse, "silver", VERSIONS, batch_id)
        parts = by_type_parts(clean(around, ("side", *TYPE_INPUTS)), "side")
        changes = add_type_parts(parts, F.col("side")).withColumn("batch", F.lit(batch_id).cast("long"))
        warehouse.append_table(changes, "gold", TYPE_CHANGES)
        total = add_type_parts(warehouse.table("gold", TYPE_CHANGES).distinct())
        warehouse.replace_table(finish_by_type(total.where(F.col("total_artworks") > 0)), "gold", "gold_artworks_by_type")

    return bronze_rows.writeStream.foreachBatch(apply)


def published_gold_by_type(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("gold", "gold_artworks_by_type").orderBy(F.col("total_artworks").desc())


# running counts


def _replace_each_batch(warehouse: Warehouse, table: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace_table(batch, "gold", table)

    return apply


def start_line_counts(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Running lines and object lines per run; late lines still update their run."""
    counts = parse_lines(lines.select("run_id", "record")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("problem").isNull()).cast("long").alias("object_lines")
    )
    return counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(warehouse, "run_line_counts"))


def start_distinct_ids(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Running distinct id texts per run: stateful deduplication of (run, id), then a count."""
    ids = (
        object_lines(lines.select("run_id", "record"))
        .select("run_id", present_id_text(F.col("obj")).alias("id"))
        .where(F.col("id").isNotNull())
        .dropDuplicates(["run_id", "id"])
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("distinct_ids"))
    )
    return ids.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(warehouse, "run_distinct_ids"))


def run_line_counts(warehouse: Warehouse) -> DataFrame:
    lines = warehouse.table("gold", "run_line_counts")
    ids = warehouse.table("gold", "run_distinct_ids") if warehouse.exists("gold", "run_distinct_ids") else None
    if ids is None:
        return lines.withColumn("distinct_ids", F.lit(0).cast("long"))
    return lines.join(ids, "run_id", "left").select(
        "run_id", "lines", "object_lines", F.coalesce("distinct_ids", F.lit(0).cast("long")).alias("distinct_ids")
    )


def start_fetch_health(fetch_log: DataFrame, warehouse: Warehouse, minutes: int = 10) -> DataStreamWriter:
    """Requests, failures and distinct pages per run in tumbling windows of request time.

    No watermark: a late request still updates its window. The page set of a
    window is bounded by the pages requested within it.
    """
    windows = fetch_log.groupBy("run_id", F.window("requested_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != OK).cast("long").alias("failed"),
        F.size(F.collect_set("page")).cast("long").alias("pages"),
    )
    out = windows.select(
        "run_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"), "requests", "failed", "pages"
    )
    return out.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(warehouse, "fetch_health"))


def fetch_health(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("gold", "fetch_health")
