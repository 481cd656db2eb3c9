"""Analyses and loads over the record archive (run_id, extracted_at, pos, record lines)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.json import present_id_text, same_value_text

from tessera.operators.dedup import latest_per_key
from tessera.operators.schema import align_to_columns, discover_keys, key_occurrences, new_columns, stamp_lineage
from tessera.plans.bronze import DEFAULT_SOURCE_HOST, BronzeLoad, apply_load, batch_counts, flag_inserted, plan_load
from tessera.plans.merge import add_versions, newest_stored
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, clean
from tessera.plans.warehouse import Warehouse
from tessera.sources.records import object_lines, parse_lines, quarantined_lines, with_lookup_id, with_present_id

ARCHIVE_COLUMNS = ("run_id", "extracted_at", "pos", "record")


def archive_objects(archive: DataFrame) -> DataFrame:
    """Object lines of the archive with their batch columns and parsed map."""
    return object_lines(archive.select(*ARCHIVE_COLUMNS))


def quarantine(archive: DataFrame) -> DataFrame:
    """Lines that are not JSON objects, with the reason: not_json or not_object."""
    return quarantined_lines(archive.select("run_id", "pos", "record")).select("run_id", "pos", "record", "reason")


def write_quarantine(archive: DataFrame, location: str) -> DataFrame:
    """Set quarantined lines apart in their own Parquet folder and read them back."""
    quarantine(archive).write.mode("errorifexists").parquet(location)
    return archive.sparkSession.read.parquet(location)


def load_archive(
    warehouse: Warehouse,
    archive: DataFrame,
    source_host: str = DEFAULT_SOURCE_HOST,
    quarantine_location: str | None = None,
) -> BronzeLoad:
    """Load every archived batch into the warehouse's bronze table in run order, insert-only.

    Lines are parsed once and kept while the load runs: the parse feeds the
    quarantine (lines that are not JSON objects, written apart when a location
    is given), the per-id aggregation and the lines it is joined back to.
    """
    parsed = parse_lines(warehouse.take(archive).select(*ARCHIVE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.count()
        if quarantine_location:
            rejected = parsed.where(F.col("problem").isNotNull()).select(
                "run_id", "pos", "record", F.col("problem").alias("reason")
            )
            rejected.write.mode("errorifexists").parquet(quarantine_location)
        objects = parsed.where(F.col("problem").isNull()).drop("problem")
        stored = warehouse.bronze() if warehouse.bronze_exists() else None
        load = plan_load(
            objects,
            warehouse.bronze_columns(),
            stored.select("id") if stored is not None else None,
            source_host,
        )
        return apply_load(warehouse, load)
    finally:
        parsed.unpersist()


def load_counts(archive: DataFrame, stored: DataFrame) -> DataFrame:
    """Received, inserted and running bronze total per batch, loading in run order onto `stored`."""
    flagged = flag_inserted(archive_objects(archive), stored.select("id"))
    before = stored.select(F.count(F.lit(1))).scalar()
    return batch_counts(flagged, before)


def anti_join_new_records(archive: DataFrame, stored: DataFrame) -> DataFrame:
    """Object lines whose id text is not among the stored non-null ids (null ids always kept)."""
    lines = with_lookup_id(archive_objects(archive))
    known = stored.select(F.col("id").alias("lookup_id")).where(F.col("lookup_id").isNotNull())
    return lines.join(known, "lookup_id", "left_anti").select("run_id", "pos", F.col("lookup_id").alias("id"))


def newest_versions(archive: DataFrame) -> DataFrame:
    """The newest archived line of every id; ties go to the later run id, then the later line."""
    lines = with_present_id(archive_objects(archive)).where(F.col("id").isNotNull())
    newest = latest_per_key(
        lines.select("id", "run_id", "pos", "record", "extracted_at"),
        "id",
        [F.col("extracted_at").desc(), F.col("run_id").desc(), F.col("pos").desc()],
        tie_breakers=[],
    )
    return newest.select("id", "run_id", "pos", "record")


def archive_keys(archive: DataFrame) -> DataFrame:
    """Top-level keys of all object lines with how often each occurs and is null."""
    return discover_keys(archive_objects(archive))


def evolve_columns(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Add every archived key missing from bronze as a string column; report the column list.

    Only the catalog changes (ALTER TABLE ... ADD COLUMNS); no file is rewritten.
    """
    stored = warehouse.bronze_columns()
    keys = [r["key"] for r in archive_keys(archive).select("key").collect()]
    added = new_columns(stored, keys)
    warehouse.add_bronze_columns(added)
    after = warehouse.bronze_columns()
    rows = [(i + 1, name, name in set(added)) for i, name in enumerate(after)]
    return warehouse.spark.createDataFrame(rows, "position int, column_name string, added boolean")


def align_archive(archive: DataFrame, stored_columns: list[str], source_host: str = DEFAULT_SOURCE_HOST) -> DataFrame:
    """Every object line as a bronze row: stored columns plus the new keys, sorted, all text."""
    objects = archive_objects(archive)
    keys = [r["key"] for r in discover_keys(objects).select("key").collect()]
    columns = list(stored_columns) + new_columns(stored_columns, keys)
    lineage = stamp_lineage(F.col("extracted_at"), source_host)
    return align_to_columns(objects, columns, lineage)


def versions_per_run(archive: DataFrame, *columns: str) -> DataFrame:
    """Each id's version in each run, its line there with the largest position, and further columns of it."""
    lines = with_present_id(archive_objects(archive)).where(F.col("id").isNotNull())
    return latest_per_key(
        lines.select("id", "run_id", "extracted_at", "pos", "obj", *columns), ["id", "run_id"], [F.col("pos").desc()], tie_breakers=[]
    )


def record_change_history(archive: DataFrame) -> DataFrame:
    """Field-level differences between each version of an id and its version in the previous run.

    The previous version comes from a window over one row per (id, run), so a
    window partition holds at most one row per run.
    """
    versions = versions_per_run(archive)
    previous = Window.partitionBy("id").orderBy("extracted_at", "run_id")
    paired = versions.withColumn("old", F.lag("obj").over(previous)).where(F.col("old").isNotNull())
    keys = F.array_distinct(F.concat(F.map_keys("old"), F.map_keys("obj")))
    per_key = paired.select("id", "run_id", "old", "obj", F.explode(keys).alias("key"))
    old_value = F.to_json(F.col("old")[F.col("key")])
    new_value = F.to_json(F.col("obj")[F.col("key")])
    changed = ~same_value_text(old_value).eqNullSafe(same_value_text(new_value))
    return per_key.where(changed).select("id", "run_id", "key", old_value.alias("old_value"), new_value.alias("new_value"))


def version_history(archive: DataFrame) -> DataFrame:
    """Every state of each artwork with the period in which it held: id, valid_from, valid_to, runs, record.

    Successive versions that are equal but for the id form one state. States are compared by digest,
    so that records aren't carried along; a window partition holds at most one row per run.
    """
    versions = versions_per_run(archive, "record")
    payload = F.to_json(F.map_filter("obj", lambda key, _: key != "id"))
    versions = versions.select("id", "extracted_at", "record", F.md5(same_value_text(payload)).alias("state"))
    in_time = Window.partitionBy("id").orderBy("extracted_at")
    numbered = versions.select(
        "*",
        F.row_number().over(in_time).alias("nth"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("versions"),
        F.lag("state").over(in_time).alias("before"),
    )
    starts = numbered.where(F.col("before").isNull() | (F.col("before") != F.col("state")))
    next_start = F.coalesce(F.lead("nth").over(in_time), F.col("versions") + 1)
    return starts.select(
        "id",
        F.col("extracted_at").cast("timestamp_ntz").alias("valid_from"),
        F.lead(F.col("extracted_at").cast("timestamp_ntz")).over(in_time).alias("valid_to"),
        (next_start - F.col("nth")).cast("long").alias("runs"),
        "record",
    )


def schema_drift(archive: DataFrame) -> DataFrame:
    """Per top-level key: the first and last run carrying it and how many runs do."""
    present = (
        key_occurrences(archive_objects(archive).select("run_id", "extracted_at", "obj"))
        .select("key", "run_id", "extracted_at")
        .distinct()
    )
    order = F.struct("extracted_at", "run_id")
    return present.groupBy("key").agg(
        F.min_by("run_id", order).alias("first_run_id"),
        F.min("extracted_at").cast("timestamp_ntz").alias("first_extracted_at"),
        F.max_by("run_id", order).alias("last_run_id"),
        F.count_distinct("run_id").alias("runs"),
    )


def in_batch_duplicates(archive: DataFrame) -> DataFrame:
    """Ids sent on more than one line of a run, with how many distinct versions those lines hold."""
    lines = with_present_id(archive_objects(archive)).where(F.col("id").isNotNull())
    version = F.md5(same_value_text(F.col("record")))
    return (
        lines.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(version).alias("distinct_versions"))
        .where(F.col("lines") > 1)
    )


def run_summary(archive: DataFrame, stored: DataFrame) -> DataFrame:
    """Per run: lines, invalid lines, id forms, distinct ids and ids not yet stored in bronze."""
    lines = parse_lines(archive.select(*ARCHIVE_COLUMNS))
    id_value = F.col("obj")["id"]
    valid = F.col("problem").isNull()
    lines = lines.withColumn("id", F.when(valid, present_id_text(F.col("obj"))))
    per_run = lines.groupBy("run_id").agg(
        F.min("extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).cast("long").alias("bad_lines"),
        F.count_if(valid & id_value.isNotNull() & F.is_variant_null(id_value)).cast("long").alias("null_ids"),
        F.count_if(valid & id_value.isNull()).cast("long").alias("absent_ids"),
        F.count_if(valid & (F.schema_of_variant(id_value) == F.lit("STRING"))).cast("long").alias("string_ids"),
        F.count_distinct("id").alias("distinct_ids"),
    )
    known = stored.select("id").where(F.col("id").isNotNull()).distinct()
    unseen = (
        lines.select("run_id", "id")
        .where(F.col("id").isNotNull())
        .distinct()
        .join(known, "id", "left_anti")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("unseen_ids"))
    )
    return per_run.join(unseen, "run_id", "left").select(
        "run_id", "extracted_at", "lines", "bad_lines", "null_ids", "absent_ids", "string_ids", "distinct_ids",
        F.coalesce("unseen_ids", F.lit(0).cast("long")).alias("unseen_ids"),
    )


def approx_distinct_ids_by_run(archive: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct id texts per run (HyperLogLog++), with exact line counts."""
    lines = with_present_id(archive_objects(archive)).where(F.col("id").isNotNull())
    return lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("id", rsd).cast("double").alias("ids_estimate")
    )


def archived_rows(archive: DataFrame, source_host: str = DEFAULT_SOURCE_HOST) -> DataFrame:
    """Every archived object line laid out like bronze, in the bronze view columns."""
    objects = archive_objects(archive)
    return align_to_columns(objects, list(BRONZE_VIEW_COLUMNS), stamp_lineage(F.col("extracted_at"), source_host))


NEWEST_TABLE = "artworks_newest"


def merge_archive_into_silver(warehouse: Warehouse, bronze: DataFrame, archive: DataFrame) -> DataFrame:
    """Keep the versions of bronze, add the archived ones, and return silver over the newest of each artwork."""
    if not warehouse.exists("silver", NEWEST_TABLE):
        stored = bronze.select(*BRONZE_VIEW_COLUMNS)
        add_versions(warehouse, "silver", NEWEST_TABLE, stored.withColumn("_extracted_at", F.col("_extracted_at").cast("timestamp_ntz")))
    add_versions(warehouse, "silver", NEWEST_TABLE, archived_rows(archive))
    return clean(newest_stored(warehouse, "silver", NEWEST_TABLE, BRONZE_VIEW_COLUMNS))


def replay_counts(warehouse: Warehouse, archive: DataFrame) -> DataFrame:
    """Load every batch of the archive, then load all of it again: what the second load inserts, per batch.

    Only records whose id is null are expected to go in again.
    """
    load_archive(warehouse, archive)
    before = warehouse.bronze().count() if warehouse.bronze_exists() else 0
    lines = load_archive(warehouse, archive).lines
    with_id = lines.where(F.col("inserted") & (~F.is_variant_null(F.col("obj")["id"]) | F.col("obj")["id"].isNull()))
    reloaded = with_id.groupBy("run_id").agg(F.count(F.lit(1)).alias("inserted_with_id"))
    # a batch without objects has lines but no loaded ones
    batches = archive.groupBy("run_id").agg(F.min("extracted_at").alias("extracted_at"))
    counts = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("received"), F.count_if("inserted").cast("long").alias("inserted")
    )
    filled = batches.join(counts, "run_id", "left").join(reloaded, "run_id", "left").na.fill(0)
    running = Window.orderBy("extracted_at", "run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = (F.lit(before) + F.sum("inserted").over(running)).cast("long").alias("total_rows")
    return filled.select("run_id", "received", "inserted", "inserted_with_id", total)
