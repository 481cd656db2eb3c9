"""Session helpers: a configured local session for tests and tools, and per-run work folders.

Jobs that write (snapshots, tables, streaming checkpoints) put their files in a
fresh folder under the cluster's shared checkpoint folder, read from the
session's spark.checkpoint.dir. A session without that setting gets a private
temporary folder only in local mode; a cluster must name a shared one.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session configured like the pipeline expects (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="tessera-warehouse-"))
    )
    spark = builder.getOrCreate()
    context = _context(spark)
    if context is not None:
        context.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def task_slots(spark: SparkSession, most: int) -> int:
    """How many tasks run at once, up to ``most``; that number too for sessions that don't tell."""
    context = _context(spark)
    return most if context is None else max(1, min(most, context.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    context = _context(spark)
    return context.getCheckpointDir() if context is not None else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when none is set."""
    context = _context(spark)
    existing = checkpoint_dir(spark)
    if existing:
        if context is not None:
            context.setCheckpointDir(existing)
        return existing
    if context is None or not context.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    context.setCheckpointDir(folder)
    return folder


def work_area(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{base}/tessera/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


# How records are read: their keys are exact names, and of a repeated key the last value counts.
RECORD_SETTINGS = {"spark.sql.caseSensitive": "true", "spark.sql.variant.allowDuplicateKeys": "true"}


def record_session(spark: SparkSession) -> SparkSession:
    """A session of its own for records and their tables, with the settings of ``spark`` and RECORD_SETTINGS.

    It shares the catalog, while the caller's session keeps its settings.
    """
    if all(spark.conf.get(key, None) == value for key, value in RECORD_SETTINGS.items()):
        return spark
    own = spark.newSession()
    for key, value in {**spark.conf.getAll, **RECORD_SETTINGS}.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


# Target bytes per task for scans and shuffles on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Session settings for an input of the given size.

    Shuffle partitions start from about one per target size of input, and
    adaptive execution coalesces small ones and splits skewed ones at run time.
    Streaming state uses the RocksDB store, which keeps large state off the heap.
    """
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
