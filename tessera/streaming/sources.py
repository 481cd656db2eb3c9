"""Streaming reads of table folders and a helper to run a query over what is available."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tessera.session import record_session
from tessera.sources.tables import table_path


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in `folder` (optionally only names matching `pattern`) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table of a tables folder, read as a stream of its files.

    A table is a folder of part files, which may still grow, or a single file.
    """
    session = record_session(spark)
    path = table_path(tables_dir, name)
    stored = session.read.parquet(path)
    single = any(urlsplit(file).path.rstrip("/").endswith(f"/{name}.parquet") for file in stored.inputFiles())
    if single:
        return stream_files(session, tables_dir, stored.schema, f"{name}.parquet", max_files_per_trigger)
    return stream_files(session, path, stored.schema, None, max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in `checkpoint`."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
