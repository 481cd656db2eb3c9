"""Access to the stored input tables of a collection folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import record_session

# The pipeline's own stored inputs: the page fetch log, the record archive, the bronze table.
FETCH_LOG = "api_pages"
RECORD_ARCHIVE = "raw_records"
BRONZE = "raw_artworks"
# Artworks typed from inventory cards, laid out as bronze.
TRANSCRIBED = "transcribed_artworks"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_for_parsing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of JSON texts (the fetch log or the record archive) in a session that reads any record."""
    return read_table(record_session(spark), tables_dir, name)
