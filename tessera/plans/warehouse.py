"""Catalog tables of the medallion layers.

Each layer is a namespace (bronze, silver, gold). Tables are Parquet files at
explicit locations under the warehouse root, so the catalog only holds names
and schemas. Silver and gold are replaced in full by writing a complete new
version and then pointing the table at it: readers never see a half-written
table. Bronze is append-only; new record keys become string columns through
ALTER TABLE before rows that carry them are appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import record_session

BRONZE_TABLE = "raw_artworks"
BRONZE_VIEW = "bronze_artworks"
# Bronze over files kept elsewhere: those files, and the rows appended since.
STORED_ROWS = "raw_artworks_stored"
NEW_ROWS = "raw_artworks_new"
LINEAGE_COLUMNS = ("_extracted_at", "_source")


def quote(name: str) -> str:
    """Quote an identifier so keys with dots, spaces or backticks stay one name."""
    return "`" + name.replace("`", "``") + "`"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Layered namespaces and tables rooted at one folder.

    Record keys are exact names, so ``Title`` and ``title`` are two columns. The warehouse therefore works in a
    session of its own, and `take` brings rows of other sessions into it.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = record_session(spark)
        self.given_session = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set[str] = set()

    def take(self, rows: DataFrame) -> DataFrame:
        """The same rows, evaluated in the warehouse's session."""
        if rows.sparkSession is self.spark:
            return rows
        name = f"rows_{uuid.uuid4().hex}"
        rows.createGlobalTempView(name)
        try:
            return self.spark.table(f"global_temp.{name}")
        finally:
            self.spark.catalog.dropGlobalTempView(name)

    # namespaces and names

    def namespace(self, layer: str) -> str:
        name = f"{self.prefix}{layer}"
        if name not in self._made:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {_sql_string(self.root + '/' + layer)}"
            )
            self._made.add(name)
        return name

    def name(self, layer: str, table: str) -> str:
        return f"{quote(self.namespace(layer))}.{quote(table)}"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{quote(self.namespace(layer))}.{quote(table)}")

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def _new_location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/v-{uuid.uuid4().hex[:12]}"

    # full replacement (silver, gold)

    def replace_table(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write df completely to a new location, then point the table at it."""
        location = self._new_location(layer, table)
        df.write.mode("errorifexists").parquet(location)
        self.point_table(layer, table, location, df.schema)
        return self.table(layer, table)

    def point_table(self, layer: str, table: str, location: str, schema: T.StructType | None = None) -> None:
        """Register (or re-register) a table over complete Parquet files at location.

        With a known schema the catalog does not need to read the files to infer it. A table that has
        that schema already only changes its location, so readers find it at any time.
        """
        name = self.name(layer, table)
        if self.exists(layer, table):
            stored = [(f.name, f.dataType) for f in self.table(layer, table).schema.fields]
            if schema is not None and stored == [(f.name, f.dataType) for f in schema.fields]:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(location)}")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
            self.spark.sql(f"DROP TABLE {name}")
        columns = ""
        if schema is not None:
            columns = " (" + ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ")"
        self.spark.sql(f"CREATE TABLE {name}{columns} USING parquet LOCATION {_sql_string(location)}")

    def append_table(self, df: DataFrame, layer: str, table: str) -> None:
        """Append rows to a table, which is created by the first ones.

        The rows may come from another session, as those of a stream do, so the files known here are refreshed.
        """
        if not self.exists(layer, table):
            empty = df.sparkSession.createDataFrame([], df.schema)
            self.replace_table(empty, layer, table)
        df.write.insertInto(self.name(layer, table))
        self.spark.catalog.refreshTable(self.name(layer, table))

    # tables that grow by one part per batch

    def has_part(self, layer: str, table: str, batch: int) -> bool:
        """Whether a batch has written its part already."""
        found = self.exists(layer, table)
        return found and not self.spark.sql(f"SHOW PARTITIONS {self.name(layer, table)} PARTITION (batch = {batch})").isEmpty()

    def add_part(self, rows: DataFrame, layer: str, table: str, batch: int) -> None:
        """Add a batch's rows as a partition of their own, which shows once it is complete.

        A batch that is repeated after a stop finds its part and leaves it as it is. New columns are added.
        """
        name = self.name(layer, table)
        if not self.exists(layer, table):
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
            location = _sql_string(f"{self.root}/{layer}/{table}")
            self.spark.sql(f"CREATE TABLE {name} ({columns}, batch BIGINT) USING parquet PARTITIONED BY (batch) LOCATION {location}")
        if self.has_part(layer, table, batch):
            return
        known = self.table(layer, table).columns
        added = [f"{quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
        location = self._new_location(layer, table)
        rows.write.parquet(location)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (batch = {batch}) LOCATION {_sql_string(location)}")
        self.spark.catalog.refreshTable(name)

    def create_view(self, layer: str, view: str, query_sql: str) -> DataFrame:
        """A named view: a stored query, evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {query_sql}")
        return self.table(layer, view)

    # bronze, append-only

    def bronze_name(self) -> str:
        return self.name("bronze", BRONZE_TABLE)

    def bronze_exists(self) -> bool:
        return self.exists("bronze", BRONZE_TABLE)

    def bronze(self) -> DataFrame:
        return self.table("bronze", BRONZE_TABLE)

    def bronze_columns(self) -> list[str]:
        return self.bronze().columns if self.bronze_exists() else []

    def _appended_to(self) -> str:
        """The table that takes new rows: bronze itself, or the one beside rows taken over from elsewhere."""
        return NEW_ROWS if self.exists("bronze", NEW_ROWS) else BRONZE_TABLE

    def _create_strings(self, table: str, fields: Sequence[tuple[str, str]]) -> None:
        columns = ", ".join(f"{quote(name)} {kind}" for name, kind in fields)
        location = f"{self.root}/bronze/{table}"
        self.spark.sql(
            f"CREATE TABLE {self.name('bronze', table)} ({columns}) USING parquet LOCATION {_sql_string(location)}"
        )

    def create_bronze(self, payload_keys: Sequence[str]) -> None:
        """Create bronze: the payload keys as strings, then the two lineage columns."""
        lineage = [("_extracted_at", "timestamp_ntz"), ("_source", "string")]
        self._create_strings(BRONZE_TABLE, [*((key, "string") for key in payload_keys), *lineage])

    def add_bronze_columns(self, keys: Sequence[str]) -> None:
        """Append string columns to bronze; stored rows read NULL there. Nothing is rewritten."""
        if keys:
            columns = ", ".join(f"{quote(k)} string" for k in keys)
            table = self._appended_to()
            self.spark.sql(f"ALTER TABLE {self.name('bronze', table)} ADD COLUMNS ({columns})")
            if table == NEW_ROWS:
                self._show_both()

    def append_bronze(self, rows: DataFrame) -> None:
        """Append rows laid out in bronze's column order."""
        table = self.name("bronze", self._appended_to())
        rows.select(*[quote(c) for c in self.bronze_columns()]).write.insertInto(table)
        self.spark.catalog.refreshTable(table)

    def adopt_bronze(self, location: str) -> DataFrame:
        """Start bronze from the Parquet files of a table kept elsewhere, without copying or changing them.

        New rows go to a table beside them; bronze is a view over both, in the column order of the files.
        """
        self.point_table("bronze", STORED_ROWS, location)
        stored = self.table("bronze", STORED_ROWS)
        self._create_strings(
            NEW_ROWS, [(c, "timestamp_ntz" if c == "_extracted_at" else "string") for c in stored.columns]
        )
        return self._show_both()

    def _show_both(self) -> DataFrame:
        stored = set(self.table("bronze", STORED_ROWS).columns)
        columns = self.table("bronze", NEW_ROWS).columns
        old = [quote(c) if c in stored else f"CAST(NULL AS STRING) AS {quote(c)}" for c in columns]
        old = ["CAST(_extracted_at AS TIMESTAMP_NTZ) AS _extracted_at" if c == "`_extracted_at`" else c for c in old]
        return self.create_view(
            "bronze",
            BRONZE_TABLE,
            f"SELECT {', '.join(old)} FROM {self.name('bronze', STORED_ROWS)} "
            f"UNION ALL SELECT {', '.join(map(quote, columns))} FROM {self.name('bronze', NEW_ROWS)}",
        )

    def attach_bronze(self, location: str) -> DataFrame:
        """Use existing Parquet files as the stored bronze table, without copying."""
        if self.bronze_exists():
            self.spark.sql(f"DROP TABLE {self.bronze_name()}")
        self.spark.sql(f"CREATE TABLE {self.bronze_name()} USING parquet LOCATION {_sql_string(location)}")
        return self.bronze()
