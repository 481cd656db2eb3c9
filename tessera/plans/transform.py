"""Transform stage: bronze view, silver and gold tables replaced in full, then the checks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from tessera.operators.quality import REPORT_SCHEMA, quality_report, warn_on_failures
from tessera.plans.gold import gold_by_department, gold_by_period, gold_by_type, gold_top_artists
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, silver_artworks
from tessera.plans.warehouse import BRONZE_VIEW, Warehouse, quote

SILVER_TABLE = "silver_artworks"

# Gold tables and the model that builds each from silver.
GOLD_MODELS = (
    ("gold_artworks_by_type", gold_by_type),
    ("gold_artworks_by_period", gold_by_period),
    ("gold_artworks_by_department", gold_by_department),
    ("gold_top_artists", gold_top_artists),
)


def bronze_view(warehouse: Warehouse) -> DataFrame:
    """The fixed 21-column view over the stored bronze table; appends show without a rebuild."""
    columns = ", ".join(quote(c) for c in BRONZE_VIEW_COLUMNS)
    return warehouse.create_view("bronze", BRONZE_VIEW, f"SELECT {columns} FROM {warehouse.bronze_name()}")


def build_silver(warehouse: Warehouse) -> DataFrame:
    """Replace the silver table from the bronze view and return the written table."""
    return warehouse.replace_table(silver_artworks(bronze_view(warehouse)), "silver", SILVER_TABLE)


def build_gold(warehouse: Warehouse, silver: DataFrame, threads: int = 4) -> dict[str, DataFrame]:
    """Replace the four gold tables from the written silver table.

    The tables are independent, so their jobs are submitted concurrently and
    share the executors; each table is still replaced only when complete.
    """
    warehouse.namespace("gold")
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        futures = {name: pool.submit(warehouse.replace_table, model(silver), "gold", name) for name, model in GOLD_MODELS}
        return {name: future.result() for name, future in futures.items()}


def evaluate_checks(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Evaluate the declared checks on silver; failures are logged and reported, never raised."""
    rows = quality_report(silver).collect()
    warn_on_failures(rows)
    return warehouse.spark.createDataFrame(rows, REPORT_SCHEMA)


def transform_and_check(warehouse: Warehouse) -> DataFrame:
    """Rebuild silver and gold in full from bronze, then report the checks."""
    silver = build_silver(warehouse)
    build_gold(warehouse, silver)
    return evaluate_checks(warehouse, silver)
