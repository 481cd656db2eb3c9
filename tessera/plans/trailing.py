"""Distinct artworks over any stretch of runs, from one stored summary per run and department.

Distinct counts don't add up, but sketches of the ids can be merged. So the archive is read once per run,
and any range of runs is answered from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.json import value_text
from tessera.functions.text import blank_to_null
from tessera.plans.archive import archive_objects
from tessera.sources.records import with_present_id

#: Sketches have two to this power of registers: a standard error of 0.8 %, in 16 KB at most.
SKETCH_SIZE = 14
TRAILING_RUNS = 12


def run_summaries(archive: DataFrame) -> DataFrame:
    """Per run and department: line_count, and ids, a sketch of the artwork ids on these lines."""
    lines = with_present_id(archive_objects(archive)).where(F.col("id").isNotNull())
    department = blank_to_null(value_text(F.col("obj")["department_title"])).alias("department_title")
    return lines.groupBy("run_id", department).agg(
        F.count(F.lit(1)).alias("line_count"), F.hll_sketch_agg("id", SKETCH_SIZE).alias("ids")
    )


def trailing_artworks(summaries: DataFrame, runs: int = TRAILING_RUNS) -> DataFrame:
    """For every run, the lines and estimated distinct artworks of each department in it and the runs before it.

    Every summary is handed to the windows it belongs to, ``runs`` at most.
    """
    in_order = Window.orderBy("run_id")
    numbered = summaries.select("run_id").distinct().withColumn("nth", F.row_number().over(in_order))
    first = F.first("run_id").over(in_order.rowsBetween(1 - runs, 0))
    windows = numbered.select(F.col("nth").alias("window"), F.col("run_id").alias("window_run_id"), first.alias("first_run_id"))
    placed = summaries.join(numbered, "run_id").withColumn("window", F.explode(F.sequence("nth", F.col("nth") + runs - 1)))
    merged = placed.join(windows, "window").groupBy("window_run_id", "department_title", "first_run_id").agg(
        F.sum("line_count").alias("line_count"), F.hll_sketch_estimate(F.hll_union_agg("ids")).cast("double").alias("artworks_estimate")
    )
    return merged.select(F.col("window_run_id").alias("run_id"), "department_title", "first_run_id", "line_count", "artworks_estimate")
