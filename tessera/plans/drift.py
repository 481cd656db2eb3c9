"""Whether the values that a load brought differ from those of the load before.

Each load and numeric column has a stored summary: the values at evenly spaced ranks. Two loads are compared by
their summaries alone, so a new load never reads older rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.plans.silver import clean

log = logging.getLogger(__name__)

COLUMNS = ("date_start", "date_end", "colorfulness")
#: Ranks in a summary. The share of values up to any number follows from them within 1 / (2 * RANKS).
RANKS = 200
ACCURACY = 10_000

#: Distances of this size are no drift, and by chance two loads differ by more than CHANCE / sqrt(n) in 1 % of cases.
TOLERATED, CHANCE = 0.05, 1.63


def load_summaries(bronze: DataFrame) -> DataFrame:
    """Per load and column: row_count, value_count and the values at RANKS evenly spaced ranks."""
    rows = clean(bronze.select("_extracted_at", *COLUMNS), ("_extracted_at", *COLUMNS))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in COLUMNS])
    each = rows.select(F.col("_extracted_at").alias("extracted_at"), F.explode(values).alias("v")).select("extracted_at", "v.*")
    ranks = [(k + 0.5) / RANKS for k in range(RANKS)]
    return each.groupBy("extracted_at", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("value").alias("value_count"),
        F.percentile_approx("value", ranks, ACCURACY).alias("at_ranks"),
    )


def _share(values: Column, limit: Column) -> Column:
    """The share of a load's values at or below a number."""
    return F.size(F.filter(values, lambda value: value <= limit)) / F.lit(float(RANKS))


def drift_report(summaries: DataFrame) -> DataFrame:
    """Every load and column beside the newest older load that has values there.

    ``distance`` is the largest difference between the two loads' shares of values up to any number. The window
    holds one row per load.
    """
    older = Window.partitionBy("column_name").orderBy("extracted_at").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.when(F.col("value_count") > 0, F.struct("extracted_at", "value_count", "at_ranks"))
    paired = summaries.withColumn("previous", F.last(filled, ignorenulls=True).over(older))
    before, now = F.col("previous.at_ranks"), F.col("at_ranks")
    gaps = F.transform(F.array_union(before, now), lambda limit: F.abs(_share(before, limit) - _share(now, limit)))
    counts = F.lit(1) / F.nullif("value_count", F.lit(0)) + F.lit(1) / F.col("previous.value_count")
    report = paired.withColumn("distance", F.when(F.col("value_count") > 0, F.array_max(gaps)))
    return report.select(
        "extracted_at", "column_name", "row_count", "value_count",
        F.col("previous.extracted_at").alias("previous_at"), F.col("previous.value_count").alias("previous_count"), "distance",
        F.coalesce(F.col("distance") > TOLERATED + CHANCE * F.sqrt(counts), F.lit(False)).alias("drifted"),
    )


def warn_of_drift(report: DataFrame) -> None:
    """Log the drifted columns of each load; nothing is stopped."""
    for row in report.where("drifted").select("extracted_at", "column_name", "distance").toLocalIterator():
        log.warning("load %s: %s differs from the load before by %.3f", *row)
