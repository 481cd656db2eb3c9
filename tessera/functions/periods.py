"""Historical period of an artwork from its start year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period labels (output data, kept in the collection's language), each with the
# first year that no longer belongs to it; a year equal to a bound opens the next period.
HISTORICAL_PERIODS = (
    (0, "Antes de Cristo"),
    (1400, "Medieval e Anterior"),
    (1600, "Renascimento"),
    (1800, "Barroco e Iluminismo"),
    (1900, "Século XIX"),
    (1945, "Início Século XX"),
    (2000, "Pós-Guerra e Contemporâneo"),
)
# Label for years at or after the last bound.
LATEST_PERIOD = "Século XXI"
# Label for a missing year.
UNKNOWN_PERIOD = "Período Desconhecido"


def bucket_period(year: Column) -> Column:
    """Map a year (NULL allowed) to its period label; never NULL."""
    expr = F.when(year.isNull(), F.lit(UNKNOWN_PERIOD))
    for bound, label in HISTORICAL_PERIODS:
        expr = expr.when(year < bound, F.lit(label))
    return expr.otherwise(F.lit(LATEST_PERIOD))


def decade(year: Column) -> Column:
    """Largest multiple of 10 not above the year: 1889 -> 1880, -5 -> -10."""
    return (F.floor(year / 10) * 10).cast("int")
