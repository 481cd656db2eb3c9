"""Run identity: one UTC instant per load, also used as the archive folder name."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Run id format: the run's UTC instant to the second, e.g. 20240102T030405Z.
RUN_ID_PATTERN = "yyyyMMdd'T'HHmmss'Z'"
_PY_RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


def format_run_id(ts: Column) -> Column:
    """Run id of a zoneless UTC timestamp column."""
    return F.date_format(ts, RUN_ID_PATTERN)


def run_id_of(instant: datetime) -> str:
    """Run id of a Python datetime (naive values are taken as UTC)."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    return instant.strftime(_PY_RUN_ID_FORMAT)


def parse_run_id(run_id: str) -> datetime:
    """The zoneless UTC instant a run id names."""
    return datetime.strptime(run_id, _PY_RUN_ID_FORMAT)


def utc_now() -> datetime:
    """The current instant as zoneless UTC, truncated to the second."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def ntz_literal(instant: datetime) -> Column:
    """A zoneless timestamp literal that does not depend on any time-zone setting."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
