"""The page fetch log: one row per HTTP request (run_id, page, requested_at, status, body).

A 200 response's body is a JSON envelope: the record list in `data` and paging
details in `pagination` (total_pages, limit, current_page, next_url). Each
element of `data` is read as its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import latest_per_key, with_column_once

# Fixed schema the envelopes are read with.
ENVELOPE_SCHEMA = (
    "struct<data: array<variant>, pagination: struct<total: bigint, limit: bigint, offset: bigint, "
    "total_pages: bigint, current_page: bigint, next_url: string>>"
)
FETCH_LOG_COLUMNS = ("run_id", "page", "requested_at", "status", "body")
OK = 200


def parse_envelope(body: Column) -> Column:
    """The envelope struct of a response body (fields NULL when absent)."""
    return F.from_json(body, ENVELOPE_SCHEMA)


def has_next(envelope: Column) -> Column:
    """True when the envelope names a next page (a non-empty next_url)."""
    return F.coalesce(F.length(envelope["pagination"]["next_url"]) > 0, F.lit(False))


def successes(fetch_log: DataFrame) -> DataFrame:
    """Status-200 responses, every fetch kept."""
    return fetch_log.select(*FETCH_LOG_COLUMNS).where(F.col("status") == OK)


def latest_successes(fetch_log: DataFrame) -> DataFrame:
    """Per run and page, the status-200 response with the latest requested_at."""
    return latest_per_key(successes(fetch_log), ["run_id", "page"], [F.col("requested_at").desc()], tie_breakers=[])


def walk_pages(pages: DataFrame, max_pages: int = 0) -> DataFrame:
    """Pages a sequential reader visits: ascending page number, stopping after the first
    page without a next page, or after `max_pages` pages when it is positive.

    `pages` holds one answered page per (run_id, page) with an `envelope` column.
    The stop and cap points are per-run aggregates. They have one row per run and are sent to
    every task, so page bodies aren't shuffled on a run id that all of them may share.
    """
    stops = pages.where(~has_next(F.col("envelope"))).groupBy("run_id").agg(F.min("page").alias("stop_page"))
    walked = pages.join(F.broadcast(stops), "run_id", "left")
    limit = F.col("stop_page")
    if max_pages and max_pages > 0:
        # a rank filter plans as a partial top-k before the shuffle
        rank = F.row_number().over(Window.partitionBy("run_id").orderBy("page"))
        caps = (
            pages.select("run_id", "page")
            .withColumn("__rank", rank)
            .where(F.col("__rank") <= max_pages)
            .groupBy("run_id")
            .agg(F.max("page").alias("cap_page"))
        )
        walked = walked.join(F.broadcast(caps), "run_id", "left")
        limit = F.least(F.col("stop_page"), F.col("cap_page"))
    return walked.where(limit.isNull() | (F.col("page") <= limit)).drop("stop_page", "cap_page")


def unnest_records(
    pages: DataFrame, keep: tuple[str, ...] = ("run_id", "page"), keep_empty: bool = False
) -> DataFrame:
    """One row per element of each envelope's data: pos (0-based) and record as JSON text.

    The text is compact, with sorted keys; a bare string keeps its quotes and a
    JSON null gives 'null'. With `keep_empty`, an envelope without elements gives
    one row whose pos and record are NULL.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    record = F.when(F.col("pos").isNotNull(), F.coalesce(F.to_json("element"), F.lit("null")))
    return pages.select(*keep, explode(F.col("envelope")["data"]).alias("pos", "element")).select(
        *keep, "pos", record.alias("record")
    )


def answered_pages(fetch_log: DataFrame) -> DataFrame:
    """Latest status-200 response per run and page, with its parsed envelope."""
    return with_column_once(latest_successes(fetch_log), "envelope", parse_envelope(F.col("body")))


def extract_records(fetch_log: DataFrame, run_id: Column | str | None = None, max_pages: int = 0) -> DataFrame:
    """Records a paged read of one run yields (all runs when run_id is None)."""
    log = fetch_log
    if run_id is not None:
        target = F.lit(run_id) if isinstance(run_id, str) else run_id
        log = fetch_log.where(F.col("run_id") == target)
    return unnest_records(walk_pages(answered_pages(log), max_pages))
