"""Analyses of the page fetch log: outcomes, resume points, envelope rules, refetch changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import as_object, parse_json_text, present_id_text, same_value_text
from tessera.operators.dedup import latest_per_key, with_column_once
from tessera.sources.pages import (
    OK,
    FETCH_LOG_COLUMNS,
    latest_successes,
    has_next,
    parse_envelope,
    successes,
    unnest_records,
)


def page_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Per run and page: attempts, status of the latest request, whether any succeeded,
    and the body of the latest successful response."""
    ok = F.col("status") == OK
    return fetch_log.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "requested_at").alias("last_status"),
        F.max(ok).alias("ok"),
        F.max_by(F.when(ok, F.col("body")), F.when(ok, F.col("requested_at"))).alias("body"),
    )


def resume_points(fetch_log: DataFrame) -> DataFrame:
    """Per run: progress, whether it finished, and the first page a restart must fetch.

    The resume page is the smallest page at or after the run's first page with no
    status-200 response: the first page itself when it failed, otherwise the page
    after the first answered page whose successor was not answered.
    """
    log = fetch_log.select(*FETCH_LOG_COLUMNS)
    ok = F.col("status") == OK
    last_ok = (
        with_column_once(successes(log), "envelope", parse_envelope(F.col("body")))
        .select("run_id", "page", (~has_next(F.col("envelope"))).alias("is_last"))
    )
    runs = log.groupBy("run_id").agg(
        F.min("page").alias("first_page"),
        F.count_distinct(F.when(ok, F.col("page"))).alias("pages_done"),
        F.count_if(~ok).cast("long").alias("failed_requests"),
        F.max("requested_at").cast("timestamp_ntz").alias("last_requested_at"),
    )
    finished = last_ok.groupBy("run_id").agg(F.max("is_last").alias("finished"))
    answered = last_ok.select("run_id", "page").distinct()
    following = answered.select("run_id", (F.col("page") - 1).alias("page"))
    gaps = answered.join(following, ["run_id", "page"], "left_anti").select(
        "run_id", (F.col("page") + 1).alias("gap")
    )
    first_answered = answered.withColumnRenamed("page", "first_page").withColumn("first_ok", F.lit(True))
    out = (
        runs.join(finished, "run_id", "left")
        .join(first_answered, ["run_id", "first_page"], "left")
        .join(gaps, "run_id", "left")
        .where(F.col("gap").isNull() | (F.col("gap") > F.col("first_page")))
        .groupBy("run_id", "first_page", "pages_done", "failed_requests", "last_requested_at", "finished", "first_ok")
        .agg(F.min("gap").alias("first_gap"))
    )
    is_finished = F.coalesce(F.col("finished"), F.lit(False))
    resume = F.when(is_finished, F.lit(None)).when(F.col("first_ok").isNull(), F.col("first_page")).otherwise(F.col("first_gap"))
    return out.select(
        "run_id",
        "first_page",
        "pages_done",
        "failed_requests",
        "last_requested_at",
        is_finished.alias("finished"),
        resume.cast("long").alias("resume_page"),
    )


def attempt_summary(fetch_log: DataFrame) -> DataFrame:
    """Per run and status: requests, distinct pages, first and last request time."""
    return fetch_log.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("page").alias("pages"),
        F.min("requested_at").cast("timestamp_ntz").alias("first_at"),
        F.max("requested_at").cast("timestamp_ntz").alias("last_at"),
    )


def all_envelope_records(fetch_log: DataFrame) -> DataFrame:
    """Every record of every status-200 response, repeated fetches and stopped runs included."""
    pages = with_column_once(successes(fetch_log), "envelope", parse_envelope(F.col("body")))
    return unnest_records(pages, keep=("run_id", "page", "requested_at")).withColumn(
        "requested_at", F.col("requested_at").cast("timestamp_ntz")
    ).select("run_id", "page", "requested_at", "pos", "record")


def restrict_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Reduce each record object to the named keys (exact names); values are unchanged."""
    wanted = F.array(*[F.lit(f) for f in fields])
    parsed = with_column_once(records, "__obj", as_object(parse_json_text(F.col("record"))))
    reduced = F.to_json(F.map_filter(F.col("__obj"), lambda k, v: F.array_contains(wanted, k)))
    return parsed.withColumn("record", F.coalesce(reduced, F.col("record"))).drop("__obj")


# Envelope rules checked on each run's latest successful response per page.
ENVELOPE_RULES = ("not_json", "no_data", "empty_data", "no_total_pages", "page_mismatch", "short_page")


def envelope_violations(fetch_log: DataFrame) -> DataFrame:
    """One row per (run, page, broken rule) of the latest successful envelopes."""
    pages = latest_successes(fetch_log).select("run_id", "page", "body")
    pages = with_column_once(pages, "obj", as_object(parse_json_text(F.col("body"))))
    data = F.col("obj")["data"]
    pagination = F.col("obj")["pagination"]

    def field(path: str, type_: str) -> Column:
        return F.try_variant_get(pagination, path, type_)

    def missing(v: Column) -> Column:
        return v.isNull() | F.is_variant_null(v)

    items = F.try_variant_get(data, "$", "array<variant>")
    count = F.size(items)
    next_url = field("$.next_url", "string")
    checks = {
        "no_data": missing(data),
        "empty_data": items.isNotNull() & (count == 0),
        "no_total_pages": missing(field("$.total_pages", "variant")),
        "page_mismatch": F.coalesce(field("$.current_page", "bigint") != F.col("page"), F.lit(True)),
        "short_page": items.isNotNull() & (count > 0) & (count < field("$.limit", "bigint"))
        & F.coalesce(F.length(next_url) > 0, F.lit(False)),
    }
    rules = F.when(
        F.col("obj").isNull(), F.array(F.lit("not_json"))
    ).otherwise(
        F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
            lambda r: r.isNotNull(),
        )
    )
    return pages.select("run_id", "page", F.explode(rules).alias("rule"))


def refetch_changes(fetch_log: DataFrame) -> DataFrame:
    """Records that differ between the first and last successful fetch of a page in a run."""
    ok = successes(fetch_log)
    bounds = ok.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    ).where(F.col("fetches") >= 2)
    sides = ok.join(bounds, ["run_id", "page"]).select(
        "run_id",
        "page",
        "body",
        F.explode(
            F.array_distinct(
                F.array(
                    F.when(F.col("requested_at") == F.col("first_at"), F.lit("first")),
                    F.when(F.col("requested_at") == F.col("last_at"), F.lit("last")),
                )
            )
        ).alias("side"),
    ).where(F.col("side").isNotNull())
    sides = latest_per_key(sides, ["run_id", "page", "side"], [], tie_breakers=["body"])
    sides = with_column_once(sides, "envelope", parse_envelope(F.col("body")))
    elements = sides.select(
        "run_id", "page", "side", F.posexplode(F.col("envelope")["data"]).alias("pos", "element")
    )
    elements = with_column_once(elements, "obj", as_object(F.col("element")))
    elements = elements.withColumn("id", present_id_text(F.col("obj"))).where(F.col("id").isNotNull())
    elements = latest_per_key(elements, ["run_id", "page", "side", "id"], [F.col("pos").desc()], tie_breakers=[])
    elements = elements.select("run_id", "page", "side", "id", same_value_text(F.to_json("element")).alias("json"))
    first = elements.where(F.col("side") == "first").select("run_id", "page", "id", F.col("json").alias("old"))
    last = elements.where(F.col("side") == "last").select("run_id", "page", "id", F.col("json").alias("new"))
    both = first.join(last, ["run_id", "page", "id"], "full_outer")
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.col("old") != F.col("new"), F.lit("changed"))
    )
    return both.select("run_id", "page", "id", change.alias("change")).where(F.col("change").isNotNull())
