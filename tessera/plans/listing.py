"""What the source lists: the pages of completed runs, and artworks it no longer has.

Input is a log of answers with one row per request (run_id, page, attempt, status, body).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.json import parse_object, same_value_text
from tessera.operators.dedup import latest_per_key, with_column_once
from tessera.sources.pages import OK, has_next, parse_envelope, unnest_records
from tessera.sources.records import object_lines, with_present_id


NOT_FOUND = 404


def completed_run_pages(responses: DataFrame) -> DataFrame:
    """The pages (run_id, page, envelope) of every run whose pages all had a usable answer.

    Usable is a 200 with a JSON object. A run's pages end with the first one that names no next page,
    or with its last; a page without a usable answer before that makes the run a failed one. A page that was
    not found each time it was asked for doesn't exist.
    """
    usable = responses.where((F.col("status") == OK) & parse_object(F.col("body")).isNotNull())
    answers = latest_per_key(usable.select("run_id", "page", "attempt", "body"), ["run_id", "page"], [F.col("attempt").asc()])
    answers = with_column_once(answers, "envelope", parse_envelope(F.col("body"))).drop("body", "attempt")
    ends = answers.where(~has_next(F.col("envelope"))).groupBy("run_id").agg(F.min("page").alias("end_page"))
    asked = responses.where(F.col("status") != NOT_FOUND).select("run_id", "page").distinct()
    answered = answers.select("run_id", "page", F.lit(True).alias("answered"))
    # one row per run: small enough for every task, whatever the number of records
    runs = (
        asked.join(answered, ["run_id", "page"], "left")
        .join(F.broadcast(ends), "run_id", "left")
        .where(F.col("end_page").isNull() | (F.col("page") <= F.col("end_page")))
        .groupBy("run_id")
        .agg(F.max("page").alias("last_page"), F.bool_and(F.coalesce("answered", F.lit(False))).alias("completed"))
        .where("completed")
    )
    return answers.join(F.broadcast(runs), "run_id").where(F.col("page") <= F.col("last_page"))


def completed_run_records(responses: DataFrame) -> DataFrame:
    """The records of completed runs: run_id, page, pos (from 0 within the page) and record."""
    return unnest_records(completed_run_pages(responses))


def withdrawn_artworks(responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Ids that an earlier completed run lists and the newest one doesn't: id, last_run_id, stored.

    ``stored`` tells whether bronze, which never deletes, still has the artwork.
    """
    pages = completed_run_pages(responses)
    listed = with_present_id(object_lines(unnest_records(pages))).where(F.col("id").isNotNull())
    last = listed.groupBy("id").agg(F.max("run_id").alias("last_run_id")).checkpoint()
    newest = pages.agg(F.max("run_id")).first()[0]
    known = bronze.select("id").where(F.col("id").isNotNull()).distinct().withColumn("stored", F.lit(True))
    gone = last.where(F.col("last_run_id") < F.lit(newest))
    return gone.join(known, "id", "left").select("id", "last_run_id", F.coalesce("stored", F.lit(False)).alias("stored"))


def archive_audit(responses: DataFrame, archive: DataFrame) -> DataFrame:
    """What each completed run received beside what its archive holds: run_id, received, archived, matched,
    missing, surplus and lost_pages (pages none of whose records were archived).

    Records and lines of equal value pair up one to one. Both sides are counted per digest of their
    value before they meet, so a record repeated many times is one row.
    """
    digest = F.md5(same_value_text(F.col("record"))).alias("digest")
    received = (
        unnest_records(completed_run_pages(responses)).groupBy("run_id", "page", digest).agg(F.count(F.lit(1)).alias("n"))
    ).checkpoint()
    archived = archive.groupBy("run_id", digest).agg(F.count(F.lit(1)).alias("lines")).checkpoint()
    records = received.groupBy("run_id", "digest").agg(F.sum("n").alias("records"))
    # unreadable lines have no digest and pair with nothing
    pairs = records.join(archived, ["run_id", "digest"], "full").na.fill(0, ["records", "lines"])
    runs = pairs.groupBy("run_id").agg(
        F.sum("records").alias("received"), F.sum("lines").alias("archived"), F.sum(F.least("records", "lines")).alias("matched")
    )
    found = received.join(archived, ["run_id", "digest"], "left").groupBy("run_id", "page").agg(F.count("lines").alias("found"))
    lost = found.groupBy("run_id").agg(F.count_if(F.col("found") == 0).cast("long").alias("lost_pages"))
    return runs.join(lost, "run_id", "left").select(
        "run_id",
        "received",
        "archived",
        "matched",
        (F.col("received") - F.col("matched")).alias("missing"),
        (F.col("archived") - F.col("matched")).alias("surplus"),
        F.coalesce("lost_pages", F.lit(0).cast("long")).alias("lost_pages"),
    )
