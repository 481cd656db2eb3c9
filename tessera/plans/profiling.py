"""Profiles and maintenance of the stored bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import (
    NUMERAL_PATTERN,
    is_flag_literal,
    parse_flag,
    parse_measure,
    parse_year,
    share_pct,
    year_in_range,
)
from tessera.functions.runs import format_run_id
from tessera.functions.text import blank_to_null, is_blank, sanitize_text, strip_spaces
from tessera.operators.aggregates import count_rows
from tessera.operators.dedup import distinct_with_copies
from tessera.plans.silver import BRONZE_VIEW_COLUMNS, newest_per_id

YEAR_COLUMNS = ("date_start", "date_end")
MEASURE_COLUMNS = ("colorfulness",)
FLAG_COLUMNS = ("is_public_domain", "is_on_view")

# Columns whose values the silver rules may null or default, and those of the gallery counts, in tie order.
CLEANED_COLUMNS = (*YEAR_COLUMNS, *FLAG_COLUMNS, *MEASURE_COLUMNS)
GALLERY_COLUMNS = ("is_on_view", "gallery_title", "image_id")


def gallery_on_view_counts(bronze: DataFrame) -> DataFrame:
    """Artworks on view per gallery ('' and NULL together as NULL), and how many lack an image."""
    on_view = newest_per_id(bronze.select("id", "_extracted_at", *GALLERY_COLUMNS)).where(parse_flag(F.col("is_on_view")))
    return on_view.groupBy(blank_to_null(F.col("gallery_title")).alias("gallery_title")).agg(
        count_rows("on_view"), F.count_if(blank_to_null(F.col("image_id")).isNull()).cast("long").alias("without_image")
    )


def load_history(bronze: DataFrame) -> DataFrame:
    """Per load instant: rows, distinct ids, first-seen ids, empty and missing ids."""
    firsts = (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("_extracted_at").alias("_extracted_at"))
        .groupBy("_extracted_at")
        .agg(count_rows("new_ids"))
    )
    loads = bronze.groupBy("_extracted_at").agg(
        count_rows("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("id") == "").cast("long").alias("empty_ids"),
        F.count_if(F.col("id").isNull()).cast("long").alias("null_ids"),
    )
    return loads.join(firsts, "_extracted_at", "left").select(
        format_run_id(F.col("_extracted_at")).alias("run_id"),
        F.col("_extracted_at").cast("timestamp_ntz").alias("extracted_at"),
        "rows",
        "distinct_ids",
        F.coalesce("new_ids", F.lit(0).cast("long")).alias("new_ids"),
        "empty_ids",
        "null_ids",
    )


def stage_loss(bronze: DataFrame) -> DataFrame:
    """One row accounting for every bronze row on its way to silver and for nulled or defaulted values."""
    kept = newest_per_id(bronze.select("id", "_extracted_at", *CLEANED_COLUMNS))

    def nulled(raw: str, parsed) -> F.Column:
        return F.count_if(blank_to_null(F.col(raw)).isNotNull() & parsed.isNull()).cast("long")

    def odd_flag(raw: str) -> F.Column:
        return blank_to_null(F.col(raw)).isNotNull() & ~is_flag_literal(F.col(raw))

    start = year_in_range(parse_year(F.col("date_start")))
    end = year_in_range(parse_year(F.col("date_end")))
    per_kept = kept.agg(
        count_rows("silver_rows"),
        nulled("date_start", start).alias("start_year_nulled"),
        nulled("date_end", end).alias("end_year_nulled"),
        nulled("colorfulness", parse_measure(F.col("colorfulness"))).alias("colorfulness_nulled"),
        F.count_if(odd_flag("is_public_domain") | odd_flag("is_on_view")).cast("long").alias("flags_defaulted"),
    )
    totals = bronze.agg(
        F.struct(count_rows("bronze_rows"), F.count_if(F.col("id").isNull()).cast("long").alias("null_id_rows"))
    ).scalar()
    bronze_rows = totals["bronze_rows"]
    null_id_rows = totals["null_id_rows"]
    return per_kept.select(
        bronze_rows.alias("bronze_rows"),
        null_id_rows.alias("null_id_rows"),
        (bronze_rows - null_id_rows - F.col("silver_rows")).alias("superseded_rows"),
        "silver_rows",
        "start_year_nulled",
        "end_year_nulled",
        "colorfulness_nulled",
        "flags_defaulted",
    )


def field_fill_rates(bronze: DataFrame) -> DataFrame:
    """Per column (except _extracted_at): NULL, blank and filled rows, in one pass over the table."""
    columns = [c for c in bronze.columns if c != "_extracted_at"]
    counts = []
    for i, c in enumerate(columns):
        col = F.col(c).cast("string")
        counts += [
            F.count_if(col.isNull()).cast("long").alias(f"n{i}"),
            F.count_if(is_blank(col)).cast("long").alias(f"b{i}"),
        ]
    wide = bronze.agg(count_rows("rows"), *counts)
    stacked = wide.select(
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"), F.col(f"b{i}").alias("blank_rows"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("c"),
    )
    filled = F.col("rows") - F.col("c.null_rows") - F.col("c.blank_rows")
    return stacked.select(
        "c.column_name",
        "rows",
        "c.null_rows",
        "c.blank_rows",
        filled.alias("filled_rows"),
        share_pct(filled, F.col("rows")).alias("fill_pct"),
    )


def unparsable_values(bronze: DataFrame) -> DataFrame:
    """Distinct trimmed values the silver rules cannot read as a year, number or flag, with counts."""
    checked = YEAR_COLUMNS + MEASURE_COLUMNS + FLAG_COLUMNS
    long = bronze.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), strip_spaces(F.col(c)).alias("raw_value")) for c in checked])
        ).alias("v")
    ).select("v.*")
    numeric = F.col("column_name").isin(*YEAR_COLUMNS, *MEASURE_COLUMNS)
    unreadable = F.when(numeric, ~F.col("raw_value").rlike(NUMERAL_PATTERN)).otherwise(~is_flag_literal(F.col("raw_value")))
    return (
        long.where(F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & unreadable)
        .groupBy("column_name", "raw_value")
        .agg(count_rows("rows"))
    )


def artist_id_name_conflicts(bronze: DataFrame) -> DataFrame:
    """Artist names stored under more than one artist id, with the ids and row counts."""
    rows = bronze.select(
        blank_to_null(F.col("artist_title")).alias("artist_title"), blank_to_null(F.col("artist_id")).alias("artist_id")
    ).where(F.col("artist_title").isNotNull() & F.col("artist_id").isNotNull())
    return (
        rows.groupBy("artist_title")
        .agg(F.array_sort(F.collect_set("artist_id")).alias("artist_ids"), count_rows("rows"))
        .where(F.size("artist_ids") > 1)
    )


def exact_dedup(bronze: DataFrame) -> DataFrame:
    """One row per distinct stored row (NULL equal to NULL) with the number of copies."""
    return distinct_with_copies(bronze, "copies")


def sanitized_titles(bronze: DataFrame, max_len: int = 1000) -> DataFrame:
    """Titles stripped of surrounding white space and cut to max_len code points."""
    return bronze.select(
        F.col("_extracted_at").cast("timestamp_ntz").alias("_extracted_at"),
        "id",
        "title",
        sanitize_text(F.col("title"), max_len).alias("clean_title"),
    )


# Forms an artwork id takes in bronze, checked in this order; anything else is non_digit.
ID_FORMS = ("missing", "empty", "padded", "leading_zero", "canonical")
OTHER_ID_FORM = "non_digit"


def id_form(id_column: F.Column) -> F.Column:
    """The form of an id: missing, empty, padded, leading_zero, canonical or non_digit."""
    padded = id_column != F.btrim(id_column)
    return (
        F.when(id_column.isNull(), F.lit("missing"))
        .when(id_column == "", F.lit("empty"))
        .when(padded, F.lit("padded"))
        .when(id_column.rlike("^0[0-9]+$"), F.lit("leading_zero"))
        .when(id_column.rlike("^[0-9]+$"), F.lit("canonical"))
        .otherwise(F.lit(OTHER_ID_FORM))
    )


def id_format_anomalies(bronze: DataFrame) -> DataFrame:
    """Stored rows per id form, with distinct ids and the smallest id of each form.

    Only canonical digit strings match the integer ids the source sends; other
    forms never match a later record of the same artwork and pile up as copies.
    """
    return bronze.groupBy(id_form(F.col("id")).alias("id_form")).agg(
        count_rows("rows"), F.count_distinct("id").alias("distinct_ids"), F.min("id").alias("example_id")
    )


def stored_version_conflicts(bronze: DataFrame) -> DataFrame:
    """Ids stored on several rows whose payloads differ: rows, distinct versions and loads, first and last load.

    Versions compare the payload columns of the bronze view exactly.
    """
    payload = [c for c in BRONZE_VIEW_COLUMNS if c not in ("id", "_extracted_at", "_source")]
    version = F.struct(*payload)
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            count_rows("rows"),
            F.count_distinct(version).alias("distinct_versions"),
            F.count_distinct("_extracted_at").alias("loads"),
            F.min("_extracted_at").cast("timestamp_ntz").alias("first_loaded"),
            F.max("_extracted_at").cast("timestamp_ntz").alias("last_loaded"),
        )
        .where(F.col("distinct_versions") > 1)
    )
