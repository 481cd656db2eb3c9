"""Runnable jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the stored tables
(api_pages, raw_records, raw_artworks as Parquet) and returns its result as a
DataFrame. Jobs that write (snapshots, tables) do so in a fresh work folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.runs import ntz_literal, parse_run_id
from tessera.operators import quality
from tessera.operators.aggregates import largest_first
from tessera.plans import analytics, archive, catalogue, classifier, drift, extract, fetch, free_records, gold, listing, profiling, silver, trailing, transform
from tessera.plans.warehouse import BRONZE_TABLE, Warehouse
from tessera.session import ensure_checkpoint_dir, work_area
from tessera.streaming import continuous, medallion
from tessera.streaming.sources import run_available, stream_table
from tessera.sources.pages import extract_records
from tessera.sources.tables import BRONZE, FETCH_LOG, RECORD_ARCHIVE, TRANSCRIBED, read_for_parsing, read_table, table_path

# Fields a field-limited source request asks for.
FIELD_SELECTION = ("id", "title", "artist_title", "date_start")


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BRONZE)


def _silver(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    return silver.silver_artworks(_bronze(spark, tables_dir), columns)


def _all_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze together with the artworks typed from inventory cards."""
    return _bronze(spark, tables_dir).unionByName(read_table(spark, tables_dir, TRANSCRIBED), allowMissingColumns=True)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse of its own for one job run: a fresh folder and run-specific namespace names."""
    root = work_area(spark, job)
    return Warehouse(spark, root, prefix=f"{job}_{root.rsplit('-', 1)[-1]}_")


# silver and gold: each job writes its table, replaced in full, and reads it back in order


def silver_artworks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as a table, replaced in full, and read back."""
    wh = _warehouse(spark, "silver_artworks")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return transform.build_silver(wh)


def gold_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per type: count, share of all artworks, public-domain count, mean colorfulness; largest first."""
    summary = gold.gold_by_type(_silver(spark, tables_dir, gold.TYPE_INPUTS))
    return _warehouse(spark, "gold_by_type").replace_table(summary, "gold", "gold_artworks_by_type").orderBy(*largest_first("total_artworks", "artwork_type"))


def gold_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per historical period: count, share, year range, public-domain count, mean colorfulness."""
    summary = gold.gold_by_period(_silver(spark, tables_dir, gold.PERIOD_INPUTS))
    return _warehouse(spark, "gold_by_period").replace_table(summary, "gold", "gold_artworks_by_period").orderBy(F.col("earliest_year").asc_nulls_last(), "historical_period")


def gold_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per department: count, share, distinct artists, on view, public domain, mean colorfulness."""
    summary = gold.gold_by_department(_silver(spark, tables_dir, gold.DEPARTMENT_INPUTS))
    return _warehouse(spark, "gold_by_department").replace_table(summary, "gold", "gold_artworks_by_department").orderBy(*largest_first("total_artworks", "department"))


def gold_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 artists with most artworks (the unknown artist competes), with departments, types and years."""
    summary = gold.gold_top_artists(_silver(spark, tables_dir, gold.ARTIST_INPUTS))
    return _warehouse(spark, "gold_top_artists").replace_table(summary, "gold", "gold_top_artists").orderBy(*largest_first("total_artworks", "artist"))


def bronze_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fixed 21-column view over the stored bronze table."""
    wh = _warehouse(spark, "bronze_view")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return transform.bronze_view(wh)


def transform_and_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver and gold tables from the stored bronze table and report the checks."""
    wh = _warehouse(spark, "transform_and_check")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return transform.transform_and_check(wh)


# checks


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared checks once silver and gold are built; failures are reported and logged, never raised."""
    wh = _warehouse(spark, "quality_report")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return transform.transform_and_check(wh)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze ids stored on more than one row, with their row counts."""
    return quality.duplicated_values(_bronze(spark, tables_dir), "id")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose id is NULL, with their load instant, source, title and artist."""
    rows = quality.null_rows(_bronze(spark, tables_dir), "id")
    return rows.select(rows["_extracted_at"].cast("timestamp_ntz").alias("_extracted_at"), "_source", "title", "artist_title")


# the record archive


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, tables_dir, RECORD_ARCHIVE)


def bronze_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every archived batch in run order onto the stored bronze table; the appended rows."""
    wh = _warehouse(spark, "bronze_incremental_load")
    wh.adopt_bronze(table_path(tables_dir, BRONZE))
    return archive.load_archive(wh, _archive(spark, tables_dir), quarantine_location=f"{wh.root}/quarantine").rows()


def snapshot_replay_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild bronze from the archive alone, batch by batch in run order; the rebuilt table."""
    wh = _warehouse(spark, "snapshot_replay_rebuild")
    archive.load_archive(wh, _archive(spark, tables_dir), quarantine_location=f"{wh.root}/quarantine")
    if not wh.bronze_exists():
        return spark.createDataFrame([], "_extracted_at timestamp_ntz, _source string")
    return wh.bronze()


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received, inserted and running bronze total per archived batch, loading in run order."""
    return archive.load_counts(_archive(spark, tables_dir), _bronze(spark, tables_dir))


def anti_join_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines whose id text is not among the stored bronze ids (null ids always kept)."""
    return archive.anti_join_new_records(_archive(spark, tables_dir), _bronze(spark, tables_dir))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest archived line of every id across all runs."""
    return archive.newest_versions(_archive(spark, tables_dir))


def discover_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level record key in the archive with how often it occurs and is null."""
    return archive.archive_keys(_archive(spark, tables_dir))


def evolve_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add archived keys missing from the stored bronze table as string columns (catalog only)."""
    wh = _warehouse(spark, "evolve_schema")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return archive.evolve_columns(wh, _archive(spark, tables_dir))


def align_records_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived object line as an all-string bronze row (stored columns plus new keys)."""
    return archive.align_archive(_archive(spark, tables_dir), _bronze(spark, tables_dir).columns)


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not JSON objects, written apart from the valid ones and read back."""
    wh = _warehouse(spark, "record_quarantine")
    return archive.write_quarantine(_archive(spark, tables_dir), f"{wh.root}/quarantine")


# the page fetch log and extraction


def _fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_for_parsing(spark, tables_dir, FETCH_LOG)


def withdrawn_artworks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks the source has stopped listing, with the last run that listed them."""
    ensure_checkpoint_dir(spark)
    responses = read_for_parsing(spark, tables_dir, "source_responses")
    return listing.withdrawn_artworks(responses, _bronze(spark, tables_dir))


def fetch_archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the records received from the source beside the archived lines: lost pages, missing and surplus ones."""
    ensure_checkpoint_dir(spark)
    responses = read_for_parsing(spark, tables_dir, "source_responses")
    return listing.archive_audit(responses, read_table(spark, tables_dir, "source_archive"))


def paged_extract(spark: SparkSession, tables_dir: str, run_id: str | None = None, max_pages: int = 0) -> DataFrame:
    """Records of one run (default the newest) read page by page until the last page."""
    log = _fetch_log(spark, tables_dir)
    target = run_id if run_id is not None else extract.newest_run_id(log)
    return extract_records(log, target, max_pages)


def paged_source_limit(spark: SparkSession, tables_dir: str, max_pages: int = 3) -> DataFrame:
    """Every run's records, reading at most max_pages answered pages per run."""
    return extract_records(_fetch_log(spark, tables_dir), None, max_pages)


def paged_source_fields(spark: SparkSession, tables_dir: str, fields: tuple[str, ...] = FIELD_SELECTION) -> DataFrame:
    """The newest run's records reduced to the requested fields."""
    return fetch.restrict_fields(paged_extract(spark, tables_dir), fields)


def paged_source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and page: attempts, latest status, any success and the latest successful body."""
    return fetch.page_outcomes(_fetch_log(spark, tables_dir))


def envelope_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every successful response, repeated fetches and stopped runs included."""
    return fetch.all_envelope_records(_fetch_log(spark, tables_dir))


def extract_resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: progress, whether it finished, and the page a restarted run must fetch first."""
    return fetch.resume_points(_fetch_log(spark, tables_dir))


def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct pages and first and last request time per run and status."""
    return fetch.attempt_summary(_fetch_log(spark, tables_dir))


def page_envelope_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paging rules broken by each run's latest successful envelopes, one row per broken rule."""
    return fetch.envelope_violations(_fetch_log(spark, tables_dir))


def restart_page_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records added, removed or changed between the first and last successful fetch of a page."""
    return fetch.refetch_changes(_fetch_log(spark, tables_dir))


def raw_snapshot_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the newest run's batch as JSON lines in a folder named by its run id; read it back."""
    wh = _warehouse(spark, "raw_snapshot_sink")
    log = _fetch_log(spark, tables_dir)
    run = extract.newest_run_id(log)
    return extract.archive_run(log, f"{wh.root}/snapshots", run)


def extract_and_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the newest run, archive it and append unseen records to the stored bronze table."""
    wh = _warehouse(spark, "extract_and_load")
    wh.adopt_bronze(table_path(tables_dir, BRONZE))
    return extract.extract_and_load(wh, _fetch_log(spark, tables_dir))


def medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh on top of the stored bronze table; row counts of every output."""
    wh = _warehouse(spark, "medallion_refresh")
    wh.adopt_bronze(table_path(tables_dir, BRONZE))
    return extract.medallion_refresh(wh, _fetch_log(spark, tables_dir))


# analyses over silver

# Instant of the as-of views: silver as it stood at the start of 2025.
AS_OF = datetime(2025, 1, 1)


def department_period_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per department and period with the period's share within the department."""
    return analytics.department_period_matrix(_silver(spark, tables_dir, analytics.MATRIX_INPUTS))


def top_artists_per_department(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Artists of each department ranked by artworks; every artist with rank <= k, ties kept."""
    return analytics.top_artists_per_department(_silver(spark, tables_dir, analytics.RANKING_INPUTS), k)


def type_share_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artwork types within each period: counts, share of the period, mean colorfulness."""
    return analytics.type_share_by_period(_silver(spark, tables_dir, analytics.TYPE_PERIOD_INPUTS))


def works_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per decade of the start year with on-view, public-domain and mean colorfulness."""
    return analytics.works_per_decade(_silver(spark, tables_dir, analytics.DECADE_INPUTS))


def term_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject term: artworks carrying it and departments among them."""
    return analytics.term_title_counts(_silver(spark, tables_dir, analytics.TERM_INPUTS))


def cross_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of artworks with equal title (any case), artist, years and medium under several ids."""
    return analytics.cross_id_duplicates(_silver(spark, tables_dir, analytics.TWIN_INPUTS))


def near_duplicate_artworks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks and inventory cards that describe the same object as another one, paired with its smallest id."""
    ensure_checkpoint_dir(spark)
    rows = silver.silver_artworks(_all_records(spark, tables_dir), catalogue.MATCH_INPUTS)
    return catalogue.near_duplicate_artworks(rows.checkpoint())


def merged_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per object from bronze and the inventory cards, written as a table of its own."""
    wh = _warehouse(spark, "merged_catalogue")
    rows = silver.silver_artworks(_all_records(spark, tables_dir), ("id", *catalogue.MERGED_COLUMNS))
    return wh.replace_table(catalogue.merged_catalogue(rows), "gold", "merged_catalogue")


def works_by_place_of_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks per place of origin: share, departments, year range, on view, public domain, mean colorfulness."""
    return analytics.works_by_place_of_origin(_silver(spark, tables_dir, analytics.PLACE_INPUTS))


def catalogue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department and descriptive field, how many artworks lack the field and what share that is."""
    return analytics.catalogue_completeness(_silver(spark, tables_dir, ("department_title", *analytics.CATALOGUE_FIELDS)))


def approx_distinct_artists_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct artists per department (HyperLogLog++), with exact artwork counts."""
    return analytics.approx_distinct_artists_by_department(_silver(spark, tables_dir, analytics.RANKING_INPUTS))


def approx_colorfulness_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of colorfulness per artwork type."""
    return analytics.approx_colorfulness_quantiles_by_type(_silver(spark, tables_dir, analytics.COLOR_INPUTS))


def approx_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists holding at least one percent of attributed artworks, with their share."""
    return analytics.frequent_artists(_silver(spark, tables_dir, ("artist_title",)))


def sampled_gold_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period split from a ten percent per-row sample of silver, scaled up; a preview for large collections."""
    return analytics.sampled_gold_by_period(_silver(spark, tables_dir, ("historical_period",)))


def silver_as_of_run(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Silver as it stood after the last load at or before `as_of`."""
    return analytics.silver_as_of(_bronze(spark, tables_dir), as_of)


def gold_department_delta(spark: SparkSession, tables_dir: str, before: datetime = AS_OF) -> DataFrame:
    """Department split at `before` and at the newest load, with the change and on-view counts."""
    return analytics.department_delta(_bronze(spark, tables_dir), before)


# bronze profiles and maintenance


def gallery_on_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artworks on view per gallery from each id's newest bronze row, and how many lack an image."""
    return profiling.gallery_on_view_counts(_bronze(spark, tables_dir))


def load_history_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load instant: rows, distinct and first-seen ids, empty and missing ids."""
    return profiling.load_history(_bronze(spark, tables_dir))


def stage_loss_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row accounted for on its way to silver, and values the cleaning nulled or defaulted."""
    return profiling.stage_loss(_bronze(spark, tables_dir))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and filled rows of every bronze column, in one pass."""
    return profiling.field_fill_rates(_bronze(spark, tables_dir))


def unparsable_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trimmed values silver cannot read as a year, number or flag, with their frequency."""
    return profiling.unparsable_values(_bronze(spark, tables_dir))


def artist_id_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist names stored under more than one artist id."""
    return profiling.artist_id_name_conflicts(_bronze(spark, tables_dir))


def sanitize_text(spark: SparkSession, tables_dir: str, max_len: int = 1000) -> DataFrame:
    """Titles stripped of surrounding white space and cut to max_len characters."""
    return profiling.sanitized_titles(_bronze(spark, tables_dir), max_len)


def bronze_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite bronze keeping one copy of each repeated row; the table is repointed only when complete."""
    wh = _warehouse(spark, "bronze_exact_dedup")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    return wh.replace_table(profiling.exact_dedup(wh.bronze()), "bronze", BRONZE_TABLE)


# archive analyses


def record_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level changes between successive archived versions of each id."""
    return archive.record_change_history(_archive(spark, tables_dir))


def artwork_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived state of each artwork with the period in which it held."""
    return archive.version_history(_archive(spark, tables_dir))


def archive_replay_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What loading the whole archive a second time inserts, per batch; the newest run's pages are part of it."""
    wh = _warehouse(spark, "archive_replay")
    wh.adopt_bronze(table_path(tables_dir, BRONZE))
    lines = _archive(spark, tables_dir).select(*archive.ARCHIVE_COLUMNS)
    log = _fetch_log(spark, tables_dir)
    run = extract.newest_run_id(log)
    if run is not None:
        snapshot = extract.archive_run(log, f"{wh.root}/snapshots", run)
        instant = ntz_literal(parse_run_id(run)).alias("extracted_at")
        lines = lines.unionByName(snapshot.select("run_id", instant, "pos", "record"))
    return archive.replay_counts(wh, lines)


def schema_drift_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run carrying each record key, and how many runs do."""
    return archive.schema_drift(_archive(spark, tables_dir))


def in_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids sent on more than one line of a run, and how many distinct versions those lines hold."""
    return archive.in_batch_duplicates(_archive(spark, tables_dir))


def run_snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived run: lines, invalid lines, id forms, distinct ids and ids not yet in bronze."""
    return archive.run_summary(_archive(spark, tables_dir), _bronze(spark, tables_dir))


def approx_distinct_ids_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct ids per archived run (HyperLogLog++), with exact line counts."""
    return archive.approx_distinct_ids_by_run(_archive(spark, tables_dir))


def approx_distinct_artworks_trailing_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run, the estimated distinct artworks per department over it and the eleven runs before it."""
    wh = _warehouse(spark, "trailing_runs")
    summaries = wh.replace_table(trailing.run_summaries(_archive(spark, tables_dir)), "gold", "run_summaries")
    return trailing.trailing_artworks(summaries)


def load_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the years and colorfulness of each load differ from the load before; drift is logged, never raised."""
    wh = _warehouse(spark, "load_drift_report")
    summaries = wh.replace_table(drift.load_summaries(_bronze(spark, tables_dir)), "gold", "load_summaries")
    report = wh.replace_table(drift.drift_report(summaries), "gold", "load_drift")
    drift.warn_of_drift(report)
    return report


def record_path_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived records kept whole in one column, and every nested path in them with its types."""
    wh = _warehouse(spark, "record_path_profile")
    return free_records.path_profile(free_records.keep_records(wh, _archive(spark, tables_dir)))


def silver_merge_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from bronze, then every archived version merged in by id: newer versions update, new ids insert."""
    wh = _warehouse(spark, "silver_merge_from_snapshots")
    return archive.merge_archive_into_silver(wh, _bronze(spark, tables_dir), _archive(spark, tables_dir))


def artwork_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted artwork type, with its probability, for silver artworks that have none."""
    return classifier.predict_missing_types(_silver(spark, tables_dir, ("id", classifier.LABEL, *classifier.FEATURE_FIELDS)))


# streams over the stored tables, run over everything available


def _stream_job(spark: SparkSession, job: str) -> tuple[Warehouse, str]:
    wh = _warehouse(spark, job)
    return wh, f"{wh.root}/checkpoints"


def stream_page_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each page's latest successful fetch, maintained from the fetch log as a stream."""
    wh, checkpoints = _stream_job(spark, "stream_page_extract")
    out = f"{wh.root}/page_records"
    run_available(continuous.start_page_records(stream_table(spark, tables_dir, FETCH_LOG), out), f"{checkpoints}/pages")
    return continuous.page_records(spark, out)


def stream_snapshot_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines appended to per-run folders by a stream, exactly once, read back."""
    wh, checkpoints = _stream_job(spark, "stream_snapshot_archive")
    out = f"{wh.root}/archive"
    run_available(continuous.start_archive(stream_table(spark, tables_dir, RECORD_ARCHIVE), out), f"{checkpoints}/archive")
    return continuous.archived_lines(spark, out)


def stream_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arriving archive lines add to the stored bronze table, as if loaded in run order."""
    wh, checkpoints = _stream_job(spark, "stream_bronze_load")
    wh.attach_bronze(table_path(tables_dir, BRONZE))
    out = f"{wh.root}/staged"
    run_available(continuous.start_staging(stream_table(spark, tables_dir, RECORD_ARCHIVE), out), f"{checkpoints}/staging")
    return continuous.arrived_rows(wh, out)


def stream_silver_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver kept current from arriving archive lines: the newest version per id wins."""
    wh, checkpoints = _stream_job(spark, "stream_silver_latest")
    run_available(
        continuous.start_silver_upkeep(stream_table(spark, tables_dir, RECORD_ARCHIVE), wh), f"{checkpoints}/silver"
    )
    return continuous.current_silver(wh)


def stream_gold_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The by-type summary republished as bronze rows arrive."""
    wh, checkpoints = _stream_job(spark, "stream_gold_by_type")
    run_available(continuous.start_gold_by_type_upkeep(stream_table(spark, tables_dir, BRONZE), wh), f"{checkpoints}/gold")
    return continuous.published_gold_by_type(wh)


def stream_run_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-run line, object-line and distinct-id counts from the archive stream."""
    wh, checkpoints = _stream_job(spark, "stream_run_line_counts")
    lines = stream_table(spark, tables_dir, RECORD_ARCHIVE)
    run_available(continuous.start_line_counts(lines, wh), f"{checkpoints}/lines")
    run_available(continuous.start_distinct_ids(lines, wh), f"{checkpoints}/ids")
    return continuous.run_line_counts(wh)


def stream_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and pages per run in ten-minute windows, from the fetch log stream."""
    wh, checkpoints = _stream_job(spark, "stream_fetch_health")
    run_available(continuous.start_fetch_health(stream_table(spark, tables_dir, FETCH_LOG), wh), f"{checkpoints}/health")
    return continuous.fetch_health(wh)


def stream_medallion_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and all gold tables kept current while archive lines arrive; rows and artworks of each."""
    wh, checkpoints = _stream_job(spark, "stream_medallion_refresh")
    medallion.start_tables(wh, table_path(tables_dir, BRONZE))
    run_available(medallion.start_refresh(stream_table(spark, tables_dir, RECORD_ARCHIVE), wh), f"{checkpoints}/refresh")
    return medallion.table_counts(wh)


def id_format_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per form of the bronze id, with distinct ids and an example of each form."""
    return profiling.id_format_anomalies(_bronze(spark, tables_dir))


def stored_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored on several bronze rows whose payloads differ, with loads and first and last load."""
    return profiling.stored_version_conflicts(_bronze(spark, tables_dir))
