"""Analyses over silver and bronze against reference SQL; estimates against exact answers."""

import math

import pytest

from tessera import jobs
from tessera.plans import analytics_sql, archive_sql, gold

from tests.helpers import assert_matches_sql, duck_over

CASES = [
    ("department_period_matrix", analytics_sql.DEPARTMENT_PERIOD_MATRIX_SQL, ()),
    ("top_artists_per_department", analytics_sql.TOP_ARTISTS_PER_DEPARTMENT_SQL, ()),
    ("type_share_by_period", analytics_sql.TYPE_SHARE_BY_PERIOD_SQL, ()),
    ("works_per_decade", analytics_sql.WORKS_PER_DECADE_SQL, ()),
    ("term_title_counts", analytics_sql.TERM_TITLE_COUNTS_SQL, ()),
    ("cross_id_duplicates", analytics_sql.CROSS_ID_DUPLICATES_SQL, ()),
    ("gallery_on_view_counts", analytics_sql.GALLERY_ON_VIEW_COUNTS_SQL, ()),
    ("load_history_by_run", analytics_sql.LOAD_HISTORY_BY_RUN_SQL, ()),
    ("stage_loss_reconciliation", analytics_sql.STAGE_LOSS_RECONCILIATION_SQL, ()),
    ("field_fill_rates", analytics_sql.FIELD_FILL_RATES_SQL, ()),
    ("unparsable_value_counts", analytics_sql.UNPARSABLE_VALUE_COUNTS_SQL, ()),
    ("artist_id_name_conflicts", analytics_sql.ARTIST_ID_NAME_CONFLICTS_SQL, ()),
    ("sanitize_text", analytics_sql.SANITIZE_TEXT_SQL, ()),
    ("bronze_exact_dedup", analytics_sql.BRONZE_EXACT_DEDUP_SQL, ()),
    ("silver_as_of_run", analytics_sql.SILVER_AS_OF_RUN_SQL, ()),
    ("gold_department_delta", analytics_sql.GOLD_DEPARTMENT_DELTA_SQL, ()),
    ("schema_drift_by_run", archive_sql.SCHEMA_DRIFT_BY_RUN_SQL, ()),
    ("in_batch_duplicates", archive_sql.IN_BATCH_DUPLICATES_SQL, ()),
    ("run_snapshot_summary", archive_sql.RUN_SNAPSHOT_SUMMARY_SQL, ()),
    ("record_change_history", archive_sql.RECORD_CHANGE_HISTORY_SQL, ("old_value", "new_value")),
    ("id_format_anomalies", analytics_sql.ID_FORMAT_ANOMALIES_SQL, ()),
    ("stored_version_conflicts", analytics_sql.STORED_VERSION_CONFLICTS_SQL, ()),
    ("catalogue_completeness", analytics_sql.CATALOGUE_COMPLETENESS_SQL, ()),
    ("works_by_place_of_origin", analytics_sql.WORKS_BY_PLACE_OF_ORIGIN_SQL, ()),
]


@pytest.mark.parametrize("name,sql,json_columns", CASES, ids=[c[0] for c in CASES])
def test_analysis(spark, tables_dir, name, sql, json_columns):
    assert_matches_sql(getattr(jobs, name)(spark, tables_dir), sql, tables_dir, json_columns=json_columns)


def test_quality_checks_on_bronze(spark, tables_dir):
    dup = {r["id"]: r["occurrences"] for r in jobs.check_unique(spark, tables_dir).collect()}
    con = duck_over(tables_dir)
    want = dict(con.execute("SELECT id, count(*) FROM raw_artworks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1").fetchall())
    assert dup == want
    nulls = jobs.check_not_null(spark, tables_dir).count()
    assert nulls == con.execute("SELECT count(*) FROM raw_artworks WHERE id IS NULL").fetchone()[0]


def test_distinct_artist_estimates(spark, tables_dir):
    exact = {r[0]: r for r in duck_over(tables_dir).execute(analytics_sql.EXACT_ARTISTS_BY_DEPARTMENT_SQL).fetchall()}
    rows = jobs.approx_distinct_artists_by_department(spark, tables_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        want = exact[r["department"]]
        assert r["artworks"] == want[1]
        assert abs(r["artists_estimate"] - want[2]) <= 0.05 * want[2]


def test_colorfulness_quantiles(spark, sf001):
    values: dict = {}
    for r in jobs.silver_artworks(spark, sf001).where("colorfulness IS NOT NULL").collect():
        values.setdefault(r["artwork_type_title"], []).append(r["colorfulness"])

    def exact(v, q):
        v = sorted(v)
        q = min(max(q, 0.0), 1.0)
        return v[max(math.ceil(q * len(v)) - 1, 0)]

    for r in jobs.approx_colorfulness_quantiles_by_type(spark, sf001).collect():
        v = values[r["artwork_type_title"]]
        assert r["n"] == len(v)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert exact(v, q - 0.01) <= r[name] <= exact(v, q + 0.01)


def test_frequent_artists(spark, sf001):
    counts: dict = {}
    for r in jobs.silver_artworks(spark, sf001).where("artist_title IS NOT NULL").collect():
        counts[r["artist_title"]] = counts.get(r["artist_title"], 0) + 1
    total = sum(counts.values())
    got = {r["artist_title"]: r["share_estimate"] for r in jobs.approx_top_artists(spark, sf001).collect()}
    for artist, n in counts.items():
        share = n * 100 / total
        if share >= 1.0:
            assert abs(got[artist] - share) <= 0.1
        if share < 0.9:
            assert artist not in got


def test_distinct_ids_by_run(spark, tables_dir):
    sql = """
    WITH {objects}
    SELECT run_id, count(*), count(DISTINCT lookup_id) FROM objects
    WHERE json_type(j -> '$.id') IS NOT NULL AND json_type(j -> '$.id') <> 'NULL' GROUP BY run_id
    """.format(objects=archive_sql.ARCHIVE_OBJECTS_SQL)
    exact = {r[0]: r for r in duck_over(tables_dir).execute(sql).fetchall()}
    rows = jobs.approx_distinct_ids_by_run(spark, tables_dir).collect()
    assert {r["run_id"] for r in rows} == set(exact)
    for r in rows:
        assert r["lines"] == exact[r["run_id"]][1]
        assert abs(r["ids_estimate"] - exact[r["run_id"]][2]) <= 0.02 * exact[r["run_id"]][2]


def test_sampled_periods_never_exceed_population(spark, sf001):
    population = {r[0]: r[1] for r in duck_over(sf001).execute(gold.GOLD_BY_PERIOD_SQL).fetchall()}
    rows = jobs.sampled_gold_by_period(spark, sf001).collect()
    for r in rows:
        assert r["sampled_rows"] <= population[r["historical_period"]]
        assert r["estimated_total"] == r["sampled_rows"] * 10
    assert sum(r["sampled_rows"] for r in rows) < sum(population.values())


def test_silver_merge_prefers_newest_versions(spark, sf001):
    merged = {r["id"]: r for r in jobs.silver_merge_from_snapshots(spark, sf001).collect()}
    base = {r["id"]: r for r in jobs.silver_artworks(spark, sf001).collect()}
    assert set(base) <= set(merged)
    for i, r in base.items():
        assert merged[i]["_extracted_at"] >= r["_extracted_at"]
    newest = {r["id"]: r for r in jobs.latest_per_key(spark, sf001).collect()}
    for i in newest:
        assert i in merged


def test_type_classifier(spark, sf001):
    from tessera.plans import classifier

    silver_rows = jobs.silver_artworks(spark, sf001)
    accuracy, baseline = classifier.held_out_accuracy(silver_rows)
    # the test tables draw types independently of the text fields, so the
    # model can only be expected to match always guessing the commonest type
    assert accuracy >= baseline - 0.02
    labels = {r[0] for r in silver_rows.select("artwork_type_title").distinct().collect()}
    model = classifier.train(silver_rows.where("artwork_type_title IS NOT NULL"))
    scored = classifier.predict(model, silver_rows.limit(50)).collect()
    assert all(r["predicted_type"] in labels and 0 < r["confidence"] <= 1 for r in scored)


def test_silver_merge_equals_one_pass_over_all_versions(spark, tables_dir):
    from tessera.plans.archive import archived_rows
    from tessera.plans.silver import BRONZE_VIEW_COLUMNS, silver_artworks
    from tessera.sources.tables import read_table
    from tests.helpers import assert_same_rows

    merged = jobs.silver_merge_from_snapshots(spark, tables_dir)
    stored = read_table(spark, tables_dir, "raw_artworks").select(*BRONZE_VIEW_COLUMNS)
    one_pass = silver_artworks(stored.unionByName(archived_rows(read_table(spark, tables_dir, "raw_records"))))
    assert merged.columns == one_pass.columns
    assert_same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in one_pass.collect()])


def test_id_forms_on_odd_ids(spark):
    from tessera.plans.profiling import id_form
    from pyspark.sql import functions as F

    ids = [("12",), ("012",), (" 12",), ("",), (None,), ("12a",), ("1.0",)]
    got = [r[0] for r in spark.createDataFrame(ids, "id string").select(id_form(F.col("id"))).collect()]
    assert got == ["canonical", "leading_zero", "padded", "empty", "missing", "non_digit", "non_digit"]


def test_classifier_learns_types_that_go_with_the_other_fields(spark, sf001):
    from pyspark.sql import functions as F

    from tessera.functions.text import blank_to_null
    from tessera.plans import classifier

    cards = spark.read.parquet(f"{sf001}/type_cards.parquet").withColumnRenamed("card_id", "id")
    known = cards.withColumn(classifier.LABEL, blank_to_null(F.col(classifier.LABEL)))
    accuracy, commonest = classifier.held_out_accuracy(known)
    assert accuracy > 0.7 and accuracy > 2 * commonest


def test_every_artwork_without_a_type_gets_one(spark, sf001):
    silver_rows = jobs.silver_artworks(spark, sf001)
    missing = {r.id for r in silver_rows.where("artwork_type_title IS NULL").select("id").collect()}
    predicted = jobs.artwork_type_classifier(spark, sf001).collect()
    assert len(predicted) == len(missing) and all(r.predicted_type and 0 < r.confidence <= 1 for r in predicted)
