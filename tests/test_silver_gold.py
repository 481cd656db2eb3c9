"""Silver and gold queries against their reference SQL, on regular and odd tables."""

from tessera import jobs
from tessera.plans import gold, silver

from tests.helpers import assert_matches_sql


def test_silver_matches_reference(spark, tables_dir):
    rows = assert_matches_sql(jobs.silver_artworks(spark, tables_dir), silver.SILVER_ARTWORKS_SQL, tables_dir)
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))


def test_gold_by_type(spark, tables_dir):
    assert_matches_sql(jobs.gold_by_type(spark, tables_dir), gold.GOLD_BY_TYPE_SQL, tables_dir)


def test_gold_by_period(spark, tables_dir):
    assert_matches_sql(jobs.gold_by_period(spark, tables_dir), gold.GOLD_BY_PERIOD_SQL, tables_dir)


def test_gold_by_department(spark, tables_dir):
    assert_matches_sql(jobs.gold_by_department(spark, tables_dir), gold.GOLD_BY_DEPARTMENT_SQL, tables_dir)


def test_gold_top_artists(spark, tables_dir):
    assert_matches_sql(jobs.gold_top_artists(spark, tables_dir), gold.GOLD_TOP_ARTISTS_SQL, tables_dir)


def test_gold_orders(spark, sf001):
    by_type = jobs.gold_by_type(spark, sf001).collect()
    totals = [r["total_artworks"] for r in by_type]
    assert totals == sorted(totals, reverse=True)
    by_period = jobs.gold_by_period(spark, sf001).collect()
    years = [r["earliest_year"] for r in by_period if r["earliest_year"] is not None]
    assert years == sorted(years)
    assert all(r["earliest_year"] is None for r in by_period[len(years):])


def test_bronze_view(spark, tables_dir):
    assert_matches_sql(jobs.bronze_view(spark, tables_dir), silver.BRONZE_VIEW_SQL, tables_dir)


def test_quality_report_and_transform(spark, tables_dir):
    assert_matches_sql(jobs.quality_report(spark, tables_dir), silver.QUALITY_REPORT_SQL, tables_dir)
    assert_matches_sql(jobs.transform_and_check(spark, tables_dir), silver.QUALITY_REPORT_SQL, tables_dir)


def test_extract_load_and_refresh_counts(spark, sf001):
    import json

    from tests.brute import lookup_of, parse_object, read_rows

    stored = read_rows(f"{sf001}/raw_artworks.parquet")
    stored_ids = {r["id"] for r in stored if r["id"] is not None}
    records = [r.record for r in jobs.paged_extract(spark, sf001).collect()]
    objects = [o for o in (parse_object(t) for t in records) if o is not None]
    inserted = [o for o in objects if lookup_of(o) not in stored_ids]
    new_keys = sorted({k for o in objects for k in o} - set(stored[0].keys()))
    loaded = jobs.extract_and_load(spark, sf001).first()
    assert (loaded.received, loaded.inserted, loaded.total_rows, loaded.columns) == (
        len(records), len(inserted), len(stored) + len(inserted), len(stored[0]) + len(new_keys)
    )
    counts = dict(jobs.medallion_refresh(spark, sf001).collect())
    assert counts["snapshot"] == len(records) and counts["bronze"] == len(stored) + len(inserted)
    assert counts["quality_report"] == 2
    assert counts["gold_top_artists"] == min(100, counts["gold_top_artists"])
    assert json.dumps(sorted(counts)) == json.dumps(sorted(
        ["snapshot", "bronze", "silver", "gold_by_type", "gold_by_period", "gold_by_department", "gold_top_artists", "quality_report"]
    ))
