"""Properties of the models and the shape of their physical plans."""

from tessera import jobs
from tessera.plans import gold
from tessera.plans.silver import silver_artworks
from tessera.sources.tables import read_table

from tests.helpers import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    bronze = read_table(spark, sf001, "raw_artworks")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spread = bronze.repartition(int(partitions) * 3)
            results.append([tuple(r) for r in silver_artworks(spread).collect()])
        assert_same_rows(results[0], results[1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_gold_counts_add_up_to_silver(spark, sf001):
    silver = silver_artworks(read_table(spark, sf001, "raw_artworks"))
    rows = silver.count()
    for model in (gold.gold_by_type, gold.gold_by_department):
        assert sum(r["total_artworks"] for r in model(silver).collect()) == rows
    assert sum(r["total_artworks"] for r in gold.gold_by_period(silver).collect()) == rows


def test_silver_and_gold_stay_on_the_jvm(spark, sf001):
    silver = silver_artworks(read_table(spark, sf001, "raw_artworks"))
    for df in (silver, gold.gold_by_type(silver), gold.gold_by_period(silver), gold.gold_by_department(silver)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_artists_use_a_bounded_top_k(spark, sf001):
    silver = silver_artworks(read_table(spark, sf001, "raw_artworks"), gold.ARTIST_INPUTS)
    assert "TakeOrderedAndProject" in _plan(gold.gold_top_artists(silver))


def test_a_summary_reads_only_its_own_columns(spark, sf001):
    silver = silver_artworks(read_table(spark, sf001, "raw_artworks"), gold.TYPE_INPUTS)
    # the plan's text cuts the list off within its last name
    columns = "artwork_type_title:string,colorfulness:string,id:string,is_public_domain:string,_extracted"
    assert f"ReadSchema: struct<{columns}" in _plan(gold.gold_by_type(silver))


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(silver_artworks(read_table(spark, sf001, "raw_artworks")))
    partial = plan.find("WindowGroupLimit")
    assert partial >= 0
    assert "Partial" in plan and plan.rfind("Exchange") < plan.rfind("Partial")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.silver_as_of_run(spark, sf001)
    plan = _plan(df)
    pushed = plan[plan.find("PushedFilters"):]
    assert pushed.startswith("PushedFilters") and "LessThanOrEqual(_extracted_at" in pushed.split("]")[0]
    scan = jobs.check_not_null(spark, sf001)
    assert "ReadSchema: struct<artist_title:string,id:string,title:string,_extracted_at:timestamp_ntz,_source:string>" in _plan(scan)
