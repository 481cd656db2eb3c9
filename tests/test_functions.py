"""Column functions and small operators on rows built here, including odd ones."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import parse_flag, parse_measure, parse_year, share_pct, rounded_mean, measure_units
from tessera.functions.periods import bucket_period, decade
from tessera.functions.runs import format_run_id, run_id_of
from tessera.functions.text import blank_to_null, sanitize_text
from tessera.functions.json import id_text, parse_object, same_value_text, value_text
from tessera.sources.records import parse_lines
from tessera.operators.aggregates import with_share_of_total
from tessera.operators.schema import union_batches


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("x")).first()["x"]


def test_years(spark):
    cases = {"1884": 1884, " 1915.0 ": 1915, "12.5": 13, "-12.5": -13, "1e3": 1000, "c. 1900": None,
             "n.d.": None, "": None, None: None, "1_000": None, "0x10": None, " 1900　": 1900, "99999999999": None}
    for text, want in cases.items():
        assert _one(spark, parse_year, text) == want, text


def test_measures_round_exactly(spark):
    cases = {"12.34565": 12.3457, "1e-05": 0.0, "0.00005": 0.0001, "-1.5": None, "NaN": None, "Infinity": None,
             " 20 ": 20.0, "maybe": None, "1e25": 1e25}
    for text, want in cases.items():
        assert _one(spark, parse_measure, text) == want, text


def test_flags(spark):
    for text in ("True", "t", "YES", "y", "1", " true　"):
        assert _one(spark, parse_flag, text) is True, text
    for text in ("False", "maybe", "", None, "2", "on", "\ttrue"):
        assert _one(spark, parse_flag, text) is False, text


def test_periods_and_decades(spark):
    bounds = [(None, "Período Desconhecido"), (-1, "Antes de Cristo"), (0, "Medieval e Anterior"),
              (1399, "Medieval e Anterior"), (1400, "Renascimento"), (1599, "Renascimento"), (1600, "Barroco e Iluminismo"),
              (1800, "Século XIX"), (1900, "Início Século XX"), (1944, "Início Século XX"),
              (1945, "Pós-Guerra e Contemporâneo"), (1999, "Pós-Guerra e Contemporâneo"), (2000, "Século XXI"), (9999, "Século XXI")]
    for year, label in bounds:
        assert _one(spark, bucket_period, year, "v int") == label, year
    assert _one(spark, decade, 1889, "v int") == 1880
    assert _one(spark, decade, -5, "v int") == -10


def test_text_cleaning(spark):
    assert _one(spark, blank_to_null, "   ") is None
    assert _one(spark, blank_to_null, "\tab ") == "\tab"
    assert _one(spark, lambda c: sanitize_text(c, 3), " ab cd ") == "ab "
    assert _one(spark, lambda c: sanitize_text(c, 3), "  ") == ""
    assert _one(spark, lambda c: sanitize_text(c, 3), None) is None
    assert _one(spark, lambda c: sanitize_text(c, 5), "\x1c héllo wörld　") == "héllo"


def test_exact_shares_and_means(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 3), (2, 3)], "part long, whole long")
    got = [r[0] for r in df.select(share_pct(F.col("part"), F.col("whole"))).collect()]
    assert got == [12.5, 37.5, 33.33, 66.67]
    values = spark.createDataFrame([(1.005,), (1.0,), (None,)], "c double")
    mean = values.agg(F.sum(measure_units(F.col("c"))).alias("u"), F.count("c").alias("n"))
    assert mean.select(rounded_mean(F.col("u"), F.col("n"))).first()[0] == 1.0
    half = spark.createDataFrame([(0.005,), (0.005,)], "c double").agg(
        F.sum(measure_units(F.col("c"))).alias("u"), F.count("c").alias("n"))
    assert half.select(rounded_mean(F.col("u"), F.col("n"))).first()[0] == 0.01


def test_json_values_keep_their_types(spark):
    # made-up record for the test, with every JSON type
    record = '{"id": 7, "a": true, "b": "true", "c": null, "d": [1, "óleo"], "e": {"z": 1}, "f": 1e-05}'
    df = spark.createDataFrame([(record,), ('{"id": "7"}',), ("{}",), ('{"id": null}',)], "r string")
    obj = parse_object(F.col("r"))
    rows = df.select(id_text(obj).alias("id"), *[value_text(obj[k]).alias(k) for k in "abcdef"]).collect()
    assert [r["id"] for r in rows] == ["7", "7", "", None]
    first = rows[0]
    assert (first["a"], first["b"], first["c"]) == ("True", "true", "")
    assert first["d"] == '[1,"óleo"]' and first["e"] == '{"z":1}' and float(first["f"]) == 1e-05


def test_line_problems(spark):
    # made-up broken lines for the test
    lines = ['{"id": 1}', "{}", "[]", "null", '"id"', '{"id": 1, "ti', '{"a": 1} x', "", "12"]
    rows = parse_lines(spark.createDataFrame([(x,) for x in lines], "r string"), "r").collect()
    got = [row.problem for row in rows]
    assert got == [None, None, "not_object", "not_object", "not_object", "not_json", "not_json", "not_json", "not_object"]


def test_texts_of_equal_value_agree(spark):
    from pyspark.sql import functions as F

    equal = [
        ('{"b": 20, "a": [1, "2 \\" 3"]}', '{"a":[1.0,"2 \\" 3"],"b":2e1}'),
        ("1e-05", "0.00001"),
        ('{"x": {"y": 100}}', '{"x": {"y": 1E2}}'),
        ("12345678901234567", " 12345678901234567"),
    ]
    different = [('{"a": null}', "{}"), ('"7"', "7"), ("12345678901234567", "12345678901234568"), ('"1"', '"1.0"')]
    rows = spark.createDataFrame(equal + different, "a string, b string")
    same = rows.select(same_value_text(F.col("a")) == same_value_text(F.col("b"))).collect()
    assert [r[0] for r in same] == [True] * len(equal) + [False] * len(different)
    assert rows.limit(1).select(same_value_text(F.lit("{oops"))).first()[0] is None


def test_run_ids(spark):
    assert run_id_of(datetime(2024, 1, 2, 3, 4, 5)) == "20240102T030405Z"
    df = spark.createDataFrame([(datetime(2024, 1, 2, 3, 4, 5),)], "t timestamp_ntz")
    assert df.select(format_run_id(F.col("t"))).first()[0] == "20240102T030405Z"


def test_union_batches_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([("1", "x"), ("1", "x")], "id string, title string")
    b = spark.createDataFrame([("2", "G1")], "id string, gallery string")
    rows = union_batches(a, b).collect()
    assert len(rows) == 3 and rows[2]["title"] is None and rows[0]["gallery"] is None


def test_page_offsets_cross_blocks(spark):
    from tessera.plans.extract import page_offsets

    sizes = [("r", p, (p * 7) % 5) for p in range(1, 40)] + [("s", 3, 2), ("s", 9, 4)]
    df = spark.createDataFrame(sizes, "run_id string, page long, size long")
    got = {(r.run_id, r.page): r.offset for r in page_offsets(df, block=4).collect()}
    running = {}
    for run, page, size in sorted(sizes):
        got_offset = got[(run, page)]
        assert got_offset == running.get(run, 0)
        running[run] = running.get(run, 0) + size


def test_snapshot_round_trip_keeps_record_text(spark):
    import tempfile

    from tessera.plans.extract import read_snapshots, write_snapshot

    # made-up batch for the test, with a line that is not JSON
    records = ['{"id": 1, "t": "óleo", "n": null, "a": [1, {"b": 2}]}', "not json", '{"z": 1, "a": 2}', "null"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "pos long, record string")
    root = tempfile.mkdtemp(prefix="tessera-snapshot-")
    write_snapshot(df, root, "20240102T030405Z")
    back = sorted((r.run_id, r.pos, r.record) for r in read_snapshots(spark, root).collect())
    assert [b[0] for b in back] == ["20240102T030405Z"] * 4
    assert back[1][2] == '"not json"'
    assert back[2][2] == '{"a":2,"z":1}' and back[3][2] == "null"
    import json

    assert json.loads(back[0][2]) == json.loads(records[0])
    empty = spark.createDataFrame([], "pos long, record string")
    write_snapshot(empty, root, "20240102T030406Z")
    assert read_snapshots(spark, root, "20240102T030406Z").count() == 0


def test_scale_settings_grow_with_input():
    from tessera.session import scale_settings

    small, large = scale_settings(10 * 2**20), scale_settings(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_plain_numbers(spark):
    from tessera.functions.numbers import parse_number

    cases = {" 1.5 ": 1.5, "-2e3": -2000.0, "1_0": None, "1.5d": None, "NaN": None, "": None, None: None}
    for text, want in cases.items():
        assert _one(spark, parse_number, text) == want, text


def test_share_of_total_is_the_same_from_a_window_or_a_subquery(spark):
    # group counts, including a NULL group and a group of zero rows
    groups = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("c", 0)], "k string, n long")
    want = {"a": 16.67, "b": 33.33, None: 50.0, "c": 0.0}
    for few in (True, False):
        shares = with_share_of_total(groups, "n", "pct", few_groups=few)
        assert shares.columns == ["k", "n", "pct"]
        assert {r["k"]: r["pct"] for r in shares.collect()} == want


@pytest.mark.parametrize(
    ("text", "year", "measure"),
    [("1900\n", None, None), ("20", 20, 20.0), ("-1e-20", 0, None), ("1e-20", 0, 0.0), ("-0", 0, 0.0)],
)
def test_numerals_end_with_the_text_and_keep_their_sign(spark, text, year, measure):
    from tessera.functions.numbers import parse_measure, parse_year

    frame = spark.createDataFrame([(text,)], "t string")
    row = frame.select(parse_year(frame.t).alias("y"), parse_measure(frame.t).alias("m")).first()
    assert (row.y, row.m) == (year, measure)


@pytest.mark.parametrize(
    ("text", "valid"),
    [('{"id": 1}', True), ('{"id": 1}]', False), ('{"id": 1},{"id": 2}', False), ('{"id": 1} x', False), ("", False)],
)
def test_only_one_whole_object_is_a_record(spark, text, valid):
    from tessera.functions.json import parse_object

    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(parse_object(frame.t).isNotNull()).first()[0] is valid
