"""Records without a fixed layout: paths against a plain walk, and values read by path."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tessera import jobs
from tessera.plans.free_records import keep_records, path_profile, value_at
from tessera.plans.warehouse import Warehouse
from tessera.sources.tables import read_table

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _walk(value, path=()):
    inner = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
    for step, found in inner:
        yield (*path, step), KINDS[type(found)]
        yield from _walk(found, (*path, step))


def _plain(texts):
    values, lines = Counter(), Counter()
    for text in texts:
        try:
            record = json.loads(text)
        except ValueError:
            continue
        if isinstance(record, dict):
            found = Counter(_walk(record))
            values.update(found)
            lines.update(found.keys())
    return {(path, kind, values[path, kind], lines[path, kind]) for path, kind in values}


def _rows(profile):
    rows = [(tuple(row.path), row.type, row.value_count, row.record_count) for row in profile.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_paths_match_a_plain_walk(spark, tables_dir):
    texts = [row.record for row in read_table(spark, tables_dir, "raw_records").collect()]
    assert _rows(jobs.record_path_profile(spark, tables_dir)) == _plain(texts)


def test_new_and_nested_keys_are_read_by_path(spark, tmp_path):
    texts = ['{"id": 7, "Id": "7", "a.b": {"x": [[1, {"y": null}], []]}}', '{"a.b": 1.5, "e": {}}', "[1]", "damaged"]
    lines = spark.createDataFrame([("r", k, text) for k, text in enumerate(texts)], "run_id string, pos long, record string")
    stored = keep_records(Warehouse(spark, str(tmp_path), prefix="free_records_"), lines)
    assert _rows(path_profile(stored)) == _plain(texts)
    found = stored.orderBy("pos").select(F.to_json(value_at(F.col("record"), "a.b", "x")), value_at(F.col("record"), "Id").cast("string"))
    assert [tuple(row) for row in found.collect()] == [('[[1,{"y":null}],[]]', "7"), (None, None)]
    assert path_profile(stored.limit(0)).count() == 0
