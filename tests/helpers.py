"""Comparison helpers: query results against reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

STORED_TABLES = ("api_pages", "raw_records", "raw_artworks")


def duck_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per stored table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STORED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, places)) for k, v in value.items()))
    return value


def canonical_json(text):
    """A JSON text as a comparable value: parsed, keys sorted, every number a float."""
    if text is None:
        return None

    def canon(v):
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, list):
            return ("list", tuple(canon(x) for x in v))
        return ("obj", tuple(sorted((k, canon(x)) for k, x in v.items())))

    try:
        return canon(json.loads(text))
    except ValueError:
        return ("unparsable", text)


def normalize(rows, places: int = 6, json_columns: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for row in rows:
        out[tuple(canonical_json(v) if i in json_columns else _norm(v, places) for i, v in enumerate(row))] += 1
    return out


def assert_same_rows(actual_rows, expected_rows, places: int = 6, json_columns: tuple[int, ...] = ()) -> None:
    """Rows equal as multisets, floats compared to `places` decimals, JSON columns parsed."""
    got = normalize(actual_rows, places, json_columns)
    want = normalize(expected_rows, places, json_columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nunexpected e.g. {list(extra)[:3]}"
    )


def assert_matches_sql(df, sql: str, tables_dir: str, places: int = 6, json_columns: tuple[str, ...] = ()) -> list:
    """Compare a DataFrame with reference SQL over the same folder; returns the rows."""
    rows = [tuple(r) for r in df.collect()]
    con = duck_over(tables_dir)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = result.fetchall()
    assert names == df.columns, f"columns {df.columns} differ from {names}"
    assert_same_rows(rows, expected, places, tuple(df.columns.index(c) for c in json_columns))
    return rows
