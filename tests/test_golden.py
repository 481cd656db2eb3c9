"""Two small hand-built batches through load, silver and gold, against hand-derived results."""

import json
import tempfile
from datetime import datetime

import pytest

from tessera.plans import gold
from tessera.plans.archive import load_archive
from tessera.plans.silver import silver_artworks
from tessera.plans.warehouse import Warehouse

OTHER_TEXT = ("artist_display", "date_display", "medium_display", "place_of_origin", "style_title",
              "classification_title", "dimensions", "credit_line")
FIELDS = ("id", "title", "artist_title", "artwork_type_title", "department_title", "date_start", "date_end",
          "is_public_domain", "is_on_view", "colorfulness", "term_titles")
# made-up artworks for the test
BATCH_A = [
    (1, "  Harbor ", "Ana", "Painting", "Europe", 1884, 1886, True, True, 10.12346, ["oil", "óleo"]),
    (2, "Study", "Ana", "Print", "Paper", 1899, 1900, True, False, 20, []),
    (2, "Study", "Ana", "Print", "Paper", 1899, 1900, True, False, 20, []),
    (3, "   ", None, None, None, None, None, None, None, None, None),
    (4, "Axe", None, "Tool", "Ancient", -9000, -4000, True, False, -1, []),
    (5, "Typo", "Bo", "Painting", "Modern", 2101, 2101, False, True, 0, []),
    (6, "Undated", "Bo", "Não Classificado", "Modern", "c. 1900", 1950, "maybe", False, "n/a", []),
    (None, "No key", "Ana", "Print", "Paper", 0, 10, False, False, 5.5, []),
]
BATCH_B = [
    (1, "Harbor II", "Ana", "Painting", "Europe", 1884, 1886, True, False, 99, []),
    (7, "Grid", "Cy", "Painting", "Modern", 1945, 1946, False, True, 30, []),
]


def _lines(spark, run_id, at, rows, extra=None):
    records = []
    for pos, values in enumerate(rows):
        record = dict(zip(FIELDS, values))
        record.update({k: None for k in OTHER_TEXT})
        record.update(extra or {})
        records.append((run_id, at, pos, json.dumps(record, ensure_ascii=False)))
    return spark.createDataFrame(records, "run_id string, extracted_at timestamp_ntz, pos bigint, record string")


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="tessera-golden-"), prefix="golden_")
    counts = []
    for run_id, at, rows, extra in (
        ("A", datetime(2024, 1, 1), BATCH_A, None),
        ("B", datetime(2024, 1, 2), BATCH_B, {"gallery": "G1"}),
        ("B2", datetime(2024, 1, 3), BATCH_B, {"gallery": "G1"}),
    ):
        done = load_archive(wh, _lines(spark, run_id, at, rows, extra))
        inserted = done.lines.where("inserted").count()
        counts.append((len(rows), inserted, wh.bronze().count(), len(wh.bronze_columns())))
    return wh, counts


def test_loads(loaded):
    wh, counts = loaded
    assert counts == [(8, 8, 8, 21), (2, 1, 9, 22), (2, 0, 9, 22)]
    assert wh.bronze_columns()[-1] == "gallery"
    rows = wh.bronze().collect()
    assert [r["gallery"] for r in rows if r["_extracted_at"] == datetime(2024, 1, 1)] == [None] * 8
    assert [r["title"] for r in rows if r["id"] == "1"] == ["  Harbor "]


def test_silver(loaded):
    wh, _ = loaded
    rows = {r["id"]: r for r in silver_artworks(wh.bronze()).collect()}
    want = {
        "": ("No key", "Ana", "Print", "Paper", 0, 10, False, False, 5.5, "Medieval e Anterior"),
        "1": ("Harbor", "Ana", "Painting", "Europe", 1884, 1886, True, True, 10.1235, "Século XIX"),
        "2": ("Study", "Ana", "Print", "Paper", 1899, 1900, True, False, 20.0, "Século XIX"),
        "3": (None, None, None, None, None, None, False, False, None, "Período Desconhecido"),
        "4": ("Axe", None, "Tool", "Ancient", None, -4000, True, False, None, "Antes de Cristo"),
        "5": ("Typo", "Bo", "Painting", "Modern", None, None, False, True, 0.0, "Século XXI"),
        "6": ("Undated", "Bo", "Não Classificado", "Modern", None, 1950, False, False, None, "Período Desconhecido"),
        "7": ("Grid", "Cy", "Painting", "Modern", 1945, 1946, False, True, 30.0, "Pós-Guerra e Contemporâneo"),
    }
    cols = ("title", "artist_title", "artwork_type_title", "department_title", "date_start", "date_end",
            "is_public_domain", "is_on_view", "colorfulness", "historical_period")
    assert {k: tuple(r[c] for c in cols) for k, r in rows.items()} == want
    assert rows["3"]["term_titles"] == ""
    assert json.loads(rows["1"]["term_titles"]) == ["oil", "óleo"]


def test_gold(loaded):
    wh, _ = loaded
    s = silver_artworks(wh.bronze())
    assert [tuple(r) for r in gold.gold_by_type(s).collect()] == [
        ("Painting", 3, 37.5, 1, 13.37), ("Print", 2, 25.0, 1, 12.75),
        ("Não Classificado", 1, 12.5, 0, None), ("Tool", 1, 12.5, 1, None), ("Não Classificado", 1, 12.5, 0, None),
    ]
    assert [tuple(r) for r in gold.gold_by_period(s).collect()] == [
        ("Medieval e Anterior", 1, 12.5, 0, 10, 0, 5.5), ("Século XIX", 2, 25.0, 1884, 1900, 2, 15.06),
        ("Pós-Guerra e Contemporâneo", 1, 12.5, 1945, 1946, 0, 30.0), ("Antes de Cristo", 1, 12.5, None, -4000, 1, None),
        ("Período Desconhecido", 2, 25.0, None, 1950, 0, None), ("Século XXI", 1, 12.5, None, None, 0, 0.0),
    ]
    assert [tuple(r) for r in gold.gold_by_department(s).collect()] == [
        ("Modern", 3, 37.5, 2, 2, 0, 15.0), ("Paper", 2, 25.0, 1, 0, 1, 12.75), ("Ancient", 1, 12.5, 0, 0, 1, None),
        ("Europe", 1, 12.5, 1, 1, 1, 10.12), ("Não Informado", 1, 12.5, 0, 0, 0, None),
    ]
    assert [tuple(r) for r in gold.gold_top_artists(s).collect()] == [
        ("Ana", 3, 2, 2, 0, 1900, 2, 11.87), ("Bo", 2, 1, 2, None, 1950, 0, 0.0),
        ("Desconhecido / Anônimo", 2, 1, 1, None, -4000, 1, None), ("Cy", 1, 1, 1, 1945, 1946, 0, 30.0),
    ]


def test_replaying_a_batch_inserts_only_null_ids(loaded, spark):
    wh, _ = loaded
    done = load_archive(wh, _lines(spark, "A2", datetime(2024, 1, 4), BATCH_A))
    inserted = [r["lookup_id"] for r in done.lines.where("inserted").collect()]
    assert inserted == [None]
