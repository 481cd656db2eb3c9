"""Finding and merging records of one object; the records here are made up for the tests."""

import random
from itertools import combinations

import pytest

from tessera import jobs
from tessera.operators.groups import linked_groups
from tessera.plans import catalogue
from tessera.plans.silver import silver_artworks
from tessera.sources.tables import BRONZE, TRANSCRIBED, read_table

SCHEMA = (
    "id string, title string, artist_title string, date_start int, date_end int, medium_display string, dimensions string"
)
SIZE = "21.7 × 38.3 cm (8.5 × 15.1 in.)"
FIRST = ("1", "Quiet Harbor", "Ana Toral", 1880, 1884, "Bronze", SIZE)


def test_groups_match_a_plain_search(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(k, k + 1) for k in range(1000, 1060)] + [(7, 7)]
    first = {key: key for pair in links for key in pair if pair[0] != pair[1]}
    for a, b in links:
        if a != b and first[a] != first[b]:
            old, new = max(first[a], first[b]), min(first[a], first[b])
            first = {key: new if group == old else group for key, group in first.items()}
    found = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(first.items())


@pytest.mark.parametrize(
    ("changes", "same"),
    [
        ({}, True),
        ({"title": "Harbor, Quiet"}, True),
        ({"title": "Quiet Habor"}, True),
        ({"title": "Quite Harbor", "artist_title": "TORAL, Anna"}, True),
        ({"title": "Quiet Herbor (framed)", "date_start": 1881, "date_end": 1886}, True),
        ({"title": "quiet harbor", "dimensions": None}, True),
        ({"title": "Quiet Garden"}, False),
        ({"title": "Quiet Harbor, No. 2"}, False),
        ({"title": "Quiet Habor", "dimensions": "21.8 × 38.3 cm (8.5 × 15.1 in.)"}, False),
        ({"title": "Quiet Habor", "dimensions": None}, False),
        ({"artist_title": "Bo Lind"}, False),
        ({"date_start": 1950, "date_end": 1952}, False),
        ({"title": None}, False),
        ({"artist_title": None}, False),
        ({"id": ""}, False),
    ],
)
def test_what_counts_as_one_object(spark, changes, same):
    fields = [field.split()[0] for field in SCHEMA.split(", ")]
    second = tuple(({**dict(zip(fields, FIRST, strict=True)), "id": "2"} | changes).values())
    found = catalogue.near_duplicate_artworks(spark.createDataFrame([FIRST, second], SCHEMA)).collect()
    assert [(row.id, row.duplicate_of, row.group_size) for row in found] == ([("2", "1", 2)] if same else [])


def test_matches_equal_a_comparison_of_all_pairs(spark):
    """Titles with one letter changed, lost or added, of few sizes, so that many records compete."""
    rng = random.Random(4)
    rows = []
    for k in range(150):
        title = list(rng.choice(["stone bridge", "stony ridge", "old mill"]))
        for _ in range(rng.randint(0, 2)):
            title[rng.randrange(len(title))] = rng.choice(["", "x", "q", "zz"])
        rows.append((f"{k:03}", "".join(title), "Ana", 1900, 1900, None, f"{rng.randint(1, 4)} × 2 cm"))

    def spellings(title):
        letters = sorted(c for c in title if c.isalpha())
        return {"".join(letters)} | {"".join(letters[:k] + letters[k + 1 :]) for k in range(len(letters))}

    first = {row[0]: row[0] for row in rows}
    for a, b in combinations(rows, 2):
        if a[-1] == b[-1] and spellings(a[1]) & spellings(b[1]) and first[a[0]] != first[b[0]]:
            old, new = max(first[a[0]], first[b[0]]), min(first[a[0]], first[b[0]])
            first = {key: new if group == old else group for key, group in first.items()}
    found = catalogue.near_duplicate_artworks(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row.id: row.duplicate_of for row in found} == {key: group for key, group in first.items() if key != group}


def test_every_artwork_is_in_one_merged_record(spark, tables_dir):
    merged = jobs.merged_catalogue(spark, tables_dir).collect()
    others = jobs.near_duplicate_artworks(spark, tables_dir).collect()
    bronze = read_table(spark, tables_dir, BRONZE).unionByName(read_table(spark, tables_dir, TRANSCRIBED))
    rows = silver_artworks(bronze, ("id", *catalogue.MERGED_COLUMNS)).where("id != ''").collect()
    records = {row.id: row for row in rows}
    assert sorted(key for row in merged for key in row.ids) == sorted(records)
    assert {row.id: row.duplicate_of for row in others} == {key: row.id for row in merged for key in row.ids[1:]}
    for row in merged:
        assert row.id == row.ids[0] and row.ids == sorted(row.ids)
        assert row.is_on_view == any(records[key].is_on_view for key in row.ids)
        for field in ("title", "date_start", "credit_line", "colorfulness"):
            known = [records[key][field] for key in row.ids if records[key][field] is not None]
            assert row[field] == (known[0] if known else None)
