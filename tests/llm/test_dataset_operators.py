"""Near copies, repeated stretches and the manifest against plain Python versions, with odd rows.

All texts here are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle_manifest, periodic_runs, signature_join
from tessera.llm.jaccard_join import Similarity

ODD = [None, "", " \n\t", "one", "one two three", "é 漢字 🙂 " * 9, "# " * 300]


def _words(rng, count, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def _groups(texts, size, percent):
    """The smallest linked key per key, comparing every pair."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {key: new if g == old else g for key, g in group.items()}
    return {key: (len(sets[key]), g) for key, g in group.items()}


@pytest.mark.parametrize("block", [4, signature_join.BLOCK])
def test_near_copies_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(signature_join, "BLOCK", block)
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = _words(rng, rng.choice([8, 40, 300]))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("clash"))
    found = signature_join.near_copies(docs, Similarity(5, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(dict(enumerate(texts)), 5, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_near_copies_with_null_and_repeated_ids(spark):
    text = " ".join(_words(random.Random(2), 30))
    rows = [(5, text), (5, text), (None, text), (None, "alone here"), (7, None), (None, None)]
    found = signature_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(5, 85)).collect()
    assert sorted([(r.doc_id, r.component_id, r.kept) for r in found], key=str) == sorted(
        [(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (7, 7, True), (None, None, True)], key=str
    )
    assert signature_join.near_copies(spark.createDataFrame([], "doc_id long, text string"), Similarity()).count() == 0


def test_near_signatures_always_share_a_key():
    rng = np.random.default_rng(3)
    distance = signature_join.allowed_distance(85)
    for _ in range(500):
        one = rng.integers(0, 1 << 16, signature_join.SYMBOLS, dtype=np.uint16)
        other = one.copy()
        other[rng.choice(signature_join.SYMBOLS, distance, replace=False)] += np.uint16(1)
        keys = signature_join.chunk_keys(np.stack([one, other]), distance)
        assert (keys[0] == keys[1]).any()


def _plain_runs(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start : start + length]
            if length >= max(6, 4 * period) and all(part[p:] != part[:-p] for p in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(4)
    for _ in range(3000):
        words = rng.choices("abcdefgh"[: rng.choice([1, 2, 3, 8])], k=rng.randrange(60))
        if words:
            start, period = rng.randrange(len(words)), rng.randint(1, 9)
            loop = words[start : start + period]
            words = words[:start] + loop * rng.randint(1, 7) + words[start:]
        names = periodic_runs.word_names([word.encode() for word in words])
        assert periodic_runs.find_runs(names) == _plain_runs(words), words


def test_repeated_words_collapse(spark):
    rows = [("la la la la la la end", 1), (None, 2), ("", 3), ("a b " * 5 + "c", 4), ("é " * 6 + "\n漢", 5), ("a b a b", 6)]
    found = periodic_runs.with_runs(spark.createDataFrame(rows, "text string, runs int")).collect()
    assert [row.collapsed for row in found] == ["la end", "", "", "a b c", "é 漢", "a b a b"]
    assert [tuple(map(tuple, row.runs)) for row in found] == [((0, 6, 1),), (), (), ((0, 10, 2),), ((0, 6, 1),), ()]


def test_a_long_text_is_searched_in_little_time():
    assert periodic_runs.find_runs(np.arange(400_000) % 70_000) == [(0, 400_000, 70_000)]
    assert periodic_runs.find_runs(np.zeros(400_000, np.int64)) == [(0, 400_000, 1)]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][k : k + 3])) for k in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, at):
    found = []
    for level in levels[:-1]:
        first = at - at % 3
        found += [node for k, node in enumerate(level[first : first + 3], first) if k != at]
        at //= 3
    return found


def test_proofs_match_a_plain_tree(spark):
    """Groups of many sizes, null keys and groups, keys below zero, and repeated keys and rows."""
    rng = random.Random(5)
    sizes = {None: 1, "a": 3, "b": 4, "é": 28, "z": 82, "B": 27, "big": 800}
    rows = [(key, name, _sha(f"{key}{name}")) for name, size in sizes.items() for key in rng.sample(range(-9000, 200_000), size)]
    rows += [(None, "b", _sha("x")), (None, "b", _sha("y")), (*rows[60][:2], _sha("again")), rows[80], rows[80]]
    leaves = spark.createDataFrame(rows, "key long, name string, leaf string").withColumn("rank", F.lit("clash"))
    found = merkle_manifest.with_proofs(leaves, "key", "name", "leaf")
    found = found.withColumn("others", merkle_manifest.siblings(F.col("proof")))
    found = found.withColumn("to", merkle_manifest.folded(F.col("leaf"), F.col("proof"))).collect()

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = {name: _tree([row[2] for row in group]) for name, group in groups.items()}
    order = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    top = _tree([trees[name][-1][0] for name in order])
    want = []
    for name, group in groups.items():
        for at, (key, _, leaf) in enumerate(group):
            others = "".join(_siblings(trees[name], at) + _siblings(top, order.index(name)))
            want.append((key, name, leaf, trees[name][-1][0], top[-1][0], others))
    assert sorted([(r.key, r.name, r.leaf, r.subroot, r.root, r.others) for r in found], key=str) == sorted(want, key=str)
    assert all(row.to == row.root for row in found)
    assert merkle_manifest.with_proofs(leaves.limit(0), "key", "name", "leaf").count() == 0


def test_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (None, "-"), (1, "é\n")], "key long, text string")
    found = [row[0] for row in rows.select(merkle_manifest.digest("key", "text")).collect()]
    assert found == [_sha("1:1-"), _sha("-1:-"), _sha("1:13:é\n")]
