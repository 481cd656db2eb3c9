"""Find near copies by short signatures: a Hamming join that misses no pair of near signatures.

Each different set of word n-grams gets a signature of ``SYMBOLS`` minimum hashes of 16 bits. The share of
symbols in which two signatures agree estimates the sets' similarity, and the allowed distance is set so
that similar sets exceed it with a chance of at most ``MISS``. All pairs within that distance are found: the
signatures are split into chunks, so many that one chunk of such a pair differs in one symbol at most
(pigeonhole). Leaving out every symbol in turn gives the keys under which chunks with one error meet.

The sets that share a key are not compared pair by pair. Each one is first compared with one of them, the
key's hub, which joins most of a large group of near copies at the cost of one pair per member. Those that
are still apart from their hub then look for partners in other groups, in blocks of ``BLOCK`` that are dealt to
tasks of their own. What parity bitmaps can't refute is confirmed on the whole sets.

Defined results: null and word-less texts have an empty set and link with nothing; texts with fewer words
than an n-gram count as one n-gram; repeated rows are copies of each other; a null id takes part but never
names a group, and a group of null ids only has a null name and is kept; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns
from tessera.llm.components import connected_components
from tessera.llm.jaccard_join import Similarity, ngram_sets, parity_bitmap
from tessera.llm.textscan import mix

SYMBOLS = 64
MISS = 1e-6
BLOCK = 1024

#: The filter of wanted sets has 16 bits for each, and at most these many (64 MB). Beyond, more sets are shuffled.
MOST_FILTER_BITS = 1 << 29

_random = np.random.default_rng(20250101)
_FACTORS, _WEIGHTS, _SALTS = (_random.integers(1, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(3))


def allowed_distance(percent: int) -> int:
    """In how many symbols the signatures of sets of this similarity differ, but for a chance of MISS."""
    differ = 1 - percent / 100
    beyond = 1.0
    for distance in range(SYMBOLS + 1):
        beyond -= comb(SYMBOLS, distance) * differ**distance * (1 - differ) ** (SYMBOLS - distance)
        if beyond < MISS:
            return distance
    return SYMBOLS


def signature(ngrams: np.ndarray) -> np.ndarray:
    """The signature of a set that isn't empty."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(ngrams), 4096):
        piece = ngrams[None, first : first + 4096] * _FACTORS[:, None]
        np.minimum(least, piece.min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray, distance: int) -> np.ndarray:
    """The keys of every signature, one column per symbol left out of its chunk.

    Signatures that differ in at most ``distance`` symbols share a key: with this many chunks, two errors
    in each would be more.
    """
    parts = np.array_split(np.arange(SYMBOLS), distance // 2 + 1)
    weighted = signatures.astype(np.uint64) * _WEIGHTS
    keys = np.empty_like(weighted)
    for part in parts:
        keys[:, part] = weighted[:, part].sum(axis=1, keepdims=True) - weighted[:, part] + _SALTS[part]
    return mix(keys)


def _described(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def describe(columns: list[pa.Array]) -> dict[str, list]:
        out = {"name": [], "n_shingles": [], "symbols": [], "bitmap": []}
        for ngrams in ngram_sets(columns[0], words):
            some = len(ngrams) > 0
            out["name"].append(blake2b(ngrams.tobytes(), digest_size=16).digest() if some else None)
            out["n_shingles"].append(len(ngrams))
            out["symbols"].append(signature(ngrams).tobytes() if some else None)
            out["bitmap"].append(parity_bitmap(ngrams) if some else None)
        return out

    kinds = {"name": "binary", "n_shingles": "long", "symbols": "binary", "bitmap": "binary"}
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("words"))
    return append_columns(rows, ["words"], kinds, describe, drop=["words"])


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _keyed(sets: DataFrame, distance: int) -> DataFrame:
    """Rows (chunk, node): the keys of all sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = chunk_keys(_matrix(batch.column("symbols"), np.uint16), distance)
                nodes = np.repeat(batch.column("node").to_numpy(), SYMBOLS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(nodes)], ["chunk", "node"])

    return sets.select("node", "symbols").mapInArrow(run, "chunk long, node long")


def _with_hubs(keyed: DataFrame) -> DataFrame:
    """The keys that several sets share (chunk, node) with each one's ``hub``, the set that shares most keys with others.

    Among near copies that is one near their common origin, which most of them are similar to.
    """
    members = keyed.groupBy("chunk").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = keyed.join(members, "chunk").checkpoint()
    popular = shared.groupBy("node").agg(F.sum("members").alias("met"))
    hubs = shared.join(popular, "node").groupBy("chunk").agg(F.max(F.struct("met", "node"))["node"].alias("hub"))
    return shared.join(hubs, "chunk").select("chunk", "node", "hub").checkpoint()


def _apart(rule: Similarity, distance: int, size_a, size_b, symbols_a, symbols_b, bitmap_a, bitmap_b) -> np.ndarray:
    """A lower bound of the elements in which sets differ; infinite if they can't link.

    They can't if their signatures are too far apart, or if sizes or bitmaps rule the similarity out: two
    bitmaps differ in no more places than their sets do.
    """
    sizes = size_a + size_b
    most = sizes - 2 * rule.overlap(sizes)
    apart = np.bitwise_count(bitmap_a ^ bitmap_b).sum(axis=-1, dtype=np.int64)
    near = (np.abs(size_a - size_b) <= most) & ((symbols_a != symbols_b).sum(axis=-1) <= distance)
    return np.where(near & (apart <= most), apart, np.inf)


def _possible(pairs: DataFrame, sets: DataFrame, rule: Similarity, distance: int) -> DataFrame:
    """The pairs (a, b) that their signatures and bitmaps don't refute."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = [batch.column(f"n_shingles_{side}").to_numpy() for side in "ab"]
            symbols = [_matrix(batch.column(f"symbols_{side}"), np.uint16) for side in "ab"]
            bitmaps = [_matrix(batch.column(f"bitmap_{side}"), np.uint64) for side in "ab"]
            apart = _apart(rule, distance, *sizes, *symbols, *bitmaps)
            yield batch.select(["a", "b"]).filter(pa.array(apart < np.inf))

    facts = ("n_shingles", "symbols", "bitmap")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), *[F.col(f).alias(f"{f}_{side}") for f in facts]), side)
    return pairs.mapInArrow(run, "a long, b long")


def _whole_sets(docs: DataFrame, text: str, rule: Similarity, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The n-grams (node, ngrams) of all sets in ``pairs``, read from the texts again.

    A bitmap of the wanted names goes to every task, so that few other sets are shuffled; the join drops those.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "name"), "node").checkpoint()
    bits = min(MOST_FILTER_BITS, 1 << max(16, (16 * wanted.count()).bit_length()))
    slot = F.conv(F.hex(F.substring("name", 1, 4)), 16, 10).cast("long").bitwiseAND(bits - 1)
    words = wanted.withColumn("slot", slot).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")
    )
    found = words.toArrow()
    filled = np.zeros(bits >> 6, np.int64)
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, packed = [], []
            for ngrams in ngram_sets(batch.column(0), rule.words):
                if len(ngrams):
                    name = blake2b(ngrams.tobytes(), digest_size=16).digest()
                    slot = int.from_bytes(name[:4], "big") & (bits - 1)
                    if int(filled[slot >> 6]) >> (slot & 63) & 1:
                        names.append(name)
                        packed.append(ngrams.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(packed, pa.binary())], ["name", "ngrams"])

    read = docs.select(text).mapInArrow(pack, "name binary, ngrams binary").dropDuplicates(["name"])
    return read.join(wanted, "name").select("node", "ngrams").checkpoint()


def _confirmed(pairs: DataFrame, docs: DataFrame, text: str, rule: Similarity, sets: DataFrame) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    pairs = pairs.checkpoint()
    if pairs.isEmpty():
        return pairs
    whole = _whole_sets(docs, text, rule, pairs, sets)

    def similar(columns: list[pa.Array]) -> dict[str, list]:
        out = []
        for x, y in zip(*columns, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= rule.percent * (len(x) + len(y) - shared))
        return {"similar": out}

    joined = pairs.join(whole.toDF("a", "ngrams_a"), "a").join(whole.toDF("b", "ngrams_b"), "b")
    names = ["ngrams_a", "ngrams_b"]
    return append_columns(joined, names, {"similar": "boolean"}, similar, drop=names).where("similar").select("a", "b").checkpoint()


def _meetings(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Deal the members of keys with several groups into meetings: rows (meeting, seeker, node, component).

    Who isn't in the group of the key's hub seeks partners among all members. Both are dealt into blocks, and
    every block of seekers meets every block of members.
    """
    grouped = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    hubs = grouped.where("node = hub").select("chunk", F.col("component").alias("main"))
    placed = grouped.join(hubs, "chunk").withColumn("seeker", F.col("component") != F.col("main"))
    blocks = placed.groupBy("chunk").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"),
        F.ceil(F.count_if("seeker") / BLOCK).cast("int").alias("seeker_blocks"),
    )
    placed = placed.join(blocks.where("seeker_blocks > 0"), "chunk").withColumn("deal", F.xxhash64("node"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod("deal", own).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    seekers = dealt(placed.where("seeker"), "seeker_blocks", "blocks")
    members = dealt(placed.withColumn("seeker", F.lit(False)), "blocks", "seeker_blocks")
    meeting = F.xxhash64("chunk", "seeker_blocks", "blocks").alias("meeting")
    return seekers.unionByName(members).select(meeting, "seeker", "node", "component")


def _between_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, rule: Similarity, distance: int) -> DataFrame:
    """Pairs that share a key, stand in different groups so far, and may link."""
    facts = ("n_shingles", "symbols", "bitmap")
    rows = _meetings(shared, groups).join(sets.select("node", *facts), "node")

    def compare(meeting: pa.Table) -> Iterator[tuple[int, int]]:
        node, group, size = (meeting.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
        symbols, bitmaps = _matrix(meeting.column("symbols"), np.uint16), _matrix(meeting.column("bitmap"), np.uint64)
        seeker = meeting.column("seeker").to_numpy()
        members = np.flatnonzero(~seeker)
        for one in np.flatnonzero(seeker).tolist():
            others = members[group[members] != group[one]]
            apart = _apart(rule, distance, size[one], size[others], symbols[one], symbols[others], bitmaps[one], bitmaps[others])
            for other in node[others[apart < np.inf]].tolist():
                yield min(int(node[one]), other), max(int(node[one]), other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_meetings(batches):
            cuts = (np.flatnonzero(np.diff(table.column("meeting").to_numpy())) + 1).tolist()
            found = set()
            for a, b in zip([0, *cuts], [*cuts, table.num_rows], strict=True):
                found.update(compare(table.slice(a, b - a)))
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long").distinct()


def whole_meetings(batches: Iterator[pa.RecordBatch], key: str = "meeting") -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that the rows of a key stand in one table."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if kept and (cut or kept[-1].column(key)[-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)]).combine_chunks()
            kept = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def near_copies(docs: DataFrame, rule: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles, component_id (the smallest key reachable by links) and kept.

    ``kept`` marks the document that stands for its group.
    """
    distance = allowed_distance(rule.percent)
    described = _described(docs, key, text, rule.words).checkpoint()
    sets = (
        described.where("name IS NOT NULL")
        .groupBy("name")
        .agg(F.min("key").alias("first_key"), *[F.first(c).alias(c) for c in ("n_shingles", "symbols", "bitmap")])
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    shared = _with_hubs(_keyed(sets, distance))
    stars = shared.where("hub != node").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    links = _confirmed(_possible(stars.distinct(), sets, rule, distance), docs, text, rule, sets)
    groups = connected_components(links)
    more = _confirmed(_between_groups(shared, groups, sets, rule, distance), docs, text, rule, sets)
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    named = sets.join(groups, "node", "left").select("name", "first_key", F.coalesce("component", "node").alias("component"))
    first = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = named.join(first, "component").select("name", "component_id")
    own = F.when(F.col("name").isNull(), F.col("key")).otherwise(F.col("component_id"))
    labelled = described.select("key", "n_shingles", "name").join(named, "name", "left").withColumn("component_id", own)
    return labelled.select(
        F.col("key").alias(key), "n_shingles", "component_id",
        (F.col("component_id").isNull() | F.col("key").eqNullSafe(F.col("component_id"))).alias("kept"),
    )
