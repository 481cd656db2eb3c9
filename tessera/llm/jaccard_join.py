"""Exact self-join of documents on the Jaccard similarity of their word n-gram sets.

Equal sets are collapsed first, so copies cost one set. Each remaining set is indexed under the
few n-grams that any partner must share with it (its prefix in one global order, common n-grams
last). The index lists are then searched with two kinds of skipping:

* entries whose size or position in the list's sets rules out enough overlap are skipped in blocks;
* a set that is found similar to another one takes over that set's answers: a first search links
  every list's members by their closest pairs only, and a second one compares nothing but members
  that are still in different components. A large group of near copies thus costs links in
  proportion to its size.

Every index entry that is compared carries a parity bitmap of its set. The bits in which two bitmaps
differ never outnumber the elements in which the sets differ, so a large count refutes a pair
without its sets. All that is left is verified on the full sets.

Defined results: null and word-less texts have an empty set and link with nothing; texts with fewer
words than an n-gram count as one n-gram; repeated rows are copies of each other; a null id takes
part like any other but never names a component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns, set_aside
from tessera.llm.components import connected_components
from tessera.llm.textscan import text_blocks, windows
from tessera.session import work_area

BITMAP_BITS = 1024

#: The most common n-grams are put last in the global order. Any order gives the same links; these many
#: 8-byte hashes (1 MB) go to every task. N-grams below the least count are never among them.
COMMON_NGRAMS = 1 << 17
COMMON_COUNT = 50

#: Bits of the filter that spares most texts a shuffle (4 MB, sent to every task).
FILTER_BITS = 1 << 25


@dataclass(frozen=True)
class Similarity:
    """N-grams of ``words`` words; documents link when ``100 * intersection >= percent * union``."""

    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many elements of a set, in any fixed order, must hold one of each partner's."""
        return size - -(-self.percent * size // 100) + 1

    def overlap(self, sizes):
        """The least intersection of two linked sets, from the sum of their sizes."""
        return -(-self.percent * sizes // (100 + self.percent))


def ngram_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of every text; A-Z read as a-z."""
    for block in text_blocks(column):
        starts, ends = block.words()
        hashes = block.span_hashes(starts, ends, fold_case=True)
        cuts = np.concatenate([[0], np.cumsum(block.per_row(starts))])
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            yield np.unique(windows(hashes[a:b], min(words, b - a))) if b > a else hashes[:0]


def node_of(ngrams: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets share it."""
    return int.from_bytes(blake2b(ngrams.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_bitmap(ngrams: np.ndarray, bits: int = BITMAP_BITS) -> bytes:
    """For every slot (the hash modulo ``bits``, a power of two), whether an odd number of elements fall in it."""
    odd = np.bincount((ngrams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def bitmaps_apart(a: bytes, b: bytes) -> int:
    """In how many slots two bitmaps differ, at the length of the shorter one."""
    x, y = (np.frombuffer(bitmap, np.uint64) for bitmap in (a, b))
    while len(x) != len(y):
        x, y = sorted((x, y), key=len)
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def _describe(columns: list[pa.Array], words: int) -> dict[str, list]:
    out = {"node": [], "n_shingles": [], "bitmap": [], "wide": []}
    for ngrams in ngram_sets(columns[0], words):
        size = len(ngrams)
        out["wide"].append(parity_bitmap(ngrams, 1 << size.bit_length()) if size >= BITMAP_BITS // 2 else None)
        out["node"].append(node_of(ngrams) if len(ngrams) else None)
        out["n_shingles"].append(len(ngrams))
        out["bitmap"].append(parity_bitmap(ngrams) if len(ngrams) else None)
    return out


def _prefixes(columns: list[pa.Array], rule: Similarity, common: np.ndarray, stretch: float = 1) -> dict[str, list]:
    """The first n-grams of every set: rare ones in hash order, then common ones in hash order."""
    out = {"node": [], "size": [], "prefix": []}
    for ngrams in ngram_sets(columns[0], rule.words):
        length = min(len(ngrams), int(rule.prefix(len(ngrams)) * stretch)) if len(ngrams) else 0
        if len(common) and len(ngrams):
            late = common[np.minimum(np.searchsorted(common, ngrams), len(common) - 1)] == ngrams
            ngrams = np.concatenate([ngrams[~late], ngrams[late]]) if late.any() else ngrams
            out["node"].append(node_of(np.sort(ngrams)))
        else:
            out["node"].append(node_of(ngrams) if len(ngrams) else None)
        out["size"].append(len(ngrams))
        out["prefix"].append(ngrams[:length].view(np.int64))
    return out


def common_ngrams(docs: DataFrame, text: str, rule: Similarity) -> np.ndarray:
    """The hashes of the most common n-grams near the front of the sets; at most COMMON_NGRAMS."""
    none = np.zeros(0, np.uint64)
    heads = append_columns(
        docs.select(text), [text], {"prefix": "array<long>"}, lambda c: _prefixes(c, rule, none, stretch=1.5), drop=[text]
    )
    counted = heads.select(F.explode("prefix").alias("ngram")).groupBy("ngram").count()
    top = counted.where(F.col("count") >= COMMON_COUNT).orderBy(F.desc("count"), "ngram").limit(COMMON_NGRAMS)
    return np.sort(np.array([row.ngram for row in top.select("ngram").toLocalIterator()], np.int64).view(np.uint64))


def _index(docs: DataFrame, text: str, rule: Similarity, described: DataFrame) -> DataFrame:
    """Index entries (ngram, node, size, pos, bitmap) of all n-grams that several sets have in their prefix."""
    common = common_ngrams(docs, text, rule)
    kinds = {"node": "long", "size": "long", "prefix": "array<long>"}
    prefixes = append_columns(docs.select(text), [text], kinds, lambda c: _prefixes(c, rule, common), drop=[text])
    entries = (
        prefixes.where("node IS NOT NULL")
        .dropDuplicates(["node"])
        .select("node", "size", F.posexplode("prefix").alias("pos", "ngram"))
        .repartition("ngram")
        .sortWithinPartitions("ngram")
        .mapInArrow(lambda batches: _shared_entries(batches, rule), "ngram long, node long, size long, pos int")
    )
    bitmaps = described.where("node IS NOT NULL").groupBy("node").agg(F.first("bitmap").alias("bitmap"))
    return entries.join(bitmaps, "node").select("ngram", "node", "size", "pos", "bitmap").checkpoint()


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all entries of an n-gram stand in one table."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ngrams = batch.column("ngram").to_numpy()
        cut = int(np.searchsorted(ngrams, ngrams[-1]))
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        elif kept and kept[-1].column("ngram")[-1].as_py() != ngrams[-1]:
            yield pa.Table.from_batches(kept)
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _may_link(rule: Similarity, size: np.ndarray, pos: np.ndarray, one, other) -> np.ndarray:
    """Whether sets whose first common element is this list's have enough elements left to link."""
    left = np.minimum(size[one] - pos[one], size[other] - pos[other])
    return left >= rule.overlap(size[one] + size[other])


def _shared_entries(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[pa.RecordBatch]:
    """The entries that by size and position may link with another one of their list."""
    for table in _lists(batches):
        ngrams, size, pos = (table.column(c).to_numpy() for c in ("ngram", "size", "pos"))
        order = np.lexsort((size, ngrams))
        ngrams, size, pos = ngrams[order], size[order], pos[order]
        kept = np.zeros(len(order), bool)
        at, step = np.arange(len(order)), 1
        while len(at := at[at + step < len(order)]):
            # sizes ascend within a list, so from the first one that is too large all others are skipped
            at = at[(ngrams[at + step] == ngrams[at]) & (size[at + step] * rule.percent <= size[at] * 100)]
            linked = at[_may_link(rule, size, pos, at, at + step)]
            kept[linked] = kept[linked + step] = True
            step += 1
        yield from table.select(["ngram", "node", "size", "pos"]).take(pa.array(np.sort(order[kept]))).to_batches()


@dataclass
class _List:
    """The sets of one index list, smallest first."""

    rule: Similarity
    node: np.ndarray
    size: np.ndarray
    pos: np.ndarray
    bits: np.ndarray
    group: np.ndarray | None

    def apart(self, one: int, others: np.ndarray) -> np.ndarray:
        """A lower bound of the difference between one set and each other; infinite if they can't link."""
        sizes = self.size[one] + self.size[others]
        apart = np.bitwise_count(self.bits[others] ^ self.bits[one]).sum(axis=1, dtype=np.int64).astype(float)
        linked = _may_link(self.rule, self.size, self.pos, one, others)
        apart[~linked | (apart > sizes - 2 * self.rule.overlap(sizes))] = np.inf
        return apart

    def tree(self) -> Iterator[tuple[int, int]]:
        """The fewest and closest pairs that connect all sets which may be connected (Prim's algorithm)."""
        rest = np.arange(1, len(self.node))
        near, source, one = np.full(len(rest), np.inf), np.zeros(len(rest), int), 0
        while len(rest):
            apart = self.apart(one, rest)
            closer = apart < near
            near[closer], source[closer] = apart[closer], one
            k = int(near.argmin())
            if near[k] < np.inf:
                yield int(source[k]), int(rest[k])
            one = int(rest[k])
            rest, near, source = (np.delete(x, k) for x in (rest, near, source))

    def between_groups(self) -> Iterator[tuple[int, int]]:
        """All pairs of different groups that may link."""
        for one in range(len(self.node) - 1):
            # from the first set that is too large, all others are skipped
            last = np.searchsorted(self.size * self.rule.percent, self.size[one] * 100, side="right")
            others = np.arange(one + 1, last)
            others = others[self.group[others] != self.group[one]]
            for other in others[self.apart(one, others) < np.inf].tolist():
                yield one, other


def _search(batches: Iterator[pa.RecordBatch], rule: Similarity) -> Iterator[pa.RecordBatch]:
    """Pairs of list members that may be similar.

    Without components, only the pairs that connect each list's members; with them, all pairs of
    members of different components.
    """
    for table in _lists(batches):
        table = table.combine_chunks()
        ngrams, node, size, pos = (table.column(c).to_numpy() for c in ("ngram", "node", "size", "pos"))
        group = table.column("component").to_numpy() if "component" in table.column_names else None
        bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(node), -1)
        cuts = np.concatenate([[0], np.flatnonzero(ngrams[1:] != ngrams[:-1]) + 1, [len(ngrams)]])
        found = set()
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if group is not None and (group[a:b] == group[a]).all():
                continue
            at = a + np.lexsort((node[a:b], size[a:b]))
            members = _List(rule, node[at], size[at], pos[at], bits[at], None if group is None else group[at])
            for one, other in members.tree() if group is None else members.between_groups():
                pair = int(members.node[one]), int(members.node[other])
                found.add((min(pair), max(pair)))
        if found:
            pairs = np.array(sorted(found), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _packed_sets(docs: DataFrame, text: str, rule: Similarity, pairs: DataFrame) -> DataFrame:
    """The whole sets (node, ngrams) of all nodes in ``pairs``, computed again from the texts.

    A bitmap of fixed size tells every task which sets may be wanted, so texts aren't shuffled; the
    few others that it lets through are dropped by the join.
    """
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    slot = F.col("node").bitwiseAND(FILTER_BITS - 1)
    words = wanted.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(node & 63 AS int))")).alias("bits")
    )
    found = words.toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sets = [], []
            for ngrams in ngram_sets(batch.column(0), rule.words):
                node = node_of(ngrams) if len(ngrams) else None
                if node is not None and int(bitmap[(node & (FILTER_BITS - 1)) >> 6]) >> (node & 63) & 1:
                    nodes.append(node)
                    sets.append(ngrams.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "ngrams"])

    sets = docs.select(text).mapInArrow(pack, "node long, ngrams binary")
    return sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]).checkpoint()


def _sieved(pairs: DataFrame, described: DataFrame, rule: Similarity) -> DataFrame:
    """Drop pairs of large sets that bitmaps of their own size refute; the index's are too short for them."""
    wide = described.where("wide IS NOT NULL").dropDuplicates(["node"]).select("node", "n_shingles", "wide")

    def possible(columns: list[pa.Array]) -> dict[str, list]:
        out = []
        for x, y, sizes in zip(*(column.to_pylist() for column in columns), strict=True):
            out.append(x is None or y is None or bitmaps_apart(x, y) <= sizes - 2 * rule.overlap(sizes))
        return {"possible": out}

    joined = pairs.join(wide.toDF("a", "size_a", "wide_a"), "a", "left").join(wide.toDF("b", "size_b", "wide_b"), "b", "left")
    joined = joined.select("a", "b", "wide_a", "wide_b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
    names = ["wide_a", "wide_b", "sizes"]
    return append_columns(joined, names, {"possible": "boolean"}, possible, drop=names).where("possible").select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, text: str, rule: Similarity, described: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = _sieved(pairs.distinct(), described, rule).checkpoint()
    sets = _packed_sets(docs, text, rule, pairs)

    def similar(columns: list[pa.Array]) -> dict[str, list]:
        out = []
        for x, y in zip(*columns, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= rule.percent * (len(x) + len(y) - shared))
        return {"similar": out}

    joined = pairs.join(sets.toDF("a", "ngrams_a"), "a").join(sets.toDF("b", "ngrams_b"), "b")
    names = ["ngrams_a", "ngrams_b"]
    return append_columns(joined, names, {"similar": "boolean"}, similar, drop=names).where("similar").select("a", "b")


def similar_groups(docs: DataFrame, rule: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_shingles and component_id, the smallest key reachable by links."""
    docs = docs.select(key, text)
    kinds = {"node": "long", "n_shingles": "long", "bitmap": "binary", "wide": "binary"}
    described = append_columns(docs, [text], kinds, lambda c: _describe(c, rule.words), drop=[text]).checkpoint()
    index = _index(docs, text, rule, described)

    def search(entries: DataFrame) -> DataFrame:
        dealt = entries.repartition("ngram").sortWithinPartitions("ngram")
        return dealt.mapInArrow(lambda batches: _search(batches, rule), "a long, b long")

    links = _verified(search(index), docs, text, rule, described).checkpoint()
    groups = connected_components(links)
    grouped = index.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = _verified(search(grouped), docs, text, rule, described)
    groups = connected_components(links.union(more))

    labelled = described.select(key, "n_shingles", "node").join(groups, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    first = labelled.where("component IS NOT NULL").groupBy("component").agg(F.min(key).alias("first_key"))
    return labelled.join(first, "component", "left").select(
        key, "n_shingles", F.coalesce("first_key", F.col(key)).alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, rule: Similarity, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of every group, one with the smallest key; null keys come last.

    Word-less texts are in no group; of those that share a key one row stays. Rows are written with a
    number each, since neither keys nor texts tell repeated rows apart.
    """
    docs, restored = set_aside(docs, (key, text))
    path = work_area(docs.sparkSession, "numbered")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    member = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("name"), F.col("row_number").alias("row"))
    groups = similar_groups(rows.select(member.alias("member"), text), rule, "member", text)
    first = groups.where("component_id.row = member.row").select("member.*", (F.col("n_shingles") == 0).alias("wordless"))
    apart = F.when(~F.col("wordless") | F.col("unnamed"), F.col("row"))
    kept = first.groupBy(apart, F.when(apart.isNull(), F.col("name"))).agg(F.min("row").alias("row_number"))
    return rows.join(kept.select("row_number"), "row_number", "left_semi").select(*restored)
