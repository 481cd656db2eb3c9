"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases: each is the shortest string not met as a phrase before. Texts that
would compress well together share many phrases, so the overlap of two phrase sets works like a
compression distance. The fingerprint keeps the SIZE smallest hashes of the set, from which the
overlap of any two texts is estimated.

Defined results: null reads as empty; an empty text has an empty fingerprint, like another empty
one (1.0) and unlike all others (0.0); equal texts have equal fingerprints; repeated keys follow
each other in text order; the document after the last is the first, which for a single document
is itself; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textscan import mix

SIZE = 96

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, factor: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(size * 2, factor, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:size]


def parse_phrases(text: str, cuts: list[int] | None = None) -> list[int]:
    """Where the phrases of a text start, and its end. ``cuts`` continues a parse of the text's beginning."""
    cuts = cuts or [0]
    known = {text[a:b] for a, b in zip(cuts, cuts[1:], strict=False)}
    at, size, end = cuts[-1], 1, len(text)
    while at < end:
        # all beginnings of a phrase are phrases too, so the search starts at the length of the last one
        if text[at : at + size] in known:
            size += 1
            while text[at : at + size] in known and at + size <= end:
                size += 1
        else:
            while size > 1 and text[at : at + size - 1] not in known:
                size -= 1
        known.add(text[at : at + size])
        at += size
        cuts.append(min(at, end))
    return cuts


def fingerprint(text: str, cuts: list[int]) -> np.ndarray:
    """The smallest hashes (32 bits each) of the text's phrases, ascending."""
    if not text:
        return np.zeros(0, np.uint32)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points * np.uint64(0xD6E8FEB86659FD93) ^ np.uint64(0xA5A5A5A5)) * _power("up", _FACTOR, len(points)), out=sums[1:])
    at = np.array(cuts)
    hashes = mix((sums[at[1:]] - sums[at[:-1]]) * _power("down", _INVERSE, len(points))[at[:-1]]) >> np.uint64(32)
    hashes = hashes.astype(np.uint32)
    if len(hashes) > 4 * SIZE:
        hashes = np.partition(hashes, 2 * SIZE)[: 2 * SIZE]
    return np.unique(hashes)[:SIZE]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases among all phrases of two texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.concatenate([a, b])
    both.sort()
    again = both[1:] == both[:-1]
    union = np.concatenate([[True], ~again])
    size = min(SIZE, int(union.sum()))
    last = both[union][size - 1]
    return float((again & (both[1:] <= last)).sum() / size)


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def beside_next(docs: DataFrame) -> DataFrame:
    """Lay documents out so that every task meets each one right before its successor by doc_id.

    Documents are dealt into ranges of the key. The first document of each range is also put at the
    end of the range before it (``guest``), so no task needs another one's rows. Rows (slot,
    guest, doc_id, text), sorted.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    slot = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col("doc_id"))) if bounds else F.lit(0)
    dealt = docs.withColumn("slot", slot)
    firsts = [tuple(row) for row in dealt.groupBy("slot").agg(F.min("doc_id")).orderBy("slot").collect()]
    # one row per range: the range before it takes its first document in, and the last range the very first
    hosts = [(firsts[k - 1][0], *firsts[k]) for k in range(len(firsts))]
    table = docs.sparkSession.createDataFrame(hosts, "host int, slot int, first_id long")
    same = dealt["slot"].eqNullSafe(table["slot"]) & dealt["doc_id"].eqNullSafe(table["first_id"])
    guests = dealt.join(F.broadcast(table), same).select(F.col("host").alias("slot"), F.lit(True).alias("guest"), "doc_id", "text")
    rows = dealt.select("slot", F.lit(False).alias("guest"), "doc_id", "text").union(guests)
    return rows.repartitionByRange(parts, "slot").sortWithinPartitions("slot", "guest", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare.

    The edited text has its last half replaced with the beginning of the next document. Returns
    doc_id, n_chars, edited_sha256, both fingerprints, and the document's likeness to the edited
    text and to the next document.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(doc_id, text, cuts, own, following, next_own) -> tuple:
        keep = len(text) - len(text) // 2
        edited = text[:keep] + following[: len(text) // 2]
        shared = cuts[: max(1, int(np.searchsorted(cuts, keep, side="right")))]
        changed = fingerprint(edited, parse_phrases(edited, shared))
        digest = sha256(edited.encode("utf-8", "replace")).hexdigest()
        nears = likeness(own, changed), likeness(own, next_own)
        return doc_id, len(text), digest, as_text(own), as_text(changed), *nears

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, at = None, None
        for batch in batches:
            rows = []
            for slot, guest, doc_id, text in zip(*batch.columns, strict=True):
                slot, guest, text = slot.as_py(), guest.as_py(), text.as_py()
                if guest and not waiting:
                    continue
                cuts = parse_phrases(text)
                own = fingerprint(text, cuts)
                if waiting and slot == at:
                    rows.append(compare(*waiting, text, own))
                waiting, at = None if guest else (doc_id.as_py(), text, cuts, own), slot
            if rows:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return beside_next(docs).mapInArrow(run, schema)
