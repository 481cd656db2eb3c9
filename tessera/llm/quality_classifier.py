"""Quality scores by a vote of the nearest labelled documents.

Texts are described by their words, hashed and weighted by how few of all documents have them, and beside
these by how often short runs of character kinds occur (lower case, upper case, digits, white space and
every punctuation mark apart) and how much repeats the word before. A singular value decomposition of a
labelled sample turns both into short latent vectors. The labelled vectors go to every task, which
multiplies them block by block with the vectors of its documents: exact cosines, no index. The
nearest labelled documents vote, weighted by similarity.

Defined results: null and empty texts get the labelled share of good documents; so does every text
when no labels exist (0.5 then); repeated rows get equal scores; of a document labelled twice one
label counts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns, set_aside
from tessera.llm.textscan import text_blocks

#: The classifier learns from at most so many labelled documents of each label, and sends as many short vectors to each task.
SAMPLE_PER_LABEL = 1500
WORD_TERMS = 1 << 13
KIND_TERMS = 1 << 11
REPEATS = 0  #: this one of the kind terms counts letters in repeated words
DIMENSIONS = 64
#: The decomposition refines so many more axes than it returns, so many times.
SPARE_AXES = 16
REFINEMENTS = 10
#: So many texts at a time are turned into term vectors.
STEP = 256
NEIGHBOURS = 15
SHARPNESS = 8

_KINDS = np.full(256, 1, np.uint64)  # bytes of letters beyond ASCII count as lower case
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[: ord(" ") + 1] = 4
_KINDS[ord("\n")] = 5
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KINDS[_MARKS] = np.arange(6, 6 + len(_MARKS))


@dataclass
class QualityModel:
    rarity: np.ndarray  # of every word term
    centre: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # of the labelled documents
    labels: np.ndarray
    prior: float


def _word_terms(block) -> tuple[np.ndarray, np.ndarray]:
    """Row and term of every run of letters and digits; A-Z read as a-z."""
    inside = np.concatenate([[False], _KINDS[block.data] <= 3])  # a line feed ends every text
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    hashes = block.span_hashes(starts, ends, fold_case=True)
    return block.row_of(starts), (hashes % np.uint64(WORD_TERMS)).astype(np.int64)


def word_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every word term over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(WORD_TERMS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            found[-1] += batch.num_rows
            for block in text_blocks(batch.column(0)):
                row, term = _word_terms(block)
                found[:-1] += np.bincount(np.unique(row * WORD_TERMS + term) % WORD_TERMS, minlength=WORD_TERMS)
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "documents"])

    counted = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    table, found = counted.toArrow(), np.zeros(WORD_TERMS + 1)
    found[table["term"].to_numpy()] = table["documents"].to_numpy()
    return np.log((1 + found[-1]) / (1 + found[:-1])).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def term_vectors(column: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """One row for every text: damped term counts of its words and of its character kinds, each normalised."""
    out = np.zeros((len(column), WORD_TERMS + KIND_TERMS), np.float32)
    for block in text_blocks(column):
        whole = np.flatnonzero((block.data & 0xC0) != 0x80)
        kinds, bounds = _KINDS[block.data[whole]], np.searchsorted(whole, block.bounds)
        runs = (kinds[:-2] * np.uint64(64) + kinds[1:-1]) * np.uint64(64) + kinds[2:]
        terms = ((runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 11)).astype(np.int64)
        sizes = np.diff(bounds)
        row = np.repeat(np.arange(block.rows), sizes)[: len(terms)]
        last = np.concatenate([bounds[1:] - 1, bounds[1:] - 2])  # runs that reach into the next text
        inside = np.ones(len(terms), bool)
        inside[last[(last >= 0) & (last < len(terms))]] = False
        counts = np.bincount((row * KIND_TERMS + terms)[inside], minlength=block.rows * KIND_TERMS).reshape(-1, KIND_TERMS)
        counts[:, REPEATS] = _repeats(block)
        row, term = _word_terms(block)
        words = np.bincount(row * WORD_TERMS + term, minlength=block.rows * WORD_TERMS).reshape(-1, WORD_TERMS)
        rows = slice(block.first, block.first + block.rows)
        out[rows, :WORD_TERMS] = _unit(np.sqrt(words.astype(np.float32)) * rarity)
        out[rows, WORD_TERMS:] = _unit(np.sqrt(counts.astype(np.float32)))
    return out


def _repeats(block) -> np.ndarray:
    """How many letters of each text are in words that repeat the word before."""
    starts, ends = block.words()
    words = block.span_hashes(starts, ends)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    return np.bincount(np.searchsorted(block.bounds, starts[again], side="right") - 1, (ends - starts)[again], block.rows)


def _project(terms: np.ndarray, centre: np.ndarray, axes: np.ndarray) -> np.ndarray:
    latent = _unit((terms - centre) @ axes)
    latent[~terms.any(axis=1)] = 0
    return latent


class _Terms:
    """The term vectors of many texts, kept without their zeros and filled in for some texts at a time."""

    def __init__(self, texts: pa.Array, rarity: np.ndarray):
        self.parts = []
        for first in range(0, len(texts), STEP):
            dense = term_vectors(texts.slice(first, STEP), rarity)
            at = np.flatnonzero(dense).astype(np.int32)
            self.parts.append((dense.shape, at, dense.ravel()[at]))

    def __iter__(self) -> Iterator[np.ndarray]:
        for shape, at, values in self.parts:
            dense = np.zeros(shape, np.float32)
            dense.ravel()[at] = values
            yield dense


def main_axes(terms: _Terms, centre: np.ndarray) -> np.ndarray:
    """The first right singular vectors of the centred term vectors, by subspace iteration."""
    axes = np.random.default_rng(0).standard_normal((len(centre), DIMENSIONS + SPARE_AXES)).astype(np.float32)
    for _ in range(REFINEMENTS):
        axes = np.linalg.qr(axes)[0]
        spread = np.zeros_like(axes)
        for part in terms:
            part -= centre
            spread += part.T @ (part @ axes)
        values, turn = np.linalg.eigh(axes.T @ spread)
        axes, found = spread, axes @ turn[:, ::-1]
    return np.ascontiguousarray(found[:, :DIMENSIONS][:, values[::-1][:DIMENSIONS] > 1e-5 * max(values[-1], 1e-9)])


def fit(texts: pa.Array, labels: np.ndarray, prior: float, rarity: np.ndarray) -> QualityModel:
    terms = _Terms(texts, rarity)
    centre = (sum(part.sum(axis=0) for part in terms) / len(texts)).astype(np.float32)
    axes = main_axes(terms, centre)
    vectors = np.concatenate([_project(part, centre, axes) for part in terms])
    return QualityModel(rarity, centre, axes, vectors, labels.astype(np.float32), prior)


def score(column: pa.Array, model: QualityModel | None) -> dict[str, np.ndarray]:
    scores = np.full(len(column), model.prior if model else 0.5)
    for first in range(0, len(column) if model else 0, STEP):
        latent = _project(term_vectors(column.slice(first, STEP), model.rarity), model.centre, model.axes)
        cosines = latent @ model.vectors.T
        near = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** SHARPNESS
        total = weights.sum(axis=1)
        voted = np.flatnonzero(latent.any(axis=1) & (total > 0))
        scores[first + voted] = (weights * model.labels[near]).sum(axis=1)[voted] / total[voted]
    return {"score": np.clip(scores, 0, 1)}


def learn_quality(docs: DataFrame, labels: DataFrame, learnable: Column) -> QualityModel | None:
    """Fit on a bounded sample of labelled documents, the same number of good and bad ones if there are enough."""
    usable = labels.where(learnable & F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = usable.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    draw = F.xxhash64("doc_id")
    picked = [usable.where(F.col("quality") == q).orderBy(draw, "doc_id").limit(SAMPLE_PER_LABEL) for q in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = sample.select("text", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    if not len(rows):
        return None
    prior = usable.agg(F.avg("quality")).first()[0]
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy(), prior, word_rarity(docs))


def _with_score(docs: DataFrame, model: QualityModel | None, keep_text: bool) -> DataFrame:
    return append_columns(
        docs, ["text"], {"score": "double"}, lambda columns: score(columns[0], model), drop=() if keep_text else ["text"]
    )


def held_out(key: str = "doc_id") -> Column:
    """A third of the keys, never learnt from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(True))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for every document."""
    model = learn_quality(docs, labels, ~held_out())
    scored = _with_score(docs.select("doc_id", "text"), model, keep_text=False)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, with their columns as they were."""
    model = learn_quality(docs, labels, ~held_out())
    docs, restored = set_aside(docs, ("text",))
    return _with_score(docs, model, keep_text=True).where("score >= 0.5").select(*restored)
