"""Quality rules whose cutoffs limit, with stated confidence, how many good documents they reject.

Fixed rules drop texts that are very short or mostly repetition. All further measures get their
cutoffs from labelled documents: for every stratum (a language, say) and combination of candidate
cutoffs, an exact binomial test asks whether good documents exceed any of them at a rate of
``max_false_rejection`` or more. A combination is used only when that is refuted, with the allowed
error divided by the number of tests made (Bonferroni). So the limit holds for all measures together.
The strictest such combination is taken; a measure outside it stays unused in that stratum.

Defined results: a null text reads as empty; a null stratum is a stratum of its own; in a stratum
with too few labelled documents for any test, and without labels, only the fixed rules reject; an
empty table gives an empty result; repeated rows are each judged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns, set_aside
from tessera.llm.textscan import mix, text_blocks, windows

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Per measure, the candidate cutoffs; a document that exceeds the chosen one is rejected.
CUTOFFS = {
    "symbol_share": (0.02, 0.1, 0.2),
    "dup_lines_per_word": (0.01, 0.05),
    "repeat_share": (0.1, 0.2, 0.4),
}
#: All combinations of cutoffs, null where a measure is unused; those of more and lower cutoffs come last.
COMBINATIONS = sorted(
    itertools.product(*[(None, *cutoffs) for cutoffs in CUTOFFS.values()]),
    key=lambda chosen: (
        sum(cutoff is not None for cutoff in chosen),
        -sum(cutoffs.index(cutoff) / len(cutoffs) for cutoff, cutoffs in zip(chosen, CUTOFFS.values(), strict=True) if cutoff is not None),
    ),
)[1:]
MAX_FALSE_REJECTION = 0.03
ERROR = 0.05


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in COUNTS for every text of a column."""
    out = {name: np.zeros(len(column), np.int64) for name in COUNTS}
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for block in text_blocks(column):
        rows = slice(block.first, block.first + block.rows)
        starts, ends = block.words()
        out["n_words"][rows] = per_row = block.per_row(starts)
        # bytes 0x80-0xBF continue a character; the six word separators are the only other bytes outside words
        inside = (block.data & 0xC0) != 0x80
        inside &= (block.data != 0x20) & ((block.data < 0x09) | (block.data > 0x0D))
        out["word_chars"][rows] = block.count(inside)
        out["n_symbols"][rows] = block.count(symbol[block.data])
        out["n_dup_lines"][rows] = _repeated_lines(block, starts)
        out["n_repeat_words"][rows] = _repeated_words(block, starts, ends, np.repeat(np.arange(block.rows), per_row))
    return out


def _repeated_lines(block, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = block.lines()
    filled = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    row = block.row_of(starts)
    order = np.lexsort((block.span_hashes(starts, ends), row))
    hashes, row = block.span_hashes(starts, ends)[order], row[order]
    again = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row[1:][again], minlength=block.rows)


def _repeated_words(block, starts: np.ndarray, ends: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Words inside three-word windows that their text has at least twice."""
    if len(starts) < 3:
        return np.zeros(block.rows, np.int64)
    own = np.flatnonzero(row[2:] == row[:-2])  # windows that don't reach into the next text
    keys = windows(block.span_hashes(starts, ends), 3)[own] + mix(row[own].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.concatenate([own[order[1:][same]], own[order[:-1][same]]])
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(row[covered], minlength=block.rows)


def with_counts(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Append the counts in COUNTS to the documents; the text column itself goes when it isn't kept."""
    kinds = {name: "long" for name in COUNTS}
    return append_columns(docs, [text], kinds, lambda columns: text_counts(columns[0]), drop=() if keep_text else (text,))


def with_measures(counted: DataFrame) -> DataFrame:
    """Append the fixed rules' verdict (``base_failed``) and the measures in CUTOFFS."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return counted.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT),
            "symbol_share": F.col("n_symbols") / chars,
            "dup_lines_per_word": F.col("n_dup_lines") / words,
            "repeat_share": F.col("n_repeat_words") / words,
        }
    )


def binomial_cdf(hits: int, trials: int, rate: float) -> float:
    """P(X <= hits) for X ~ Binomial(trials, rate), exactly; 1.0 from the mean on, where no test can succeed."""
    if hits >= trials * rate:
        return 1.0
    k = np.arange(1, hits + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((trials - k + 1) / k) + np.log(rate / (1 - rate)))])
    return float(np.exp(logs + trials * np.log1p(-rate)).sum())


def fit_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    key: str = "doc_id",
    label: str = "quality",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR,
) -> DataFrame:
    """One row per stratum with labelled good documents: a cutoff (or null) for each measure.

    ``measured`` comes from :func:`with_measures`. Only labelled good documents that pass the fixed
    rules take part, since the cutoffs decide about such documents alone.
    """
    good = labels.where(F.col(label) == 1).select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    exceeding = [
        F.sum(F.greatest(*[F.col(name) > cutoff for name, cutoff in zip(CUTOFFS, chosen, strict=True) if cutoff is not None], F.lit(False)).cast("long"))
        for chosen in COMBINATIONS
    ]
    held = (
        measured.where(~F.col("base_failed"))
        .select(key, F.col(stratum).alias("stratum"), *CUTOFFS)
        .join(good, key)
        .groupBy("stratum")
        .agg(F.count("*").alias("trials"), F.array(*exceeding).alias("hits"))
        .checkpoint()
    )
    level = error / max(1, held.count() * len(COMBINATIONS))

    def choose(frames: Iterator) -> Iterator:
        for frame in frames:
            found = np.full((len(frame), len(CUTOFFS)), np.nan)
            for row, (trials, hits) in enumerate(zip(frame["trials"], frame["hits"], strict=True)):
                for chosen, count in zip(COMBINATIONS, hits, strict=True):
                    if binomial_cdf(int(count), int(trials), max_false_rejection) <= level:
                        found[row] = [np.nan if cutoff is None else cutoff for cutoff in chosen]
            frame[list(CUTOFFS)] = found
            yield frame[["stratum", "trials", *CUTOFFS]]

    kind = measured.schema[stratum].dataType.simpleString()
    schema = f"stratum {kind}, trials long, " + ", ".join(f"{name} double" for name in CUTOFFS)
    found = held.mapInPandas(choose, schema)
    return found.select("stratum", "trials", *[F.nanvl(name, F.lit(None)).alias(name) for name in CUTOFFS])


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Append ``kept``: whether a document passes the fixed rules and its stratum's cutoffs."""
    chosen = cutoffs.select("stratum", *[F.col(name).alias(f"{name}_cutoff") for name in CUTOFFS])
    joined = measured.join(F.broadcast(chosen), measured[stratum].eqNullSafe(chosen["stratum"]), "left")
    exceeds = F.lit(False)
    for name in CUTOFFS:
        exceeds = exceeds | F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~exceeds).drop("stratum", *[f"{name}_cutoff" for name in CUTOFFS])


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, fixed rules and verdict for every document (columns doc_id, text, lang)."""
    measured = with_measures(with_counts(docs.select("doc_id", "lang", "text"), keep_text=False)).checkpoint()
    return apply_cutoffs(measured, fit_cutoffs(measured, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    measured = with_measures(with_counts(docs.select("doc_id", "lang", "text"), keep_text=False))
    docs, restored = set_aside(docs, ("doc_id", "lang", "text"))
    judged = apply_cutoffs(with_measures(with_counts(docs)), fit_cutoffs(measured, labels))
    return judged.where("kept").select(*restored)
