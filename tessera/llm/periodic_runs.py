"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period (words that many places apart are equal), repeated
``MIN_REPEATS`` times or more, that neither neighbouring word continues. Runs are found through a
dictionary of basic factors, which names every sequence of 1, 2, 4, 8, ... words such that equal
sequences share a name. Within a run, the next occurrences of a sequence at least as long as the period
follow each other at the distance of the period. So on every level, sequences whose next occurrence is
within twice their length, and the one after it as far again, propose a period. The proposals are then
extended as far as the words allow, and those inside a run that is known already are passed over.

Only sequences that occur three times go on to the next level, so ordinary text ends after a few.

Defined results: a null or word-less text has no runs and an empty collapsed text; repeated rows are
judged alike; an empty table gives an empty result; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MIN_REPEATS = 4
MIN_WORDS = 6

Run = tuple[int, int, int]


def word_names(words: list[bytes]) -> np.ndarray:
    """A number per word; equal words share it."""
    names: dict[bytes, int] = {}
    return np.fromiter((names.setdefault(word, len(names)) for word in words), np.int64, len(words))


def _proposals(names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per level, the places whose sequence occurs again after a period and after two, and these periods."""
    place, name, size = np.arange(len(names)), names, 1
    while len(place) >= 3:
        order = np.argsort(name, kind="stable")
        place, name = place[order], name[order]
        gap = np.diff(place)
        same = name[1:] == name[:-1]
        even = same[1:] & same[:-1] & (gap[1:] == gap[:-1]) & (gap[1:] <= 2 * size)
        yield place[:-2][even], gap[:-1][even]

        # the sequences of twice the length are named by the pair of their halves
        cuts = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(name)]])
        often = np.repeat(np.diff(cuts) >= 3, np.diff(cuts))
        half = np.full(len(names) + size, -1, np.int64)
        half[place[often]] = name[often]
        place = np.sort(place[often])
        place = place[half[place + size] >= 0]
        name = np.unique(half[place] * len(names) + half[place + size], return_inverse=True)[1]
        size *= 2


def _reach(names: np.ndarray, start: int, period: int, step: int) -> int:
    """The last place from ``start`` in the direction of ``step`` up to which words a period apart are equal."""
    end = len(names) - period if step > 0 else -1
    at, width = start, 64
    while at != end:
        stop = min(at + width, end) if step > 0 else max(at - width, end)
        places = np.arange(at, stop, step)
        differ = names[places] != names[places + period]
        if differ.any():
            return int(places[differ.argmax()]) - step
        at, width = stop, width * 2
    return end - step


def find_runs(names: np.ndarray, min_words: int = MIN_WORDS) -> list[Run]:
    """All runs of a sequence of word names as (start, length, period), by start and then period."""
    found: set[Run] = set()
    for places, periods in _proposals(names):
        order = np.lexsort((places, periods))
        known, known_end = 0, -1
        for place, period in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if period == known and place <= known_end:
                continue
            first, last = _reach(names, place, period, -1), _reach(names, place, period, 1)
            known, known_end = period, last
            length = last + period - first + 1
            if length >= max(min_words, MIN_REPEATS * period):
                found.add((first, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by spaces, without what the runs repeat: all but the first period of each."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(kept).tolist()])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append every text's ``runs`` (start, length, period) and its ``collapsed`` words.

    Words are what spaces, tabs and line ends (0x09 to 0x0D and 0x20) separate, numbered from 0.
    Columns of these names are replaced.
    """
    kept = docs.drop("runs", "collapsed")
    added = StructType.fromDDL("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for value in batch.column(text):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                found = find_runs(word_names(words))
                runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                texts.append(collapsed(words, found).decode("utf-8"))
            columns = [*batch.columns, pa.array(runs, run_type), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added.names])

    return kept.mapInArrow(judge, StructType([*kept.schema.fields, *added.fields]))
