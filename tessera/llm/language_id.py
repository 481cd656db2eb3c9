"""Language identification by cross-parsing.

For every language a suffix automaton of labelled text is built. A text is then parsed greedily into
the longest phrases that occur in a language's text; the better the language fits, the fewer
phrases are needed. Phrases are weighed with the logarithm of the automaton's text length, the bits
that point at one, and the language with the fewest bits wins.

Every letter of the sample counts. An automaton is stored as one list of its transitions: the symbol
added to a state's place says where to look, and the entry names the state it belongs to. So numpy
parses thousands of text pieces in step. A long text is cut into pieces of PIECE letters, which adds at
most one phrase each, the same for all languages.

Defined results: null texts and texts without letters are ``und`` with score 0; so is everything when
no text is labelled; ties go to the language first in order; rows without a label are not learnt
from; repeated rows get equal answers; an empty table gives an empty result.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns
from tessera.llm.textscan import text_blocks

UNKNOWN = "und"
#: The sample learnt from: so many documents of each language, and so many letters of them together.
SAMPLE_DOCUMENTS = 64
SAMPLE_LETTERS = 30_000
#: Of each sampled text at most so many parts of so many characters are looked at, evenly spread over it.
TEXT_PARTS = 16
PART_CHARS = 250
PIECE = 512
#: The phrases that a letter counts for if a language's sample lacks it: one that finds nothing, and the letter itself.
MISSING_COST = 2

_SPACE, _OTHER = 0, 1


@dataclass
class LanguageModel:
    languages: list[str]
    symbols: np.ndarray  # code point -> symbol: 0 no letter, 1 a letter never seen, from 2 the letters
    places: np.ndarray  # state -> where its transitions are
    owners: np.ndarray  # place + symbol -> the state that this transition belongs to
    targets: np.ndarray  # place + symbol -> the next state
    starts: np.ndarray  # language, symbol -> the state after a phrase's first symbol; the root if the language lacks it
    roots: np.ndarray  # per language
    bits: np.ndarray  # per language, of one phrase


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The automaton of all substrings: each state's transitions, symbol to state. State 0 is the root."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text.tolist():
        new = len(following)
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and symbol not in following[at]:
            following[at][symbol] = new
            at = link[at]
        if at != -1:
            to = following[at][symbol]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                twin = len(following)
                following.append(dict(following[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at != -1 and following[at].get(symbol) == to:
                    following[at][symbol] = twin
                    at = link[at]
                link[to] = link[new] = twin
        last = new
    return following


def pack(following: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, owners and targets of an automaton's transitions, but for those of the root.

    States with many transitions choose their places first, at random; those with one take what is left.
    """
    edges = sum(map(len, following[1:]))
    taken = bytearray(edges + 2 * width)
    places = [0] * len(following)
    single = []
    rng = random.Random(0)
    for state in sorted(range(1, len(following)), key=lambda state: -len(following[state])):
        symbols = list(following[state])
        if len(symbols) < 2:
            single += [state] if symbols else []
            continue
        for _ in range(100):
            place = int(rng.random() * (len(taken) - width))
            if not any(taken[place + symbol] for symbol in symbols):
                break
        else:
            place = len(taken)
            taken.extend(bytes(width))
        places[state] = place
        for symbol in symbols:
            taken[place + symbol] = 1
    free = np.flatnonzero(np.frombuffer(taken, np.uint8) == 0)
    for state, slot in zip(single, free[free >= width].tolist(), strict=False):
        places[state] = slot - next(iter(following[state]))
    owners = np.full(len(taken) + width, -1, np.int32)
    targets = np.zeros(len(owners), np.int32)
    owner = np.repeat(np.arange(len(following)), [0, *map(len, following[1:])])
    where = np.array(places)[owner] + np.fromiter(chain.from_iterable(following[1:]), np.int64, edges)
    owners[where] = owner
    targets[where] = np.fromiter(chain.from_iterable(edge.values() for edge in following[1:]), np.int64, edges)
    return np.array(places, np.int32), owners, targets


def _symbols_of(text: str, symbols: np.ndarray) -> np.ndarray:
    """The text's symbols, with runs of non-letters as one."""
    found = symbols[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    return found[np.concatenate([[True], (found[1:] != _SPACE) | (found[:-1] != _SPACE)])[: len(found)]]


def fit(texts: Mapping[str, str]) -> LanguageModel:
    """Learn from the first SAMPLE_LETTERS letters of each language's text."""
    languages = sorted(texts)
    folded = {name: texts[name].lower() for name in languages}
    letters = sorted(letter for letter in set("".join(folded.values())) if letter.isalpha())
    symbols = np.array([_OTHER if chr(c).isalpha() else _SPACE for c in range(0x110000)], np.int32)
    for symbol, letter in enumerate(letters, 2):
        symbols[[ord(x) for x in {letter, letter.upper()} if len(x) == 1]] = symbol
    width = len(letters) + 2
    packed, starts, roots, bits, states, size = [], [], [], [], 0, 0
    for name in languages:
        sample = _symbols_of(folded[name], symbols)[:SAMPLE_LETTERS]
        following = suffix_automaton(sample)
        places, owners, targets = pack(following, width)
        packed.append((places + size, np.where(owners < 0, -1, owners + states), targets + states))
        start = np.full(width, states)
        start[list(following[0])] = np.array(list(following[0].values()), np.int64) + states
        starts.append(start)
        roots.append(states)
        bits.append(np.log2(len(sample) + 2))
        states += len(following)
        size += len(owners)
    tables = [np.concatenate(parts).astype(np.int32) for parts in zip(*packed, strict=True)]
    return LanguageModel(languages, symbols, *tables, np.array(starts, np.int32), np.array(roots, np.int32), np.array(bits))


def predict(column: pa.Array, model: LanguageModel | None) -> dict[str, list]:
    """Language and score (the language's share of 2**-bits) of every text."""
    names, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
    for block in text_blocks(column) if model else ():
        points, bounds = block.code_points()
        found = model.symbols[points]
        kept = np.flatnonzero(np.concatenate([[True], (found[1:] != _SPACE) | (found[:-1] != _SPACE)]))
        found, bounds = found[kept], np.searchsorted(kept, bounds)
        letters = np.diff(np.searchsorted(np.flatnonzero(found != _SPACE), bounds))
        sizes = np.diff(bounds)
        pieces = -(-sizes // PIECE)
        row = np.repeat(np.arange(block.rows), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = bounds[row] + nth * PIECE
        end = np.minimum(begin + PIECE, bounds[row + 1])
        order = np.argsort(begin - end, kind="stable")  # the longest first, so that those at work stay in front
        row, begin, long = row[order], begin[order], (end - begin)[order]
        roots = model.roots[:, None]
        state = np.repeat(roots, len(row), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        at_work = np.searchsorted(-long, -np.arange(PIECE), side="left")
        for k in range(int(long[0]) if len(long) else 0):
            n = at_work[k]
            symbol, at = found[begin[:n] + k], state[:, :n]
            slot = model.places[at] + symbol
            ends = model.owners[slot] != at
            start = model.starts[:, symbol]
            # where a phrase can't go on, it ends and the symbol starts the next
            phrases[:, :n] += ends & (at != roots)
            phrases[:, :n] += ((start == roots) & (symbol != _SPACE)) * np.int32(MISSING_COST)
            state[:, :n] = np.where(ends, start, model.targets[slot])
        phrases += state != roots
        bits = np.stack([np.bincount(row, weights=p, minlength=block.rows) for p in phrases]) * model.bits[:, None]
        best = bits.argmin(axis=0)
        known = letters > 0
        rows = np.arange(block.rows)
        share = 1 / np.exp2(np.maximum(bits[best, rows] - bits, -1000)).sum(axis=0)
        names[block.first + rows[known]] = np.array(model.languages, object)[best[known]]
        scores[block.first + rows[known]] = share[known]
    return {"lang_pred": names.tolist(), "score": scores}


def _spread_parts(text: Column) -> Column:
    """At most TEXT_PARTS parts of a text, evenly spread from its start to its end."""
    parts = F.ceil(F.char_length(text) / PART_CHARS)
    taken = F.least(parts, F.lit(TEXT_PARTS))
    numbers = F.when(taken > 0, F.sequence(F.lit(0), taken.cast("int") - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        numbers, lambda k: F.substring(text, (F.floor(k * parts / taken) * PART_CHARS + 1).cast("int"), F.lit(PART_CHARS))
    )


def _sampled_text(texts: list[list[str]]) -> str:
    """One part of every text, then another of every text and so on, in a fixed random order within each text."""
    rng = random.Random(0)
    rounds = zip_longest(*(rng.sample(parts, len(parts)) for parts in texts), fillvalue="")
    return "\n".join(part for parts in rounds for part in parts if part)


def learn_languages(docs: DataFrame, learnable: Column, key: str = "doc_id") -> LanguageModel | None:
    """Fit on at most SAMPLE_DOCUMENTS labelled documents of each language, spread by a hash of the key.

    Each gives parts from all over its text. Of rows with the same key and language one is learnt from.
    """
    draw = F.xxhash64(F.col(key))
    labelled = docs.where(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = (
        labelled.groupBy("lang", F.pmod(draw, F.lit(SAMPLE_DOCUMENTS)).alias("slot"))
        .agg(F.min_by(key, draw).alias(key))
        .select("lang", key)
    )
    # at most SAMPLE_DOCUMENTS rows a language, on both sides
    sample = labelled.join(F.broadcast(chosen), ["lang", key]).groupBy("lang", key).agg(F.min(_spread_parts(F.col("text"))).alias("parts"))
    texts: dict[str, list[list[str]]] = {}
    for row in sample.orderBy("lang", key).collect():
        texts.setdefault(row.lang, []).append(row.parts)
    return fit({name: _sampled_text(parts) for name, parts in texts.items()}) if texts else None


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document; a fifth of the keys is never learnt from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = learn_languages(docs, ~held_out)
    kinds = {"lang_pred": "string", "score": "double"}
    named = append_columns(
        docs.select("doc_id", "text"), ["text"], kinds, lambda columns: predict(columns[0], model), drop=["text"]
    )
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
