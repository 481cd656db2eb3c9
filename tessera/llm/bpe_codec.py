"""Byte-level BPE encoding and decoding with a given vocabulary file.

Texts are split into words with array operations, and every different word is merged once, all words of
many texts together: an index maps each pair of neighbouring tokens to all its
positions, the ranks that occur are applied in ascending order, and each merge updates the lists of
the pairs it creates. A pair made by a merge always has a higher rank than the merge, so one pass
over the ranks gives the same tokens as merging word by word.

Defined results: null reads as empty; an empty text has no tokens; the text of a special token inside
a document becomes that token, as in the tokenizers library; very long words are merged whole;
repeated rows get equal tokens; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import append_columns
from tessera.llm.textscan import TextBlock, row_runs, text_blocks

#: So much text is encoded at a time; more of it shares a pass over the ranks and takes more memory.
ENCODE_BYTES = 6 << 20

_END, _GONE = -1, -2
_LETTER, _NUMBER, _SPACE, _OTHER = 0, 1, 2, 3
#: What the library's split pattern takes as white space.
_SPACES = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    first = {"L": _LETTER, "N": _NUMBER}
    kinds = np.array([first.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(0x110000)], np.uint8)
    kinds[_SPACES] = _SPACE
    return kinds


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, and the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE file of the tokenizers library."""

    def __init__(self, description: str):
        data = json.loads(description)
        model, symbols = data["model"], byte_symbols()
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        content = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.of_byte = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.rank_order = np.argsort(keys)
        self.keys = keys[self.rank_order]
        self.pairs = [(ids[a], ids[b]) for a, b in pairs]
        self.special = {t["content"].encode(): t["id"] for t in data.get("added_tokens", [])}
        names = b"|".join(map(re.escape, self.special))
        self.special_pattern = re.compile(b"(" + names + b")") if self.special else None
        content |= {i: text for text, i in self.special.items()}
        self.bytes = [content.get(i, b"") for i in range(max(content) + 1)]
        self.names = [str(i) for i in range(len(self.bytes))]
        self.kinds = character_kinds()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair of tokens, -1 for pairs that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.rank_order[at], -1)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in a row, and how many each word has."""
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    token = vocabulary.of_byte[data]
    token[np.cumsum([len(word) + 1 for word in words]) - 1] = _END
    after, before = np.arange(1, len(token) + 1, dtype=np.int32), np.arange(-1, len(token) - 1, dtype=np.int32)

    ranks = vocabulary.ranks(token[:-1], token[1:])
    order = np.flatnonzero(ranks >= 0).astype(np.int32)
    order = order[np.argsort(ranks[order], kind="stable")]
    cuts = np.searchsorted(ranks[order], np.arange(len(vocabulary.merged) + 1))
    del ranks
    created: dict[int, list[int]] = defaultdict(list)

    for rank, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        new = created.pop(rank, None)
        if a == b and not new:
            continue
        at = np.unique(np.concatenate([order[a:b], np.array(new, np.int32)])) if new else order[a:b]
        first, second = vocabulary.pairs[rank]
        at = at[(token[at] == first) & (token[after[at]] == second)]
        if first == second and len(at) > 1:
            # in a run of one token, every second position starts a pair
            starts = np.concatenate([[True], after[at[:-1]] != at[1:]])
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(starts, nth, 0))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = vocabulary.merged[rank], _GONE
        after[at] = after[gone]
        before[after[at]] = at
        left = np.concatenate([before[at][before[at] >= 0], at])
        found = vocabulary.ranks(token[left], token[after[left]])
        useful = np.flatnonzero(found >= 0)
        for r, position in zip(found[useful].tolist(), left[useful].tolist(), strict=True):
            created[r].append(position)

    left = token[token != _GONE]
    ends = np.flatnonzero(left == _END)
    return left[left != _END].astype(np.int32), np.diff(ends, prepend=-1) - 1


def word_starts(points: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether each code point starts a word, as the library's split pattern has it.

    Words are runs of letters, of numbers or of other characters, each with one blank before it; the
    rest of white space stands alone; ``'s 't 're 've 'm 'll 'd`` are words of their own. ``bounds``
    are the texts' bounds; a line feed ends each text and isn't part of it.
    """
    kind = kinds[points]
    size = len(points)
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True  # a text starts
    last = np.zeros(size + 1, bool)
    last[bounds[1:] - 1] = True  # the line feed after a text
    starts = np.ones(size, bool)
    starts[1:] = kind[1:] != kind[:-1]
    space = kind == _SPACE
    # white space before a character: its last one leaves the run, and a blank joins what follows
    leaves = space.copy()
    leaves[:-1] &= ~space[1:] & ~last[1:size]
    leaves[-1] = False
    joins = leaves & (points == 32)
    starts |= leaves
    starts[1:] &= ~joins[:-1]
    starts |= edge[:size] | last[:size]

    quote = np.flatnonzero((points == 39) & starts)
    follow = [points[np.minimum(quote + k, size - 1)] for k in (1, 2)]
    one = np.isin(follow[0], [ord(c) for c in "stmd"])
    two = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (follow[0] == ord(a)) & (follow[1] == ord(b))
    for found, length in ((quote[one], 2), (quote[two], 3)):
        starts[found + 1] = False
        starts[found + length - 1] = False
        starts[found + length] = True
    return starts


def split_words(block: TextBlock, kinds: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The words of all texts of a block, and how many each text has."""
    points, bounds = block.code_points()
    starts = np.flatnonzero(word_starts(points, bounds, kinds))
    first = np.flatnonzero((block.data & 0xC0) != 0x80)
    rows = np.searchsorted(starts, bounds)
    cuts, data = first[starts].tolist(), block.data.tobytes()
    words = [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]
    for end in reversed((rows[1:] - 1).tolist()):  # the line feed after each text
        words[end] = b""
    return words, np.diff(rows)


def encode_texts(texts: list[bytes], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The token ids of some texts, whose different words are merged together."""
    special = vocabulary.special_pattern
    parts = [special.split(text) if special else [text] for text in texts]
    pieces = pa.array([piece for part in parts for piece in part[0::2]], pa.large_binary())

    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    blocks = []
    for block in text_blocks(pieces):
        words, per_piece = split_words(block, vocabulary.kinds)
        blocks.append((np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), per_piece))
    tokens, counts = merge_words(list(numbers), vocabulary)
    starts = np.cumsum(counts) - counts

    def encoded() -> Iterator[np.ndarray]:
        for words, per_piece in blocks:
            sizes = counts[words]
            ends = np.cumsum(sizes)
            ids = tokens[np.repeat(starts[words] - ends + sizes, sizes) + np.arange(ends[-1])]
            cuts = [0, *ends[np.cumsum(per_piece) - 1].tolist()]
            for a, b in zip(cuts, cuts[1:], strict=False):
                yield ids[a:b]

    following = encoded()
    for part in parts:
        if len(part) == 1:
            yield next(following)
            continue
        ids = [next(following)]
        for mark in part[1::2]:
            ids += [np.array([vocabulary.special[mark]], np.int32), next(following)]
        yield np.concatenate(ids)


def encode(column: pa.Array, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The token ids of every text, in order."""
    for _, texts in row_runs(column, ENCODE_BYTES):
        yield from encode_texts(texts, vocabulary)


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text of some tokens, special ones included; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(vocabulary.bytes.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[str, Vocabulary] = {}


def load_vocabulary(description: str) -> Vocabulary:
    """A vocabulary from the text of its file; each Python process builds it once."""
    key = sha256(description.encode()).hexdigest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(description)
    return _loaded[key]


def read_description(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Append ``token_ids`` to the documents. The file is read once, by the session's own process."""
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))

    def run(columns: list[pa.Array]) -> dict[str, list]:
        return {"token_ids": list(encode(columns[0], load_vocabulary(shared.value)))}

    return append_columns(docs, [text], {"token_ids": "array<int>"}, run)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded text, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer_path))

    def run(columns: list[pa.Array]) -> dict[str, list]:
        vocabulary = load_vocabulary(shared.value)
        out: dict[str, list] = {"n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for ids in map(np.ndarray.tolist, encode(columns[0], vocabulary)):
            out["n_tokens"].append(len(ids))
            out["ids_sha256"].append(sha256(",".join(map(vocabulary.names.__getitem__, ids)).encode()).hexdigest())
            out["decoded_sha256"].append(sha256(decode(ids, vocabulary).encode()).hexdigest())
        return out

    kinds = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return append_columns(docs.select("doc_id", F.col("text")), ["text"], kinds, run, drop=["text"])
