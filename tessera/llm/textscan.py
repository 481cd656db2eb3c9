"""Scans of whole text columns inside tasks: words, lines and hashes of spans, many rows at a time.

Functions given to ``mapInArrow`` work on blocks of rows instead of single texts. A block holds
the UTF-8 bytes of its texts with a line feed after each one, so numpy finds every word and line
of all its rows in a few passes. Blocks are cut by size, which bounds a task's memory whatever
the number of rows in an Arrow batch; one long text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = np.zeros(256, bool)
WORD_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept between blocks and extended when a block is longer."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK_BYTES + (BLOCK_BYTES >> 3)), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class TextBlock:
    """The texts of some neighbouring rows.

    ``first`` is the index of the first row in its batch, ``data`` the bytes, and row ``i`` takes
    ``data[bounds[i] : bounds[i + 1] - 1]``.
    """

    def __init__(self, first: int, texts: list[bytes]):
        self.first = first
        self.rows = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bounds = np.zeros(self.rows + 1, np.int64)
        np.cumsum([len(text) + 1 for text in texts], out=self.bounds[1:])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every word, and the byte after it."""
        space = WORD_SPACE[self.data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        return edges[0::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of every line (split at line feeds), and the byte after it."""
        ends = np.flatnonzero(self.data == 10)
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each ascending byte position belongs to."""
        return np.repeat(np.arange(self.rows), self.per_row(positions))

    def per_row(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions each row has."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes with a set flag each row has."""
        return self.per_row(np.flatnonzero(flags))

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """The texts as code points, a line feed after each, and the bounds of the rows in them."""
        points = np.frombuffer(self.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        first = np.flatnonzero((self.data & 0xC0) != 0x80)
        return points, np.searchsorted(first, self.bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes anywhere. ``fold_case`` reads A-Z as a-z."""
        data = _LOWER[self.data] if fold_case else self.data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])


def row_runs(column: pa.Array, limit: int) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of at most ``limit`` bytes, or one longer text: first row and texts.

    Null reads as empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) if len(column) else np.zeros(0, np.int64)
    first, before = 0, 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield first, column.slice(first, last - first).to_pylist()
        first, before = last, int(ends[last - 1])


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """The blocks of a text column."""
    for first, texts in row_runs(column, BLOCK_BYTES):
        yield TextBlock(first, texts)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring hashes, in order."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + len(total)]
    return mix(total)
