"""Words, lines and windows of texts as numpy arrays.

The texts of an Arrow batch lie one after another in one UTF-8 buffer.  The
functions here find words in that buffer and hash spans of it without making a
Python object per word.  Hashes have 64 bits; callers that must tell apart more
spans than that allows combine two independent ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; arrays of this length stay in the CPU's caches.
SLICE_BYTES = 1 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, true for bytes within any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Bytes of words that end at ASCII white space only.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASES = (0x9E3779B97F4A7C15 | 3, 0xD6E8FEB86659FD93 | 3)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, made longer when needed."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (self.base, self.inverse)
                )
        return self.up[:n], self.down[:n]


_byte_powers, _word_powers = _Powers(_BASES[0]), _Powers(_BASES[1])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """Some rows' texts: their bytes one after another, and each text's bounds."""

    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.offsets)


class Spans(NamedTuple):
    """Words or lines: start and end bytes, and each text's bounds within the list."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def read_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text is alone."""
    offsets = read_texts(batch.column(column)).offsets
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        part = batch.slice(row, end - row)
        yield part, read_texts(part.column(column))
        row = end


def find_spans(texts: Texts, inside: np.ndarray) -> Spans:
    """The longest runs of bytes for which ``inside`` is true; no run crosses texts."""
    data, offsets = texts
    n = len(data)
    flags = inside[data]
    breaks = offsets[(offsets > 0) & (offsets < n)]
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    begins[breaks] = flags[breaks]
    stops = flags.copy()
    stops[:-1] &= ~flags[1:]
    stops[breaks - 1] = flags[breaks - 1]
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def span_strings(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans' texts as an Arrow column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    data = texts.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def hash_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    up, down = _byte_powers(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[texts.data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive hashes."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    up, down = _word_powers(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])


def whole_windows(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every window of ``size`` spans, whether it lies within one text."""
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    return left[: max(0, len(left) - size + 1)] >= size


def hash_words(words: Iterable[str]) -> np.ndarray:
    """The hashes that ``hash_spans`` gives the words of a Python list."""
    texts = read_texts(pa.array(list(words), pa.string()))
    return hash_spans(texts, texts.offsets[:-1], texts.offsets[1:])


class Lookup:
    """Finds the few known hashes among many; unknown ones mostly fail a cheap first test."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.top = np.zeros(1 << 16, bool)
        self.top[self.known >> np.uint64(48)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known hashes stand, and which each one is (its place in ``known``)."""
        at = np.flatnonzero(self.top[hashes >> np.uint64(48)])
        which = np.minimum(np.searchsorted(self.known, hashes[at]), max(0, len(self.known) - 1))
        found = self.known[which] == hashes[at] if len(self.known) else np.zeros(len(at), bool)
        return at[found], which[found]


def count_in(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are true within each pair of neighbouring offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def map_texts(docs: DataFrame, schema: str, work: Callable, text: str | Column = "text", slice_bytes: int = SLICE_BYTES, **columns: str | Column) -> DataFrame:
    """Apply ``work(batch, texts)`` to slices of the rows and return the rows it makes.

    ``work`` gets a batch with the given columns and ``text``, and returns a dict of
    columns.  No other column is read, so their names don't matter.
    """
    names = [part.strip().rsplit(" ", 1)[0] for part in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, size=slice_bytes):
                made = work(part, texts)
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in (made[n] for n in names)], names)

    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    picked = [as_column(c).alias(name) for name, c in {**columns, "text": text}.items()]
    return docs.select(*picked).mapInArrow(run, schema)
