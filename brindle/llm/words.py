"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of characters other than space and the ASCII controls 9-13.
The functions work on one Arrow batch inside a task; Spark decides which
documents make up a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240229)
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Texts are hashed in slices of about this many bytes, which bounds the memory of a task.
SLICE_BYTES = 4 << 20
# Hashing needs some 16 bytes per byte of text for a moment, so it takes this many bytes at a time.
PIECE_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on all."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {"up": _powers(_BASE, 1024), "down": _powers(_BASE_INVERSE, 1024)}


def _table(name: str, n: int) -> np.ndarray:
    if len(_TABLES[name]) < n:
        _TABLES[name] = _powers(_BASE if name == "up" else _BASE_INVERSE, int(n * 1.25))
    return _TABLES[name]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n+1 offsets of its rows
    (a null has no bytes)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z turned into a-z."""
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray,
               is_word: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the n+1 offsets of the rows' words.
    ``is_word`` tells which of the 256 bytes belong to words."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    change = inside[1:] != inside[:-1]
    # A word also ends where its row ends, even if the next row begins with one.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    edges = np.flatnonzero(change)
    if len(cuts):
        edges = np.sort(np.concatenate([edges, cuts, cuts]))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, given in order; ``lower`` first turns A-Z
    into a-z."""
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    hashes, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):
        begin = starts[word]
        last = max(word + 1, int(np.searchsorted(ends, begin + PIECE_BYTES, side="right")))
        piece, first = data[begin:ends[last - 1]], starts[word:last] - begin
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(codes[piece] * _table("up", len(piece))[:len(piece)], out=sums[1:])
        hashes[word:last] = mix((sums[ends[word:last] - begin] - sums[first]) * _table("down", len(piece))[first])
        word = last
    return hashes


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES):
    """Row ranges that hold about ``limit`` bytes each (one row at least)."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end
        row = end


def hashed_words(column: pa.Array, lower: bool = False):
    """For each slice of the column: its first row, the word hashes, and the
    offsets of its rows' words."""
    data, offsets = text_bytes(column)
    for first, end in slices(offsets):
        part, at = data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        starts, ends, rows = word_spans(part, at)
        yield first, hash_words(part, starts, ends, lower), rows


def windows(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one row, and the
    index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        sums *= np.uint64(_BASE)
        sums += words[k:k + n]
    counts = np.diff(rows)
    fits = np.ones(n, dtype=bool)
    # The last size-1 words of a row start no run.
    for k in range(1, size):
        last = rows[1:][counts >= k] - k
        fits[last[last < n]] = False
    starts = np.flatnonzero(fits)
    return mix(sums[starts]), starts
