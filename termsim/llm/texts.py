"""Vectorised reading of text columns inside tasks.

Arrow hands a task its texts as one byte buffer with offsets. The helpers
here cut that buffer into chunks of bounded size and hash words and word
shingles of a whole chunk with a few numpy passes, so no Python code runs per
word. All hashes are 64-bit and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_U = np.uint64
_GOLDEN = _U(0x9E3779B97F4A7C15)
_POWER_BASE = _U(0x100000001B3)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def salted(x: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash values under a salt."""
    return mix(x + np.asarray(salt, dtype=np.uint64) * _GOLDEN + _GOLDEN)


def text_chunks(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES, max_rows: int = 1 << 16
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, bytes, offsets)`` for runs of rows.

    A chunk holds about ``chunk_bytes`` of UTF-8 text, or one longer row, and at most
    ``max_rows`` rows. Null rows have no bytes.
    """
    if column.null_count:
        column = column.fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
        end = min(max(end, start + 1), start + max_rows, n)
        yield start, end, raw[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def _word_bytes() -> np.ndarray:
    """Lower-cased byte for bytes of words, 0 for all others.

    Words are runs of ASCII letters and digits and of all non-ASCII bytes.
    """
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    kept = np.zeros(256, bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        kept[first : last + 1] = True
    return np.where(kept, table, 0).astype(np.uint8)


WORD_BYTES = _word_bytes()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a chunk in order, and each row's first word index.

    The second array has one entry more than there are rows.
    """
    lowered = WORD_BYTES[data]
    inside = lowered > 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    starts[edges] |= inside[edges]
    first = np.concatenate([[0], np.cumsum(starts, dtype=np.int64)])[offsets]
    kept = lowered[inside].astype(np.uint64)
    at = np.flatnonzero(starts[inside])
    if not len(at):
        return np.zeros(0, np.uint64), first
    lengths = np.diff(np.append(at, len(kept)))
    powers = np.cumprod(np.full(int(lengths.max()), _POWER_BASE, np.uint64))
    place = np.arange(len(kept)) - np.repeat(at, lengths)
    return mix(np.add.reduceat(kept * powers[place], at) + lengths.astype(np.uint64)), first


def shingle_hashes(
    words: np.ndarray, first: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, and the row of each.

    A row with fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(first)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(width):
        term = np.zeros(len(words), np.uint64)
        term[: len(words) - k] = salted(words[k:], k + 1) if k < len(words) else 0
        total += np.where(left > k, term, _U(0))
    whole = (left == counts[row]) & (counts[row] < width)
    kept = (left >= width) | whole
    return mix(total[kept]), row[kept]


def occurrences(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort values within rows and number equal ones 0, 1, 2, ...

    Returns the sorted values, their rows and the numbers.
    """
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return values, row, np.arange(len(values)) - np.repeat(at, np.diff(np.append(at, len(values))))
