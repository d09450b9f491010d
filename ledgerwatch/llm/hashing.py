"""Vectorised hashing of words and word sequences, straight from Arrow string buffers.

Words are runs of bytes outside space and 0x09-0x0D, with A-Z lower-cased.  Every word
gets a 64-bit hash; equal words always agree, and different words agree about once in
2**64 pairs, however regular they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_PLACE = _random.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SEED = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG = 64  # bytes from which a run is digested on its own
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)  # A-Z as a-z, white space as spaces
LOWER[65:91] = LOWER[97:123]
LOWER[_IS_SPACE] = 32
IS_NOT_LETTER = np.ones(256, bool)
IS_NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each ``data[first:end]``.  Short runs are read eight bytes at a time, all runs
    together; a long one gets a digest of its own."""
    size = end - first
    total = mix((size.astype(np.uint64) + np.uint64(1)) * _SEED)
    eights = np.ndarray((len(data) + 1,), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    active = np.flatnonzero((size > 0) & (size <= _LONG))
    for start in range(0, _LONG, 8):
        active = active[size[active] > start] if start else active
        if not len(active):
            break
        known = _FIRST_BYTES[np.minimum(size[active] - start, 8)]
        total[active] = mix(total[active] ^ (eights[first[active] + start] & known))
    for i in np.flatnonzero(size > _LONG):
        total[i] = int.from_bytes(hashlib.blake2b(data[first[i]:end[i]], digest_size=8).digest(), "little")
    return total


def _ends(column: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a string column with about ``block_bytes`` of text (one row at least):
    ``(first row, end row, bytes, offsets of the rows in bytes)``.  A null has no bytes."""
    column = column.cast(pa.large_binary())
    # Nulls seldom have bytes; filling them in copies all texts.
    if column.null_count and np.diff(_ends(column))[column.is_null().to_numpy(False)].any():
        column = column.fill_null(b"")
    ends, data = _ends(column), column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
        yield row, end, data[ends[row]:ends[end]], ends[row:end + 1] - ends[row]
        row = end
    # Python workers are kept between tasks: give back what earlier batches took.
    pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in a block, in order, and for each row where its words begin
    (with one more entry for the end).  ``separators`` tells for each byte if it ends words."""
    n = len(data)
    inside = ~separators[data]
    starts_row = np.zeros(n + 1, bool)
    starts_row[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | starts_row[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | starts_row[1:n]
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    return run_hashes(LOWER[data], first, last + 1), np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash of the bytes between each two neighbouring ``bounds``."""
    return run_hashes(data, bounds[:-1], bounds[1:])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and where each row's begin.  A row
    with fewer words has one, its whole sequence; a row without words has none."""
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(out[-1]) - np.repeat(out[:-1] - bounds[:-1], runs)
    end = np.repeat(bounds[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total += np.where(at + k < end, mix(padded[at + k] + _PLACE[k]) * _PLACE[k], np.uint64(0))
    return mix(total), out


def distinct_in_rows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row, in order, and where each row's begin."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(bounds) - 1))])
