"""Word hashing over Arrow string columns with numpy: no per-word Python objects.

A column is processed in slices of a few megabytes, so memory stays bounded
however large an Arrow batch is; one text is never split. Words are runs of
bytes other than blank, tab and line ends, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 14
# Shingles keep 50 hash bits, so that a row number fits beside them when sorting.
HASH_BITS = 50

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, UTF-8 bytes, row offsets) of consecutive slices; a null text is empty."""
    texts = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), row + SLICE_ROWS, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks the last byte of every word."""
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = _IN_WORD[data]
    after[offsets] = False
    return _IN_WORD[data] & ~after[1:]


def hash_words(data: np.ndarray, offsets: np.ndarray, letters_of: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each row's words start (one more entry than rows).

    ``letters_of`` marks the byte values that belong to words.
    """
    inside = letters_of[data]
    before = np.empty(len(data) + 1, bool)
    before[0] = before[-1] = False
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = _BYTE[data[inside]]
    at = np.cumsum(inside)[starts] - 1
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP))
    words = mix(np.add.reduceat(letters * powers[place], at) + lengths.astype(np.uint64))
    return words, np.searchsorted(starts, offsets)


def hash_shingles(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a shorter row's whole sequence is its only run.

    Returns the hashes (``HASH_BITS`` bits) and where each row's runs start.
    """
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    start = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(start[-1]) + np.repeat(first[:-1] - start[:-1], counts)
    left = np.repeat(first[1:], counts) - at
    total = np.minimum(left, size).astype(np.uint64)
    padded = np.append(words, np.zeros(size, np.uint64))
    for j in range(size):
        total += np.where(left > j, padded[at + j] * _PLACE[j], np.uint64(0))
    return mix(total) >> np.uint64(64 - HASH_BITS), start


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row, ascending, and where each row's set starts."""
    runs, start = hash_shingles(*hash_words(data, offsets))
    rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(start))
    keys = np.unique((rows << np.uint64(HASH_BITS)) | runs)
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), bounds
