"""Words of Arrow text columns as numpy arrays, with 64-bit hashes of words and word windows.

Everything works on the UTF-8 bytes that Arrow holds, a slice of rows at a
time, so a task needs memory for about one slice and never builds a Python
string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser, a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True
_byte_value = mix(np.arange(1, 257, dtype=np.uint64))
_folded_value = _byte_value.copy()
_folded_value[65:91] = _folded_value[97:123]


def byte_values(data: np.ndarray) -> np.ndarray:
    """A value for each byte, to be hashed in ranges."""
    return _byte_value[data]


def fold(data: np.ndarray) -> np.ndarray:
    """A value for each byte, to be hashed in ranges; A-Z have those of a-z."""
    return _folded_value[data]


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next slices while it is small."""
    if len(_powers[kind]) >= n:
        return _powers[kind][:n]
    steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if n <= 8 * SLICE_BYTES:
        _powers[kind] = powers
    return powers[:n]


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial sums of values[start:end], in time that doesn't depend on the ranges' lengths.

    The sum of x followed by y is the sum of x and ``shifted`` that of y.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", _BASE, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(values) + 1)[starts]


def shifted(sums: np.ndarray, lengths: np.ndarray, longest: int) -> np.ndarray:
    """Polynomial sums of ranges that begin after ``lengths`` values, at most ``longest``."""
    return sums * _power("up", _BASE, longest + 1)[lengths]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for each pair."""
    return mix(range_sums(values, starts, ends))


def spelled_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each of these ranges, which are in order and don't overlap.

    Each value is mixed with its place in the range. Polynomial sums modulo a
    power of two can't tell some long texts of two letters apart.
    """
    edges = np.concatenate(([0], starts, [len(values)]))
    places = np.arange(len(values)) - np.repeat(edges[:-1], np.diff(edges))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + places.astype(np.uint64) * np.uint64(_BASE)), out=sums[1:])
    return mix(sums[ends] - sums[starts])


def forget_some(known: dict, most: int) -> None:
    """Drop the latest quarter of what a worker remembers once it is ``most``; frequent words are met early and stay."""
    if len(known) >= most:
        for key in list(known)[most * 3 // 4 :]:
            del known[key]


def join_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of all ranges in a row."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        filled = np.cumsum(sizes) // size
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each text starts and the last ends; null reads as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word (with the number of words at last)."""
    solid = ~_is_space[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = solid
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = solid
    after[offsets] = False
    starts = np.flatnonzero(solid & ~before[:-1])
    ends = np.flatnonzero(solid & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z read as a-z, and the index of each text's first word."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_ranges(data, offsets)
    return spelled_hashes(fold(data), starts, ends), first


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of n_words neighbouring words.

    A text with fewer words has one shingle, its whole sequence; a text
    without words has none.
    """
    words, first = word_hashes(texts)
    starts = np.arange(len(words))
    shingles = range_hashes(words, starts, np.minimum(starts + n_words, len(words)))
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= n_words:
            yield np.unique(shingles[start : end - n_words + 1])
        elif end > start:
            yield range_hashes(words[start:end], np.array([0]), np.array([end - start]))
        else:
            yield shingles[:0]
