"""Numpy views of text columns: bytes, words and hashes of whole Arrow batches at once.

A batch's texts lie back to back in one byte array.  ``bounds`` says where each text starts
and ends in it, so a batch is handled by a few array operations instead of a loop over
documents.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64; BASE - 1 is twice an odd number
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` with at most so many bytes each; a longer text stands
    alone.  Working arrays hold several numbers per byte, so this bounds their memory."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts joined, and the bounds of each text in them."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    joined = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return joined, bounds - bounds[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; every other byte unchanged."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of its first word."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(bounds))
    first[bounds[full]] = inside[bounds[full]]
    last[bounds[full + 1] - 1] = inside[bounds[full + 1] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def single_spaced(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same words with one space after each, and their spans there."""
    lengths = ends - starts
    new_ends = np.cumsum(lengths + 1) - 1
    new_starts = new_ends - lengths
    joined = np.full(int(new_ends[-1]) + 1 if len(new_ends) else 0, 0x20, np.uint8)
    edges = np.zeros(len(joined) + 1, np.int8)
    edges[new_starts] = 1
    edges[new_ends] = -1
    source = np.zeros(len(data) + 1, np.int8)
    source[starts] += 1
    source[ends] -= 1
    joined[np.cumsum(edges[:-1], dtype=np.int8).view(bool)] = data[np.cumsum(source[:-1], dtype=np.int8).view(bool)]
    return joined, new_starts, new_ends


def _powers_of(base: int, count: int) -> np.ndarray:
    known = _powers[base]
    while len(known) < count:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    _powers[base] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, which depends on nothing but those bytes.

    Running sums of byte values times powers of an odd base give any span's polynomial by
    one subtraction and one multiplication with an inverse power.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive word hashes, across text bounds too."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mixed(total)


def starts_within(firsts: np.ndarray, length: int, count: int) -> np.ndarray:
    """For each of ``count`` word positions, whether ``length`` words from there on belong to
    one text; ``firsts`` are the texts' first word numbers."""
    left = np.repeat(firsts[1:], np.diff(firsts))[:count] - np.arange(count)
    return left >= length


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one of each group of equal keys, in sorted order, and each key's group."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def packed(rows: np.ndarray) -> bytes:
    """Numbers or records in compressed form, with equal bytes of all of them side by side."""
    width = rows.dtype.itemsize
    return zstandard.compress(np.ascontiguousarray(rows).view(np.uint8).reshape(-1, width).T.tobytes(), 3)


def unpacked(data: bytes, kind: np.dtype | str) -> np.ndarray:
    """The rows that ``packed`` compressed."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def all_unpacked(column: pa.ChunkedArray, kind: np.dtype | str) -> np.ndarray:
    """The rows of all packed values of a column, one value after another."""
    return np.concatenate([np.zeros(0, kind), *[unpacked(x, kind) for x in column.to_pylist()]])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every run, one run after another."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - offsets, lengths)
