"""Words and hashes of many texts at once, for functions that run inside tasks.

A *word* is a run of bytes other than space and ``\\x09``-``\\x0D``; every
text is read whole.  Functions take Arrow string columns as ``mapInArrow``
delivers them and work on flat numpy arrays, so no Python loop runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP_BYTES = 2_000_000
_LONG_WORD = 64
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_BASE = 0x100000001B3
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_CODES = np.arange(1, 257, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] += np.uint64(32)
_CODES[_IS_SPACE] = _LOWER_CODES[_IS_SPACE] = 0


def held_out(doc_id: Column, remainder: int) -> Column:
    """Whether crc32 of the id's text, modulo 5, is ``remainder`` (false for a NULL id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == remainder, F.lit(False))


def text_groups(batch: pa.RecordBatch, column: str = "text",
                size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each, to bound temporary arrays.

    Every row comes out once, and a longer text forms its own slice.
    """
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
    for a, b in zip(starts, [*starts[1:], len(group)]):
        yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and the offset of each text (NULL is empty)."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Words of several texts: byte range and hash of each, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def whole_windows(self, size: int) -> np.ndarray:
        """For each word, whether ``size`` words from it on lie in its own text."""
        return np.arange(len(self.start)) + size <= np.repeat(self.offsets[1:], np.diff(self.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a fixed bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_spans(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``codes``; spans come in order, with only zeros between them.

    A span's polynomial in powers of the byte base starts at its position in
    ``codes``; multiplying by the inverse power moves it to zero.
    """
    sums = np.zeros(len(start), np.uint64)
    filled = end > start
    if filled.any():
        sums[filled] = np.add.reduceat(codes * _powers(_BYTE_BASE, len(codes)), start[filled])
        sums[filled] *= _powers(pow(_BYTE_BASE, -1, 2 ** 64), len(codes))[start[filled]]
    return mix(sums + (end - start).astype(np.uint64) * _MULTIPLIER)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every text's words."""
    solid = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.r_[False, solid[:-1]] if len(solid) else solid
    after = np.r_[solid[1:], False] if len(solid) else solid
    return np.flatnonzero(solid & (~before | first[:-1])), np.flatnonzero(solid & (~after | first[1:])) + 1


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of every text, hashed; ``lower`` folds A-Z first."""
    start, end = find_words(data, offsets)
    hashes = hash_spans((_LOWER_CODES if lower else _CODES)[data], start, end)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, eight bytes at a time: faster than :func:`hash_spans`, with other values."""
    eights = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    hashes = (end - start).astype(np.uint64) * _MULTIPLIER
    long = end - start > _LONG_WORD
    for i in np.flatnonzero(long).tolist():
        hashes[i] = int.from_bytes(hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest(), "little")
    left = np.flatnonzero(~long)
    at, size = start[left], (end - start)[left]
    while len(left):
        unused = (8 * (8 - np.minimum(size, 8))).astype(np.uint64)
        hashes[left] = mix(hashes[left] ^ (eights[at] << unused))
        more = size > 8
        left, at, size = left[more], at[more] + 8, size[more] - 8
    return hashes


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; line feeds belong to no line, and empty last lines are left out."""
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.r_[breaks + 1, offsets[:-1]])
    start = start[start < len(data)]
    text = np.searchsorted(offsets, start, "right") - 1
    following = np.r_[breaks, len(data)][np.searchsorted(breaks, start)]
    return start, np.minimum(following, offsets[text + 1]), text


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, doubling the run length at each step."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, run, span = np.zeros(count, np.uint64), 0, hashes, 1
    factor = lambda n: np.uint64(pow(int(_MULTIPLIER), n, 2 ** 64))
    while True:
        if size & span:
            out += factor(done) * run[done:done + count]
            done += span
        if done == size:
            return mix(out)
        run = run[:-span] + factor(span) * run[span:]
        span *= 2


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    count, span = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[size - span:size - span + count])
