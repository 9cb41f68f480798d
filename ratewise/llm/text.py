"""Words and shingles of Arrow text columns as arrays of 64-bit hashes.

Texts are read as UTF-8 bytes and hashed with numpy over a whole slice of rows
at once, so that the cost per word is a few array operations instead of Python
objects. Slices are cut by bytes, which bounds memory whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**64 - 1, 256, dtype=np.uint64, endpoint=True) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def separators(chars: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word when ``chars`` separate words."""
    table = np.ones(256, dtype=bool)
    table[list(chars)] = False
    return table


WHITE_SPACE = separators(b"\t\n\v\f\r ")
#: Letters, digits and all non-ASCII characters form words.
PUNCTUATION = separators(bytes(c for c in range(128) if not chr(c).isalnum()))


class Words(NamedTuple):
    """Hashed words of some rows: row ``r`` has words ``rows[r]`` to ``rows[r + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``SLICE_BYTES`` each; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, before + SLICE_BYTES, "right"))
        to = min(max(to, at + 1), at + SLICE_ROWS)
        yield texts.slice(at, to - at)
        at = to


def hash_words(texts: pa.Array, in_word: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word (maximal run of word bytes) of a slice of non-null texts."""
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[filled] = inside[filled]
    closing = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[closing] = inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    rows = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, rows, data)
    lengths = ends - starts
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE, dtype=np.uint64))
    begins = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begins, lengths)
    codes = _BYTE_CODES[data[inside]] * powers[place]
    return Words(mix(np.add.reduceat(codes, begins)), starts, ends, rows, data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words; a shorter text is one shingle."""
    counts = np.diff(words.rows)
    row_of = np.repeat(np.arange(len(counts)), counts)
    found_rows, found = [], []
    for length in range(1, size + 1):
        if length < size:
            at = words.rows[:-1][counts == length]
        else:
            at = np.arange(max(0, len(row_of) - size + 1))
            at = at[row_of[at] == row_of[at + size - 1]]
        if len(at):
            value = words.hashes[at]
            for step in range(1, length):
                value = value * _SHINGLE_BASE + words.hashes[at + step]
            found_rows.append(row_of[at])
            found.append(mix(value))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(found_rows), np.concatenate(found)
