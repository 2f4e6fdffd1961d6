"""The texts of an Arrow batch as flat numpy arrays.

Python-side operators work on all words of many documents at once instead of
looping over rows. A batch is cut into blocks of whole documents of about
``BLOCK_BYTES``, which bounds the memory of the temporary arrays; a longer
document is a block of its own and is still read whole.

Words are runs of bytes other than space and U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Multiplier of the rolling hashes, and a random value for every byte (0 for spaces).
BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_BYTE = np.where(SPACE, np.uint64(0), _BYTE)


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(bounds) - 1`` of a batch; document i
    holds the bytes ``data[bounds[i]:bounds[i + 1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte range of every word, and the range of words of every document."""

    start: np.ndarray
    end: np.ndarray
    of_doc: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of_doc) - 1), np.diff(self.of_doc))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole documents; null texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + block_bytes, "right")) - 1)
        hi = min(hi, len(texts))
        yield Block(lo, data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def words(block: Block) -> Words:
    data, bounds = block.data, block.bounds
    inside = ~SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, bounds))


def powers(n: int) -> np.ndarray:
    """BASE ** 0 .. BASE ** (n - 1), modulo 2**64."""
    out = np.full(max(n, 1), BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """64-bit hash of every word's bytes."""
    if not len(found.start):
        return np.zeros(0, np.uint64)
    gaps = np.diff(found.start, append=len(data))
    place = np.arange(found.start[0], len(data)) - np.repeat(found.start, gaps)
    terms = _WORD_BYTE[data[found.start[0]:]] * powers(int(gaps.max()))[place]
    return mix(np.add.reduceat(terms, found.start - found.start[0]))


def line_hashes(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """64-bit hash of every line's bytes, spaces included; lines follow each
    other without gaps and end before their line feed."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sizes = np.diff(start, append=len(data))
    place = np.arange(len(data)) - np.repeat(start, sizes)
    terms = np.where(data == 10, np.uint64(0), _BYTE[data]) * powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(terms, start))


def per_doc(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within every range of ``bounds``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
