"""Vectorised text statistics for Arrow batches: word spans and 64-bit word hashes.

Jobs on whole texts run inside ``mapInArrow``. They read the UTF-8 buffer of a
batch directly and compute on all its bytes at once with NumPy, so no Python
code runs per word. A word is a run of bytes other than space, tab, line feed,
vertical tab, form feed and carriage return. Those bytes never occur inside a
multi-byte character, so byte runs and character runs are the same.

Hashes are 64 bits wide: two different words, lines or windows share a value
with a chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once: the working arrays then fit the processor's caches.
CHUNK_BYTES = 1 << 18

# Translation tables for whole buffers: 1 for word bytes, and A-Z to a-z.
_WORD = bytes(int(not (b == 0x20 or 0x09 <= b <= 0x0D)) for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(chars: str) -> bytes:
    """A translation table that gives 1 for the given ASCII characters, else 0."""
    return bytes(int(b in chars.encode("ascii")) for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))




@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions below ``size``."""
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.nan_to_num(np.asarray(
            pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.float64)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Texts:
    """The UTF-8 bytes of a string array (null counts as empty), with its word spans."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        self.bytes = bytes(memoryview(data)[ends[0]:ends[-1]]) if data is not None else b""
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes where ``inside`` holds, never across texts: starts, ends, first run of each text."""
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        heads, tails = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def where(self, table: bytes) -> np.ndarray:
        """For every byte, whether ``table`` gives 1."""
        return np.frombuffer(self.bytes.translate(table), dtype=bool)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(self.where(_WORD))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Number of bytes of each text where ``mask`` holds."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def prefix_hash(self, lower: bool = False) -> np.ndarray:
        """Running polynomial hash; ``span_hash`` turns it into hashes of byte ranges."""
        up, _ = self._tables()
        data = np.frombuffer(self.bytes.translate(_LOWER) if lower else self.bytes, dtype=np.uint8)
        out = np.empty(len(data) + 1, dtype=np.uint64)
        out[0] = 0
        np.add(data, 1, out=out[1:], dtype=np.uint64)
        out[1:] *= up[:len(data)]
        np.cumsum(out[1:], out=out[1:])
        return out

    def span_hash(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = self._tables()
        return mix((prefix[ends] - prefix[starts]) * down[starts])

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        size = CHUNK_BYTES + 1
        while size <= len(self.bytes):
            size *= 2
        return _powers(size)

    def word_hashes(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and the position of each text's first word (one more at the end)."""
        starts, ends, firsts = self.words()
        return self.span_hash(self.prefix_hash(lower), starts, ends), firsts


def windows(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``width``-word windows, never across texts, and each text's first window.

    A window's hash stands at the index of its first word among the windows of
    its text; texts with fewer words have none.
    """
    counts = np.maximum(np.diff(firsts) - (width - 1), 0)
    begins = np.concatenate(([0], np.cumsum(counts)))
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    size = len(words) - width + 1
    joined = np.zeros(size, dtype=np.uint64)
    factor = 1
    for k in range(width):
        joined += words[k:k + size] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], counts)
    return mix(joined[at]), begins


def long_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all ``width``-word windows of one sequence; the work doesn't grow with the width."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    up, down = (np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(len(words), base, np.uint64))))
                for base in (_BASE, _BASE_INVERSE))
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:-1], dtype=np.uint64)))
    return mix((prefix[width:] - prefix[:-width]) * down[:len(words) - width + 1])
