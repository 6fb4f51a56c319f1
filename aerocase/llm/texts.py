"""Whole texts as numpy arrays: words, 64-bit hashes and bounded slices of Arrow batches.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. All hashes are 64 bits wide and depend on content
only, so equal text hashes alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task turns into arrays at once; one longer text is taken alone.
SLICE_BYTES = 1 << 20

#: Bytes between words: white space alone, or also every other ASCII sign but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
SIGNS = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
_PLAIN = np.arange(256, dtype=np.uint8)
_LOWER = _PLAIN.copy()
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
#: One random 64-bit number for each byte value.
BYTE_CODES = np.random.default_rng(20240917).integers(0, 2**64, 256, dtype=np.uint64)

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            run = np.full(size, base, np.uint64)
            run[0] = 1
            _powers[k] = np.multiply.accumulate(run)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Spans:
    """Hashes of any span of a sequence of 64-bit units, from one running sum."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        up, self._down = powers(n + 1)
        self._sum = np.zeros(n + 1, np.uint64)
        np.cumsum(units * up[:n], out=self._sum[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sum[end] - self._sum[start]) * self._down[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` units, by start."""
        n = len(self._sum) - length
        return mix((self._sum[length:] - self._sum[:n]) * self._down[:n]) if n > 0 else np.zeros(0, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and each row's offset (one more than rows); null is empty."""
    flat = texts.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[edges[0] : edges[-1]], edges - edges[0]


@dataclass
class Words:
    """The words of a slice of texts: byte ranges, hashes and each row's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray  # row k holds words edges[k] to edges[k + 1]

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.edges) - 1), np.diff(self.edges))


def words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Split a text column into words at ``gaps``; ``lower`` folds A-Z before hashing."""
    data, edges = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    gap = np.ones(n + 1, bool)
    gap[:n] = gaps[data]
    first = np.zeros(n + 1, bool)  # a text starts here, whatever the byte before it
    first[edges] = True
    inside = ~gap[:n]
    starts = np.flatnonzero(inside & (np.concatenate(([True], gap[: n - 1])) | first[:n])[:n]) if n else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & (gap[1:] | first[1:])) + 1 if n else np.zeros(0, np.int64)
    hashes = Spans(BYTE_CODES[data])(starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, edges))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_lengths(batch.column(column)))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; 0 for null."""
    import pyarrow.compute as pc

    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def identity(doc_id: str = "doc_id", text: str = "text") -> Column:
    """What tells rows apart in later joins: the id and a hash of the text.

    Rows that repeat an id with another text stay apart, and a null id is a value
    like any other.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("print"))


def corpus(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of a table, with ``row`` to join results back on."""
    return docs.select("doc_id", "text", identity().alias("row"))
