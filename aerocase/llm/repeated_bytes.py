"""Removal of byte strings that occur more than once, by blockwise suffix sorting.

Suffixes that can share a window are brought together around a marker they both hold
(see ``stretches``), so two equal windows start at the same distance from it. A sample of
suffixes is sorted first: those at every ``PERIOD``-th distance, which is a difference
cover for suffixes so aligned. Then one bucket of suffixes at a time, all at one distance,
is ordered by the few bytes outside the next sample suffix and, where these tie, by the
sample's rank. Memory holds one block of groups and one bucket's keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerocase.llm import stretches, texts

WINDOW = 200
#: Bytes of the prefix that groups are formed by.
GRAM = 24
#: Distance between sample suffixes.
PERIOD = 32
#: Stretches whose suffixes are sorted together.
BLOCK = 4000


def _rank(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows ordered by ``keys``, the first one counting most."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _packed(text: np.ndarray, start: int, length: int) -> list[np.ndarray]:
    """Columns ``start`` to ``start + length`` as big-endian numbers, eight bytes each."""
    part = np.zeros((len(text), -(-length // 8) * 8), np.uint8)
    part[:, :length] = text[:, start : start + length]
    return list(part.view(">u8").astype(np.uint64).T)


def sorted_buckets(window: int, period: int) -> stretches.Resolve:
    """Sort the suffixes of whole groups and flag those that share ``window`` bytes with another."""
    depth = window - period

    def resolve(group, copies, n, at, codes, edges):
        byte = np.argsort(texts.BYTE_CODES)[np.searchsorted(np.sort(texts.BYTE_CODES), codes)].astype(np.uint8)
        most = int(at.max())
        size = np.diff(edges)
        text = np.zeros((len(n), int((most - at + size).max()) + period), np.uint8)
        row = np.repeat(np.arange(len(n)), size)
        text[row, np.arange(len(row)) - edges[row] + (most - at)[row]] = byte
        flags = np.zeros((len(n), int(n.max())), bool)
        sample, ranks = -1, None
        for start in range(int((most - at + n).max())):
            offset = start - (most - at)
            bucket = np.flatnonzero((offset >= 0) & (offset < n))
            if not len(bucket):
                continue
            head = -start % period
            if start + head != sample:
                sample = start + head
                ranks = _rank(group, *_packed(text, sample, depth))
            # window = head bytes + the sample suffix's first ``depth`` bytes + a tail
            outside = np.concatenate((text[bucket, start:sample], text[bucket, sample + depth : start + window]), 1)
            node = _rank(ranks[bucket], *_packed(outside, 0, period))
            twice = np.bincount(node, copies[bucket])[node] >= 2
            flags[bucket[twice], offset[bucket[twice]]] = True
        return flags

    return resolve


def drop_repeated_bytes(spark: SparkSession, docs: DataFrame, window: int = WINDOW, gram: int = GRAM, period: int = PERIOD) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts are taken as UTF-8. Returns one row for each row of ``docs``: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256`` and
    ``kept``, the remaining bytes; a cut may fall inside a character.

    A null text is empty; texts shorter than the window lose nothing; a repeated row is
    another copy, so both lose what they share. An empty table gives an empty result. Other
    columns are ignored.
    """
    docs = texts.corpus(docs)
    repeats = stretches.repeated_windows(
        spark, docs, stretches.byte_units, window, gram, sorted_buckets(window, period), BLOCK
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            data, edges = texts.text_bytes(batch.column("text"))
            gone = stretches.covered(batch.column("repeats"), edges, window)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = edges[:-1][edges[:-1] < len(data)]
            opens[inner] = gone[inner]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
            per_row = lambda x: np.diff(np.append(0, np.cumsum(x))[edges])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(edges)), pa.array(per_row(gone)), pa.array(per_row(opens))]
                + [pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return (
        docs.join(repeats, "row", "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    )
