"""Removal of word passages that occur more than once, with prefix-partitioned suffix trees.

The words of every document are suffixes of one long text. Suffixes that can share a
window of words are brought together (see ``stretches``), each group small enough for
memory, and a tree is built over the group from the top down: a node splits by the next
word, and a branch with a single leaf is dropped, since nothing in it repeats. The nodes
that are left at the depth of the window are the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerocase.llm import stretches, texts

WINDOW = 35
#: Words of the prefix that groups are formed by.
GRAM = 8
#: Stretches whose suffixes one tree build holds.
BLOCK = 4000


def deep_nodes(window: int) -> stretches.Resolve:
    """Grow the trees of whole groups down to ``window`` words; flag the suffixes that remain."""

    def resolve(group, copies, n, at, codes, edges):
        row = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        start = edges[row] + offset
        # The root's branches: the group, and how far before the marker a suffix starts.
        node = group[row] * (window + 1) + at[row] - offset
        leaves = np.arange(len(row))
        for depth in range(window):
            _, node = np.unique(node, return_inverse=True)
            alone = np.bincount(node, copies[row[leaves]])[node] < 2
            leaves, node = leaves[~alone], node[~alone]
            word = codes[start[leaves] + depth]
            node = texts.mix(word + node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, node = np.unique(node, return_inverse=True)
        leaves = leaves[np.bincount(node, copies[row[leaves]])[node] >= 2] if len(leaves) else leaves
        flags = np.zeros((len(n), int(n.max())), bool)
        flags[row[leaves], offset[leaves]] = True
        return flags

    return resolve


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove each word covered by a ``window`` of words that also starts anywhere else.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by one space) and ``kept``, that text.

    A null text has no words; texts shorter than the window lose nothing; a repeated row is
    another copy, so both lose what they share. An empty table gives an empty result. Other
    columns are ignored. Words are compared by 64-bit hashes within a group.
    """
    docs = texts.corpus(docs)
    repeats = stretches.repeated_windows(spark, docs, stretches.word_units, window, gram, deep_nodes(window), BLOCK)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            found = texts.words(batch.column("text"))
            gone = stretches.covered(batch.column("repeats"), found.edges, window)
            raw = found.data.tobytes()
            kept = []
            for a, b in zip(found.edges[:-1], found.edges[1:], strict=True):
                left = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([raw[s:e] for s, e in zip(found.starts[left].tolist(), found.ends[left].tolist(), strict=True)]))
            removed = np.diff(np.append(0, np.cumsum(gone))[found.edges])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.edges)), pa.array(removed)]
                + [pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array([k.decode() for k in kept])],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    return (
        docs.join(repeats, "row", "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept string")
    )
