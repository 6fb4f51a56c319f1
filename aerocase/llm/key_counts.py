"""Counts of 64-bit keys over a whole table, moved as packed arrays.

A key that is everywhere costs one entry for each chunk, and no task holds all keys: each key
range is counted on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASS_BITS = 16
#: Bytes of key lists that one task counts.
RANGE_BYTES = 32 << 20


def count_keys(chunks: DataFrame) -> DataFrame:
    """Counts over all chunks of each chunk's own keys, in parts by key range.

    ``chunks`` has ``chunk`` (a unique number), ``words`` (the chunk's distinct keys, sorted, as
    packed 64-bit numbers) and ``seen`` (their counts there, 32 bits each). Rows with a chunk hold
    ``counts`` of its keys in that part, 64 bits each. Rows without one hold the part's totals for
    each class, by the first ``CLASS_BITS`` bits: keys counted, then different keys.
    """
    total = chunks.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    bits = min(CLASS_BITS, max(6, int(total // RANGE_BYTES).bit_length()))

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, seen in zip(*(batch.column(c) for c in ("chunk", "words", "seen")), strict=True):
                words, seen = np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(seen.as_buffer(), np.uint32)
                edges = np.searchsorted(words >> np.uint64(64 - bits), np.arange(2**bits + 1))
                cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(2**bits)), pa.array(np.full(2**bits, chunk.as_py())), cut(words), cut(seen)],
                    ["part", "chunk", "words", "seen"],
                )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, np.ndarray, np.ndarray]] = []

        def flush():
            part = held[0][0]
            words, place = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([h[3] for h in held]), len(words)).astype(np.int64)
            kind = (words[counts > 0] >> np.uint64(64 - CLASS_BITS)).astype(np.int64) - (part << (CLASS_BITS - bits))
            width = 1 << (CLASS_BITS - bits)
            totals = [np.bincount(kind, counts[counts > 0], width), np.bincount(kind, minlength=width)]
            edges = np.cumsum([0, *(len(h[2]) for h in held)])
            out = [counts[place[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(held) + 1, part)),
                    pa.array([*(h[1] for h in held), None], pa.int64()),
                    pa.array([*out, np.concatenate(totals).astype(np.int64).tobytes()], pa.binary()),
                ],
                ["part", "chunk", "counts"],
            )

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("part", "chunk", "words", "seen")), strict=True):
                if held and held[0][0] != row[0].as_py():
                    yield from flush()
                    held = []
                held.append((row[0].as_py(), row[1].as_py(), np.frombuffer(row[2].as_py(), np.uint64), np.frombuffer(row[3].as_py(), np.uint32)))
        if held:
            yield from flush()

    return (
        chunks.select("chunk", "words", "seen")
        .mapInArrow(spread, "part bigint, chunk bigint, words binary, seen binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(count, "part bigint, chunk bigint, counts binary")
    )
