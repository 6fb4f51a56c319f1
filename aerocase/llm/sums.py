"""Sums of numpy arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Parts that an array is cut into, so that partial sums are added by several tasks.
PARTS = 32


def summed(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``measure`` over all record batches; None if there are no rows.

    ``measure`` returns double arrays of one length, which must not depend on the size of the
    table: every task holds one, and so does the driver in the end.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = measure(batch)
                total = found if total is None else total + found
        if total is not None:
            pieces = [np.ascontiguousarray(p, np.float64).tobytes() for p in np.array_split(total, PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(pieces)], ["part", "sums"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(values)
        if sums:
            values = pa.array([v.tobytes() for v in sums.values()])
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), values], ["part", "sums"])

    kind = "part int, sums binary"
    parts = rows.mapInArrow(run, kind).repartition("part").mapInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(parts)]) if parts else None
