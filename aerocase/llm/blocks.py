"""All pairs within groups of any size, compared in blocks that fit in memory.

A group is dealt into blocks, and each two blocks meet in one cell. Pairs are compared inside
a task and never written out; a cell returns what it finds about its members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.stretches import whole_groups

#: Members of a block on average.
BLOCK = 64


def cells(members: DataFrame, group: str, node: str, keep: list[str], block: int = BLOCK) -> DataFrame:
    """Each member once for every cell that its block takes part in.

    A member of a group of n is copied n / ``block`` times. Adds ``cell``, the cell's group (hashed)
    and two blocks ``low`` and ``high``, and the member's own ``block``.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).alias("blocks"))
    return (
        members.join(sizes, group)
        .withColumn("block", F.pmod(F.xxhash64(node), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select(
            node, *keep, F.xxhash64(group).alias("of"), "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
        .withColumn("cell", F.xxhash64("of", "low", "high"))
    )


def sorted_cells(found: DataFrame) -> DataFrame:
    """The members of a cell next to each other, in one task."""
    return found.repartition("cell").sortWithinPartitions("cell", "of", "low", "high")


def each_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Every cell: its members, and the places of those in its lower and in its higher block."""
    for table in whole_groups(batches, "cell", 1):
        table = table.combine_chunks()
        edges = runs(table, ("cell", "of", "low", "high"))
        for a, b in zip(edges, edges[1:]):
            part = table.slice(a, b - a).combine_chunks()
            block, low, high = (part.column(c).to_numpy() for c in ("block", "low", "high"))
            yield part, np.flatnonzero(block == low[0]), np.flatnonzero(block == high[0])


def runs(table: pa.Table | pa.RecordBatch, keys: tuple[str, ...]) -> np.ndarray:
    """Edges of runs of rows that agree in all ``keys``."""
    new = np.zeros(max(table.num_rows - 1, 0), bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate(([0], np.flatnonzero(new) + 1, [table.num_rows]))


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` indexes reaches over the links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root
