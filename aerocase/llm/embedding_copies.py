"""Near-duplicate embeddings, by sorted projection passes.

Each pass hashes a vector to the signs of random projections and sorts all vectors by these
bits, read as one number. Similar vectors share leading bits in some passes and then stand
close together, so only a window of neighbours is compared. Verified pairs of all passes are
united into groups. Vectors are hashed by their difference from their label's mean, so that a label whose
vectors point the same way spreads over the codes too. The number of passes follows from the label's
size and spread: a pair at the threshold is met with about the same chance in any label.

Links are then counted within each group, where every pair is compared once, in blocks of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import blocks
from aerocase.operators.components import connected_groups
from aerocase.session import publish

COSINE = 0.93
#: Neighbours after each vector that it is compared with in one pass.
NEIGHBOURS = 256
#: Chance to miss a pair that lies right at the threshold; closer pairs are missed less often.
MISSED = 0.002
#: Vectors compared with all others of their group at a time, when links are counted.
BLOCK = 2048
_BITS = 62


def passes(count: np.ndarray, spread: np.ndarray, cosine: float = COSINE, neighbours: int = NEIGHBOURS, missed: float = MISSED) -> np.ndarray:
    """Passes for labels of ``count`` vectors whose mean squared distance from the label's mean is ``spread``.

    A pair at the threshold has a smaller cosine once the mean is taken away. Below 0.3, nearly all
    pairs of the label are links; as each vector then has many, groups are found with fewer passes.
    """
    bits = np.maximum(1.0, np.log2(np.maximum(count, 2) / neighbours) + 1)
    apart = np.clip(1 - (1 - cosine) / np.maximum(spread, 1e-9), 0.3, cosine)
    met = (1 - np.arccos(apart) / np.pi) ** bits
    return np.where(count <= neighbours, 1, np.maximum(2, np.ceil(np.log(missed) / np.log1p(-met)))).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of a list column whose rows have one length."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.sqrt((values**2).sum(1, keepdims=True))


def _centres(vectors: DataFrame) -> DataFrame:
    """Number and mean of the unit vectors of every label and length."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("label", "size")], 1)
            for key in np.unique(keys, axis=0) if batch.num_rows else ():
                unit = _matrix(batch.column("embedding").filter(pa.array((keys == key).all(1))))
                columns = [[int(key[0])], [int(key[1])], [len(unit)], [unit.sum(0).tolist()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.float64())))],
                    ["label", "size", "n", "total"],
                )

    parts = vectors.select("label", "size", "embedding").mapInArrow(add, "label bigint, size int, n bigint, total array<double>")
    each = parts.select("label", "size", "n", F.posexplode("total").alias("k", "x")).groupBy("label", "size", "k")
    each = each.agg(F.sum("n").alias("n"), F.sum("x").alias("x")).withColumn("x", F.col("x") / F.col("n"))
    listed = F.array_sort(F.collect_list(F.struct("k", "x")))
    return each.groupBy("label", "size").agg(F.max("n").alias("count"), listed["x"].alias("centre"))


def link_embeddings(
    spark: SparkSession, vectors: DataFrame, cosine: float = COSINE, neighbours: int = NEIGHBOURS, missed: float = MISSED
) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns one row for each of its
    rows: ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (smallest vec_id
    reachable over links) and ``kept`` (vec_id is that smallest one).

    Vectors that are null, zero or hold a null or non-finite component link with nothing, nor
    do those with a null label or of different lengths. Repeated rows are one vector and come
    back alike. An empty table gives an empty result; other columns are ignored.
    """
    vectors = vectors.select(
        "label", F.struct("vec_id", F.xxhash64("embedding", "label").alias("print")).alias("node"), F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(
        F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).dropDuplicates(["node"]).withColumn("size", F.size("embedding"))
    usable = publish(spark, usable.withColumn("label", F.xxhash64("label")), "vectors")
    usable = usable.join(_centres(usable), ["label", "size"])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch.column("size").to_numpy()).tolist():
                part = batch.filter(pa.array(batch.column("size").to_numpy() == size))
                centre = part.column("centre").flatten().to_numpy().reshape(-1, size)
                rest = _matrix(part.column("embedding")) - centre
                rounds = passes(part.column("count").to_numpy(), 1 - (centre**2).sum(1), cosine, neighbours, missed)
                part = part.select(["label", "node", "embedding", "size"])
                for k in range(rounds.max()):
                    planes = np.random.default_rng([k, size]).standard_normal((size, _BITS))
                    some = np.flatnonzero(rounds > k)
                    code = ((rest[some] @ planes > 0) * (1 << np.arange(_BITS)[::-1])).sum(1)
                    columns = [*part.take(pa.array(some)).columns, pa.array(np.full(len(code), k, np.int32)), pa.array(code)]
                    yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "round", "code"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            yield from near(table)
            held = table.slice(max(0, table.num_rows - neighbours))

    def near(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        edges = blocks.runs(table, ("round", "label", "size")) if table.num_rows else [0]
        for a, b in zip(edges, edges[1:]):
            part = table.slice(a, b - a).combine_chunks()
            unit = _matrix(part.column("embedding").chunk(0))
            left, right = [], []
            for k in range(0, len(unit), neighbours):
                i, j = np.nonzero(unit[k : k + neighbours] @ unit[k : k + 2 * neighbours].T >= cosine)
                ahead = (j > i) & (j <= i + neighbours)
                left.append(i[ahead] + k)
                right.append(j[ahead] + k)
            if not left or not sum(map(len, left)):
                continue
            # a forest with the same groups stands for all pairs found here
            root = blocks.roots(len(unit), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(root != np.arange(len(root)))
            node = part.column("node").chunk(0)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(tied)), node.take(pa.array(root[tied]))], ["a", "b"])

    node = usable.schema["node"].dataType.simpleString()
    hashed = usable.mapInArrow(project, f"label bigint, node {node}, embedding array<double>, size int, round int, code bigint")
    order = ["round", "label", "size", "code", "node"]
    links = hashed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, f"a {node}, b {node}")
    groups = publish(spark, connected_groups(spark, links.distinct()), "vector_groups")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, second in blocks.each_cell(batches):
            unit = _matrix(part.column("embedding").chunk(0))
            near = np.einsum("ik,jk->ij", unit[first], unit[second]) >= cosine
            n = np.zeros(len(unit), np.int64)
            if np.array_equal(first, second):
                np.fill_diagonal(near, False)
                n[first] = near.sum(1)
            else:
                n[first], n[second] = near.sum(1), near.sum(0)
            yield pa.RecordBatch.from_arrays([part.column("node").chunk(0), pa.array(n)], ["node", "n"])

    lowest = groups.groupBy("root").agg(F.min("id.vec_id").alias("component_id"))
    placed = groups.join(lowest, "root")
    cells = blocks.cells(groups.withColumnRenamed("id", "node"), "root", "node", [], BLOCK).join(usable.select("node", "embedding"), "node")
    counts = blocks.sorted_cells(cells).mapInArrow(count, f"node {node}, n bigint").groupBy("node").agg(F.sum("n").alias("n_links"))
    found = placed.select(F.col("id").alias("node"), "component_id").join(counts, "node")
    return (
        vectors.select("node").join(found, "node", "left")
        .select(F.col("node.vec_id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "node.vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
