"""Centroid clusters of vectors, exact to the last digit.

Vectors become integers and are ordered along a Hilbert curve, so that near vectors share small
blocks. Each block stores the least and greatest value of every component. In every round those
boxes alone tell which centroids can be nearest to a vector of the block; only these are compared
with its vectors. Sums are whole numbers, so results do not depend on the order of tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from aerocase.llm.sums import summed
from aerocase.session import publish

COMPONENTS = 64
CLUSTERS, ROUNDS, SEED = 8, 10, 3
#: Steps of a component of size 1, and the steps from which a squared distance may not fit a long.
STEPS, TOO_FAR = 1024, 1 << 27
#: Vectors of a block, and bits of each component that the curve looks at.
BLOCK, CURVE_BITS = 128, 2


class Clusters(NamedTuple):
    """``vectors``: vec_id, cluster, distance; ``centroids``: one row of integers for each cluster."""

    vectors: DataFrame
    centroids: np.ndarray


def in_steps(embedding: Column) -> Column:
    """Components as whole steps, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * STEPS))


def usable(embedding: Column, components: int = COMPONENTS) -> Column:
    """Whether a vector has the right number of components, all of them finite and of bearable size."""
    fits = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_FAR / STEPS, F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(embedding) == components) & fits, F.lit(False))


def curve_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on a Hilbert curve of points on a grid of ``2**bits`` cells a side, as sortable bytes."""
    x = cells.T.astype(np.uint8).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for k in range(len(x)):
            high = (x[k] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & (q - 1)).astype(np.uint8)
            x[0] ^= np.where(high, q - 1, swap).astype(np.uint8)
            x[k] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    turn = np.zeros(x.shape[1], np.uint8)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0).astype(np.uint8)
    x ^= turn
    planes = np.concatenate([(x >> b) & 1 for b in reversed(range(bits))])
    return [row.tobytes() for row in np.packbits(planes, axis=0).T.copy()]


def _matrix(points: pa.Array, width: int) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(spark: SparkSession, points: DataFrame, width: int) -> DataFrame:
    """Write the vectors in blocks along the curve, each with its box; returns the table re-read."""

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column("point"), width).astype(float)
        return np.concatenate(([len(x)], x.sum(0), (x * x).sum(0)))

    found = summed(points.select("point"), moments)
    mean, spread = np.zeros(width), np.ones(width)
    if found is not None:
        mean = found[1 : width + 1] / found[0]
        spread = np.sqrt(np.maximum(found[width + 1 :] / found[0] - mean**2, 1e-9))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z = (_matrix(batch.column("point"), width) - mean) / spread
                cells = np.clip(np.floor(z * 2 ** (CURVE_BITS - 2)) + 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1)
                yield batch.append_column("key", pa.array(curve_keys(cells), pa.binary()))

    kinds = T.StructType([
        T.StructField("ids", T.ArrayType(points.schema["vec_id"].dataType)),
        *[T.StructField(c, T.BinaryType()) for c in ("points", "low", "high")],
    ])
    arrow = to_arrow_schema(kinds)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids, rows = _matrix(batch.column("point"), width).astype("<i4"), batch.column("vec_id"), []
            for a in range(0, len(x), BLOCK):
                part = x[a : a + BLOCK]
                rows.append((ids[a : a + BLOCK].to_pylist(), part.tobytes(), part.min(0).tobytes(), part.max(0).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

    order = ["key", F.xxhash64("vec_id")]
    keyed = points.mapInArrow(place, T.StructType([*points.schema, T.StructField("key", T.BinaryType())]))
    packed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "point").mapInArrow(pack, kinds)
    return publish(spark, packed, "vector_blocks")


def _candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box (row), which centroids can be nearest to a point in it.

    A centroid is out if every point of the box is nearer to the one nearest to the box's middle. The
    difference of two squared distances is linear in the point, so its least value lies in a corner.
    """
    norms = (centroids**2).sum(1)
    rival = (2 * norms - 2 * (low + high) @ centroids.T).argmin(1)
    apart = centroids[None] - centroids[rival][:, None]
    most = np.maximum(low[:, None] * apart, high[:, None] * apart).sum(2)
    return norms[None] - norms[rival][:, None] - 2 * most <= 0


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its row, its points, their clusters and squared distances."""
    width = centroids.shape[1]
    numbers = lambda name, k: np.frombuffer(batch.column(name)[k].as_buffer(), "<i4").reshape(-1, width).astype(np.int64)
    boxes = [np.concatenate([numbers(side, k) for k in range(batch.num_rows)]) for side in ("low", "high")]
    norms = (centroids**2).sum(1)
    for k, near in enumerate(_candidates(*boxes, centroids)):
        near, points = np.flatnonzero(near), numbers("points", k)
        distances = norms[near] - 2 * points @ centroids[near].T
        best = distances.argmin(1)
        yield k, points, near[best], distances[np.arange(len(best)), best] + (points**2).sum(1)


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid's new place: the mean of its vectors rounded down, or its own if it has none."""
    count, width = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            for _, points, clusters, _ in _assigned(batch, centroids) if batch.num_rows else ():
                for c in np.unique(clusters):
                    own = points[clusters == c]
                    sums[c] += [len(own), *own.sum(0)]
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    each = blocks.mapInArrow(add, "cluster int, sums array<bigint>").select("cluster", F.posexplode("sums").alias("n", "part"))
    totals = np.zeros((count, width + 1), object)
    for cluster, n, total in each.groupBy("cluster", "n").agg(F.sum(F.col("part").cast("decimal(38,0)"))).collect():
        totals[cluster, n] = int(total)
    return np.array([old if not t[0] else [s // t[0] for s in t[1:]] for old, t in zip(centroids.tolist(), totals)], np.int64)


def cluster(spark: SparkSession, embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED, components: int = COMPONENTS) -> Clusters:
    """Clusters of the vectors ``embedding`` by nearest centroid.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors with another number of
    components, or with a null, infinite or undefined one, are left out; so are those with a
    component of 131,072 or more, whose squared distances may not fit a long. Components become
    whole steps of 1/1024, rounded down. The first centroids are the vectors whose seeded id has the least
    SHA-256, a null id last; there are fewer when vectors are fewer. A vector belongs to the nearest
    centroid, of equally near ones to the first. After each round a centroid moves to the mean of its
    vectors, rounded down. Repeated rows count each time; an empty table gives no rows.
    """
    points = embeddings.filter(usable(F.col("embedding"), components)).select("vec_id", in_steps(F.col("embedding")).cast("array<int>").alias("point"))
    blocks = _blocks(spark, points, components)
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    centroids = np.array([r.point for r in points.orderBy(first, "point").limit(clusters).collect()], np.int64).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)
    kinds = T.StructType([T.StructField("vec_id", points.schema["vec_id"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    arrow = to_arrow_schema(kinds)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, _, found, distances in _assigned(batch, centroids) if batch.num_rows else ():
                ids = batch.column("ids").slice(k, 1).flatten()
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.int32()), pa.array(distances, pa.int64())], schema=arrow)

    return Clusters(publish(spark, blocks.mapInArrow(label, kinds), "vector_clusters"), centroids)
