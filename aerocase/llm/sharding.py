"""Shuffled shards of a corpus, by an external shuffle in two passes.

The first pass scatters whole rows into buckets that fit in memory: a row's shard follows
from its id and the number of shards alone, its bucket from a seeded hash. The second pass
shuffles each bucket (Fisher-Yates, seeded by the bucket) and writes it to its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocase.llm.stretches import whole_groups
from aerocase.session import publish

SHARDS = 8
SEED = 17
#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 16 << 20
#: Most buckets whose sizes are sent to every task; beyond that they are joined by a shuffle.
BROADCAST_BUCKETS = 100_000


def shard_of(doc_id: Column, shards: int, seed: int = SEED) -> Column:
    """The shard with the highest hash together with the id.

    Adding a shard moves rows only into the new one, because it leaves all other hashes alone.
    """
    tries = [F.struct(F.xxhash64(F.lit(seed), F.lit(k), doc_id).alias("hash"), F.lit(k).alias("shard")) for k in range(shards)]
    return F.greatest(*tries)["shard"] if shards > 1 else F.lit(0)


def write_shards(spark: SparkSession, docs: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` in random order to ``shards`` folders; returns the table re-read.

    Adds ``shard`` and ``slot`` (the row's place in its shard, without gaps from 0), replacing
    columns of those names, and ``bucket``. The same rows and seed give the same order. Rows
    with a null id share one shard; a null text counts as empty; repeated rows are all written.
    """
    docs = docs.select([c for c in docs.columns if c not in ("shard", "slot", "bucket")])
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    shard = shard_of(F.col("doc_id"), shards, seed)
    bucket = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(buckets)) + shard * F.lit(buckets)
    docs = docs.withColumn("shard", shard).withColumn("bucket", bucket.cast("bigint"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    sizes = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    def shuffle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket", 1):
            keys = table.column("bucket").to_numpy()
            edges = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for a, b in zip(edges, edges[1:]):
                order = np.random.default_rng([seed, int(keys[a])]).permutation(b - a)
                mixed = table.slice(a, b - a).take(pa.array(order))
                yield from mixed.append_column("slot", pa.array(np.arange(b - a))).to_batches()

    mixed = (
        docs.repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", F.xxhash64("text"))
        .mapInArrow(shuffle, docs.schema.add("slot", "long"))
    )
    if shards * buckets <= BROADCAST_BUCKETS:
        sizes = F.broadcast(sizes)
    placed = mixed.join(sizes, "bucket").withColumn("slot", F.col("slot") + F.col("_before")).drop("_before")
    return publish(spark, placed, "shards", partition_by=["shard"])
