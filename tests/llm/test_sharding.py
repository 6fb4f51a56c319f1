"""Shards hold every row once, in seeded random order, and growing moves rows only into the new shard."""

from pyspark.sql import functions as F

from aerocase.llm import sharding


def test_shards(spark):
    rows = [(i, f"text {i % 90}", "x", 7, i) for i in range(3000)] + [(None, None, None, None, 0), (5, "again", "x", 1, 0), (5, "again", "x", 1, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, slot int, before long")
    one, two = (sharding.write_shards(spark, docs, 8, bucket_bytes=500).toPandas() for _ in range(2))
    key = ["shard", "slot"]
    assert one.sort_values(key).doc_id.fillna(-1).tolist() == two.sort_values(key).doc_id.fillna(-1).tolist()
    assert sorted(one.doc_id.fillna(-1)) == sorted(r[0] if r[0] is not None else -1 for r in rows)
    for _, part in one.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
        assert 250 < len(part) < 500
        assert abs(part.doc_id.corr(part.slot)) < 0.2
    assert sharding.write_shards(spark, docs.limit(0)).count() == 0


def test_growing(spark):
    ids = spark.range(5000).select(sharding.shard_of(F.col("id"), 8).alias("a"), sharding.shard_of(F.col("id"), 9).alias("b"))
    moved = ids.filter("a != b")
    assert 0 < moved.count() == moved.filter("b = 8").count() < 1000
