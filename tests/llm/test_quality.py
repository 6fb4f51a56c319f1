"""The quality classifier on held-out labels and on odd rows."""

import pytest
from pyspark.sql import functions as F

from aerocase.llm import quality


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    measured = quality.measure(docs).cache()
    model = quality.fit(measured, labels.filter(~out))
    rows = quality.score(measured, model).join(labels.filter(out), "doc_id").toPandas()
    good, bad = (rows[rows.label == k].score for k in (1, 0))
    assert len(bad) > 80
    assert (good >= 0.3).mean() > 0.97
    assert (bad < 0.3).mean() > 0.9
    measured.unpersist()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1), (2, " \n", 1), (3, "x" * 50_000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, None), (9, 1)], "doc_id long, label int")
    measured = quality.measure(docs)
    assert [r.score for r in quality.score(measured, quality.fit(measured, labels)).collect()] == pytest.approx([0.5] * 5)
    only = spark.createDataFrame([(1, 1), (3, 1)], "doc_id long, label int")
    assert all(0 <= r.score <= 1 for r in quality.score(measured, quality.fit(measured, only)).collect())
    assert quality.score(quality.measure(docs.limit(0)), quality.fit(measured, only)).count() == 0
