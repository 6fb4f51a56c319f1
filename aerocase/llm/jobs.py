"""Jobs over the text tables: each takes a session and the tables' folder and returns its result.

The settings here are those for production: whole tables, whole texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import (
    centroid_clusters,
    decontamination,
    embedding_copies,
    language_model,
    near_copies,
    packing,
    quality,
    repeated_bytes,
    repeated_passages,
    secrets,
    sharding,
)
from aerocase.sources.scan import scan_table


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds of the documents, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the word passages that occur elsewhere too."""
    kept = repeated_passages.drop_repeated_passages(spark, scan_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the byte strings that occur elsewhere too."""
    kept = repeated_bytes.drop_repeated_bytes(spark, scan_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return packing.pack(spark, scan_table(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return embedding_copies.link_embeddings(spark, scan_table(spark, folder, "embeddings"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_copies.group_near_copies(spark, scan_table(spark, folder, "documents"), width=2).drop("row")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the open ones, and all spans."""
    found = secrets.find_secrets(scan_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed("plain"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    return sharding.write_shards(spark, scan_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.SHARDS + 1).alias("grown_shard"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of four folds out of five."""
    labels = scan_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    measured = quality.measured(spark, scan_table(spark, folder, "documents"))
    scores = quality.score(measured, quality.fit(measured, labels.filter(fold() != 0)))
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    docs, items = (scan_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.find_leaks(spark, docs, items).drop("row")


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents, learnt from four folds out of five."""
    scores = language_model.score_documents(spark, scan_table(spark, folder, "documents"), fold() != 1)
    return scores.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's nearest of eight centroids, with the squared distances summed over clusters and overall."""
    found = centroid_clusters.cluster(spark, scan_table(spark, folder, "embeddings"))
    inertia = {r["cluster"]: r["inertia"] for r in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), digest(c)) for k, c in enumerate(found.centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.vectors.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
