"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all that the one before it kept; its
result is written and read again before the next. All but the last return the columns of
``documents``.

    python corpus_pipeline.py FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import decontamination, near_copies, packing, quality, secrets, texts
from aerocase.session import publish
from aerocase.sources.scan import scan_table


#: Column that tells documents apart within a stage.
NAME = "_document"


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = scan_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, quality.fit(quality.measured(spark, docs), labels))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    kept = near_copies.group_near_copies(spark, docs).filter("kept").select(F.col("row").alias(NAME)).distinct()
    return docs.withColumn(NAME, texts.identity()).join(kept, NAME, "left_semi").dropDuplicates([NAME]).drop(NAME)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(spark, docs, scan_table(spark, folder, "benchmark")).select(F.col("row").alias(NAME)).distinct()
    return docs.withColumn(NAME, texts.identity()).join(leaks, NAME, "left_anti").drop(NAME)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    masked = secrets.mask(secrets.find_secrets(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return packing.pack(spark, docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = scan_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = publish(spark, stage(spark, docs, folder), f"corpus_{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
