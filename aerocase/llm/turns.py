"""Turns of conversations in order, dealt out so that one long conversation spans many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.session import publish

#: Places that share a block: a power of two, so that a block never spans two partitions.
BLOCK_BITS = 12


def in_order(spark: SparkSession, turns: DataFrame, name: str) -> DataFrame:
    """Write the turns of each conversation in order; returns the table re-read.

    Has ``conv`` (the conversation's id as a struct, so that a null id joins like any other),
    ``turn``, ``role``, ``text``, ``place`` and ``block``. Places rise with the turn within a
    conversation, null turns first; rows of one turn are ordered by a hash of role and text, so
    equal rows stand together. A block is a run of at most 4096 places. Rows are dealt by ranges
    of their order, so a conversation of any length is sorted by as many tasks as it fills.
    """
    keys = ["conv_id", "turn", "_print"]
    sorted_rows = (
        turns.select("conv_id", "turn", "role", "text", F.xxhash64("role", "text").alias("_print"))
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id())
    )
    columns = [F.struct("conv_id").alias("conv"), "turn", "role", "text", "place"]
    written = publish(spark, sorted_rows.select(*columns), name)
    return written.withColumn("block", F.shiftright("place", BLOCK_BITS))
