"""Hourly activity of every rep, counted from a stream of actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.sources.part_table import merge_rows, read_parts


def _merge_counts(table: str):
    def merge(batch: DataFrame, _: int) -> None:
        # Counts of an hour only grow, so the row with most actions is the latest one, however often it is merged.
        merge_rows(batch.sparkSession, table, batch, "slot", F.struct("actions"))

    return merge


def start_activity(actions: DataFrame, table: str, checkpoint: str):
    """Start counting the stream ``actions`` by user and UTC hour into ``table``; returns the running query.

    Late actions count in their own hour, however late: the checkpoint keeps the counts of every
    user and hour. Only counts that changed are merged, and a batch that is run again after a stop
    gives the same counts.
    """
    hour = F.date_trunc("hour", "action_time")
    counts = actions.groupBy(F.struct("user_id", hour.alias("hour")).alias("slot")).agg(
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_if(F.col("kind") == "escalate").alias("escalations"),
        F.count("*").alias("actions"),
        F.max("action_time").alias("last_action"),
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(_merge_counts(table)).trigger(availableNow=True).start()


def team_activity(spark: SparkSession, table: str, members: DataFrame) -> DataFrame:
    """Activity by team and hour, from the stored counts and each team's ``members``."""
    counts = read_parts(spark, table)
    if counts is None:
        counts = spark.createDataFrame([], "slot struct<user_id:string,hour:timestamp>, comments long, escalations long, actions long, last_action timestamp")
    belongs = members.select("team_id", F.explode(F.array_distinct("members")).alias("user_id"))
    return (
        counts.select("slot.user_id", "slot.hour", "comments", "escalations", "actions", "last_action")
        .join(belongs, "user_id")
        .groupBy("team_id", "hour")
        .agg(*[F.sum(c).alias(c) for c in ("comments", "escalations", "actions")], F.max("last_action").alias("last_action"))
    )
