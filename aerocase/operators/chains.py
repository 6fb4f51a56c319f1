"""Chains of rows that each name the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators.components import connected_groups
from aerocase.session import publish


def _reach(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Where every id's chain ends: ``id``, ``at``, ``steps`` and whether it ``ended``.

    Every round doubles the steps taken, so the rounds grow with the logarithm of the longest
    chain. Ids that lead into a closed loop never end; they are given up once more steps were
    taken than any open chain can have, and then stand somewhere in the loop.
    """
    first = links.select(
        "id", F.coalesce("next", "id").alias("at"), F.col("next").isNotNull().cast("long").alias("steps"), F.isnull("next").alias("ended")
    )
    reached, taken, most = publish(spark, first, "chains"), 1, None
    while True:
        open_chains = reached.filter("not ended").count()
        most = min(taken + open_chains, most or taken + open_chains)
        if not open_chains or taken > most:
            return reached
        ahead = reached.select(F.col("id").alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"), F.col("ended").alias("done"))
        reached = reached.join(ahead, "at").select("id", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.col("done").alias("ended"))
        reached, taken = publish(spark, reached, "chains"), 2 * taken


def follow_chains(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The last id of the chain that starts at each id, and how many ids it has.

    ``links`` has ``id`` (unique, never null) and ``next`` (an id of the table, or null at an
    end). Returns ``id``, ``last``, ``length`` and ``loops``: whether the chain ends because
    the next id is already in it. Joins run on ids alone; an id that many others name is
    unique on its own side, so it is never gathered.
    """
    reached = _reach(spark, links)
    straight = reached.filter("ended").select("id", F.col("at").alias("last"), (F.col("steps") + 1).alias("length"), F.lit(False).alias("loops"))
    looping = reached.filter("not ended")
    if looping.isEmpty():
        return straight

    # Every id of a loop is where some chain stands after many steps.
    in_loop = publish(spark, links.join(looping.select(F.col("at").alias("id")).distinct(), "id"), "loops")
    groups = connected_groups(spark, in_loop.select("id", "next"))
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    loops = groups.join(sizes, "root").select("id", "size").join(in_loop.select(F.col("next").alias("id"), F.col("id").alias("last")), "id")
    to_loop = links.join(looping.select("id"), "id").join(in_loop.select("id", F.lit(True).alias("inside")), "id", "left")
    entries = _reach(spark, to_loop.select("id", F.when(F.col("inside").isNull(), F.col("next")).alias("next")))
    closed = entries.join(loops.withColumnRenamed("id", "at"), "at").select("id", "last", (F.col("steps") + F.col("size")).alias("length"), F.lit(True).alias("loops"))
    return straight.unionByName(closed)
