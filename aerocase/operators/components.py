"""Connected groups of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.session import publish


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two columns of one type, an undirected link each; repeats, self-links and
    their order change nothing, and a link with a null side is ignored. Returns ``id`` and
    ``root``, one row for each id that a link names.

    Every round points each id's larger neighbours, then its smaller ones, at the smallest
    neighbour. The links turn into stars in a number of rounds that grows with the logarithm
    of the longest chain. Only minima and joins on ids are used, so an id with a very large
    number of links is pre-aggregated or split, never gathered. Each round is published,
    which cuts the lineage.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root")).filter(a.isNotNull() & b.isNotNull())
    ids = publish(spark, edges.distinct(), "links")
    edges, before = ids.filter("id != root"), None
    while True:
        both = edges.unionAll(edges.select("root", "id"))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("least"))
        # larger neighbours of each id go to the smallest of its neighbourhood
        large = both.filter("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        large = large.distinct()
        # an id and its smaller neighbours go to the smallest of them
        least = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        edges = publish(spark, small.unionAll(least).filter("id != root").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    every = ids.select("id").union(ids.select("root")).distinct()
    return every.join(edges, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
