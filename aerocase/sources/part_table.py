"""Stored tables in parts that are replaced one by one, and merges by key that rewrite only changed parts.

Every write adds a folder that holds whole parts as ordinary Parquet files. A part's newest complete
folder counts, so readers see a write as a whole or not at all, a failed write leaves the table as
it was, and files that someone still reads are never touched.
"""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.session import committed, folder_names, publish

#: Parts that a table merged by key is dealt into.
BUCKETS = 64
#: Writes after which a merge writes all parts anew, so that readers look through few folders.
WRITES_KEPT_APART = 50

_WRITE = re.compile(r"^write-(\d+)-(all|some)-")
_PART = "_part"


class Merged(NamedTuple):
    """Rows that a merge inserted or replaced, as they are now, and the table before (None: there was none)."""

    changed: DataFrame
    before: DataFrame | None


def _writes(spark: SparkSession, path: str) -> list[tuple[int, bool, str]]:
    """Complete writes that may still count, newest first: number, whether it holds all parts, folder."""
    found = []
    for name in sorted(filter(_WRITE.match, committed(spark, path)), reverse=True):
        number, kind = _WRITE.match(name).groups()
        found.append((int(number), kind == "all", f"{path}/{name}"))
        if kind == "all":
            break
    return found


def _newest(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that counts for each part."""
    found: dict[str, str] = {}
    for _, _, folder in _writes(spark, path):
        for name in folder_names(spark, folder):
            if name.startswith(f"{_PART}="):
                found.setdefault(name.removeprefix(f"{_PART}="), f"{folder}/{name}")
    return found


def read_parts(spark: SparkSession, path: str, parts=None) -> DataFrame | None:
    """The table at ``path``, or only its ``parts``; None if nothing is stored there."""
    folders = _newest(spark, path)
    if parts is not None:
        folders = {k: v for k, v in folders.items() if k in {str(p) for p in parts}}
    return spark.read.parquet(*sorted(folders.values())) if folders else None


def write_parts(spark: SparkSession, path: str, rows: DataFrame, part: Column, everything: bool = False) -> None:
    """Store ``rows``, replacing the parts that they belong to and no others.

    ``part`` names a row's part. ``everything`` tells that ``rows`` are the whole table: parts
    without rows are gone then. A part of any size is written by as many tasks as it needs.
    """
    writes = _writes(spark, path)
    number = writes[0][0] + 1 if writes else 0
    kind = "all" if everything or not writes else "some"
    dealt = rows.withColumn(_PART, part.cast("string")).hint("rebalance", _PART)
    dealt.write.partitionBy(_PART).parquet(f"{path}/write-{number:012d}-{kind}-{uuid.uuid4().hex}")


def best_per_key(rows: DataFrame, key: str, rank: Column) -> DataFrame:
    """The row with the greatest ``rank`` of every key, aggregated before the shuffle."""
    columns = rows.columns
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), rank).alias("_best")).select("_best.*")


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    """The part that a row of a table merged by ``key`` belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def summarize_parts(spark: SparkSession, path: str, name: str, aggregates: list[Column]) -> DataFrame | None:
    """``aggregates`` of every part of the table at ``path``, one row each; None if nothing is stored there.

    They are kept beside the table under ``name`` with the write that each part came from, so only
    parts written since the last call are read. ``aggregates`` must stay the same for a name.
    """
    parts = {folder.removeprefix(f"{path}/") for folder in _newest(spark, path).values()}
    if not parts:
        return None
    place = f"{path}-{name}"
    known = read_parts(spark, place)
    if known is not None:
        known = known.where(F.col("_written").isin(*parts))
    missing = parts - {r[0] for r in known.select("_written").collect()} if known is not None else parts
    if missing:
        written = F.regexp_extract("_metadata.file_path", f"(write-[^/]+/{_PART}=[^/]+)/[^/]+$", 1)
        rows = spark.read.parquet(*[f"{path}/{part}" for part in sorted(missing)])
        found = rows.groupBy(written.alias("_written")).agg(*aggregates)
        write_parts(spark, place, found if known is None else found.unionByName(known), F.lit("all"), everything=True)
    return read_parts(spark, place)


def merge_rows(spark: SparkSession, path: str, rows: DataFrame, key: str, rank: Column, buckets: int = BUCKETS) -> Merged:
    """Merge ``rows`` into the table at ``path``, which keeps the row with the greatest ``rank`` of each key.

    Rows may come late, repeated or in any order; merging the same rows again changes nothing. Only
    buckets with a changed row are written. ``key``, ``rank`` and ``buckets`` must stay the same for
    a table. A null key is a key like any other.
    """
    bucket = bucket_of(key, buckets)
    best = best_per_key(rows, key, rank)
    before = read_parts(spark, path)
    if before is None:
        write_parts(spark, path, best, bucket, everything=True)
        stored = read_parts(spark, path)
        return Merged(best if stored is None else stored, None)

    ranks = before.select(F.col(key).alias("_key"), rank.alias("_old"))
    newer = best.withColumn("_new", rank).join(ranks, F.col(key).eqNullSafe(F.col("_key")), "left")
    newer = newer.filter(F.col("_old").isNull() | (F.col("_new") > F.col("_old"))).select(*best.columns)
    changed = publish(spark, newer, "merged_rows")
    touched = [r[0] for r in changed.select(bucket).distinct().collect()]
    if touched:
        everything = len(_writes(spark, path)) >= WRITES_KEPT_APART
        old = before if everything else read_parts(spark, path, touched)
        if old is not None:
            keys = changed.select(F.col(key).alias("_key"))
            kept = old.join(keys, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
            write_parts(spark, path, kept.unionByName(changed), bucket, everything)
        else:
            write_parts(spark, path, changed, bucket)
    return Merged(changed, before)
