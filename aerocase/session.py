"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_KEY = "aerocase.output.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on: UTC clock and adaptive execution.

    Times are stored as UTC instants and calendar days are UTC days, so the
    session time zone must be UTC. Adaptive execution coalesces small shuffle
    partitions and splits skewed join partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and published tables.

    Uses ``aerocase.output.dir`` when set, else the folder the cluster names
    in ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    """
    out = spark.conf.get(_OUTPUT_KEY, None)
    if out:
        return out.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or aerocase.output.dir"
            )
        # A single-machine session has no cluster folder; a private scratch
        # folder of this machine serves as one.
        base = tempfile.mkdtemp(prefix="aerocase-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def _listed(spark: SparkSession, folder: str) -> list:
    """Status of everything in ``folder``, in any store that Spark reads; nothing if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return list(fs.listStatus(path)) if fs.exists(path) else []


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``."""
    return [status.getPath().getName() for status in _listed(spark, folder) if status.isDirectory()]


def committed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete tables written under ``folder``, sorted."""
    fs = spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    success = lambda name: spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")
    return sorted(name for name in folder_names(spark, folder) if fs.exists(success(name)))


def read_published(spark: SparkSession, name: str) -> DataFrame | None:
    """The newest complete snapshot of table ``name``, or None before the first."""
    folder = f"{shared_dir(spark)}/tables/{name}"
    snapshots = committed(spark, folder)
    return spark.read.parquet(f"{folder}/{snapshots[-1]}") if snapshots else None


def publish_once(spark: SparkSession, df: DataFrame, name: str, source: str) -> DataFrame:
    """Like ``publish``, but the last snapshot is read again while the files of ``source`` are the same.

    ``df`` must depend on the Parquet table ``source`` (a file or a folder) alone.
    """
    files = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in _listed(spark, source))
    state = hashlib.sha256("\n".join([df.schema.json(), *files]).encode()).hexdigest()[:24]
    earlier = read_published(spark, f"{name}/{state}")
    return publish(spark, df, f"{name}/{state}") if earlier is None else earlier


def publish(spark: SparkSession, df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` and return it re-read.

    Each run writes a fresh folder named by its time, so ``read_published`` finds the newest
    and a snapshot is never overwritten while a reader still scans it; re-reading cuts the lineage, so downstream work
    survives lost executors without recomputing the whole plan.
    """
    path = f"{shared_dir(spark)}/tables/{name}/snapshot-{time.time_ns():020d}-{uuid.uuid4().hex}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
