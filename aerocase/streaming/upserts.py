"""Current tables kept up to date from exports that keep arriving as files.

An export folder is read as a stream, and each micro-batch is merged into a table stored in hash
buckets, of which only changed ones are written. The merge keeps the best row of each key in
whatever order rows come, so no state is held between batches, and a batch that is run again after
a failure changes nothing. The checkpoint remembers which files were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import ingest
from aerocase.sources import layouts
from aerocase.sources.part_table import merge_rows, read_parts
from aerocase.sources.scan import layout_schema


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current table as of the last complete merge, or None before the first."""
    stored = read_parts(spark, table)
    return None if stored is None else stored.drop("_row_uid")


def start_upsert(stream: DataFrame, key: str, rank: Column, table: str, checkpoint: str,
                 available_now: bool = True, trigger_interval: str | None = None):
    """Start merging ``stream`` into ``table``, the best row per key; returns the running query."""

    def merge(batch: DataFrame, _: int) -> None:
        merge_rows(batch.sparkSession, table, batch, key, rank)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    return writer.start()


def _export_stream(spark: SparkSession, folder: str, layout, pattern: str, files_per_batch: int | None) -> DataFrame:
    """Typed rows of the exports in ``folder`` whose name fits ``pattern``, each a file or a folder of parts."""
    reader = spark.readStream.schema(layout_schema(layout)).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return ingest.type_feed(reader.parquet(f"{folder.rstrip('/')}/{pattern}"), layout)


def dossier_export_stream(spark: SparkSession, folder: str, pattern: str = "dossier_feed*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Typed dossier rows of the export files arriving in ``folder``, with their fingerprint."""
    typed = _export_stream(spark, folder, layouts.DOSSIER_INDEX, pattern, files_per_batch)
    return typed.withColumn("_row_uid", ingest.ty.row_fingerprint(typed.columns))


def message_export_stream(spark: SparkSession, folder: str, pattern: str = "message_feed*.parquet",
                          files_per_batch: int | None = None) -> DataFrame:
    """Typed message rows of the export files arriving in ``folder``."""
    return _export_stream(spark, folder, layouts.MESSAGES, pattern, files_per_batch)


def stream_dossier_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Keep ``table`` as the latest snapshot per dossier of the arriving exports.

    Latest update time wins, NULL loses, ties go to the greatest row
    fingerprint; late, older snapshots never replace a newer one.
    """
    typed = dossier_export_stream(spark, folder, files_per_batch=files_per_batch)
    return start_upsert(typed, "dossier_id", ingest.snapshot_rank(), table, checkpoint, available_now)


def stream_message_dedupe(spark: SparkSession, folder: str, table: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Keep ``table`` as one row per message id of the arriving exports.

    The kept row has the greatest last update time (NULL loses), ties to
    the smallest export line.
    """
    typed = message_export_stream(spark, folder, files_per_batch=files_per_batch)
    rank = F.struct(F.col("last_update_time").isNotNull(), F.col("last_update_time"), -F.col("source_line"))
    return start_upsert(typed.where(F.col("message_id").isNotNull()), "message_id", rank, table, checkpoint, available_now)
