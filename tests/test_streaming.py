"""The dossier stream resumes after a stop and ends with the batch merge's rows."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from aerocase.plans import quality_jobs
from aerocase.sources import layouts
from aerocase.sources.scan import layout_schema
from aerocase.streaming import upserts
from tests.frames import spark_rows


def _write_export(df, path):
    """One export file holding ``df``, its text columns kept as text even when all NULL."""
    pq.write_table(df.toArrow(), str(path))


def test_late_older_snapshot_never_replaces_a_newer_one(spark, tmp_path):
    names = [c for c in layout_schema(layouts.DOSSIER_INDEX).fieldNames()]
    base = {c: None for c in names}

    def row(update, title):
        return {**base, "dossier_id": "100000001", "update_time": update, "dossier_title": title}

    source = tmp_path / "exports"
    source.mkdir()
    table, checkpoint = str(tmp_path / "current"), str(tmp_path / "checkpoint")
    schema = layout_schema(layouts.DOSSIER_INDEX)
    new = spark.createDataFrame([row("2025-02-01 00:00:00", "new")], schema)
    old = spark.createDataFrame([row("2025-01-01 00:00:00", "old")], schema)
    _write_export(new, source / "dossier_feed_0.parquet")
    upserts.stream_dossier_upsert(spark, str(source), table, checkpoint).awaitTermination()
    _write_export(old, source / "dossier_feed_1.parquet")
    upserts.stream_dossier_upsert(spark, str(source), table, checkpoint).awaitTermination()
    got = upserts.read_current(spark, table).select("dossier_title", F.col("update_time").cast("string")).collect()
    assert [tuple(r) for r in got] == [("new", "2025-02-01 00:00:00")]


def _write_parts(spark, folder, name, layout, rows):
    """An export written as a folder with one part file per row."""
    schema = layout_schema(layout)
    full = [{**dict.fromkeys(schema.fieldNames()), **row} for row in rows]
    spark.createDataFrame(full, schema).repartition(max(len(full), 1)).write.parquet(f"{folder}/{name}")


def test_dossier_exports_may_be_folders_of_parts(spark, tmp_path):
    rows = [{"dossier_id": str(i % 3), "update_time": f"2025-01-0{i + 1} 00:00:00"} for i in range(6)]
    _write_parts(spark, tmp_path, "dossier_feed.parquet", layouts.DOSSIER_INDEX, rows)
    got = quality_jobs.stream_dossier_upsert(spark, str(tmp_path)).select("dossier_id", F.dayofmonth("update_time")).collect()
    assert sorted(map(tuple, got)) == [("0", 4), ("1", 5), ("2", 6)]


def test_a_dossier_export_without_rows_gives_an_empty_table(spark, tmp_path):
    _write_parts(spark, tmp_path, "dossier_feed.parquet", layouts.DOSSIER_INDEX, [])
    got = quality_jobs.stream_dossier_upsert(spark, str(tmp_path))
    assert got.count() == 0 and "dossier_title" in got.columns and "_row_uid" not in got.columns


def test_message_exports_may_be_folders_of_parts(spark, tmp_path):
    rows = [{"source_line": i, "message_id": f" {i % 2}", "last_update_time": "2025-01-01 00:00:00"} for i in range(4)]
    _write_parts(spark, tmp_path, "message_feed.parquet", layouts.MESSAGES, rows)
    got = quality_jobs.stream_message_dedupe(spark, str(tmp_path)).select("message_id", "source_line").collect()
    assert sorted(map(tuple, got)) == [("0", 0), ("1", 1)]


def test_a_message_export_without_rows_gives_an_empty_table(spark, tmp_path):
    _write_parts(spark, tmp_path, "message_feed.parquet", layouts.MESSAGES, [])
    got = quality_jobs.stream_message_dedupe(spark, str(tmp_path))
    assert got.count() == 0 and "message_title" in got.columns
