"""Merges rewrite only buckets with changed rows and end with the rows of a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerocase.plans import case_jobs
from aerocase.sources.part_table import _newest, merge_rows, read_parts, write_parts
from tests.frames import spark_rows

def rank():
    return F.struct("at", "value")


def test_merge_rewrites_changed_buckets_only(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(5000).select(F.col("id").cast("string").alias("key"), F.lit(1).alias("at"), F.col("id").alias("value"))
    assert merge_rows(spark, table, rows, "key", rank()).before is None
    first = _newest(spark, table)
    again = merge_rows(spark, table, rows.unionByName(rows), "key", rank())
    assert again.changed.count() == 0 and _newest(spark, table) == first

    changed = rows.withColumn("at", F.when(F.col("value") % 500 == 0, 2).when(F.col("value") % 7 == 0, 0).otherwise(1))
    new = spark.createDataFrame([(None, 1, 1)], "key string, at int, value long")
    merged = merge_rows(spark, table, changed.unionByName(new), "key", rank())
    assert merged.changed.count() == 11 and merged.before.count() == 5000
    second = _newest(spark, table)
    assert 0 < sum(second[k] != first[k] for k in first) <= 11
    expected = rows.withColumn("at", F.when(F.col("value") % 500 == 0, 2).otherwise(1)).unionByName(new)
    assert spark_rows(read_parts(spark, table)) == spark_rows(expected)


def test_many_small_merges_are_written_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aerocase.sources.part_table.WRITES_KEPT_APART", 2)
    table = str(tmp_path / "table")
    for n in range(5):
        merge_rows(spark, table, spark.createDataFrame([(n, 1, n), (0, n, n)], "key int, at int, value int"), "key", rank(), 4)
    assert sorted(tuple(r) for r in read_parts(spark, table).collect()) == [(0, 4, 4), (1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4)]


def test_one_program_leaves_the_others_alone(spark, tmp_path):
    table = str(tmp_path / "programs")
    cases = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "B/C")], "dossier_id int, aircraft_program_code string")
    write_parts(spark, table, cases, F.col("aircraft_program_code"), everything=True)
    before = _newest(spark, table)
    got = case_jobs.refresh_program(spark, cases.withColumn("dossier_id", F.col("dossier_id") + 10), "B", table)
    assert sorted(r.dossier_id for r in got.collect()) == [1, 3, 4, 12]
    after = _newest(spark, table)
    assert [k for k in after if after[k] != before[k]] == ["B"]


def test_exports_of_two_days_share_a_table(spark, small, tmp_path):
    table = str(tmp_path / "cases")
    once = case_jobs.current_dossiers(spark, small, table)
    rows, files = spark_rows(once), set(once.inputFiles())
    again = case_jobs.current_dossiers(spark, small, table)
    assert spark_rows(again) == rows and set(again.inputFiles()) == files
