"""Stored scores follow bumps, and their bounds follow the table, by reading only what changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerocase.operators import scoring as sc
from aerocase.operators import stored_scores
from aerocase.plans.tables import CaseTables
from aerocase.sources import part_table
from tests.frames import spark_rows


def test_a_bump_rescores_its_own_case(spark, small, tmp_path):
    t = CaseTables(spark, small)
    table = str(tmp_path / "scores")
    entries = t.entries()
    slots = [sc.Slot(k, True, ()) for k in ("aircraft_flight_hours", "creation_time", "RTS", "MSN RTS", "number_total_messages")]
    assert stored_scores.stored_bounds(spark, table, t.as_of_ms)["RTS"] == (0.0, 0.0)
    stored_scores.store_scores(spark, table, entries, slots, t.as_of_ms)
    wanted = sc.population_bounds(entries, slots, t.as_of_ms)
    found = stored_scores.stored_bounds(spark, table, t.as_of_ms)
    assert {k: found[k] for k in wanted} == wanted

    # Made-up edits for the test.
    one, other = [r[0] for r in entries.select("dossier_id").orderBy("dossier_id").limit(2).collect()]
    rows = [(1, one, 5), (2, one, 7), (3, other, None), (4, "unknown", 9), (5, None, 1)]
    edits = spark.createDataFrame(rows, "seq long, dossier_id string, bump int")
    first = part_table._newest(spark, table)
    for _ in range(2):
        stored_scores.bump_stored_scores(spark, table, edits, slots, t.as_of_ms)
        second = part_table._newest(spark, table)
        assert sum(second[k] != first[k] for k in first) == 1
    bumped = entries.withColumn("bump", F.when(F.col("dossier_id") == one, 7).otherwise(F.col("bump")))
    columns = ["dossier_id", "bump", "score"]
    assert spark_rows(part_table.read_parts(spark, table), columns) == spark_rows(sc.score_entries(bumped, slots, t.as_of_ms), columns)


def test_only_changed_parts_are_summarized_again(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(100).select("id", (F.col("id") * 2).alias("value"))
    part_table.write_parts(spark, table, rows, F.col("id") % 4, everything=True)
    largest = [F.max("value").alias("high")]
    assert sorted(r.high for r in part_table.summarize_parts(spark, table, "high", largest).collect()) == [192, 194, 196, 198]
    files = set(part_table.read_parts(spark, f"{table}-high").inputFiles())
    assert set(part_table.summarize_parts(spark, table, "high", largest).inputFiles()) == files
    part_table.write_parts(spark, table, spark.createDataFrame([(1, 7)], "id long, value long"), F.col("id") % 4)
    # another aggregate shows which part was read: the changed one
    again = part_table.summarize_parts(spark, table, "high", [F.min(-F.col("value")).alias("high")])
    assert sorted(r.high for r in again.collect()) == [-7, 192, 196, 198]
