"""Scoring strategies, weights, half-up rounding and the top-k report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerocase.operators import scoring as sc

AS_OF_MS = int(dt.datetime(2026, 5, 14, tzinfo=dt.timezone.utc).timestamp() * 1000)


def _entries(spark):
    rows = [
        ("1", "AOG", "QAE", 1000.0, 0),
        ("2", "High", "QMP", 500.0, 0),
        ("3", "Critical", "USA", None, 2),
        ("4", "aog", None, 0.0, None),
        ("5", "No Value", "No Value", 250.0, 0),
    ]
    return spark.createDataFrame(
        rows, "dossier_id string, highest_message_urgency string, operator_code_icao string, "
              "aircraft_flight_hours double, bump int")


def _scores(df, col="score"):
    return {r.dossier_id: r[col] for r in df.collect()}


def test_urgency_ladder_is_exact_and_high_outranks_critical(spark):
    slot = sc.Slot("highest_message_urgency", False, ())
    got = _scores(_entries(spark).select("dossier_id", sc.slot_score(slot, AS_OF_MS).alias("score")))
    assert got == {"1": 100.0, "2": 75.0, "3": 50.0, "4": 0.0, "5": 0.0}


def test_airline_rank_drops_dashes_and_ranks_from_100(spark):
    slot = sc.Slot("operator_code_icao", False, ("QMP", "-", "QAE"))
    got = _scores(_entries(spark).select("dossier_id", sc.slot_score(slot, AS_OF_MS).alias("score")))
    assert got == {"1": 50.0, "2": 100.0, "3": 0.0, "4": 0.0, "5": 0.0}


def test_flight_hours_span_uses_population_bounds(spark):
    entries = _entries(spark)
    slot = sc.Slot("aircraft_flight_hours", True, ())
    got = _scores(sc.score_entries(entries.withColumn("bump", F.lit(0)), [slot], AS_OF_MS))
    # Bounds: max 1000, min 0 (NULL counts as 0); NULL hours score 0.
    assert got == {"1": 100, "2": 50, "3": 0, "4": 0, "5": 25}


def test_weights_follow_slot_order_and_bump_is_added(spark):
    slots = [sc.Slot("highest_message_urgency", False, ()), sc.Slot("operator_code_icao", False, ("QAE", "QMP"))]
    got = _scores(sc.score_entries(_entries(spark), slots, AS_OF_MS))
    # (2 * urgency + 1 * airline) / 3, rounded half up, plus bump (NULL as 0).
    assert got == {"1": 100, "2": 67, "3": 35, "4": 0, "5": 0}


def test_rounding_is_half_up_for_negative_halves(spark):
    df = spark.createDataFrame([(-2.5,), (2.5,), (0.49,)], "x double")
    assert [r[0] for r in df.select(sc.round_half_up(F.col("x"))).collect()] == [-2, 3, 0]


def test_top_priority_breaks_ties_by_id_as_text(spark):
    scored = spark.createDataFrame([("10", 5), ("9", 5), ("2", 7), ("3", 1)], "dossier_id string, score int")
    got = [tuple(r) for r in sc.top_priority(scored.repartition(3), k=3).collect()]
    assert got == [(1, "2", 7), (2, "10", 5), (3, "9", 5)]


def test_unknown_key_is_a_configuration_error():
    try:
        sc.slots_of([{"key": "unknown_key", "is_span": False, "tiers": ["x"]}])
    except ValueError as e:
        assert "unknown_key" in str(e)
    else:
        raise AssertionError("an unknown key must be rejected")
