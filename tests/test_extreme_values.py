"""Values that once ended a job or changed their meaning."""

from pyspark.sql import functions as F

from aerocase.functions.text import limitation_used_percent
from aerocase.operators.people import FILTER_LISTS, restore_saved_filters
from aerocase.operators.scoring import normalize_scoring_configs


def test_large_counters_and_allowances(spark):
    rows = [("1 FH", "9999999999", "0"), ("9999999999999999999 years", "5", "1"), ("100 FH", "50", "0"), ("10 FH", "9223372036854775807", "-9223372036854775807")]
    df = spark.createDataFrame(rows, "lim string, total string, part string")
    life = limitation_used_percent("lim", F.lit("2026-01-01"), "2026-05-14", F.lit("1"), F.lit("1"), "total", "part")
    assert [r[0] for r in df.select(life).collect()] == [2147483647, 0, 50, 2147483647]


def test_serials_start_with_a_digit(spark):
    lists = ", ".join(f"{c}: array<string>" for c in FILTER_LISTS)
    saved = tuple(["-5", " 12", "12", "7b", "x"] if c == "msn" else None for c in FILTER_LISTS)
    reps = spark.createDataFrame([("u1", saved)], f"user_id string, saved_filter struct<{lists}>")
    assert restore_saved_filters(reps).first().msn_numbers == [None, None, 12, 7, None]


def test_second_aircraft_id_key(spark):
    flat = spark.createDataFrame([("A", "Fleet_AircraftID", False, "1")], "algorithm_id string, parameter_1 string, span_1 boolean, tier_1_1 string")
    assert normalize_scoring_configs(flat, slots=1, tiers=1).first().parameters[0].key == "fleet_aircraft_id"
    # under another name of that id, this one is unknown and kept
    other = normalize_scoring_configs(flat, slots=1, tiers=1, fleet_key="Hangar_AircraftID")
    assert other.first().parameters[0].key == "Fleet_AircraftID"
