"""Texts that users read: comment threads and what scoring slots read. All comments are made up."""

from __future__ import annotations

import datetime as dt

from aerocase.operators import comments as cm
from aerocase.operators import scoring as sc

NINE = int(dt.datetime(2026, 5, 1, 9, 5, 7, tzinfo=dt.timezone.utc).timestamp() * 1000)
HOUR = 3_600_000


def test_threads(spark):
    rows = [("D1", 0, NINE, "Ann Lee", "Parts", "First line\r\n\n second "), ("D1", 1, NINE + 5 * HOUR, "Bo", "Parts", "Later"), ("D1", 2, NINE, "Bo", "Technical", "Other")]
    table = spark.createDataFrame(rows, "dossier_id string, pos int, ts_ms long, author string, code string, body string")
    first = "#### 5/1/2026, 9:05:07 AM-Ann Lee \n ##### *First line*\n ##### *second*\n  \n  \n"
    later = "#### ==5/1/2026, 2:05:07 PM-Bo== \n ##### *Later*\n  \n  \n"
    found = {r.code: r.markdown for r in cm.comment_threads(table, NINE + HOUR).collect()}
    assert found["Parts"] == first + later
    assert found["Technical"] == "#### 5/1/2026, 9:05:07 AM-Bo \n ##### *Other*\n  \n  \n"
    newest = {r.code: r.markdown for r in cm.comment_threads(table, NINE + HOUR, newest_first=True).collect()}
    assert newest["Parts"] == later + first


def test_linked_threads_leave_out_the_case_itself(spark):
    rows = [("D1", 0, NINE, "D2", "From two"), ("D1", 1, NINE, "D1", "My own"), ("D3", 0, NINE, "D1", "From one")]
    table = spark.createDataFrame(rows, "dossier_id string, pos int, ts_ms long, source_dossier_id string, body string")
    found = {r.dossier_id: r.markdown for r in cm.linked_threads(table, None).collect()}
    shown = lambda source, text: f"#### 5/1/2026, 9:05:07 AM-{source} \n ##### *{text}*\n  \n  \n"
    assert found == {"D1": shown("D2", "From two"), "D3": shown("D1", "From one")}


def test_parameter_readings(spark):
    entries = spark.createDataFrame(
        [("D1", "AOG", 12.0, [7, 8], "Dent", dt.datetime(2026, 5, 1, 9)), ("D2", None, 1.5, None, None, None)],
        "dossier_id string, highest_message_urgency string, aircraft_flight_hours double, aircraft_msn array<int>, dossier_title string, creation_time timestamp",
    )
    keys = ["highest_message_urgency", "aircraft_flight_hours", "aircraft_msn", "dossier_title", "creation_time"]
    slots = [sc.Slot(key, False, ()) for key in keys]
    found = {(r.dossier_id, r.slot): (r.key, r.value) for r in sc.parameter_readings(entries, slots).collect()}
    values = {"D1": ["AOG", "12", "7,8", "Dent", "2026-05-01T09:00:00.000Z"], "D2": [None, "1.5", None, None, None]}
    assert found == {(d, k): (keys[k], v) for d, listed in values.items() for k, v in enumerate(listed)}
    assert sc.parameter_readings(entries, []).count() == 0
