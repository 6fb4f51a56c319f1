"""Bulk edits: fields change only where an edit sets them; escalations are raised once."""

from __future__ import annotations

import datetime as dt

from aerocase.operators import edits as ed

T0 = dt.datetime(2026, 5, 13, 9, 0)
ENTRY_SCHEMA = (
    "dossier_id string, operator_code_icao string, aircraft_status string, focal string, tr_status string, "
    "new_request_date date, rts date, customer_escalation boolean, customer_escalated_at timestamp, "
    "customer_escalated_by string, internal_escalation boolean, internal_escalated_at timestamp, "
    "internal_escalated_by string, parts_escalation boolean, parts_escalated_at timestamp, parts_escalated_by string")
EDIT_SCHEMA = (
    "seq long, edited_at timestamp, dossier_id string, user_id string, aircraft_status string, focal string, "
    "tr_status string, new_request_date date, rts date, customer boolean, internal boolean, parts boolean, "
    "siblings array<string>, bump int")


def _entries(spark):
    rows = [("D1", "QAE", "AOG", "ann", None, None, None, False, None, None, False, None, None, False, None, None),
            ("D2", "QMP", None, None, None, None, None, True, T0, "u0", False, None, None, False, None, None)]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def _edits(spark):
    # Made-up rep edits for the test.
    rows = [
        (1, T0, "D1", "u1", "None", "No Value", "At DOA", None, None, True, None, None, None, None),
        (2, T0 + dt.timedelta(hours=1), "D1", "u2", None, "bob", None, dt.date(2026, 6, 1), None, True, False, True,
         None, None),
        (3, T0 + dt.timedelta(hours=2), "D2", "u3", "Heavy Maintenance Visit", None, "None", None, None, True, None,
         None, None, None),
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def test_fields_change_only_where_an_edit_sets_them(spark):
    got = {r.dossier_id: (r.aircraft_status, r.focal, r.tr_status, r.new_request_date)
           for r in ed.apply_case_edits(_entries(spark), _edits(spark)).collect()}
    assert got == {"D1": ("AOG", "bob", "At DOA", dt.date(2026, 6, 1)),
                   "D2": ("Heavy Maintenance Visit", None, None, None)}


def test_escalations_are_raised_once_by_the_first_request(spark):
    once = ed.raise_escalations(_entries(spark), _edits(spark))
    twice = ed.raise_escalations(once.drop("_raised_customer", "_raised_internal", "_raised_parts"), _edits(spark))
    cols = ["dossier_id", "customer_escalation", "customer_escalated_at", "customer_escalated_by",
            "parts_escalation", "parts_escalated_by", "internal_escalation"]
    first = sorted(tuple(r) for r in once.select(*cols).collect())
    assert first == [("D1", True, T0, "u1", True, "u2", False), ("D2", True, T0, "u0", False, None, False)]
    assert sorted(tuple(r) for r in twice.select(*cols).collect()) == first
