"""Known input and output pairs of the triage rules, one small built table each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerocase.operators import comments as cm
from aerocase.operators import digest as dg
from aerocase.operators import documents as docs
from aerocase.operators import entries as ent
from aerocase.operators import messages as msg
from aerocase.operators import people as pp
from aerocase.operators import rollups
from aerocase.operators import scoring as sc

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 5, 14, tzinfo=UTC)
AS_OF_MS = int(AS_OF.timestamp() * 1000)
MIDDAY = dt.datetime(2026, 5, 14, 12, tzinfo=UTC)


def _score(df, slot):
    return [r[0] for r in df.select(sc.slot_score(slot, AS_OF_MS)).collect()]


def test_airline_rank_over_five_tiers(spark):
    df = spark.createDataFrame([("A",), ("B",), ("E",), ("Z",)], "operator_code_icao string")
    assert _score(df, sc.Slot("operator_code_icao", False, ("A", "B", "C", "D", "E"))) == [100.0, 80.0, 20.0, 0.0]


def test_title_keywords_first_match_wins(spark):
    df = spark.createDataFrame([("AOG crack",), ("crack only",), ("nothing",)], "dossier_title string")
    got = _score(df, sc.Slot("dossier_title", False, ("AOG", "crack", "corrosion")))
    assert got[0] == 100.0 and abs(got[1] - 66.6667) < 1e-3 and got[2] == 0.0


def test_numeric_span_between_bounds(spark):
    df = spark.createDataFrame([(12000.0,), (18000.0,), (30000.0,)], "aircraft_flight_hours double")
    assert _score(df, sc.Slot("aircraft_flight_hours", False, ("24000", "12000", "span"))) == [0.0, 50.0, 100.0]


def _days_from_now(spark, days):
    return spark.createDataFrame([(AS_OF + dt.timedelta(days=d),) for d in days], "creation_time timestamp")


def test_date_span_reaching_into_the_past_is_reflected(spark):
    df = _days_from_now(spark, [-365, 7])
    assert _score(df, sc.Slot("creation_time", False, ("7", "-365", "span"))) == [100.0, 0.0]


def test_date_threshold_keeps_only_the_largest_tier(spark):
    df = spark.createDataFrame([(AS_OF + dt.timedelta(days=d),) for d in (5, 200)], "submit_time timestamp")
    assert _score(df, sc.Slot("submit_time", False, ("10", "50", "100"))) == [100.0, 0.0]


def _priority(spark, row, schema, slots):
    df = spark.createDataFrame([row], schema)
    return sc.score_entries(df, slots, AS_OF_MS).collect()[0]["score"]


def test_priority_combinations(spark):
    assert _priority(spark, (12,), "bump int", []) == 12
    urgency = sc.Slot("highest_message_urgency", False, ())
    airline = sc.Slot("operator_code_icao", False, ("QAE", "QMP"))
    assert _priority(spark, ("Critical", "QAE", 0), "highest_message_urgency string, operator_code_icao string, bump int",
                     [urgency, airline]) == 67
    assert _priority(spark, ("Critical", 15), "highest_message_urgency string, bump int", [urgency]) == 65
    flags = "customer_escalation boolean, internal_escalation boolean, parts_escalation boolean, bump int"
    assert _priority(spark, (True, True, False, 0), flags, [sc.Slot("Escalations", False, ())]) == 66
    created = (AS_OF - dt.timedelta(days=7), 0)
    assert _priority(spark, created, "creation_time timestamp, bump int",
                     [sc.Slot("creation_time", False, ("7", "-365", "span"))]) == 4


def test_linked_count_ignores_comments_from_the_case_itself(spark):
    logs = spark.createDataFrame(
        [("100000001", ["100000001.1700000000000.self", "100000001.1700000000001.self", "100000002.1700000000002.x"])],
        "dossier_id string, linked_comments array<string>")
    got = cm.linked_comment_counts(logs, cm.unnest_linked_comments(logs)).collect()
    assert [tuple(r) for r in got] == [("100000001", 1)]


def test_one_year_login_boundary(spark):
    year = dt.timedelta(days=365)
    reps = spark.createDataFrame(
        [("kept", MIDDAY - year), ("gone", MIDDAY - year - dt.timedelta(milliseconds=1)), ("never", None)],
        "user_id string, last_login timestamp")
    assert sorted(r.user_id for r in pp.prune_inactive_reps(reps, MIDDAY).collect()) == ["kept", "never"]


def test_saved_serials_read_by_leading_digits(spark):
    empty = {k: None for k in ("icao", "tr_status", "domain", "urgency", "aircraft", "engine", "hidden", "dossier_status")}
    reps = spark.createDataFrame(
        [("u1", {**empty, "msn": ["010"]}, None), ("u2", {**empty, "msn": ["1", "foo", "3"]}, None)],
        "user_id string, saved_filter struct<icao:array<string>,tr_status:array<string>,domain:array<string>,"
        "urgency:array<string>,aircraft:array<string>,engine:array<string>,hidden:array<string>,msn:array<string>,"
        "dossier_status:array<string>>, current_filter string")
    got = {r.user_id: r.msn_numbers for r in pp.restore_saved_filters(reps.drop("current_filter")).collect()}
    assert got == {"u1": [10], "u2": [1, None, 3]}


def test_filters_compare_as_multisets(spark):
    lists = ["icao", "tr_status", "domain", "urgency", "aircraft", "engine", "hidden", "msn", "dossier_status"]
    struct = "struct<" + ",".join(f"{k}:array<string>" for k in lists) + ">"
    blank = {k: [] for k in lists}
    reps = spark.createDataFrame(
        [("u1", {**blank, "icao": ["A", "A", "B"]}, {**blank, "icao": ["A", "B", "B"]}),
         ("u2", {**blank, "icao": None}, blank)],
        f"user_id string, saved_filter {struct}, current_filter {struct}")
    got = {r.user_id: r.changed for r in pp.changed_filters(reps).collect()}
    assert got == {"u1": True, "u2": False}


def test_escalation_cutoff_is_exclusive(spark):
    cutoff = MIDDAY - dt.timedelta(hours=24)
    log = spark.createDataFrame(
        [("e1", "D1", "Customer", "QAE", "u1", cutoff), ("e2", "D1", "Parts", "QAE", "u1",
                                                         cutoff + dt.timedelta(milliseconds=1))],
        "escalation_id string, dossier_id string, escalation_type string, operator_code string, user_id string, "
        "raised_at timestamp")
    assert [r.escalation_id for r in dg.recent_escalations(log, MIDDAY).collect()] == ["e2"]


def test_team_comment_groups_follow_first_appearance(spark):
    ts = int((MIDDAY - dt.timedelta(hours=1)).timestamp() * 1000)
    feed = [f"{ts}%*{d}%*u1%*Parts%*note {i}" for i, d in enumerate(["Z", "A", "Z", "M"])]
    teams = spark.createDataFrame([("T1", feed)], "team_id string, comments array<string>")
    got = sorted((r.group_order, r.dossier_id) for r in dg.recent_team_comments(teams, int(MIDDAY.timestamp() * 1000)).collect())
    assert got == [(1, "Z"), (2, "A"), (3, "M")]


def test_return_to_service_dates_in_labels(spark):
    labels = [
        "RTS: 26-SEP-2025", "RTS 26/sep/25", "RTS 26 SEP", "RTS 26SEP25 AOG",
        "RTS: 26-SEP-2000", "RTS 5 SEP 2025", "RTS 31-FEB-2025", "PARTS RTS 26-SEP-2025",
    ]
    df = spark.createDataFrame([(str(i), l) for i, l in enumerate(labels)], "dossier_id string, dossier_label string")
    got = {r.dossier_id: r.rts for r in ent.extract_rts_dates(df, 2026).collect()}
    sep = dt.date(2025, 9, 26)
    assert [got[str(i)] for i in range(len(labels))] == [sep, sep, dt.date(2026, 9, 26), dt.date(2026, 9, 26),
                                                         None, None, None, None]


def test_permanent_request_titles(spark):
    rows = [("External Requestor", "Request for RDAF"), ("External Requestor", "Permanent surface fix"),
            ("External Requestor", "RDAF request clarification"), ("Internal", "Request for RDAF")]
    df = spark.createDataFrame(rows, "from_partner_type string, message_title string")
    assert [r[0] for r in df.select(msg.permanent_request()).collect()] == [True, True, False, False]


def test_limitation_life(spark):
    target = AS_OF - dt.timedelta(days=91)
    rows = [("a", "N/A", target, None, None), ("b", "See below", target, None, None),
            ("c", "until next check", target, None, None), ("d", "6 months", target, None, None),
            ("e", "6 months or 400 FC", target, "1300", "1000")]
    df = spark.createDataFrame(rows, "approval_doc_id string, limitation_type string, target_date timestamp, "
                                     "total_flight_cycles string, component_flight_cycles string").withColumns(
        {"total_flight_hours": F.lit(None).cast("string"), "component_flight_hours": F.lit(None).cast("string")})
    got = {r.approval_doc_id: r.life for r in docs.limitation_life(df, "2026-05-14").collect()}
    assert got == {"a": 0, "b": -1, "c": -1, "d": 50, "e": 75}


def test_attachment_document_types(spark):
    rows = [(1, "SENT", "D1", "m1", "rdaf.pdf", None), (2, "SENT", "D1", "m1", "TD-1.pdf", None),
            (3, "SENT", "D1", "m2", "photo.jpg", None)]
    df = spark.createDataFrame(rows, "source_line long, message_status string, dossier_id string, message_id string, "
                                     "attachment_name string, message_submit_time timestamp")
    got = {r.message_id: r.document_type for r in docs.attachment_documents(df).collect()}
    assert got == {"m1": "RD-TD", "m2": ""}


def test_delivery_state_compares_with_the_latest_request(spark):
    def day(d):
        return dt.datetime(2026, 3, d)
    milestones = spark.createDataFrame(
        [("D1", True, day(10), True, day(10), True, day(9))],
        "dossier_id string, has_request boolean, latest_request timestamp, has_rdaf boolean, latest_rdaf timestamp, "
        "has_instruction boolean, latest_instruction timestamp")
    got = docs.delivery_state(milestones).collect()[0]
    assert (got.rdaf_state, got.instruction_state) == ("RDAF Delivered", "Instruction Not Delivered")


def test_amber_allowance_from_open_cases(spark):
    entries = spark.createDataFrame(
        [("A", "OPEN")] * 14 + [("B", "OPEN")] * 15 + [("C", "CLSD")], "operator_code_icao string, dossier_status string")
    operators = rollups.operator_dimension(entries)
    codes = spark.createDataFrame([("A",), ("B",), ("C",)], "icao string")
    got = {r.icao: r.ambers_allotted for r in rollups.operator_scorecard(operators, entries, codes).collect()}
    assert got == {"A": 0, "B": 1, "C": -1}


def test_case_counters_truncate_to_whole_numbers(spark):
    df = spark.createDataFrame(
        [(1234.9, 7, -1.5, None, 32, "32-11", [101, None])],
        "aircraft_flight_hours double, aircraft_flight_cycles int, component_flight_hours double, "
        "component_flight_cycles int, ata_chapter int, ata string, aircraft_msn array<int>")
    big = spark.createDataFrame([(3e10, None, None, None, None, "n/a", [])], df.schema)
    rows = ent.coerce_case_numbers(df.unionByName(big)).collect()
    assert (rows[0].aircraft_flight_hours, rows[0].component_flight_hours, rows[0].msn_text) == (1234, -1, ["101", None])
    assert rows[1].aircraft_flight_hours is None and rows[1].msn_text == []
    assert [r.ata for r in rows] == [3211, None]


def test_team_digest_html(spark):
    # Made-up team, rep and escalation rows for the test.
    teams = spark.createDataFrame(
        [("T1", "QAE", ["u1"], [f"{int((MIDDAY - dt.timedelta(hours=2)).timestamp() * 1000)}%*D9%*u1%*Parts%*a<b"]),
         ("T2", "QMP", [], [])],
        "team_id string, operator_code string, members array<string>, comments array<string>")
    log = spark.createDataFrame(
        [("D7-1-C", "D7", "Customer", "QAE", "u1", MIDDAY - dt.timedelta(hours=1))],
        "escalation_id string, dossier_id string, escalation_type string, operator_code string, user_id string, "
        "raised_at timestamp")
    reps = spark.createDataFrame([("u1", " Ann Lee ")], "user_id string, name string")
    got = {r.team_id: (r.subject, r.body) for r in dg.team_digests(teams, log, MIDDAY, reps=reps).collect()}
    assert got["T1"] == (
        "Escalation Report - QAE",
        dg.ESCALATION_LIST_OPEN + "<li> <i>Ann Lee</i> requested a(n) Customer escalation on <b> Dossier D7</b> </li>"
        + dg.ESCALATION_LIST_CLOSE + dg.COMMENT_TABLE_OPEN
        + "<tr><td><h2>D9</h2><ul><li>u1 (Parts): a&lt;b</li></ul></td></tr>" + dg.COMMENT_TABLE_CLOSE,
    )
    assert got["T2"] == ("Escalation Report - QMP", dg.ESCALATION_LIST_OPEN + dg.ESCALATION_LIST_CLOSE
                         + dg.COMMENT_TABLE_OPEN + dg.COMMENT_TABLE_CLOSE)
