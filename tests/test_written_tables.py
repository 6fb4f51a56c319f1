"""Tables that jobs write can be read again by name and hold all their columns."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from aerocase.operators import lifecycle as lc
from aerocase.plans import comment_jobs, edit_jobs, quality_jobs
from aerocase.session import publish, read_published


@pytest.mark.parametrize(
    ("job", "table", "columns"),
    [
        (comment_jobs.append_case_comments, "case_logs", {"comments", "linked_comments", "last_parts"}),
        (comment_jobs.fan_out_linked_comments, "case_logs", {"comments", "linked_comments"}),
        (comment_jobs.append_team_feed, "teams", {"team_name", "operator_code", "members", "comments", "watch_list"}),
        (edit_jobs.delete_cases, "case_entries", {"dossier_title", "dossier_status", "rts", "msn_rts"}),
    ],
)
def test_written_table_has_all_columns(spark, small, job, table, columns):
    result = job(spark, small)
    written = read_published(spark, table)
    assert columns <= set(written.columns)
    assert written.count() == result.count()


def test_newest_snapshot_is_read(spark):
    assert read_published(spark, "never_written") is None
    for n in (3, 5):
        publish(spark, spark.range(n), "counted_rows")
    assert read_published(spark, "counted_rows").count() == 5


def test_closed_escalations_are_reset(spark, small):
    edit_jobs.clear_escalations(spark, small)
    entries = read_published(spark, "case_entries").toPandas().set_index("dossier_id")
    actions = pd.read_parquet(f"{small}/user_actions.parquet")
    edits = pd.read_parquet(f"{small}/case_edits.parquet")
    ended = actions[actions.kind.isin(["close_escalation", "undo_escalation"]) & (actions.escalation_type == "Customer")]
    raised = set(edits[edits.customer.eq(True)].dossier_id) & set(entries.index)
    assert set(entries.index[entries.customer_escalation]) == raised - set(ended.dossier_id)


def test_lifecycle_counts_each_log_entry_once(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    actions = spark.createDataFrame(
        [(2, "D1", day(2), "close_escalation", "Customer"), (3, "D2", day(3), "comment", None)],
        "seq long, dossier_id string, action_time timestamp, kind string, escalation_type string",
    )
    edits = spark.createDataFrame(
        [(1, "D1", day(1), "At Customer", True, True, None), (4, "D3", day(4), "Completed", None, None, None)],
        "seq long, dossier_id string, edited_at timestamp, tr_status string, customer boolean, internal boolean, parts boolean",
    )
    got = {r.dossier_id: (r.lifecycle_state, r.open_escalations, r.events)
           for r in lc.case_lifecycle_state(lc.case_events(actions, edits)).collect()}
    assert got == {"D1": ("escalated", 1, 2), "D2": ("in_work", 0, 1), "D3": ("completed", 0, 1)}


def test_stream_job_resumes(spark, small):
    first = quality_jobs.stream_dossier_upsert(spark, small)
    again = quality_jobs.stream_dossier_upsert(spark, small)
    assert first.inputFiles() == again.inputFiles()
