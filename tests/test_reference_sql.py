"""Each job equals its DuckDB statement over the same tables, row for row."""

from __future__ import annotations

import os

import pytest

from aerocase.plans import (
    case_jobs,
    comment_jobs,
    edit_jobs,
    follow_up_jobs,
    message_jobs,
    quality_jobs,
)
from tests.frames import diff, duckdb_over, duckdb_rows, spark_rows

# Run-time lineage that no second engine can reproduce.
OPEN_COLUMNS = {"_ingested_at"}


@pytest.fixture(scope="module")
def duck(medium):
    con = duckdb_over(medium)
    yield con
    con.close()


# Statements that turn instants into days or text; they must not depend on the SQL session's clock.
ZONED_CASES = [
    (case_jobs.ingest_dossier_feed, case_jobs.INGEST_DOSSIER_FEED_SQL),
    (case_jobs.latest_case_action, case_jobs.LATEST_CASE_ACTION_SQL),
    (edit_jobs.apply_case_edits, edit_jobs.APPLY_CASE_EDITS_SQL),
    (message_jobs.limitation_life, message_jobs.LIMITATION_LIFE_SQL),
    (quality_jobs.reconcile_dossier_snapshots, quality_jobs.RECONCILE_DOSSIER_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("job,sql", ZONED_CASES, ids=[job.__name__ for job, _ in ZONED_CASES])
def test_statement_ignores_the_session_clock(spark, medium, job, sql):
    con = duckdb_over(medium, zone="Pacific/Kiritimati")
    df = job(spark, medium)
    columns = [c for c in df.columns if c not in OPEN_COLUMNS]
    problem = diff(spark_rows(df, columns), duckdb_rows(con, sql, columns))
    con.close()
    assert not problem, problem


# Statements most exposed to NULLs, repeats and repeated keys, also run on the odd tables when they are present.
ODD_CASES = [
    (follow_up_jobs.answer_chains, follow_up_jobs.ANSWER_CHAINS_SQL),
    (follow_up_jobs.daily_backlog, follow_up_jobs.DAILY_BACKLOG_SQL),
    (follow_up_jobs.dangling_references, follow_up_jobs.DANGLING_REFERENCES_SQL),
    (follow_up_jobs.visibility_audit, follow_up_jobs.VISIBILITY_AUDIT_SQL),
    (follow_up_jobs.similar_solved_cases, follow_up_jobs.SIMILAR_SOLVED_CASES_SQL),
    (case_jobs.ingest_dossier_feed, case_jobs.INGEST_DOSSIER_FEED_SQL),
    (case_jobs.current_dossiers, case_jobs.CURRENT_DOSSIERS_SQL),
    (message_jobs.dedupe_messages, message_jobs.DEDUPE_MESSAGES_SQL),
    (message_jobs.latest_milestones, message_jobs.LATEST_MILESTONES_SQL),
    (message_jobs.limitation_life, message_jobs.LIMITATION_LIFE_SQL),
    (comment_jobs.case_comments_long, comment_jobs.CASE_COMMENTS_LONG_SQL),
    (comment_jobs.append_team_feed, comment_jobs.APPEND_TEAM_FEED_SQL),
    (edit_jobs.apply_case_edits, edit_jobs.APPLY_CASE_EDITS_SQL),
    (edit_jobs.propagate_rts, edit_jobs.PROPAGATE_RTS_SQL),
    (quality_jobs.diff_summary, quality_jobs.DIFF_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[job.__name__ for job, _ in ODD_CASES])
def test_statement_holds_on_odd_tables(spark, data_dir, job, sql):
    odd = f"{data_dir}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    con = duckdb_over(odd)
    df = job(spark, odd)
    columns = [c for c in df.columns if c not in OPEN_COLUMNS]
    problem = diff(spark_rows(df, columns), duckdb_rows(con, sql, columns))
    con.close()
    assert not problem, problem
