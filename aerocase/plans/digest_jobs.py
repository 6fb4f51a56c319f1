"""Daily team digest jobs, on the midday reporting clock."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from aerocase.operators import digest as dg
from aerocase.operators.entries import alias_operator_codes
from aerocase.plans.people_jobs import REP_CLOCK
from aerocase.plans.reference_views import COMMENT_LOGS
from aerocase.plans.tables import CaseTables
from aerocase.session import shared_dir
from aerocase.streaming import digests


def team_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Escalations raised by the members of each team."""
    t = CaseTables(spark, root, REP_CLOCK)
    return dg.team_escalations(t.table("teams"), t.table("escalation_log"))


def recent_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Escalations raised in the 24 hours before the report time."""
    t = CaseTables(spark, root, REP_CLOCK)
    return dg.recent_escalations(t.table("escalation_log"), t.as_of)


def recent_team_comments(spark: SparkSession, root: str) -> DataFrame:
    """Each team's comments of the last 24 hours, grouped by case in order of appearance."""
    t = CaseTables(spark, root, REP_CLOCK)
    return dg.recent_team_comments(t.table("teams"), t.as_of_ms)


def team_digests(spark: SparkSession, root: str) -> DataFrame:
    """Daily report per team: subject and HTML body; quiet teams get empty shells."""
    t = CaseTables(spark, root, REP_CLOCK)
    return dg.team_digests(t.table("teams"), t.table("escalation_log"), t.as_of, reps=t.table("reps"))


def watchlist_activity(spark: SparkSession, root: str) -> DataFrame:
    """Rep actions of the last 24 hours on cases a team watches."""
    t = CaseTables(spark, root, REP_CLOCK)
    return dg.watchlist_activity(t.table("teams"), t.table("user_actions"), t.as_of)


def stream_team_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each team's digest of every finished day, from the streams of escalations and comments; resumes where it stopped."""
    t = CaseTables(spark, root, REP_CLOCK)
    base = f"{shared_dir(spark)}/streams/team_digests-{hashlib.sha256(t.root.encode()).hexdigest()[:16]}"

    def stream(name: str) -> DataFrame:
        arriving = spark.readStream.schema(t.table(name).schema).option("pathGlobFilter", f"{name}*.parquet")
        return arriving.parquet(t.root)

    airlines = alias_operator_codes(t.current).select("dossier_id", "operator_code_icao")
    digests.start_digests(stream("escalation_log"), stream("user_actions"), t.table("teams"), t.table("reps"), airlines,
                          f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return digests.read_digests(spark, f"{base}/table")


# Escalations by team members in DuckDB SQL, to check the job against.
TEAM_ESCALATIONS_SQL = """
WITH members AS (SELECT DISTINCT team_id, unnest(members) AS user_id FROM teams)
SELECT m.team_id, e.escalation_id, coalesce(e.dossier_id, '') AS dossier_id,
       coalesce(e.escalation_type, '') AS escalation_type, coalesce(e.operator_code, '') AS operator_code,
       coalesce(e.user_id, '') AS user_id, e.raised_at
FROM escalation_log e JOIN members m ON e.user_id = m.user_id
"""

# Escalations of the 24 hours before the midday clock in DuckDB SQL.
RECENT_ESCALATIONS_SQL = """
SELECT escalation_id, dossier_id, escalation_type, operator_code, user_id, raised_at
FROM escalation_log
WHERE raised_at > TIMESTAMPTZ '2026-05-14 12:00:00+00' - INTERVAL 24 HOUR
"""

# Rep actions of the last 24 hours on watched cases, per team, in DuckDB SQL.
WATCHLIST_ACTIVITY_SQL = """
WITH watched AS (SELECT DISTINCT team_id, unnest(watch_list) AS dossier_id FROM teams)
SELECT w.team_id, a.seq, a.dossier_id, a.kind
FROM user_actions a JOIN watched w ON w.dossier_id = a.dossier_id
WHERE a.action_time > TIMESTAMPTZ '2026-05-14 12:00:00+00' - INTERVAL 24 HOUR
"""

# Team comments of the last 24 hours grouped by case in order of first appearance, in DuckDB SQL.
RECENT_TEAM_COMMENTS_SQL = f"""WITH {COMMENT_LOGS}, kept AS (
    SELECT * FROM team_comments_long
    WHERE ts_ms > epoch_ms(TIMESTAMPTZ '2026-05-14 12:00:00+00') - 86400000
), grouped AS (
    SELECT team_id, dossier_id, min(pos) AS first_pos,
           list(author || ' (' || code || '): ' || body ORDER BY pos) AS lines
    FROM kept GROUP BY team_id, dossier_id
)
SELECT team_id, dossier_id, CAST(row_number() OVER (PARTITION BY team_id ORDER BY first_pos) AS INTEGER) AS group_order,
       lines
FROM grouped"""
