"""Streamed digests equal the ones of a batch run at the end of each day, late events included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerocase.operators import comments as cm
from aerocase.operators import digest as dg
from aerocase.streaming import digests

TEAMS = "team_id string, operator_code string, members array<string>, comments array<string>"
LOG = "escalation_id string, dossier_id string, escalation_type string, operator_code string, user_id string, raised_at timestamp"
ACTIONS = "seq long, action_time timestamp, user_id string, kind string, dossier_id string, code string, body string"


def at(day, hour, minute=0):
    return dt.datetime(2026, 5, day, hour, minute)


def test_late_events_count_in_their_own_day(spark, tmp_path):
    # Made-up teams, escalations and comments for the test.
    teams = spark.createDataFrame([("T1", "AAA", ["u1", "u2", "u1"], None), ("T2", "BBB", ["u3"], None), ("T3", None, None, None)], TEAMS)
    reps = spark.createDataFrame([("u1", "Ann <A>"), ("u2", None), ("u3", "Bo")], "user_id string, name string")
    airlines = spark.createDataFrame([("D1", "AAA"), ("D2", "BBB"), ("D3", "AAA")], "dossier_id string, operator_code_icao string")
    log_days = [
        [("D1-1-C", "D1", "Customer", "AAA", "u1", at(1, 12)), ("D2-1-P", "D2", "Parts", "BBB", "u3", at(1, 13)),
         ("D9-1-P", "D9", "Parts", "BBB", "u9", at(1, 13)), ("D1-1-I", "D1", "Internal", None, "u2", None)],
        # the first of these is late, by less than is allowed
        [("D1-2-I", "D1", "Internal", "AAA", "u2", at(1, 11, 30)), ("D1-2-P", "D1", "Parts", "AAA", "u1", at(2, 12))],
        [("D1-3-C", "D1", "Customer", "AAA", "u1", at(5, 12))],
    ]
    action_days = [
        [(1, at(1, 10), "u1", "comment", "D1", "Parts", " ask u3 & co "), (2, at(1, 10), "u1", "comment", "D3", "Parts", "x"),
         (3, at(1, 11), "u2", "comment", "D1", "Technical", "y"), (4, at(1, 11), "u2", "comment", "D1", "Gossip", "z"),
         (5, at(1, 11), "u2", "comment_flag", "D1", "Parts", None), (6, at(1, 11), None, "comment", "D1", "Parts", "z")],
        [(7, at(2, 9), "u3", "comment", "D2", "Parts", "next day"), (8, at(2, 9), "u3", "comment", "D8", "Parts", "no case")],
        [(9, at(5, 11), "u3", "comment", "D2", "Parts", " last ")],
    ]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for log, actions in zip(log_days, action_days, strict=True):
        spark.createDataFrame(log, LOG).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        spark.createDataFrame(actions, ACTIONS).coalesce(1).write.mode("append").parquet(str(tmp_path / "actions"))
        streams = [spark.readStream.schema(s).parquet(str(tmp_path / n)) for n, s in (("log", LOG), ("actions", ACTIONS))]
        digests.start_digests(*streams, teams, reps, airlines, table, checkpoint, "4 hours").awaitTermination()
    got = {(r.team_id, r.report_time): (r.subject, r.body) for r in digests.read_digests(spark, table).collect()}

    expected = {}
    log = spark.createDataFrame(sum(log_days, []), LOG)
    actions = spark.createDataFrame(sum(action_days, []), ACTIONS)
    for day in (1, 2):
        now = at(day, 12)
        posts = cm.resolve_mentions(cm.comment_posts(actions.where(F.col("action_time") <= now)), reps, keys=("seq",))
        feed = cm.append_team_feed(teams, posts, airlines)
        batch = dg.team_digests(feed, log.where(F.col("raised_at") <= now), now.replace(tzinfo=dt.timezone.utc), reps=reps)
        expected |= {(r.team_id, now): (r.subject, r.body) for r in batch.collect()}
    assert got == expected
    first = got["T1", at(1, 12)][1]
    assert first.index("Internal") < first.index("Customer") and "ask Bo &amp; co" in first and "Gossip" not in first
