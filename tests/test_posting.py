"""Queued comments reach the stored case logs once, also when a run stops half way or is repeated."""

from __future__ import annotations

import pytest

from aerocase.plans import edit_jobs
from aerocase.session import publish
from aerocase.sources import part_table

LOGS = "dossier_id string, comments array<string>, linked_comments array<string>"
POSTS = ("seq long, dossier_id string, ts_ms long, user_id string, code string, body string, is_linked boolean, "
         "targets array<string>")
# Made-up comments for the test: D1 tells D2 and an unknown case of its second one.
QUEUE = [
    (1, "D1", 1000, "u1", "Parts", "first", False, None),
    (2, "D1", 2000, "u1", "Parts", "second", True, ["D2", " D2 ", "D9", ""]),
    (3, "D2", 3000, "u2", "Technical", "third", None, None),
    (4, "D3", 4000, "u2", "Technical", "early", None, None),
]


def _logs(df):
    return {r.dossier_id: (r.comments, r.linked_comments, r.posted_seq) for r in df.collect()}


def test_each_comment_is_posted_once(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "logs")
    logs = spark.createDataFrame([("D1", ["old"], None), ("D2", None, ["kept"]), ("D4", ["a"], None), ("D4", ["b"], None), (None, ["c"], None)], LOGS)
    queue = spark.createDataFrame(QUEUE, POSTS)
    edit_jobs.post_once(spark, table, logs, queue.limit(0))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(part_table, "write_parts", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            edit_jobs.post_once(spark, table, logs, queue)

    expected = {
        "D1": (["old", "1000.u1.Parts.first", "2000.u1.Parts.second"], None, 2),
        "D2": (["3000.u2.Technical.third"], ["kept", "D1.2000.second", "D1.2000.second"], 3),
        "D4": (["b"], None, -1),
    }
    for _ in range(2):
        got = _logs(edit_jobs.post_once(spark, table, logs, queue))
        assert {k: (c, links or None, n) for k, (c, links, n) in got.items()} == expected

    # later a new case and a new comment arrive; the waiting comment follows its case
    more = spark.createDataFrame([*QUEUE, (5, "D1", 5000, "u1", "Parts", "last", None, None)], POSTS)
    got = _logs(edit_jobs.post_once(spark, table, logs.unionByName(spark.createDataFrame([("D3", None, None)], LOGS)), more))
    assert got["D3"][0] == ["4000.u2.Technical.early"] and got["D1"][0] == [*expected["D1"][0], "5000.u1.Parts.last"]
    assert got["D2"][2] == 3


def test_replay_posts_the_queue_once(spark, small, tmp_path):
    source = spark.read.parquet(f"{small}/case_logs.parquet")
    edit_jobs.replay_staged_actions(spark, small)
    table = edit_jobs.log_table(edit_jobs.CaseTables(spark, small))
    once = publish(spark, part_table.read_parts(spark, table), "posted_once")
    edit_jobs.replay_staged_actions(spark, small)
    again = part_table.read_parts(spark, table)
    assert again.exceptAll(once).count() == 0 and again.count() == source.dropna(subset="dossier_id").select("dossier_id").distinct().count()
    assert again.where("posted_seq >= 0").count() > 0
