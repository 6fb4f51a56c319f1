"""Chains with loops, and team activity counted from a stream that stops and resumes."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from aerocase.operators import similar
from aerocase.operators.chains import follow_chains
from aerocase.streaming import activity


def test_chains_and_loops(spark):
    # a-b-c ends; d-e leads into the loop f-g-h; i names itself; j stands alone; k and l close on each other; m is long
    links = {"a": "b", "b": "c", "c": None, "d": "e", "e": "f", "f": "g", "g": "h", "h": "f", "i": "i", "j": None, "k": "l", "l": "k"}
    links |= {f"m{k:03}": f"m{k + 1:03}" for k in range(100)} | {"m100": None}
    found = {r.id: (r.last, r.length, r.loops) for r in follow_chains(spark, spark.createDataFrame(list(links.items()), "id string, next string")).collect()}
    assert found.keys() == links.keys()
    expected = {"a": ("c", 3, False), "c": ("c", 1, False), "d": ("h", 5, True), "e": ("h", 4, True), "f": ("h", 3, True), "g": ("f", 3, True),
                "i": ("i", 1, True), "j": ("j", 1, False), "k": ("l", 2, True), "m000": ("m100", 101, False)}
    assert {k: found[k] for k in expected} == expected


def test_late_actions_count_after_a_stop(spark, tmp_path):
    # Made-up rep actions in two files; the second one brings a late action of the first hour.
    schema = "seq long, action_time timestamp, user_id string, kind string"
    at = lambda hour, minute: dt.datetime(2026, 5, 1, hour, minute)
    first = [(1, at(9, 0), "u1", "comment"), (2, at(9, 59), "u2", "escalate"), (3, at(10, 0), "u1", "comment_flag"), (4, at(9, 1), "nobody", "comment")]
    source, table, checkpoint = (str(tmp_path / name) for name in ("actions", "table", "checkpoint"))
    members = spark.createDataFrame([("T1", ["u1", "u2", "u2"]), ("T2", ["u1"]), ("T3", [])], "team_id string, members array<string>")
    for rows in (first, [(5, at(9, 30), "u1", "comment")], []):
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        activity.start_activity(spark.readStream.schema(schema).parquet(source), table, checkpoint).awaitTermination()
    got = {(r.team_id, r.hour.hour): (r.comments, r.escalations, r.actions, r.last_action) for r in activity.team_activity(spark, table, members).collect()}
    assert got == {
        ("T1", 9): (2, 1, 3, at(9, 59)), ("T1", 10): (0, 0, 1, at(10, 0)), ("T2", 9): (2, 0, 2, at(9, 30)), ("T2", 10): (0, 0, 1, at(10, 0)),
    }


def test_most_similar_in_many_blocks(spark, monkeypatch):
    # Made-up word sets over few words, so that most pairs share some and many are equally similar.
    monkeypatch.setattr(similar, "BLOCK_ROWS", 16)
    sets = [sorted({f"w{(i * j * j + j) % 13}" for j in range(1, 2 + i % 6)}) for i in range(120)]
    asked = [(i % 2, f"a{i}", words) for i, words in enumerate(sets[:60])] + [(None, "none", ["w1"]), (0, "alone", ["x"])]
    known = [(i % 2, words, i % 5 or None, f"k{i}") for i, words in enumerate(sets[60:])] + [(None, ["w1"], 9, "none")]
    expected = set()
    for group, form, words in asked:
        alike = lambda other: len({*words} & {*other}) / len({*words, *other})
        best = sorted((-alike(w), -(at or 0), name) for g, w, at, name in known if g == group is not None and alike(w))
        expected |= {(form, rank, name, -similarity) for rank, (similarity, _, name) in enumerate(best[:3], 1)}
    asked = spark.createDataFrame(asked, "topic int, form string, words array<string>")
    known = spark.createDataFrame(known, "topic int, words array<string>, at int, name string")
    found = similar.most_similar(asked, known, "topic", [("at", "descending"), ("name", "ascending")])
    assert {(r.form, r.rank, r.name, r.similarity) for r in found.collect()} == expected


def test_a_block_gives_only_its_best_pairs():
    # Made-up word sets that all share a word, so that each of 250,000 pairs is similar.
    names = [f"{i:03}" for i in range(500)]
    words = [["common", name] for name in names]
    compare = similar._compare([("name", "ascending")], 3)
    found = compare(pa.table({"form": names, "words": words}), pa.table({"name": names, "words": words}))
    assert found.num_rows == 1500
    assert found.slice(1497).to_pydict() == {"form": ["499"] * 3, "name": ["499", "000", "001"], "similarity": [1, 1 / 3, 1 / 3]}
