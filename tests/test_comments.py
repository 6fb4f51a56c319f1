"""Comment logs: odd items drop, and packing then unnesting is exact."""

from __future__ import annotations

import pytest

from aerocase.operators import comments as cm

# Made-up comment logs for the test; user ids and bodies are invented.
LOGS = [
    ("D1", [
        "1700000000000.u1.Parts.first. with dots",
        "2024-03-01T10:00:00Z.u2.Technical.iso time",
        "2024-03-01T10:00:00.250Z.u3.Technical.fractional seconds break the layout",
        "2024-03-01T05:00:00-05:00.u4.Customer Support.offset",
        "1700000000001.u5.Other.unknown code",
        "too.few",
        "",
        "  1700000000002 . u6 . Technical . \n padded\t ",
        "abc.u7.Parts.bad time",
    ]),
    ("D2", [""]),
    ("D3", []),
    ("D4", None),
]


def test_unnest_keeps_only_valid_items(spark):
    logs = spark.createDataFrame(LOGS, "dossier_id string, comments array<string>")
    got = sorted(tuple(r) for r in cm.unnest_case_comments(logs).collect())
    assert got == [
        ("D1", 0, 1700000000000, "u1", "Parts", "first. with dots"),
        ("D1", 1, 1709287200000, "u2", "Technical", "iso time"),
        ("D1", 3, 1709287200000, "u4", "Customer Support", "offset"),
        ("D1", 7, 1700000000002, "u6", "Technical", "padded"),
    ]


def test_pack_then_unnest_is_exact(spark):
    logs = spark.createDataFrame(LOGS, "dossier_id string, comments array<string>")
    long = cm.unnest_case_comments(logs)
    packed = cm.pack_comment_logs(long.repartition(4))
    again = cm.unnest_case_comments(packed)

    def seq(df):
        return sorted((r.dossier_id, r.ts_ms, r.author, r.code, r.body, r.pos) for r in df.collect())

    first = [(d, t, a, c, b) for d, t, a, c, b, _ in seq(long)]
    second = [(d, t, a, c, b) for d, t, a, c, b, _ in seq(again)]
    assert first == second


def test_linked_sources_over_nine_characters_drop(spark):
    logs = spark.createDataFrame(
        [("D1", ["123456789.1700000000000.ok", "1234567890.1700000000000.too long", ".1700000000000.empty"])],
        "dossier_id string, linked_comments array<string>",
    )
    got = [(r.pos, r.source_dossier_id) for r in cm.unnest_linked_comments(logs).collect()]
    assert got == [(0, "123456789")]


def test_team_feed_bodies_keep_separators(spark):
    teams = spark.createDataFrame(
        [("T1", ["1700000000000%*D1%*u1%*Parts%*a %* b", "1700000000000%*D1%*u1%*Parts"])],
        "team_id string, comments array<string>",
    )
    got = [(r.pos, r.body) for r in cm.unnest_team_comments(teams).collect()]
    assert got == [(0, "a %* b")]


@pytest.mark.parametrize("others", [0, 5000])
def test_mentions_resolve_alike_in_any_directory(spark, others):
    # Made-up users and comment bodies for the test.
    users = [("u1000001", "Ann Lee"), ("u1000002", None), ("u1000003", "Bo Ma"), ("", "Nobody"), (None, "Nobody")]
    users = spark.createDataFrame(users + [(f"v{i:07d}", "Other") for i in range(others)], "user_id string, name string")
    comments = spark.createDataFrame(
        [("D1", 0, "cc @u1000001 and @u1000002."), ("D1", 1, None), ("D2", 0, "u1000003, u1000009"),
         ("D2", 1, "ask xu1000001y now, u1000001"), ("D3", 0, "")],
        "dossier_id string, pos int, body string")
    expected = {("D1", 0, "cc @Ann Lee and @u1000002."), ("D1", 1, None), ("D2", 0, "Bo Ma, u1000009"),
                ("D2", 1, "ask xAnn Leey now, Ann Lee"), ("D3", 0, "")}
    assert {tuple(r) for r in cm.resolve_mentions(comments, users).collect()} == expected


def test_pattern_and_pieces_find_the_same_mentions(spark, monkeypatch):
    # Made-up ids for the test: some begin or end with others, overlap or hold signs of patterns.
    users = spark.createDataFrame([("ab", "1"), ("abc", "2"), ("bca", "3"), ("a.c", "4"), ("x|", "5"), ("\\d", "6"), ("é😀", "7"), ("ab", "8")],
                                  "user_id string, name string")
    texts = ["abca", "xabc", "a.c aXc", "x|x", "\\d 7", "é😀é", "ab\nabc", "nobody", "", None, "abab" * 5000]
    comments = spark.createDataFrame([("D", i, x) for i, x in enumerate(texts)], "dossier_id string, pos int, body string")
    by_pattern = {tuple(r) for r in cm.resolve_mentions(comments, users).collect()}
    monkeypatch.setattr(cm, "PATTERN_CHARS", 0)
    assert {tuple(r) for r in cm.resolve_mentions(comments, users).collect()} == by_pattern
    assert {("D", 0, "1ca"), ("D", 2, "4 aXc"), ("D", 3, "5x"), ("D", 4, "6 7"), ("D", 5, "7é"), ("D", 7, "nobody")} <= by_pattern


def test_times_of_team_comments(spark):
    # Made-up comment items for the test: one instant in every accepted form.
    times = ["2026-05-14T10:00:00.123Z", "2026-05-14T12:00:00+0200", "2026-05-14T12:00:00+02", "\t2026-05-14T10:00Z ",
             "\u00a01778752800000\n", "2026-05-14T10:00:00", "2026-05-14", "2026-05-14T25:00", "soon"]
    teams = spark.createDataFrame([("T1", [f"{t}%*D1%*u1%*Parts%*b" for t in times])], "team_id string, comments array<string>")
    ten = 1778752800000
    got = {r.pos: r.ts_ms for r in cm.unnest_team_comments(teams).collect()}
    assert got == {0: ten + 123, 1: ten, 2: ten, 3: ten, 4: ten, 5: ten, 6: ten - 36_000_000}
