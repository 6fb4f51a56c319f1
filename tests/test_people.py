"""Favourites, comment-flag toggles and team membership."""

from __future__ import annotations

from aerocase.operators import people as pp

REPS = "user_id string, operator_code string, post_comment_flag boolean, favorites array<string>"
ACTIONS = "seq long, user_id string, kind string, dossier_id string"


def _reps(spark):
    return spark.createDataFrame(
        [("u1", "QAE", None, ["D1", None, "D2"]), ("u2", "QAE", True, None), ("u3", None, False, ["D1", "D1"])], REPS)


def test_add_favorites_is_an_ordered_set_union_and_idempotent(spark):
    adds = spark.createDataFrame(
        [(2, "u1", "favorite_add", "D3"), (1, "u1", "favorite_add", "D2"), (3, "u2", "favorite_add", "D9")], ACTIONS)
    once = pp.add_favorites(_reps(spark), adds)
    twice = pp.add_favorites(once, adds)
    got = {r.user_id: r.favorites for r in once.collect()}
    assert got == {"u1": ["D1", "D2", "D3"], "u2": ["D9"], "u3": ["D1"]}
    assert {r.user_id: r.favorites for r in twice.collect()} == got


def test_remove_favorites_keeps_order_and_repeats(spark):
    removals = spark.createDataFrame([(1, "u1", "favorite_remove", "D1"), (2, "u3", "favorite_remove", "D7")], ACTIONS)
    got = {r.user_id: r.favorites for r in pp.remove_favorites(_reps(spark), removals).collect()}
    assert got == {"u1": [None, "D2"], "u2": [], "u3": ["D1", "D1"]}


def test_comment_flag_toggles_map_null_to_false_first(spark):
    toggles = spark.createDataFrame(
        [(1, "u1", "comment_flag", None), (2, "u1", "comment_flag", None), (3, "u2", "comment_flag", None)], ACTIONS)
    got = {r.user_id: r.post_comment_flag for r in pp.set_comment_flags(_reps(spark), toggles).collect()}
    # u1: NULL -> false -> true; u2: true -> false; u3 untouched.
    assert got == {"u1": True, "u2": False, "u3": False}


def test_team_members_are_sorted_reps_of_the_airline(spark):
    teams = spark.createDataFrame([("T1", "QAE", ["stale"]), ("T2", None, ["u3"])],
                                  "team_id string, operator_code string, members array<string>")
    got = {r.team_id: r.members for r in pp.team_members(teams, _reps(spark)).collect()}
    assert got == {"T1": ["u1", "u2"], "T2": []}
