"""Reps, teams and saved dashboard filters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INACTIVE_AFTER = timedelta(days=365)
FILTER_LISTS = ["icao", "tr_status", "domain", "urgency", "aircraft", "engine", "hidden", "msn", "dossier_status"]



def _empty():
    return F.array().cast("array<string>")


def prune_inactive_reps(reps: DataFrame, as_of) -> DataFrame:
    """Reps without a login in the last 365 days removed; NULL and future logins stay."""
    cutoff = F.lit(as_of - INACTIVE_AFTER).cast("timestamp")
    return reps.where(F.col("last_login").isNull() | (F.col("last_login") >= cutoff))


def _requests(actions: DataFrame, kind: str) -> DataFrame:
    return actions.where((F.col("kind") == kind) & F.col("dossier_id").isNotNull())


def add_favorites(reps: DataFrame, additions: DataFrame) -> DataFrame:
    """Ordered set union: existing ids first (NULLs dropped), then new ones by ``seq``."""
    added = additions.groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("seq", "dossier_id"))), lambda x: x["dossier_id"]).alias("_add")
    )
    old = F.filter(F.coalesce(F.col("favorites"), _empty()), lambda x: x.isNotNull())
    merged = F.array_distinct(F.concat(old, F.coalesce(F.col("_add"), _empty())))
    return reps.join(added, "user_id", "left").withColumn("favorites", merged).drop("_add")


def remove_favorites(reps: DataFrame, removals: DataFrame) -> DataFrame:
    """Removed ids taken out, other elements (repeats included) keep their order."""
    removed = removals.groupBy("user_id").agg(F.collect_set("dossier_id").alias("_rm"))
    old = F.coalesce(F.col("favorites"), _empty())
    kept = F.filter(old, lambda x: ~F.coalesce(F.array_contains(F.coalesce(F.col("_rm"), _empty()), x), F.lit(False)))
    return reps.join(removed, "user_id", "left").withColumn("favorites", kept).drop("_rm")


def favorite_ids(reps: DataFrame, user_id: str) -> DataFrame:
    """Distinct favourite case ids of one rep."""
    return (
        reps.where(F.col("user_id") == user_id)
        .select(F.explode(F.col("favorites")).alias("dossier_id"))
        .where(F.col("dossier_id").isNotNull())
        .distinct()
    )


def flag_favorites(entries: DataFrame, reps: DataFrame, user_id: str) -> DataFrame:
    """``is_favorite`` for every entry: in the rep's list or not, never NULL."""
    favs = favorite_ids(reps, user_id).withColumn("_fav", F.lit(True))
    return entries.join(favs, "dossier_id", "left").withColumn(
        "is_favorite", F.coalesce(F.col("_fav"), F.lit(False))
    ).drop("_fav")


def favorite_cases(entries: DataFrame, reps: DataFrame, user_id: str) -> DataFrame:
    """Only the rep's favourite entries, each once."""
    return entries.join(favorite_ids(reps, user_id), "dossier_id", "left_semi")


def team_members(teams: DataFrame, reps: DataFrame) -> DataFrame:
    """Per team, the ids of reps with the same airline code, ascending; ``[]`` if none."""
    members = (
        reps.where(F.col("operator_code").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("operator_code"))
        .agg(F.array_sort(F.collect_list("user_id")).alias("_members"))
    )
    j = teams.join(members, "operator_code", "left")
    return j.withColumn("members", F.coalesce(F.col("_members"), _empty())).drop("_members")


def set_comment_flags(reps: DataFrame, toggles: DataFrame) -> DataFrame:
    """Apply each rep's flag toggles in order: NULL becomes false, otherwise negated.

    After the first toggle the flag alternates, so ``k`` toggles give:
    the start value mapped once, then ``k - 1`` negations.
    """
    counts = toggles.groupBy("user_id").agg(F.count(F.lit(1)).alias("_k"))
    j = reps.join(counts, "user_id", "left")
    first = F.when(F.col("post_comment_flag").isNull(), F.lit(False)).otherwise(~F.col("post_comment_flag"))
    after = F.when((F.col("_k") - 1) % 2 == 0, first).otherwise(~first)
    return j.withColumn(
        "post_comment_flag", F.when(F.col("_k").isNull(), F.col("post_comment_flag")).otherwise(after)
    ).drop("_k")


def restore_saved_filters(reps: DataFrame, column: str = "saved_filter") -> DataFrame:
    """Each saved filter list with NULL as ``[]``, plus serials as numbers by leading digits."""
    f = F.col(column)
    lists = {name: F.coalesce(f[name], _empty()) for name in FILTER_LISTS}
    msn_numbers = F.transform(
        lists["msn"], lambda x: F.nullif(F.regexp_extract(x, r"^([0-9]+)", 1), F.lit("")).try_cast("int")
    )
    return reps.select("user_id", *[c.alias(n) for n, c in lists.items()], msn_numbers.alias("msn_numbers"))


def changed_filters(reps: DataFrame, saved: str = "saved_filter", current: str = "current_filter") -> DataFrame:
    """Whether any of the nine lists differs between saved and current, as a multiset."""
    def norm(struct_col: str, name: str):
        return F.array_sort(F.coalesce(F.col(struct_col)[name], _empty()))

    differs = F.lit(False)
    for name in FILTER_LISTS:
        differs = differs | ~norm(saved, name).eqNullSafe(norm(current, name))
    return reps.select("user_id", differs.alias("changed"))
