"""Jobs over reps, teams and saved dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import people as pp
from aerocase.plans.reference_views import TYPED_DOSSIERS
from aerocase.plans.tables import CaseTables
from aerocase.session import publish

# Reps and digests run on the midday clock.
REP_CLOCK = "2026-05-14T12:00:00Z"
DEFAULT_USER = "u1000001"


def prune_inactive_reps(spark: SparkSession, root: str, as_of: str = REP_CLOCK) -> DataFrame:
    """Publish the rep table without reps inactive for more than a year."""
    t = CaseTables(spark, root, as_of)
    kept = publish(spark, pp.prune_inactive_reps(t.table("reps"), t.as_of), "reps")
    return kept.select("user_id", "last_login")


def _actions(t: CaseTables, kind: str) -> DataFrame:
    return t.table("user_actions").where((F.col("kind") == kind) & F.col("dossier_id").isNotNull())


def add_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Publish the rep table with favourite additions applied as an ordered set union."""
    t = CaseTables(spark, root)
    reps = pp.add_favorites(t.table("reps"), _actions(t, "favorite_add"))
    return publish(spark, reps, "reps").select("user_id", "favorites")


def remove_favorites(spark: SparkSession, root: str) -> DataFrame:
    """Publish the rep table with favourite removals applied, order kept."""
    t = CaseTables(spark, root)
    reps = pp.remove_favorites(t.table("reps"), _actions(t, "favorite_remove"))
    return publish(spark, reps, "reps").select("user_id", "favorites")


def flag_favorites(spark: SparkSession, root: str, user_id: str = DEFAULT_USER) -> DataFrame:
    """Whether each current case is a favourite of one rep."""
    t = CaseTables(spark, root)
    return pp.flag_favorites(t.current.select("dossier_id"), t.table("reps"), user_id)


def favorite_cases(spark: SparkSession, root: str, user_id: str = DEFAULT_USER) -> DataFrame:
    """The current cases one rep has marked as favourites."""
    t = CaseTables(spark, root)
    return pp.favorite_cases(t.current.select("dossier_id", "dossier_status"), t.table("reps"), user_id)


def team_members(spark: SparkSession, root: str) -> DataFrame:
    """Publish teams with member lists recomputed from the reps of each airline."""
    t = CaseTables(spark, root)
    teams = pp.team_members(t.table("teams"), t.table("reps"))
    return publish(spark, teams, "teams").select("team_id", "members")


def set_comment_flags(spark: SparkSession, root: str) -> DataFrame:
    """Publish reps with their posted-comment flag toggled once per request."""
    t = CaseTables(spark, root)
    toggles = t.table("user_actions").where(F.col("kind") == "comment_flag")
    reps = pp.set_comment_flags(t.table("reps"), toggles)
    return publish(spark, reps, "reps").select("user_id", "post_comment_flag")


def restore_saved_filters(spark: SparkSession, root: str) -> DataFrame:
    """Each rep's saved dashboard filter, restored with empty lists and numeric serials."""
    t = CaseTables(spark, root)
    return pp.restore_saved_filters(t.table("reps"))


def changed_filters(spark: SparkSession, root: str) -> DataFrame:
    """Which reps' current dashboard filter differs from the saved one."""
    t = CaseTables(spark, root)
    return pp.changed_filters(t.table("reps"))


# Reps kept by the one-year login rule on the midday clock, in DuckDB SQL.
PRUNE_INACTIVE_REPS_SQL = """
SELECT user_id, last_login
FROM reps
WHERE last_login IS NULL OR last_login >= TIMESTAMPTZ '2026-05-14 12:00:00+00' - INTERVAL 365 DAY
"""

# Favourite lists after removals, in DuckDB SQL.
REMOVE_FAVORITES_SQL = """
WITH removed AS (
    SELECT user_id, list(DISTINCT dossier_id) AS ids
    FROM user_actions WHERE kind = 'favorite_remove' AND dossier_id IS NOT NULL
    GROUP BY user_id
)
SELECT r.user_id,
       list_filter(coalesce(r.favorites, []), lambda x: x IS NULL OR NOT list_contains(coalesce(d.ids, []), x))
           AS favorites
FROM reps r LEFT JOIN removed d ON d.user_id = r.user_id
"""

# Favourite lists after additions as an ordered set union, in DuckDB SQL.
ADD_FAVORITES_SQL = """
WITH items AS (
    SELECT user_id, unnest(favorites) AS id, unnest(generate_series(1, len(favorites))) AS pos, 0 AS part
    FROM reps
    UNION ALL
    SELECT user_id, dossier_id, seq, 1
    FROM user_actions WHERE kind = 'favorite_add' AND dossier_id IS NOT NULL
), firsts AS (
    SELECT user_id, id, min((part, pos)) AS o FROM items WHERE id IS NOT NULL GROUP BY user_id, id
)
SELECT r.user_id, coalesce(list(f.id ORDER BY f.o) FILTER (WHERE f.id IS NOT NULL), []) AS favorites
FROM reps r LEFT JOIN firsts f ON f.user_id = r.user_id
GROUP BY r.user_id
"""

# Posted-comment flags after all toggles: only the parity of the count matters.
SET_COMMENT_FLAGS_SQL = """
WITH toggles AS (
    SELECT user_id, count(*) AS n FROM user_actions WHERE kind = 'comment_flag' GROUP BY user_id
)
SELECT r.user_id,
       CASE WHEN t.n IS NULL THEN r.post_comment_flag
            WHEN r.post_comment_flag IS NULL OR r.post_comment_flag THEN t.n % 2 = 0
            ELSE t.n % 2 = 1 END AS post_comment_flag
FROM reps r LEFT JOIN toggles t ON t.user_id = r.user_id
"""

# Team member lists recomputed from reps of the same airline, in DuckDB SQL.
TEAM_MEMBERS_SQL = """
SELECT t.team_id,
       coalesce(list_sort(list(r.user_id) FILTER (WHERE r.user_id IS NOT NULL)), []) AS members
FROM teams t LEFT JOIN reps r ON r.operator_code = t.operator_code
GROUP BY t.team_id
"""

# Whether each current case is a favourite of rep u1000001, in DuckDB SQL.
FLAG_FAVORITES_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT c.dossier_id,
       coalesce(list_contains((SELECT any_value(favorites) FROM reps WHERE user_id = 'u1000001'), c.dossier_id), false)
           AS is_favorite
FROM current_dossiers c"""

# The current cases rep u1000001 marked as favourites, in DuckDB SQL.
FAVORITE_CASES_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id, dossier_status FROM current_dossiers
WHERE dossier_id IN (SELECT unnest(favorites) FROM reps WHERE user_id = 'u1000001')"""

# Saved dashboard filters with empty lists for missing ones and numeric serials, in DuckDB SQL.
RESTORE_SAVED_FILTERS_SQL = """
SELECT user_id,
       coalesce(saved_filter.icao, []) AS icao, coalesce(saved_filter.tr_status, []) AS tr_status,
       coalesce(saved_filter.domain, []) AS domain, coalesce(saved_filter.urgency, []) AS urgency,
       coalesce(saved_filter.aircraft, []) AS aircraft, coalesce(saved_filter.engine, []) AS engine,
       coalesce(saved_filter.hidden, []) AS hidden, coalesce(saved_filter.msn, []) AS msn,
       coalesce(saved_filter.dossier_status, []) AS dossier_status,
       list_transform(coalesce(saved_filter.msn, []), lambda x: TRY_CAST(regexp_extract(x, '^[0-9]+') AS INTEGER))
           AS msn_numbers
FROM reps
"""

# Whether any list of the current filter differs from the saved one as a multiset, in DuckDB SQL.
CHANGED_FILTERS_SQL = "SELECT user_id, " + " OR ".join(
    f"list_sort(coalesce(saved_filter.{k}, [])) IS DISTINCT FROM list_sort(coalesce(current_filter.{k}, []))"
    for k in ["icao", "tr_status", "domain", "urgency", "aircraft", "engine", "hidden", "msn", "dossier_status"]
) + " AS changed FROM reps"
