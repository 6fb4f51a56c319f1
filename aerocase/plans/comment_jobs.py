"""Jobs over the case comment logs, the team feeds and posted comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import comments as cm
from aerocase.operators.entries import alias_operator_codes
from aerocase.plans.reference_views import COMMENT_LOGS, MENTION_DIRECTORY, POSTS, TYPED_DOSSIERS, resolved
from aerocase.plans.tables import CaseTables, epoch_ms, parse_instant
from aerocase.session import publish

# Default viewing rep's last login for unread counts and highlighting.
DEFAULT_SINCE = "2026-05-01T00:00:00Z"


def _logs(t: CaseTables) -> DataFrame:
    return t.table("case_logs")


def _users(t: CaseTables) -> DataFrame:
    return t.table("reps").select("user_id", "name")


def case_comments_long(spark: SparkSession, root: str) -> DataFrame:
    """Every case's dotted comment log as one row per valid comment."""
    t = CaseTables(spark, root)
    return cm.unnest_case_comments(_logs(t))


def linked_comments_long(spark: SparkSession, root: str) -> DataFrame:
    """Every case's linked-comment log as one row per valid comment."""
    t = CaseTables(spark, root)
    return cm.unnest_linked_comments(_logs(t))


def team_comments_long(spark: SparkSession, root: str) -> DataFrame:
    """Every team's comment feed as one row per valid comment."""
    t = CaseTables(spark, root)
    return cm.unnest_team_comments(t.table("teams"))


def pack_comment_logs(spark: SparkSession, root: str) -> DataFrame:
    """The long comment table packed back into one ordered dotted log per case."""
    t = CaseTables(spark, root)
    return cm.pack_comment_logs(cm.unnest_case_comments(_logs(t)), "case")


def resolve_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Case comments with user ids in their bodies replaced by the users' names."""
    t = CaseTables(spark, root)
    return cm.resolve_mentions(cm.unnest_case_comments(_logs(t)), _users(t))


def comments_by_code(spark: SparkSession, root: str, code: str = "Technical") -> DataFrame:
    """One category of comments of every case, in log order."""
    t = CaseTables(spark, root)
    return cm.comments_by_code(cm.unnest_case_comments(_logs(t)), code)


def latest_comments(spark: SparkSession, root: str) -> DataFrame:
    """The newest comment body of each code for every case."""
    t = CaseTables(spark, root)
    logs = _logs(t)
    return cm.latest_comments(logs, cm.unnest_case_comments(logs))


def latest_linked_comment(spark: SparkSession, root: str) -> DataFrame:
    """The newest comment that reached each case from another case."""
    t = CaseTables(spark, root)
    logs = _logs(t)
    return cm.latest_linked_comment(logs, cm.unnest_linked_comments(logs))


def unread_breakdown(spark: SparkSession, root: str, since: str = DEFAULT_SINCE) -> DataFrame:
    """Comments per code and foreign linked comments since the last login, with a summary."""
    t = CaseTables(spark, root)
    logs = _logs(t)
    return cm.unread_breakdown(
        logs, cm.unnest_case_comments(logs), cm.unnest_linked_comments(logs), epoch_ms(parse_instant(since))
    )


def linked_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time count of comments that reached each case from other cases."""
    t = CaseTables(spark, root)
    logs = _logs(t)
    return cm.linked_comment_counts(logs, cm.unnest_linked_comments(logs))


def comment_threads(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                    newest_first: bool = True) -> DataFrame:
    """One Markdown thread per case and code, unread headers highlighted, mentions resolved."""
    t = CaseTables(spark, root)
    comments = cm.resolve_mentions(cm.unnest_case_comments(_logs(t)), _users(t))
    return cm.comment_threads(comments, epoch_ms(parse_instant(since)), newest_first)


def linked_threads(spark: SparkSession, root: str, since: str = DEFAULT_SINCE,
                   newest_first: bool = True) -> DataFrame:
    """One Markdown thread per case of the comments from other cases, headed by source."""
    t = CaseTables(spark, root)
    linked = cm.resolve_mentions(cm.unnest_linked_comments(_logs(t)), _users(t))
    return cm.linked_threads(linked, epoch_ms(parse_instant(since)), newest_first)


def linked_comments_by_source(spark: SparkSession, root: str) -> DataFrame:
    """For each linked pair of cases, the linked comments one received from the other."""
    t = CaseTables(spark, root)
    pairs = (
        t.table("link_feed")
        .select(F.trim("dossier_id").alias("dossier_id"), F.trim("linked_dossier_id").alias("linked_dossier_id"))
        .where(F.col("dossier_id").isNotNull() & F.col("linked_dossier_id").isNotNull())
        .distinct()
    )
    return cm.linked_comments_by_source(pairs, _logs(t))


def _posts(t: CaseTables) -> DataFrame:
    return cm.resolve_mentions(cm.comment_posts(t.table("user_actions")), _users(t), keys=("seq",))


def append_case_comments(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next case log snapshot with posted comments appended."""
    t = CaseTables(spark, root)
    logs = publish(spark, cm.append_comments(_logs(t), _posts(t)), "case_logs")
    return logs.select("dossier_id", "comments", "last_parts", "last_technical", "last_customer_support")


def fan_out_linked_comments(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next case log snapshot with linked posts copied to their targets."""
    t = CaseTables(spark, root)
    logs = publish(spark, cm.fan_out_linked_comments(_logs(t), _posts(t)), "case_logs")
    return logs.select("dossier_id", "linked_comments")


def append_team_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next team snapshot with each post copied to its airline's team feed."""
    t = CaseTables(spark, root)
    airlines = alias_operator_codes(t.current).select("dossier_id", "operator_code_icao")
    teams = publish(spark, cm.append_team_feed(t.table("teams"), _posts(t), airlines), "teams")
    return teams.select("team_id", "comments")


# Valid case comments, one row per item, in DuckDB SQL.
CASE_COMMENTS_LONG_SQL = f"""WITH {COMMENT_LOGS}
SELECT dossier_id, pos, ts_ms, author, code, body FROM case_comments_long"""

# Valid linked comments, one row per item, in DuckDB SQL.
LINKED_COMMENTS_LONG_SQL = f"""WITH {COMMENT_LOGS}
SELECT dossier_id, pos, ts_ms, source_dossier_id, body FROM linked_comments_long"""

# Valid team feed comments, one row per item, in DuckDB SQL.
TEAM_COMMENTS_LONG_SQL = f"""WITH {COMMENT_LOGS}
SELECT team_id, pos, ts_ms, dossier_id, author, code, body FROM team_comments_long"""

# Technical comments of every case, in DuckDB SQL.
COMMENTS_BY_CODE_SQL = f"""WITH {COMMENT_LOGS}
SELECT dossier_id, pos, ts_ms, author, code, body FROM case_comments_long WHERE code = 'Technical'"""

# The long comment table packed back into dotted logs, in DuckDB SQL.
PACK_COMMENT_LOGS_SQL = f"""WITH {COMMENT_LOGS}
SELECT dossier_id, list(CAST(ts_ms AS VARCHAR) || '.' || author || '.' || code || '.' || body ORDER BY pos) AS comments
FROM case_comments_long GROUP BY dossier_id"""

# Newest body per code of every case, ties to the earliest position, in DuckDB SQL.
LATEST_COMMENTS_SQL = f"""WITH {COMMENT_LOGS}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dossier_id, code ORDER BY ts_ms DESC, pos) AS r
    FROM case_comments_long
)
SELECT l.dossier_id,
       max(r.body) FILTER (WHERE r.code = 'Parts') AS latest_parts,
       max(r.body) FILTER (WHERE r.code = 'Technical') AS latest_technical,
       max(r.body) FILTER (WHERE r.code = 'Customer Support') AS latest_customer_support
FROM case_logs l LEFT JOIN ranked r ON r.dossier_id = l.dossier_id AND r.r = 1
GROUP BY l.dossier_id"""

# Count of comments each case received from other cases, in DuckDB SQL.
LINKED_COMMENT_COUNTS_SQL = f"""WITH {COMMENT_LOGS}
SELECT l.dossier_id, count(c.pos) AS linked_count
FROM case_logs l LEFT JOIN linked_comments_long c
     ON c.dossier_id = l.dossier_id AND c.source_dossier_id <> c.dossier_id
GROUP BY l.dossier_id"""

# Newest comment each case received from another case, in DuckDB SQL.
LATEST_LINKED_COMMENT_SQL = f"""WITH {COMMENT_LOGS}, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dossier_id ORDER BY ts_ms DESC, pos) AS r
    FROM linked_comments_long WHERE source_dossier_id <> dossier_id
)
SELECT l.dossier_id, r.body AS latest_linked_body, r.source_dossier_id AS latest_linked_source
FROM case_logs l LEFT JOIN ranked r ON r.dossier_id = l.dossier_id AND r.r = 1"""

# Comments per code and foreign linked comments since 2026-05-01, with the summary text, in DuckDB SQL.
UNREAD_BREAKDOWN_SQL = f"""WITH {COMMENT_LOGS}, own AS (
    SELECT dossier_id, count(*) FILTER (WHERE code = 'Parts') AS parts,
           count(*) FILTER (WHERE code = 'Technical') AS technical,
           count(*) FILTER (WHERE code = 'Customer Support') AS customer_support
    FROM case_comments_long WHERE ts_ms >= 1777593600000 GROUP BY dossier_id
), foreign_linked AS (
    SELECT dossier_id, count(*) AS linked FROM linked_comments_long
    WHERE ts_ms >= 1777593600000 AND source_dossier_id <> dossier_id GROUP BY dossier_id
), counts AS (
    SELECT g.dossier_id, coalesce(o.parts, 0) AS parts, coalesce(o.technical, 0) AS technical,
           coalesce(o.customer_support, 0) AS customer_support, coalesce(f.linked, 0) AS linked
    FROM case_logs g LEFT JOIN own o ON o.dossier_id = g.dossier_id
    LEFT JOIN foreign_linked f ON f.dossier_id = g.dossier_id
)
SELECT *, CASE WHEN parts + technical + customer_support + linked = 0 THEN ''
               ELSE ' Parts: ' || parts || ' ' || chr(10) || ' Tech: ' || technical || ' ' || chr(10)
                    || ' CS: ' || customer_support || ' ' || chr(10) || ' Link: ' || linked END AS summary
FROM counts"""

# Case comments with user ids in their bodies replaced by names, in DuckDB SQL.
RESOLVE_MENTIONS_SQL = f"""WITH {COMMENT_LOGS}, {MENTION_DIRECTORY}
SELECT dossier_id, pos, ts_ms, author, code, {resolved("body")} AS body
FROM case_comments_long, directory"""

# For each linked pair, the text of the linked comments one case received from the other, in DuckDB SQL.
LINKED_COMMENTS_BY_SOURCE_SQL = """
WITH pairs AS (
    SELECT DISTINCT trim(dossier_id) AS d, trim(linked_dossier_id) AS s
    FROM link_feed WHERE dossier_id IS NOT NULL AND linked_dossier_id IS NOT NULL
), items AS (
    SELECT dossier_id, item, i
    FROM (SELECT dossier_id, unnest(linked_comments) AS item, unnest(generate_series(1, len(linked_comments))) AS i
          FROM case_logs)
    WHERE contains(item, '.')
)
SELECT p.d AS dossier_id, p.s AS linked_dossier_id,
       coalesce(string_agg(substr(x.item, instr(x.item, '.') + 1) || '---' || chr(10), '' ORDER BY x.i), '') AS text
FROM pairs p LEFT JOIN items x ON x.dossier_id = p.d AND split_part(x.item, '.', 1) = p.s
GROUP BY p.d, p.s
"""

# Case logs with posted comments appended and the last post time per code, in DuckDB SQL.
APPEND_CASE_COMMENTS_SQL = f"""WITH {POSTS}, per_case AS (
    SELECT dossier_id, list(concat_ws('.', ts_ms, user_id, code, body) ORDER BY seq) AS new_items,
           max(action_time) FILTER (WHERE code = 'Parts') AS last_parts,
           max(action_time) FILTER (WHERE code = 'Technical') AS last_technical,
           max(action_time) FILTER (WHERE code = 'Customer Support') AS last_customer_support
    FROM posts GROUP BY dossier_id
)
SELECT l.dossier_id, list_concat(coalesce(l.comments, []), coalesce(p.new_items, [])) AS comments,
       p.last_parts, p.last_technical, p.last_customer_support
FROM case_logs l LEFT JOIN per_case p ON p.dossier_id = l.dossier_id"""

# Linked-comment logs with each linked post copied to its targets, in DuckDB SQL.
FAN_OUT_LINKED_COMMENTS_SQL = f"""WITH {POSTS}, sent AS (
    SELECT seq, dossier_id, ts_ms, body, unnest(targets) AS target, unnest(generate_series(1, len(targets))) AS i
    FROM posts WHERE is_linked
), received AS (
    SELECT trim(target) AS dossier_id, list(concat_ws('.', dossier_id, ts_ms, body) ORDER BY seq, i) AS new_items
    FROM sent WHERE target IS NOT NULL AND trim(target) <> ''
    GROUP BY trim(target)
)
SELECT l.dossier_id, list_concat(coalesce(l.linked_comments, []), coalesce(r.new_items, [])) AS linked_comments
FROM case_logs l LEFT JOIN received r ON r.dossier_id = l.dossier_id"""

# Team feeds with each post copied to the first team of its case's airline, in DuckDB SQL.
APPEND_TEAM_FEED_SQL = f"""WITH {TYPED_DOSSIERS}, {POSTS}, routed AS (
    SELECT p.seq, min(t.team_id) AS team_id,
           any_value(concat_ws('%*', p.ts_ms, p.dossier_id, p.user_id, p.code, p.body)) AS item
    FROM posts p
    JOIN current_dossiers c ON c.dossier_id = p.dossier_id
    JOIN teams t ON t.operator_code = CASE WHEN c.operator_code_icao = 'USA' THEN 'AAL' ELSE c.operator_code_icao END
    GROUP BY p.seq
), per_team AS (
    SELECT team_id, list(item ORDER BY seq) AS new_items FROM routed GROUP BY team_id
)
SELECT t.team_id,
       list_concat(list_filter(coalesce(t.comments, []), lambda x: x <> ''), coalesce(p.new_items, [])) AS comments
FROM teams t LEFT JOIN per_team p ON p.team_id = t.team_id"""
