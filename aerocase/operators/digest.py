"""Daily team digest: recent escalations and comments of every team."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocase.operators.comments import ordered_texts, unnest_team_comments

REPORT_WINDOW = timedelta(hours=24)
ESCALATION_LIST_OPEN = '<ul style="list-style-position: inside; padding-left: 0; margin-left: 0;">'
ESCALATION_LIST_CLOSE = "</ul>"
COMMENT_TABLE_OPEN = "<div><table style='border-collapse: collapse;'><tbody>"
COMMENT_TABLE_CLOSE = "</tbody></table></div>"


def _empty():
    return F.array().cast("array<string>")


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` so user text cannot inject markup."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def team_escalations(teams: DataFrame, log: DataFrame) -> DataFrame:
    """Escalations raised by each team's members (a member listed twice counts once)."""
    members = teams.select(
        "team_id", F.explode(F.array_distinct(F.coalesce(F.col("members"), _empty()))).alias("user_id")
    ).where(F.col("user_id").isNotNull())
    j = members.join(log.where(F.col("user_id").isNotNull()), "user_id")
    text = ["escalation_id", "dossier_id", "escalation_type", "operator_code", "user_id"]
    return j.select("team_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text], "raised_at")


def recent_escalations(escalations: DataFrame, as_of) -> DataFrame:
    """Raised strictly after ``as_of - 24h``; no upper bound; NULL times dropped."""
    cutoff = F.lit(as_of - REPORT_WINDOW).cast("timestamp")
    return escalations.where(F.col("raised_at") > cutoff)


def recent_team_comments(teams: DataFrame, as_of_ms: int) -> DataFrame:
    """Each team's comments of the last 24 hours as lines grouped by case.

    Groups are numbered in order of their first kept comment.
    """
    cutoff = as_of_ms - int(REPORT_WINDOW.total_seconds() * 1000)
    return comment_groups(unnest_team_comments(teams).where(F.col("ts_ms") > cutoff))


def comment_groups(rows: DataFrame) -> DataFrame:
    """Lines of comments grouped by team and case, in the order of ``pos``."""
    line = F.concat(F.col("author"), F.lit(" ("), F.col("code"), F.lit("): "), F.col("body"))
    groups = rows.groupBy("team_id", "dossier_id").agg(
        F.min("pos").alias("_first"), ordered_texts(F.col("pos"), line).alias("lines")
    )
    w = Window.partitionBy("team_id").orderBy("_first")
    return groups.select("team_id", "dossier_id", F.row_number().over(w).cast("int").alias("group_order"), "lines")


def team_digests(teams: DataFrame, log: DataFrame, as_of, escape: bool = True,
                 reps: DataFrame | None = None) -> DataFrame:
    """Per team: subject, HTML escalation list, then a table of recent comments.

    Quiet teams get the empty list and table shells. An escalation names the
    rep who raised it by display name from ``reps`` (trimmed), or by user id
    when the rep is unknown. User text is HTML-escaped unless ``escape`` is
    False.
    """
    recent = recent_escalations(team_escalations(teams, log), as_of)
    groups = recent_team_comments(teams, int(as_of.timestamp() * 1000))
    return render_digests(teams, recent, groups, escape, reps)


def render_digests(teams: DataFrame, recent: DataFrame, groups: DataFrame, escape: bool = True,
                   reps: DataFrame | None = None) -> DataFrame:
    """Subject and body of every row of ``teams`` from its escalations and groups of comments."""
    esc = html_escape if escape else (lambda c: c)
    if reps is not None:
        names = reps.where(F.col("user_id").isNotNull()).select("user_id", F.col("name").alias("_name"))
        recent = recent.join(names, "user_id", "left")
    else:
        recent = recent.withColumn("_name", F.lit(None).cast("string"))
    who = F.trim(F.coalesce(F.col("_name"), F.col("user_id")))
    item = F.concat(
        F.lit("<li> <i>"), esc(who), F.lit("</i> requested a(n) "), esc(F.col("escalation_type")),
        F.lit(" escalation on <b> Dossier "), esc(F.col("dossier_id")), F.lit("</b> </li>"),
    )
    esc_html = recent.groupBy("team_id").agg(
        F.array_join(ordered_texts(F.struct("raised_at", "escalation_id"), item), "").alias("_esc")
    )
    row_html = F.concat(
        F.lit("<tr><td><h2>"), esc(F.col("dossier_id")), F.lit("</h2><ul>"),
        F.array_join(F.transform("lines", lambda l: F.concat(F.lit("<li>"), esc(l), F.lit("</li>"))), ""),
        F.lit("</ul></td></tr>"),
    )
    com_html = groups.groupBy("team_id").agg(F.array_join(ordered_texts(F.col("group_order"), row_html), "").alias("_com"))
    j = teams.select("team_id", "operator_code").join(esc_html, "team_id", "left").join(com_html, "team_id", "left")
    body = F.concat(
        F.lit(ESCALATION_LIST_OPEN), F.coalesce("_esc", F.lit("")), F.lit(ESCALATION_LIST_CLOSE),
        F.lit(COMMENT_TABLE_OPEN), F.coalesce("_com", F.lit("")), F.lit(COMMENT_TABLE_CLOSE),
    )
    subject = F.concat(F.lit("Escalation Report - "), F.coalesce(F.col("operator_code"), F.lit("")))
    return j.select("team_id", subject.alias("subject"), body.alias("body"))


def watchlist_activity(teams: DataFrame, actions: DataFrame, as_of) -> DataFrame:
    """Actions of the last 24 hours on cases a team watches (listed twice counts once)."""
    cutoff = F.lit(as_of - REPORT_WINDOW).cast("timestamp")
    watched = teams.select(
        "team_id", F.explode(F.array_distinct(F.coalesce(F.col("watch_list"), _empty()))).alias("dossier_id")
    ).where(F.col("dossier_id").isNotNull())
    recent = actions.where((F.col("action_time") > cutoff) & F.col("dossier_id").isNotNull())
    return watched.join(recent, "dossier_id").select("team_id", "seq", "dossier_id", "kind")
