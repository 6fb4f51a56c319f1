"""Daily team digests from streams of escalations and comments.

Events are counted to the reporting day in which they happened, not to the one in which they
arrive. A day's digests are written once, when the watermark says that nothing more of it counts:
events that arrive late, but within the allowed lateness, are still in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import comments as cm
from aerocase.operators import digest as dg
from aerocase.session import publish
from aerocase.sources.part_table import read_parts, write_parts

DIGEST_SCHEMA = "team_id string, report_time timestamp, subject string, body string"


def team_events(escalations: DataFrame, actions: DataFrame, teams: DataFrame, airlines: DataFrame) -> DataFrame:
    """Escalations by members of a team and comments on cases of its airline, one row each: ``team_id``, ``at``, ``event``."""
    raised = dg.team_escalations(teams, escalations).select(
        "team_id", F.col("raised_at").alias("at"), F.lit(None).cast("long").alias("seq"), "escalation_id", "dossier_id",
        F.col("escalation_type").alias("label"), "user_id", F.lit(None).cast("string").alias("body"),
    )
    posts = cm.comment_posts(actions).where(F.col("user_id").isNotNull() & F.col("code").isin(*cm.COMMENT_CODES))
    posted = cm.posts_by_team(posts, teams, airlines).select(
        "team_id", F.col("action_time").alias("at"), "seq", F.lit(None).cast("string").alias("escalation_id"), "dossier_id",
        F.col("code").alias("label"), "user_id", "body",
    )
    events = raised.unionByName(posted)
    return events.select("team_id", "at", F.struct(*[c for c in events.columns if c != "team_id"]).alias("event"))


def _write_digests(table: str, teams: DataFrame, reps: DataFrame):
    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        done = publish(spark, batch, "digest_events")
        days = [r[0] for r in done.select(F.unix_seconds("report_time")).distinct().collect()]
        if not days:
            return
        # a team has one digest a day, also on a quiet day
        owner = F.struct("team_id", "report_time").alias("team_id")
        reports = teams.withColumn("report_time", F.explode(F.array(*[F.timestamp_seconds(F.lit(d)) for d in days])))
        events = done.select(owner, F.explode("events").alias("e")).select("team_id", "e.*")
        raised = events.where(F.col("seq").isNull()).withColumnsRenamed({"label": "escalation_type", "at": "raised_at"})
        said = cm.resolve_mentions(events.where(F.col("seq").isNotNull()), reps, keys=("seq",))
        said = said.select("team_id", "dossier_id", F.col("seq").alias("pos"), cm.strip_ws(F.col("user_id")).alias("author"),
                           F.col("label").alias("code"), cm.strip_ws(F.col("body")).alias("body"))
        texts = dg.render_digests(reports.select(owner, "operator_code"), raised, dg.comment_groups(said), reps=reps)
        # the days of a batch that is run again after a stop are replaced
        write_parts(spark, table, texts.select("team_id.*", "subject", "body"), F.date_format("report_time", "yyyy-MM-dd"))

    return write


def start_digests(escalations: DataFrame, actions: DataFrame, teams: DataFrame, reps: DataFrame, airlines: DataFrame,
                  table: str, checkpoint: str, lateness: str = "6 hours", report_hour: int = 12):
    """Start writing each finished day's digests to ``table``; returns the running query.

    ``escalations`` and ``actions`` are streams, the rest are tables; ``airlines`` has the airline of
    each case. A day ends at ``report_hour`` (UTC), that instant included. Events without a time
    or older than the newest one by more than a day and ``lateness`` may be left out.
    """
    # days include their end, windows their start
    events = team_events(escalations, actions, teams, airlines).withColumn("day", F.timestamp_micros(F.unix_micros("at") - 1))
    days = (
        events.withWatermark("day", lateness)
        .groupBy(F.window("day", "1 day", startTime=f"{report_hour} hours"), "team_id")
        .agg(F.collect_list("event").alias("events"))
        .select("team_id", F.col("window.end").alias("report_time"), "events")
    )
    writer = days.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return writer.foreachBatch(_write_digests(table, teams, reps)).trigger(availableNow=True).start()


def read_digests(spark: SparkSession, table: str) -> DataFrame:
    """The digests of all finished days."""
    stored = read_parts(spark, table)
    return spark.createDataFrame([], DIGEST_SCHEMA) if stored is None else stored
