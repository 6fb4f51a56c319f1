"""Jobs that check the exports and compare them with what reps and airlines do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.functions import typing as ty
from aerocase.operators import messages as msg
from aerocase.operators import reconcile as rc
from aerocase.operators.components import connected_groups
from aerocase.operators.entries import alias_operator_codes, extract_rts_dates
from aerocase.operators.rollups import operator_flag_lookup as look_up_flag
from aerocase.plans.tables import CaseTables
from aerocase.sources import layouts
from aerocase.sources.scan import scan_table

RAW_EXPORTS = ["dossier_feed", "message_feed", "link_feed", "approval_feed", "attachment_feed", "metadata_feed"]
TIMED_EXPORTS = {
    "dossier_feed": layouts.DOSSIER_INDEX,
    "message_feed": layouts.MESSAGES,
    "metadata_feed": layouts.DOSSIER_METADATA,
}


def case_families(spark: SparkSession, root: str) -> DataFrame:
    """Group cases that were moved or copied into one another, over links of any length."""
    t = CaseTables(spark, root)
    side = lambda c: F.nullif(F.trim(c), F.lit(""))
    links = t.table("link_feed").select(side("dossier_id").alias("a"), side("linked_dossier_id").alias("b"))
    ids = t.typed_dossiers.select("dossier_id").union(links.select("a")).union(links.select("b"))
    ids = ids.where("dossier_id is not null").distinct()
    groups = connected_groups(spark, links)
    placed = ids.join(groups, F.col("dossier_id") == F.col("id"), "left")
    placed = placed.select("dossier_id", F.coalesce("root", "dossier_id").alias("family_id"))
    sizes = placed.groupBy("family_id").agg(F.count("*").alias("family_size"))
    return placed.join(sizes, "family_id").select("dossier_id", "family_id", "family_size")


def answer_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """Per airline and urgency: requested answers on time, late, overdue and waiting, and the median delay."""
    t = CaseTables(spark, root)
    asked = t.typed_messages.select(
        "source_line", "message_id", "dossier_id", "urgency", "requested_answer_time", "answer_time"
    )
    asked = msg.dedupe_messages(asked).where("requested_answer_time is not null")
    airlines = alias_operator_codes(t.current).select("dossier_id", F.col("operator_code_icao").alias("airline"))
    due, answered = F.col("requested_answer_time"), F.col("answer_time")
    past = due < F.lit(t.as_of).cast("timestamp")
    delay = (F.unix_micros(answered) - F.unix_micros(due)) / 3_600_000_000
    return (
        asked.join(airlines, "dossier_id", "left")
        .groupBy("airline", "urgency")
        .agg(
            F.count("*").alias("requested"),
            F.count_if(answered <= due).alias("on_time"),
            F.count_if(answered > due).alias("late"),
            F.count_if(answered.isNull() & past).alias("overdue"),
            F.count_if(answered.isNull() & ~past).alias("waiting"),
            F.median(delay).alias("median_delay_hours"),
        )
    )


def export_row_drift(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every raw export against its previous run: finds truncated or doubled exports."""
    counts = None
    for name in RAW_EXPORTS:
        one = scan_table(spark, root, name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("export_name"), "rows")
        counts = one if counts is None else counts.unionAll(one)
    runs = scan_table(spark, root, "export_log").groupBy("export_name", "run_at")
    runs = runs.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("previous_rows"))
    latest = runs.groupBy("export_name").agg(
        F.max("run_at").alias("previous_run"), F.max_by("previous_rows", "run_at").alias("previous_rows")
    )
    change = F.try_divide((F.col("rows") - F.col("previous_rows")).cast("double"), F.col("previous_rows").cast("double")) * 100
    return counts.join(latest, "export_name", "left").withColumn("change_pct", change)


def time_fold_check(spark: SparkSession, root: str) -> DataFrame:
    """For every time column of the raw exports: how many values became a UTC time, how many did not."""
    t = CaseTables(spark, root)
    out = None
    for feed, layout in TIMED_EXPORTS.items():
        names = [name for name, kind in layout if kind == "time"]
        raw = t.feed(feed, layout)
        checks = []
        for name in names:
            text, zone, time = F.trim(name), F.trim(f"{name}_tz"), ty.to_utc_instant(name, f"{name}_tz")
            checks.append(
                F.struct(
                    F.lit(name).alias("time_column"),
                    F.count("*").alias("rows"),
                    F.count_if(~F.lower(text).isin("", "null", "none")).alias("filled"),
                    F.count(time).alias("folded"),
                    F.count_if(time.isNotNull() & (F.coalesce(zone, F.lit("")) == "")).alias("assumed_utc"),
                    F.min(time).alias("earliest"),
                    F.max(time).alias("latest"),
                )
            )
        one = raw.agg(F.array(*checks).alias("checks")).select(F.lit(feed).alias("feed"), F.inline("checks"))
        out = one if out is None else out.unionAll(one)
    rejected = (F.col("filled") - F.col("folded")).alias("rejected")
    return out.select("feed", "time_column", "rows", "filled", "folded", rejected, "assumed_utc", "earliest", "latest")


def reconcile_dates(spark: SparkSession, root: str) -> DataFrame:
    """By day, where the return-to-service and answer dates that reps set differ from the exported ones."""
    t = CaseTables(spark, root)
    fields = ("rts", "new_request_date")
    exported = extract_rts_dates(t.current, t.as_of.year).select(
        "dossier_id", F.col("rts").alias("export_rts"),
        F.to_date("message_soonest_requested_answer_time").alias("export_new_request_date"),
    )
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"rep_{c}") for c in fields]
    both = exported.join(t.table("case_edits").groupBy("dossier_id").agg(*last), "dossier_id", "left")
    pairs = [F.struct(F.lit(c).alias("field_name"), F.col(f"export_{c}").alias("export_date"), F.col(f"rep_{c}").alias("rep_date")) for c in fields]
    found = both.select("dossier_id", F.inline(F.array(*pairs)))
    found = found.withColumn("found", rc.compare_dates(F.col("export_date"), F.col("rep_date")))
    return found.select(
        "dossier_id", "field_name", "export_date", "rep_date", "found.matches", "found.match_kind",
        F.datediff("rep_date", "export_date").alias("days_apart"),
    )


def operator_flag_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Whether each case's airline has a team with a watch list, from parallel lists of codes and flags."""
    t = CaseTables(spark, root)
    team = F.struct(
        "team_id", F.col("operator_code").alias("code"), F.coalesce(F.size("watch_list") > 0, F.lit(False)).alias("flag")
    )
    lists = t.table("teams").agg(F.array_sort(F.collect_list(team)).alias("teams"))
    lists = lists.select(F.col("teams.code").alias("codes"), F.col("teams.flag").alias("flags"))
    cases = t.current.select("dossier_id", F.col("operator_code_icao").alias("icao"))
    return look_up_flag(cases, lists, "icao").select("dossier_id", "icao", "flag")
