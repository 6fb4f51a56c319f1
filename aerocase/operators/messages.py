"""Message facts: deduplicated, recent or open messages with request flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_AGE_HOURS = 500
_MICROS_PER_HOUR = 3_600_000_000


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` per ``key``, all columns kept.

    A grouped ``min_by`` that aggregates partially before the shuffle, so a
    key repeated many times is reduced map-side; rows whose key is NULL drop.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*others), F.col(order)).alias("_first"))
        .select(key, "_first.*")
        .select(*df.columns)
    )


def dedupe_messages(messages: DataFrame, order: str = "source_line") -> DataFrame:
    """First row of every message id in export order; later copies are dropped."""
    return first_per_key(messages, "message_id", order)


def age_hours(ts: str, as_of_us: int) -> Column:
    """Whole hours from ``ts`` to ``as_of``, truncated toward zero."""
    return F.expr(f"({as_of_us} - unix_micros(`{ts}`)) div {_MICROS_PER_HOUR}").cast("bigint")


def active_messages(deduped: DataFrame, as_of_us: int) -> DataFrame:
    """Messages that are ``OPEN`` or younger than 500 hours, with their age.

    Runs after deduplication: an old copy of a message must not survive
    because a later copy is young.
    """
    aged = deduped.withColumn("age_hours", age_hours("creation_time", as_of_us))
    return aged.where((F.col("message_status") == "OPEN") | (F.col("age_hours") < ACTIVE_AGE_HOURS))


def permanent_request(title: str = "message_title", sender: str = "from_partner_type") -> Column:
    """External request for a permanent repair, from lower-cased title keywords."""
    t = F.lower(F.col(title))
    req = t.contains("request") | t.contains("rf")
    perm = t.contains("permanent")
    rdaf = t.contains("rdaf")
    wanted = (req & rdaf) | (req & perm) | (perm & rdaf) | (req & t.contains("repair") & t.contains("instruction"))
    flag = (
        (F.col(sender) == "External Requestor")
        & ~t.contains("disregard")
        & ~t.contains("clarification")
        & wanted
    )
    return F.coalesce(flag, F.lit(False))


def damage_report(title: str = "message_title") -> Column:
    """Title reports damage or a preliminary or initial report."""
    return F.coalesce(F.lower(F.col(title)).rlike("damage|report|prelim|initial"), F.lit(False))


def flag_permanent_requests(messages: DataFrame) -> DataFrame:
    return messages.withColumn("permanent_request", permanent_request())


def flag_damage_reports(messages: DataFrame) -> DataFrame:
    return messages.withColumn("damage_report", damage_report())


FACT_COLUMNS = [
    "message_id", "dossier_id", "creation_time", "submit_time", "from_partner_type", "from_company_name",
    "to_company_name", "message_status", "message_title", "is_message_acknowledged", "age_hours",
    "permanent_request", "damage_report",
]
DERIVED = {"message_id", "age_hours", "permanent_request", "damage_report"}
FACT_INPUTS = [c for c in FACT_COLUMNS if c not in DERIVED]


def build_message_facts(messages: DataFrame, as_of_us: int, order: str = "source_line") -> DataFrame:
    """Deduplicated active messages with age and the two request flags."""
    active = active_messages(dedupe_messages(messages, order), as_of_us)
    return flag_damage_reports(flag_permanent_requests(active)).select(*FACT_COLUMNS)
