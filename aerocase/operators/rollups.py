"""Airline rollups and per-case activity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_AIRLINE = "NullVal"
NULL_AIRLINE_COUNT_KEY = "None"


def operator_dimension(entries: DataFrame, code: str = "operator_code_icao") -> DataFrame:
    """Distinct airline codes (NULL as ``NullVal``) with zeroed counters and flags."""
    return (
        entries.select(F.coalesce(F.col(code), F.lit(NULL_AIRLINE)).alias("icao"))
        .distinct()
        .select(
            "icao",
            *[F.lit(0).alias(c) for c in ("open_count", "closed_count", "ambers_allotted", "amber_count", "red_count")],
            F.lit(False).alias("red_cap_met"),
            F.lit(False).alias("amber_cap_met"),
        )
    )


def operator_case_counts(dossiers: DataFrame, code: str = "operator_code_icao") -> DataFrame:
    """Cases per airline code as exported; a NULL code counts as ``None``."""
    return (
        dossiers.groupBy(F.coalesce(F.col(code), F.lit(NULL_AIRLINE_COUNT_KEY)).alias("operator_code"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )


def listed_codes(teams: DataFrame, code: str = "operator_code") -> DataFrame:
    """Distinct team airline codes with brackets and quotes stripped."""
    return (
        teams.where(F.col(code).isNotNull())
        .select(F.regexp_replace(F.col(code), r'[\[\]"]', "").alias("icao"))
        .distinct()
    )


def operator_scorecard(operators: DataFrame, entries: DataFrame, codes: DataFrame,
                       code: str = "operator_code_icao", status: str = "dossier_status") -> DataFrame:
    """Open and closed counts and the amber allowance of the listed airlines.

    Allowance is ``round(open / 10) - 1`` rounding halves up, so -1 when no
    case is open. Unlisted airlines keep their row unchanged.
    """
    counts = (
        entries.groupBy(F.col(code).alias("icao"))
        .agg(
            F.count_if(F.col(status) == "OPEN").cast("int").alias("_open"),
            F.count_if(F.col(status) == "CLSD").cast("int").alias("_closed"),
        )
    )
    listed = codes.join(counts, "icao", "left").select(
        "icao", F.lit(True).alias("_listed"),
        F.coalesce("_open", F.lit(0)).alias("_open"), F.coalesce("_closed", F.lit(0)).alias("_closed"),
    )
    j = operators.join(listed, "icao", "left")
    hit = F.coalesce(F.col("_listed"), F.lit(False))
    return j.select(
        "icao",
        F.when(hit, F.col("_open")).otherwise(F.col("open_count")).cast("int").alias("open_count"),
        F.when(hit, F.col("_closed")).otherwise(F.col("closed_count")).cast("int").alias("closed_count"),
        F.when(hit, (F.floor(F.col("_open") / 10.0 + 0.5) - 1)).otherwise(F.col("ambers_allotted")).cast("int").alias(
            "ambers_allotted"
        ),
        "amber_count", "red_count", "red_cap_met", "amber_cap_met",
    )


def operator_flag_lookup(df: DataFrame, lists: DataFrame, code: str, out: str = "flag") -> DataFrame:
    """Per row, the flag at the first position of its ``code`` in two parallel lists.

    ``lists`` has one row with ``codes`` and ``flags``. The lists become a table of first positions,
    so that each row finds its flag by an ordinary join instead of a search.
    """
    each = lists.select(F.posexplode(F.arrays_zip("codes", "flags")).alias("at", "pair"))
    first = each.groupBy(F.col("pair.codes").alias("_code")).agg(F.min_by("pair.flags", "at").alias(out))
    return df.join(first, F.col(code) == F.col("_code"), "left").drop("_code")


def case_activity_summary(current: DataFrame, messages: DataFrame, links: DataFrame,
                          documents: DataFrame) -> DataFrame:
    """Per current case: message, open message, link and document counts.

    The three activity sources are tagged, unioned and counted in one
    grouped aggregate (partial per task, so a very busy case is reduced
    before the shuffle), then joined once to the cases.
    """
    msg = messages.select("dossier_id", F.when(F.col("message_status") == "OPEN", F.lit("open")).otherwise(
        F.lit("message")).alias("kind"))
    lk = links.select(
        F.explode(F.array_distinct(F.array(F.trim("dossier_id"), F.trim("linked_dossier_id")))).alias("dossier_id"),
        F.lit("link").alias("kind"),
    )
    docs = documents.select("dossier_id", F.lit("document").alias("kind"))
    counts = (
        msg.unionByName(lk).unionByName(docs)
        .where(F.col("dossier_id").isNotNull())
        .groupBy("dossier_id")
        .agg(
            F.count_if(F.col("kind").isin("message", "open")).alias("messages"),
            F.count_if(F.col("kind") == "open").alias("open_messages"),
            F.count_if(F.col("kind") == "link").alias("links"),
            F.count_if(F.col("kind") == "document").alias("documents"),
        )
    )
    out = current.select("dossier_id").join(counts, "dossier_id", "left")
    return out.select(
        "dossier_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("messages", "open_messages", "links", "documents")]
    )
