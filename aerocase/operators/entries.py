"""Case entries: the enriched dashboard row of every current dossier.

Derived dates and flags are projections; the only shuffles are the
per-aircraft return-to-service rollup and its join back to the cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocase.functions.text import rts_date

# Legacy airline codes and the code that replaces them.
DEFAULT_OPERATOR_ALIASES = {"USA": "AAL"}

LATEST_ACTION_CANDIDATES = ["creation_time", "update_time", "submit_time", "closure_time"]


def alias_operator_code(code: Column, aliases: dict | None = None) -> Column:
    """A legacy airline code (exact match) as its current code."""
    recoded = code
    for old, new in (DEFAULT_OPERATOR_ALIASES if aliases is None else aliases).items():
        recoded = F.when(code == F.lit(old), F.lit(new)).otherwise(recoded)
    return recoded


def alias_operator_codes(df: DataFrame, aliases: dict | None = None,
                         column: str = "operator_code_icao") -> DataFrame:
    """Recode legacy airline codes to their current code."""
    return df.withColumn(column, alias_operator_code(F.col(column), aliases))


def extract_rts_dates(dossiers: DataFrame, as_of_year: int, label: str = "dossier_label",
                      out: str = "rts") -> DataFrame:
    """Return-to-service date mined from each case's free-text label."""
    return dossiers.withColumn(out, rts_date(label, as_of_year))


def tag_programs(dossiers: DataFrame) -> DataFrame:
    """``alten``, ``esg``, ``itd`` flags: case-sensitive tag in title or label."""
    def tagged(word: str) -> Column:
        return F.coalesce(F.col("dossier_title").contains(word), F.lit(False)) | F.coalesce(
            F.col("dossier_label").contains(word), F.lit(False)
        )

    return dossiers.withColumns({"alten": tagged("ALTEN"), "esg": tagged("ESG"), "itd": tagged("ITD")})


def flag_case_state(dossiers: DataFrame) -> DataFrame:
    """Closed by the back office (status ``CLSD``); RDAF and repair instruction present."""
    types = F.coalesce(F.col("approval_doc_type"), F.array().cast("array<string>"))
    return dossiers.withColumns(
        {
            "closed_by_back_office": F.col("dossier_status").eqNullSafe(F.lit("CLSD")),
            "rdaf_delivered": F.coalesce(F.array_contains(types, "RDAF"), F.lit(False)),
            "instruction_provided": F.coalesce(F.array_contains(types, "TD"), F.lit(False)),
        }
    )


def latest_case_action(dossiers: DataFrame, candidates=None) -> DataFrame:
    """The candidate time on the latest UTC calendar day; the earlier column wins a tie."""
    candidates = candidates or LATEST_ACTION_CANDIDATES
    items = F.array(
        *[
            F.struct(
                F.to_date(F.col(c)).alias("day"),
                F.lit(-i).alias("rank"),
                F.col(c).alias("ts"),
                F.lit(c).alias("source"),
            )
            for i, c in enumerate(candidates)
        ]
    )
    best = F.array_max(F.filter(items, lambda x: x["ts"].isNotNull()))
    return dossiers.withColumns(
        {"latest_action": best["ts"], "latest_action_source": best["source"]}
    )


def extract_serials(dossiers: DataFrame, ids: str = "manufacturer_aircraft_id",
                    out: str = "serials") -> DataFrame:
    """Serial numbers from aircraft ids: the digits right after the first hyphen."""
    found = F.transform(
        F.coalesce(F.col(ids), F.array().cast("array<string>")),
        lambda x: F.regexp_extract(x, r"^[^-]*-([0-9]+)", 1).try_cast("int"),
    )
    return dossiers.withColumn(out, F.filter(found, lambda x: x.isNotNull()))


def rts_by_aircraft(entries: DataFrame, msn: str = "aircraft_msn", rts: str = "rts") -> DataFrame:
    """Latest return-to-service date per aircraft serial over all cases.

    A grouped max with partial aggregation; a serial listed twice in one case
    counts once.
    """
    return (
        entries.where(F.col(rts).isNotNull())
        .select(F.explode(F.array_distinct(F.col(msn))).alias("msn"), F.col(rts).alias("rts"))
        .where(F.col("msn").isNotNull())
        .groupBy("msn")
        .agg(F.max("rts").alias("rts"))
    )


def attach_aircraft_rts(entries: DataFrame, rts: DataFrame, key: str = "dossier_id",
                        msn: str = "aircraft_msn", out: str = "msn_rts") -> DataFrame:
    """Per case, the latest per-aircraft date over its serials; NULL if none.

    Cases are exploded to (case, serial) pairs, joined to the per-serial
    table and re-aggregated per case before joining back, so no case is ever
    joined to another case through a shared serial.
    """
    pairs = entries.select(key, F.explode(F.array_distinct(F.col(msn))).alias("msn")).where(
        F.col("msn").isNotNull()
    )
    per_case = (
        pairs.join(rts.select("msn", F.col("rts").alias("_msn_rts")), "msn")
        .groupBy(key)
        .agg(F.max("_msn_rts").alias(out))
    )
    return entries.join(per_case, key, "left")


WORKFLOW_DEFAULTS = {
    "aircraft_status": "string",
    "focal": "string",
    "tr_status": "string",
}


# Flight hour and cycle counters that the entry table stores as whole numbers.
CASE_COUNTERS = ["aircraft_flight_hours", "aircraft_flight_cycles", "component_flight_hours", "component_flight_cycles"]


def coerce_case_numbers(dossiers: DataFrame) -> DataFrame:
    """The case counters as the entry table stores them: whole numbers and serial text.

    Flight hours and cycles of the aircraft and the component become ``int``,
    truncated toward zero (a value beyond the ``int`` range becomes NULL).
    The full ATA code becomes the number of its digits (``32-11`` is 3211);
    the ATA chapter and the serial list are typed as integers already.
    ``msn_text`` is the serial list with each serial as text, for readers
    that filter on text.
    """
    return dossiers.withColumns(
        {
            **{c: F.col(c).try_cast("double").try_cast("int") for c in CASE_COUNTERS},
            "ata_chapter": F.col("ata_chapter").try_cast("int"),
            "ata": F.regexp_replace(F.trim("ata"), r"(?<=\d)[-. ](?=\d)", "").try_cast("int"),
            "msn_text": F.transform(F.col("aircraft_msn"), lambda x: x.cast("string")),
        }
    )


def build_entries(current: DataFrame, as_of_year: int, aliases: dict | None = None) -> DataFrame:
    """The case entry table: one enriched, scoring-ready row per current dossier.

    Has 72 columns: the 42 of the typed export (times are UTC, so their offsets
    are dropped) and 30 more. These are the case number as ``int``, mined RTS,
    program tags, back-office flags, the latest action, aircraft RTS, serials as
    text, the rep-editable request date and the workflow fields at their defaults:
    no status, focal or escalation, score and bump 0, empty comment logs.
    """
    e = alias_operator_codes(current, aliases)
    e = extract_rts_dates(e, as_of_year)
    e = tag_programs(e)
    e = flag_case_state(e)
    e = latest_case_action(e)
    e = coerce_case_numbers(attach_aircraft_rts(e, rts_by_aircraft(e)))
    e = e.drop("latest_action_source", *[c for c in e.columns if c.endswith("_time_tz")])
    empty_log = F.array(F.lit("")).cast("array<string>")
    return e.withColumns(
        {
            "case_number": F.col("dossier_id").try_cast("int"),
            "new_request_date": F.to_date("message_soonest_requested_answer_time"),
            "aircraft_status": F.lit(None).cast("string"),
            "focal": F.lit(None).cast("string"),
            "tr_status": F.lit(None).cast("string"),
            "is_favorite": F.lit(False),
            "leadership_flag": F.lit(False),
            "customer_escalation": F.lit(False),
            "customer_escalated_at": F.lit(None).cast("timestamp"),
            "customer_escalated_by": F.lit(None).cast("string"),
            "internal_escalation": F.lit(False),
            "internal_escalated_at": F.lit(None).cast("timestamp"),
            "internal_escalated_by": F.lit(None).cast("string"),
            "parts_escalation": F.lit(False),
            "parts_escalated_at": F.lit(None).cast("timestamp"),
            "parts_escalated_by": F.lit(None).cast("string"),
            "comments": empty_log,
            "linked_comments": empty_log,
            "bump": F.lit(0),
            "score": F.lit(0),
        }
    )
