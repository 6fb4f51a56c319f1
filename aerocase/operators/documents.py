"""Approval documents, milestones and the delivery state of every case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.functions.text import limitation_used_percent
from aerocase.operators.messages import first_per_key

ISSUED_STATUSES = ("SENT", "SCOE")
# A missing RDAF date compares as this day.
MISSING_RDAF_DATE = "2000-01-03"

ISSUED_COLUMNS = [
    "source_line", "approval_doc_id", "dossier_id", "approval_doc_status", "approval_doc_type",
    "limitation_type", "target_date", "assigned_date",
]


def issued_approvals(docs: DataFrame, order: str = "source_line") -> DataFrame:
    """Issued documents (``SENT``/``SCOE``, exact) with an id, then the first row per id.

    Filtering comes first, so a later issued row survives an earlier draft.
    """
    issued = docs.where(F.col("approval_doc_status").isin(*ISSUED_STATUSES) & F.col("approval_doc_id").isNotNull())
    return first_per_key(issued, "approval_doc_id", order)


def limitation_life(issued: DataFrame, as_of_date: str) -> DataFrame:
    """Adds ``life``: percent of the repair's allowance used, worst term, at least -1."""
    return issued.withColumn(
        "life",
        limitation_used_percent(
            "limitation_type", "target_date", as_of_date, "total_flight_cycles", "component_flight_cycles",
            "total_flight_hours", "component_flight_hours",
        ),
    )


def attachment_documents(attachments: DataFrame, order: str = "source_line") -> DataFrame:
    """One document per message from its attachment names: ``RD``, ``TD``, ``RD-TD`` or ``""``.

    Status, dossier and submit time come from the message's first row.
    """
    name = F.upper(F.col("attachment_name"))
    rd = F.coalesce(name.startswith("R"), F.lit(False))
    td = F.coalesce(name.startswith("TD"), F.lit(False))
    first = F.min_by(
        F.struct("message_status", "dossier_id", "message_submit_time"), F.col(order)
    )
    agg = (
        attachments.where(F.col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(F.bool_or(rd).alias("_rd"), F.bool_or(td).alias("_td"), first.alias("_first"))
    )
    doc_type = (
        F.when(F.col("_rd") & F.col("_td"), F.lit("RD-TD"))
        .when(F.col("_rd"), F.lit("RD"))
        .when(F.col("_td"), F.lit("TD"))
        .otherwise(F.lit(""))
    )
    return agg.select(
        "message_id", doc_type.alias("document_type"), "_first.message_status", "_first.dossier_id",
        "_first.message_submit_time",
    )


def build_approval_documents(docs: DataFrame, attachments: DataFrame, as_of_date: str) -> DataFrame:
    """Issued approvals with limitation life, followed by attachment documents."""
    approvals = limitation_life(issued_approvals(docs), as_of_date).select(
        F.col("approval_doc_id").alias("document_id"),
        "dossier_id",
        F.col("approval_doc_type").alias("document_type"),
        F.col("approval_doc_status").alias("status"),
        F.col("assigned_date").alias("start_date"),
        F.col("life").cast("int").alias("life"),
        F.lit("approval").alias("origin"),
    )
    from_attachments = attachment_documents(attachments).select(
        F.col("message_id").alias("document_id"),
        "dossier_id",
        F.col("document_type"),
        F.col("message_status").alias("status"),
        F.col("message_submit_time").alias("start_date"),
        F.lit(None).cast("int").alias("life"),
        F.lit("attachment").alias("origin"),
    )
    return approvals.unionByName(from_attachments)


def latest_milestones(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Per case, presence and latest date of a request, a sent RDAF and other documents.

    The three sources are tagged and unioned, then reduced by one grouped
    aggregate: a three-way full outer join in a single shuffle.
    """
    requests = facts.where(F.col("permanent_request")).select(
        "dossier_id", F.lit("request").alias("kind"), F.col("submit_time").alias("at")
    )
    rdaf = documents.where((F.col("document_type") == "RDAF") & (F.col("status") == "SENT")).select(
        "dossier_id", F.lit("rdaf").alias("kind"), F.col("start_date").alias("at")
    )
    other = documents.where(F.col("document_type").isNotNull() & (F.col("document_type") != "RDAF")).select(
        "dossier_id", F.lit("instruction").alias("kind"), F.col("start_date").alias("at")
    )
    tagged = requests.unionByName(rdaf).unionByName(other).where(F.col("dossier_id").isNotNull())
    aggs = []
    for kind in ("request", "rdaf", "instruction"):
        is_kind = F.col("kind") == kind
        aggs.append(F.bool_or(is_kind).alias(f"has_{kind}"))
        aggs.append(F.max(F.when(is_kind, F.col("at"))).alias(f"latest_{kind}"))
    return tagged.groupBy("dossier_id").agg(*aggs)


def delivery_state(milestones: DataFrame) -> DataFrame:
    """Whether the RDAF and the repair instruction arrived on or after the latest request."""
    p = F.col("latest_request")
    no_request = ~F.col("has_request") | p.isNull()
    rdaf_at = F.coalesce(F.col("latest_rdaf"), F.lit(MISSING_RDAF_DATE).cast("timestamp"))
    rdaf_ok = F.col("has_rdaf") & (no_request | (p <= rdaf_at))
    instr_ok = F.col("has_instruction") & (no_request | F.coalesce(p <= F.col("latest_instruction"), F.lit(False)))
    return milestones.select(
        "dossier_id",
        F.when(rdaf_ok, F.lit("RDAF Delivered")).otherwise(F.lit("RDAF Not Delivered")).alias("rdaf_state"),
        F.when(instr_ok, F.lit("Instruction Delivered")).otherwise(F.lit("Instruction Not Delivered")).alias(
            "instruction_state"
        ),
    )
