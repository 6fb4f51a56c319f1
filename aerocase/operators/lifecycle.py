"""Lifecycle state of every case from its ordered rep action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCALATION_TYPES = ["Customer", "Internal", "Parts"]


def case_events(actions: DataFrame, edits: DataFrame) -> DataFrame:
    """One event stream: rep actions and case edits as ``(dossier_id, at, seq, kind, ...)``.

    An edit that raises escalations gives a further row for each; ``logged`` marks the rows
    that stand for one entry of a log.
    """
    a = actions.where(F.col("dossier_id").isNotNull()).select(
        "dossier_id", F.col("action_time").alias("at"), "seq", "kind", "escalation_type",
        F.lit(None).cast("string").alias("tr_status"), F.lit(True).alias("logged"),
    )
    e = edits.where(F.col("dossier_id").isNotNull())
    edit_rows = e.select(
        "dossier_id", F.col("edited_at").alias("at"), "seq", F.lit("edit").alias("kind"),
        F.lit(None).cast("string").alias("escalation_type"),
        F.when(F.col("tr_status").isNotNull() & (F.col("tr_status") != "None"), F.col("tr_status")).alias("tr_status"),
        F.lit(True).alias("logged"),
    )
    raises = e.select(
        "dossier_id", F.col("edited_at").alias("at"), "seq", F.lit("escalate").alias("kind"),
        F.explode(
            F.filter(
                F.array(
                    F.when(F.coalesce("customer", F.lit(False)), F.lit("Customer")),
                    F.when(F.coalesce("internal", F.lit(False)), F.lit("Internal")),
                    F.when(F.coalesce("parts", F.lit(False)), F.lit("Parts")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("escalation_type"),
        F.lit(None).cast("string").alias("tr_status"), F.lit(False).alias("logged"),
    )
    return a.unionByName(edit_rows).unionByName(raises)


def case_lifecycle_state(events: DataFrame) -> DataFrame:
    """Each case's state after its events in time order.

    The request status is the last one an edit set; an escalation type is
    open when its last event raised it (not closed or undone). States:
    ``completed`` (status Completed), ``escalated`` (an escalation open),
    ``awaiting_customer`` (status At Customer) or ``in_work`` (any other
    activity). ``events`` counts log entries. Every fact is a ``max_by`` over the event order, which
    aggregates partially, so a very active case never sits in one task.
    """
    order = F.struct("at", "seq")
    esc_aggs = [
        F.max_by(
            F.col("kind") == "escalate",
            F.when(
                (F.col("escalation_type") == t)
                & F.col("kind").isin("escalate", "close_escalation", "undo_escalation"),
                order,
            ),
        ).alias(f"_open_{t}")
        for t in ESCALATION_TYPES
    ]
    facts = events.groupBy("dossier_id").agg(
        F.max_by("tr_status", F.when(F.col("tr_status").isNotNull(), order)).alias("request_status"),
        F.count_if("logged").alias("events"),
        F.max("at").alias("last_event_at"),
        *esc_aggs,
    )
    open_count = sum((F.coalesce(F.col(f"_open_{t}"), F.lit(False)).cast("int") for t in ESCALATION_TYPES), F.lit(0))
    state = (
        F.when(F.col("request_status") == "Completed", F.lit("completed"))
        .when(open_count > 0, F.lit("escalated"))
        .when(F.col("request_status") == "At Customer", F.lit("awaiting_customer"))
        .otherwise(F.lit("in_work"))
    )
    return facts.select(
        "dossier_id", state.alias("lifecycle_state"), "request_status", open_count.alias("open_escalations"),
        F.col("events").cast("bigint").alias("events"), "last_event_at",
    )
