"""Bulk edits and escalations applied to a snapshot of the case entries.

Reps edit one case at a time; here a whole table of edits, ordered by
``seq``, is applied to a snapshot at once and gives the next snapshot. Each
field takes the value of its latest real change, found by a grouped
``max_by`` (partial aggregation, so a case edited very often is reduced
before the shuffle) and joined back once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAVE_UNCHANGED = "None"
PLACEHOLDER = "No Value"
TEXT_FIELDS = ["aircraft_status", "focal", "tr_status"]
DATE_FIELDS = ["new_request_date", "rts"]
# Escalation types: the request column of an edit, the entry columns, the log type and id letter.
ESCALATIONS = [
    ("customer", "customer_escalation", "Customer", "C"),
    ("internal", "internal_escalation", "Internal", "I"),
    ("parts", "parts_escalation", "Parts", "P"),
]


def _empty():
    return F.array().cast("array<string>")


def edits_of_entries(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits whose case is an entry."""
    return edits.join(entries.select("dossier_id"), "dossier_id", "left_semi")


def apply_case_edits(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Patch status, focal, request status, request date and RTS from the latest change.

    A text field changes unless the edit holds NULL or ``None``; a date
    unless NULL. ``No Value`` is a value.
    """
    aggs = []
    for f in TEXT_FIELDS:
        changes = F.col(f).isNotNull() & (F.col(f) != LEAVE_UNCHANGED)
        aggs.append(F.max_by(F.col(f), F.when(changes, F.col("seq"))).alias(f"_new_{f}"))
    for f in DATE_FIELDS:
        aggs.append(F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_new_{f}"))
    latest = edits.groupBy("dossier_id").agg(*aggs)
    j = entries.join(latest, "dossier_id", "left")
    fields = TEXT_FIELDS + DATE_FIELDS
    return j.withColumns({f: F.coalesce(F.col(f"_new_{f}"), F.col(f)) for f in fields}).drop(
        *[f"_new_{f}" for f in fields]
    )


def clear_placeholders(entries: DataFrame) -> DataFrame:
    """``No Value`` becomes NULL in aircraft status and focal, on every row."""
    return entries.withColumns({f: F.nullif(F.col(f), F.lit(PLACEHOLDER)) for f in ("aircraft_status", "focal")})


def close_confirmed_cases(entries: DataFrame) -> DataFrame:
    """Workflow status becomes ``CLSD`` where the back office closed the case; entries without one start at NULL."""
    status = F.col("status") if "status" in entries.columns else F.lit(None).cast("string")
    return entries.withColumn("status", F.when(F.col("closed_by_back_office"), F.lit("CLSD")).otherwise(status))


def ordered_ids(order: Column, ids: Column) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), ids.alias("v")))), lambda x: x["v"])


def extend_watchlists(teams: DataFrame, entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Append each edited case to the watch list of its airline's teams, in ``seq`` order."""
    routed = edits.join(entries.select("dossier_id", F.col("operator_code_icao").alias("operator_code")), "dossier_id")
    per_code = routed.where(F.col("operator_code").isNotNull()).groupBy("operator_code").agg(
        ordered_ids(F.col("seq"), F.col("dossier_id")).alias("_new")
    )
    j = teams.join(per_code, "operator_code", "left")
    return j.withColumn(
        "watch_list", F.concat(F.coalesce(F.col("watch_list"), _empty()), F.coalesce(F.col("_new"), _empty()))
    ).drop("_new")


def propagate_rts(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Spread each edit's new RTS to its listed sibling cases as their aircraft RTS.

    The edited case takes the new RTS when it had no aircraft RTS, else the
    greatest of the new RTS and its siblings' own RTS. When several edits
    assign one case the latest ``seq`` wins (a sibling assignment after the
    edited case's own within one edit).
    """
    with_rts = edits.where(F.col("rts").isNotNull()).select("seq", "dossier_id", "rts", "siblings")
    sib = with_rts.select(
        "seq", F.col("dossier_id").alias("_editor"), F.col("rts").alias("_value"),
        F.explode(F.coalesce(F.col("siblings"), _empty())).alias("_target"),
    ).withColumn("_target", F.trim("_target"))
    known = entries.select(F.col("dossier_id").alias("_target"), F.col("rts").alias("_sib_rts"))
    sib = sib.join(known, "_target")
    best_sibling = sib.groupBy("seq").agg(F.max("_sib_rts").alias("_sib_max"))
    own = (
        with_rts.join(best_sibling, "seq", "left")
        .join(entries.select("dossier_id", F.col("msn_rts").alias("_old")), "dossier_id")
        .select(
            "seq", F.col("dossier_id").alias("_target"), F.lit(0).alias("_kind"),
            F.when(F.col("_old").isNull(), F.col("rts")).otherwise(F.greatest("rts", "_sib_max")).alias("_value"),
        )
    )
    assigned = own.unionByName(sib.select("seq", "_target", F.lit(1).alias("_kind"), "_value"))
    latest = assigned.groupBy("_target").agg(
        F.max_by("_value", F.struct("seq", "_kind")).alias("_new_msn_rts")
    ).withColumnRenamed("_target", "dossier_id")
    j = entries.join(latest, "dossier_id", "left")
    return j.withColumn(
        "msn_rts", F.when(F.col("_new_msn_rts").isNotNull(), F.col("_new_msn_rts")).otherwise(F.col("msn_rts"))
    ).drop("_new_msn_rts")


def raise_escalations(entries: DataFrame, edits: DataFrame) -> DataFrame:
    """Raise each requested escalation type once: flag, time and user of the first request.

    Only a type whose flag is not yet set is raised; raising again changes nothing.
    """
    aggs = []
    for req, flag, _, _ in ESCALATIONS:
        first = F.min_by(F.struct(F.col("edited_at").alias("at"), F.col("user_id").alias("by")),
                         F.when(F.coalesce(F.col(req), F.lit(False)), F.col("seq")))
        aggs.append(first.alias(f"_{req}"))
    firsts = edits.groupBy("dossier_id").agg(*aggs)
    j = entries.join(firsts, "dossier_id", "left")
    out = {}
    for req, flag, _, _ in ESCALATIONS:
        already = F.coalesce(F.col(flag), F.lit(False))
        raise_now = ~already & F.col(f"_{req}").isNotNull()
        at_col, by_col = flag.replace("_escalation", "_escalated_at"), flag.replace("_escalation", "_escalated_by")
        out[at_col] = F.when(raise_now, F.col(f"_{req}.at")).otherwise(
            F.col(at_col) if at_col in entries.columns else F.lit(None).cast("timestamp"))
        out[by_col] = F.when(raise_now, F.col(f"_{req}.by")).otherwise(
            F.col(by_col) if by_col in entries.columns else F.lit(None).cast("string"))
        out[f"_raised_{req}"] = raise_now
        out[flag] = already | raise_now
    return j.withColumns(out).drop(*[f"_{req}" for req, _, _, _ in ESCALATIONS])


def log_escalations(log: DataFrame, raised: DataFrame) -> DataFrame:
    """One log row per escalation raised in the batch, numbered per case and type.

    ``raised`` is the output of ``raise_escalations``. The id is
    ``<dossier>-<n>-<C|I|P>`` with ``n`` the prior count of that case and
    type plus one.
    """
    rows = None
    for req, flag, kind, letter in ESCALATIONS:
        part = raised.where(F.col(f"_raised_{req}")).select(
            "dossier_id", F.lit(kind).alias("escalation_type"), F.lit(letter).alias("_letter"),
            F.col("operator_code_icao").alias("operator_code"),
            F.col(flag.replace("_escalation", "_escalated_by")).alias("user_id"),
            F.col(flag.replace("_escalation", "_escalated_at")).alias("raised_at"),
        )
        rows = part if rows is None else rows.unionByName(part)
    prior = log.groupBy("dossier_id", "escalation_type").agg(F.count(F.lit(1)).alias("_prior"))
    j = rows.join(prior, ["dossier_id", "escalation_type"], "left")
    n = (F.coalesce(F.col("_prior"), F.lit(0)) + 1).cast("string")
    return j.select(
        "dossier_id", "escalation_type", F.concat_ws("-", F.col("dossier_id"), n, F.col("_letter")).alias("escalation_id"),
        "operator_code", "user_id", "raised_at",
    )


def escalation_requests(actions: DataFrame) -> DataFrame:
    """Per (case, type), the latest close or undo request."""
    req = actions.where(
        F.col("kind").isin("close_escalation", "undo_escalation")
        & F.col("dossier_id").isNotNull() & F.col("escalation_type").isNotNull()
    )
    return req.groupBy("dossier_id", "escalation_type").agg(F.max_by("kind", "seq").alias("kind"))


def clear_escalations(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The escalation log after close and undo requests: undo removes the latest row.

    The latest row of a case and type is the one numbered with their count.
    """
    letters = F.create_map(*[x for _, _, kind, letter in ESCALATIONS for x in (F.lit(kind), F.lit(letter))])
    undo = requests.where(F.col("kind") == "undo_escalation")
    counts = log.groupBy("dossier_id", "escalation_type").agg(F.count(F.lit(1)).alias("_k"))
    doomed = undo.join(counts, ["dossier_id", "escalation_type"]).select(
        F.concat_ws("-", F.col("dossier_id"), F.col("_k").cast("string"),
                    F.try_element_at(letters, F.col("escalation_type"))).alias("escalation_id")
    )
    return log.join(doomed, "escalation_id", "left_anti")


def reset_escalations(entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Clear flag, time and user of every escalation that a request closes or undoes."""
    flags = requests.groupBy("dossier_id").agg(
        *[F.bool_or(F.col("escalation_type") == kind).alias(f"_clear_{req}") for req, _, kind, _ in ESCALATIONS]
    )
    j = entries.join(flags, "dossier_id", "left")
    out = {}
    for req, flag, _, _ in ESCALATIONS:
        clear = F.coalesce(F.col(f"_clear_{req}"), F.lit(False))
        at_col, by_col = flag.replace("_escalation", "_escalated_at"), flag.replace("_escalation", "_escalated_by")
        out[flag] = F.when(clear, F.lit(False)).otherwise(F.col(flag))
        if at_col in entries.columns:
            out[at_col] = F.when(clear, F.lit(None).cast("timestamp")).otherwise(F.col(at_col))
        if by_col in entries.columns:
            out[by_col] = F.when(clear, F.lit(None).cast("string")).otherwise(F.col(by_col))
    return j.withColumns(out).drop(*[f"_clear_{req}" for req, _, _, _ in ESCALATIONS])


def sync_case_status(entries: DataFrame, feed: DataFrame) -> DataFrame:
    """Where a feed row exists, overwrite status and times from it, NULLs included."""
    f = feed.select(
        "dossier_id", F.lit(True).alias("_hit"), F.col("dossier_status").alias("_status"),
        F.col("update_time").alias("_update"), F.col("submit_time").alias("_submit"),
        F.col("closure_time").alias("_closure"),
    )
    j = entries.join(f, "dossier_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    status = F.when(F.coalesce(F.col("_status").contains("OPEN"), F.lit(False)), F.lit("OPEN")).otherwise(F.lit("CLSD"))

    def keep(c, dtype):
        return F.col(c) if c in entries.columns else F.lit(None).cast(dtype)

    return j.withColumns(
        {
            "status": F.when(hit, status).otherwise(keep("status", "string")),
            "update_time": F.when(hit, F.col("_update")).otherwise(F.col("update_time")),
            "submit_time": F.when(hit, F.col("_submit")).otherwise(F.col("submit_time")),
            "closure_time": F.when(hit, F.col("_closure")).otherwise(F.col("closure_time")),
            "latest_action": F.when(hit, F.col("_update")).otherwise(keep("latest_action", "timestamp")),
        }
    ).drop("_hit", "_status", "_update", "_submit", "_closure")


def delete_cases(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """Bulk delete the entries whose ``dossier_id`` is in ``keys``."""
    return entries.join(keys.select("dossier_id"), "dossier_id", "left_anti")


QUEUE_COLUMNS = ["kind", "seq", "dossier_id", "queued_at"]


def stage_actions(actions: DataFrame, edits: DataFrame) -> DataFrame:
    """Queue deferred work: every comment, and the latest field edit of each case."""
    comments = actions.where((F.col("kind") == "comment") & F.col("dossier_id").isNotNull()).select(
        F.lit("comment").alias("kind"), "seq", "dossier_id", F.col("action_time").alias("queued_at")
    )
    latest_edit = (
        edits.where(F.col("dossier_id").isNotNull())
        .groupBy("dossier_id")
        .agg(F.max_by(F.struct("seq", "edited_at"), "seq").alias("_e"))
        .select(F.lit("edit").alias("kind"), F.col("_e.seq").alias("seq"), "dossier_id",
                F.col("_e.edited_at").alias("queued_at"))
    )
    return comments.unionByName(latest_edit)


def clear_staged_actions(queue: DataFrame, keys: DataFrame, comments: bool = True, edits: bool = True) -> DataFrame:
    """Drop queued comments, edits or both for the cases in ``keys``."""
    kinds = [k for k, on in (("comment", comments), ("edit", edits)) if on]
    doomed = queue.where(F.col("kind").isin(*kinds)).join(keys.select("dossier_id"), "dossier_id", "left_semi")
    return queue.join(doomed.select("kind", "seq"), ["kind", "seq"], "left_anti").select(*queue.columns)
