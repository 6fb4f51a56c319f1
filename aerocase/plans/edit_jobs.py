"""Jobs that apply rep edits, escalations and queued actions to the entries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import comments as cm
from aerocase.operators import edits as ed
from aerocase.operators import ingest
from aerocase.operators import scoring as sc
from aerocase.operators import stored_scores
from aerocase.plans.reference_views import LABEL_RTS, SCORED_ENTRIES, TYPED_DOSSIERS
from aerocase.plans.tables import CaseTables
from aerocase.session import publish, shared_dir
from aerocase.sources.part_table import best_per_key, merge_rows, read_parts

EDIT_FIELDS = ["dossier_id", "aircraft_status", "focal", "tr_status", "new_request_date", "rts"]
ESCALATION_COLUMNS = [
    "dossier_id", "customer_escalation", "customer_escalated_at", "customer_escalated_by",
    "internal_escalation", "internal_escalated_at", "internal_escalated_by",
    "parts_escalation", "parts_escalated_at", "parts_escalated_by",
]
LOG_COLUMNS = ["escalation_id", "dossier_id", "escalation_type", "operator_code", "user_id", "raised_at"]


def _edits(t: CaseTables, entries: DataFrame) -> DataFrame:
    return ed.edits_of_entries(entries, t.table("case_edits"))


def apply_case_edits(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next entries snapshot with the batch of rep edits applied."""
    t = CaseTables(spark, root)
    entries = t.entries()
    patched = publish(spark, ed.apply_case_edits(entries, _edits(t, entries)), "case_entries")
    return patched.select(*EDIT_FIELDS)


def clear_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Edited entries with the ``No Value`` placeholder turned into NULL."""
    t = CaseTables(spark, root)
    entries = t.entries()
    patched = ed.apply_case_edits(entries, _edits(t, entries))
    return ed.clear_placeholders(patched).select(*EDIT_FIELDS)


def extend_watchlists(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next team snapshot with edited cases added to their airline's watch lists."""
    t = CaseTables(spark, root)
    entries = t.entries(with_aircraft_rts=False)
    teams = ed.extend_watchlists(t.table("teams"), entries, _edits(t, entries))
    return publish(spark, teams, "teams").select("team_id", "watch_list")


def propagate_rts(spark: SparkSession, root: str) -> DataFrame:
    """Every entry's aircraft RTS after spreading edited RTS dates to sibling cases."""
    t = CaseTables(spark, root)
    entries = t.entries()
    return ed.propagate_rts(entries, _edits(t, entries)).select("dossier_id", "msn_rts")


def raise_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Escalation flags, times and users after raising the requested escalations."""
    t = CaseTables(spark, root)
    entries = t.entries(with_aircraft_rts=False)
    return ed.raise_escalations(entries, _edits(t, entries)).select(*ESCALATION_COLUMNS)


def log_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Append a numbered log row for every escalation raised in the batch."""
    t = CaseTables(spark, root)
    entries = t.entries(with_aircraft_rts=False)
    log = t.table("escalation_log")
    new_rows = ed.log_escalations(log, ed.raise_escalations(entries, _edits(t, entries)))
    new_rows = publish(spark, new_rows, "escalation_log_additions")
    publish(spark, log.unionByName(new_rows.select(*LOG_COLUMNS)), "escalation_log")
    return new_rows


def escalation_scores(spark: SparkSession, root: str) -> DataFrame:
    """Escalation score of every entry after raising the requested escalations."""
    t = CaseTables(spark, root)
    entries = t.entries(with_aircraft_rts=False)
    raised = ed.raise_escalations(entries, _edits(t, entries))
    return raised.select("dossier_id", sc.score_escalations().alias("score"))


def clear_escalations(spark: SparkSession, root: str) -> DataFrame:
    """Publish the escalation log after close and undo requests, and the escalated entries reset."""
    t = CaseTables(spark, root)
    requests = ed.escalation_requests(t.table("user_actions"))
    log = publish(spark, ed.clear_escalations(t.table("escalation_log"), requests), "escalation_log")
    entries = t.entries()
    raised = ed.raise_escalations(entries, _edits(t, entries))
    raised = raised.drop(*[c for c in raised.columns if c.startswith("_raised_")])
    publish(spark, ed.reset_escalations(raised, requests), "case_entries")
    return log


def sync_case_status(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite each case's status and times from the latest dossier export."""
    t = CaseTables(spark, root)
    typed = t.typed_dossiers.drop("_ingested_at", "_source_dataset")
    first = ingest.earliest_snapshot(typed).drop("_row_uid")
    return ed.sync_case_status(first, t.current).select(
        "dossier_id", "status", "update_time", "submit_time", "closure_time", "latest_action"
    )


def delete_cases(spark: SparkSession, root: str) -> DataFrame:
    """Publish the next entries snapshot without cancelled cases."""
    t = CaseTables(spark, root)
    keys = t.current.where(F.col("dossier_status") == "CANCELLED").select("dossier_id")
    return publish(spark, ed.delete_cases(t.entries(), keys), "case_entries").select("dossier_id", "dossier_status")


def _queue(t: CaseTables) -> DataFrame:
    return ed.stage_actions(t.table("user_actions"), t.table("case_edits"))


def stage_actions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the queue of deferred rep work."""
    t = CaseTables(spark, root)
    return publish(spark, _queue(t), "action_queue")


def clear_staged_actions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the queue without the queued work of cases that are now closed."""
    t = CaseTables(spark, root)
    closed = t.current.where(F.col("dossier_status") == "CLSD").select("dossier_id")
    return publish(spark, ed.clear_staged_actions(_queue(t), closed), "action_queue")


def _full_action(t: CaseTables, entries: DataFrame, edits: DataFrame):
    """Patch fields, extend watch lists, spread RTS, raise and log escalations, rescore.

    The edited entries feed the team, log and score outputs and the score
    bounds, so they are published once and read back, not recomputed for
    each output.
    """
    patched = ed.apply_case_edits(entries, edits)
    spread = ed.propagate_rts(patched, edits)
    raised = publish(t.spark, ed.raise_escalations(spread, edits), "case_entries_edited")
    # Watch lists read only the case key and airline, which the later steps leave unchanged.
    teams = ed.extend_watchlists(t.table("teams"), raised, edits)
    new_log = ed.log_escalations(t.table("escalation_log"), raised)
    slots = sc.fetch_config(t.table("scoring_configs")) or []
    base = sc.score_entries(entries, slots, t.as_of_ms)
    edited = edits.select("dossier_id").distinct().withColumn("_edited", F.lit(True))
    rescored = sc.score_entries(raised.drop("score"), slots, t.as_of_ms, population=raised)
    rescored = (
        rescored.join(edited, "dossier_id", "left")
        .join(base.select("dossier_id", F.col("score").alias("_old_score")), "dossier_id")
        .withColumn("score", F.when(F.col("_edited"), F.col("score")).otherwise(F.col("_old_score")))
        .drop("_edited", "_old_score")
    )
    return rescored.drop(*[c for c in rescored.columns if c.startswith("_raised_")]), teams, new_log


FULL_ACTION_COLUMNS = EDIT_FIELDS + ["msn_rts", "customer_escalation", "internal_escalation", "parts_escalation", "score"]


def rep_edit_full_action(spark: SparkSession, root: str) -> DataFrame:
    """A batch of rep edits with every follow-up step; publishes entries, teams and log."""
    t = CaseTables(spark, root)
    entries = t.entries()
    edits = _edits(t, entries)
    out, teams, new_log = _full_action(t, entries, edits)
    publish(spark, teams, "teams")
    publish(spark, t.table("escalation_log").unionByName(new_log.select(*LOG_COLUMNS)), "escalation_log")
    return publish(spark, out, "case_entries").select(*FULL_ACTION_COLUMNS)


def log_table(t: CaseTables) -> str:
    """Where the case logs that queued comments are posted to are stored."""
    return f"{shared_dir(t.spark)}/tables/posted_case_logs/{hashlib.sha256(t.root.encode()).hexdigest()[:16]}"


def post_once(spark: SparkSession, table: str, logs: DataFrame, posts: DataFrame) -> DataFrame:
    """Post comments to the case logs stored at ``table``, each one once however often this runs; return the logs.

    ``logs`` gives the cases that the table does not have yet; of a case that stands in it twice, one
    row is taken. Each log is written together with the last action in it (``posted_seq``), so a run
    that stops anywhere leaves either both or neither. Only buckets with a new comment are
    written. Posts to unknown cases wait until the case is there and the posts are given again.
    """
    last = F.col("posted_seq")
    fresh = best_per_key(logs.where(F.col("dossier_id").isNotNull()), "dossier_id", F.struct("comments", "linked_comments"))
    merge_rows(spark, table, fresh.withColumn("posted_seq", F.lit(-1).cast("long")), "dossier_id", last)
    stored = read_parts(spark, table)
    if stored is None:
        return fresh.withColumn("posted_seq", F.lit(-1).cast("long"))
    merge_rows(spark, table, cm.logs_with_new_posts(stored, posts), "dossier_id", last)
    return read_parts(spark, table)


def replay_staged_actions(spark: SparkSession, root: str) -> DataFrame:
    """Apply queued comments, then queued field edits with their follow-ups.

    Comments leave the queue once posted; queued edits stay. Comments go to the
    stored case logs, which know what they have, so a replay that stopped can be
    run again. Publishes the entries, teams, escalation log and the remaining
    queue, and returns the next entries.
    """
    t = CaseTables(spark, root)
    # The queue feeds the posted comments, the edits and the remaining queue; read it once.
    queue = publish(spark, _queue(t), "action_queue_replayed")
    actions = t.table("user_actions")
    users = t.table("reps").select("user_id", "name")
    queued_comments = actions.join(
        queue.where(F.col("kind") == "comment").select("seq"), "seq", "left_semi"
    )
    posts = cm.resolve_mentions(cm.comment_posts(queued_comments), users, keys=("seq",))
    post_once(spark, log_table(t), t.table("case_logs"), posts)
    entries = t.entries()
    queued_edits = t.table("case_edits").join(queue.where(F.col("kind") == "edit").select("seq"), "seq", "left_semi")
    out, teams, new_log = _full_action(t, entries, ed.edits_of_entries(entries, queued_edits))
    publish(spark, teams, "teams")
    publish(spark, t.table("escalation_log").unionByName(new_log.select(*LOG_COLUMNS)), "escalation_log")
    publish(spark, queue.where(F.col("kind") == "edit"), "action_queue")
    return publish(spark, out, "case_entries").select(*FULL_ACTION_COLUMNS)


def bump_and_rescore(spark: SparkSession, root: str) -> DataFrame:
    """Apply manual score bumps from rep edits and rescore only the bumped entries."""
    t = CaseTables(spark, root)
    slots = sc.fetch_config(t.table("scoring_configs")) or []
    entries = t.entries(with_aircraft_rts=any(s.key == "MSN RTS" for s in slots))
    bounds = sc.population_bounds(entries, slots, t.as_of_ms)
    scored = sc.score_entries(entries, slots, t.as_of_ms, bounds=bounds)
    out = sc.bump_and_rescore(scored, sc.latest_bumps(t.table("case_edits")), slots, t.as_of_ms, bounds)
    return out.select("dossier_id", F.col("bump").cast("int").alias("bump"), F.col("score").cast("int").alias("score"),
                      "bumped")


def bump_stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """Bumps of rep edits in the day's stored scores, which only rescore cases with a new one.

    The first run of a day scores every case and stores the table.
    """
    t = CaseTables(spark, root)
    table = f"{shared_dir(spark)}/tables/scores/{hashlib.sha256(t.root.encode()).hexdigest()[:16]}-{t.as_of_date}"
    slots = sc.fetch_config(t.table("scoring_configs")) or []
    if read_parts(spark, table) is None:
        stored_scores.store_scores(spark, table, t.entries(), slots, t.as_of_ms)
    stored_scores.bump_stored_scores(spark, table, t.table("case_edits"), slots, t.as_of_ms)
    stored = read_parts(spark, table)
    if stored is None:  # there are no cases
        return spark.createDataFrame([], "dossier_id string, bump int, score int")
    return stored.select("dossier_id", F.col("bump").cast("int").alias("bump"), F.col("score").cast("int").alias("score"))


# The queue of deferred comments and latest field edits, in DuckDB SQL.
STAGE_ACTIONS_SQL = """
SELECT 'comment' AS kind, seq, dossier_id, action_time AS queued_at
FROM user_actions WHERE kind = 'comment' AND dossier_id IS NOT NULL
UNION ALL
SELECT 'edit' AS kind, seq, dossier_id, edited_at AS queued_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY dossier_id ORDER BY seq DESC) AS rn
    FROM case_edits WHERE dossier_id IS NOT NULL
)
WHERE rn = 1
"""

# Current cases left after deleting the cancelled ones, in DuckDB SQL.
DELETE_CASES_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id, dossier_status FROM current_dossiers
WHERE dossier_status IS DISTINCT FROM 'CANCELLED'"""

# The action queue without the work of closed cases, in DuckDB SQL.
CLEAR_STAGED_ACTIONS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT * FROM ({STAGE_ACTIONS_SQL}) q
WHERE q.dossier_id NOT IN (SELECT dossier_id FROM current_dossiers WHERE dossier_status = 'CLSD')"""

# Entries with every edit of the batch applied and escalations raised, in DuckDB SQL.
_EDITED_ENTRIES = f"""{LABEL_RTS}, entry_rows AS (
    SELECT c.dossier_id, CASE WHEN c.operator_code_icao = 'USA' THEN 'AAL' ELSE c.operator_code_icao END
               AS operator_code_icao,
           CAST(timezone('UTC', c.message_soonest_requested_answer_time) AS DATE) AS new_request_date, l.rts
    FROM current_dossiers c JOIN labelled l ON l.dossier_id = c.dossier_id
), batch AS (
    SELECT e.* FROM case_edits e WHERE e.dossier_id IN (SELECT dossier_id FROM entry_rows)
), changes AS (
    SELECT dossier_id,
           arg_max(aircraft_status, seq) FILTER (WHERE aircraft_status IS NOT NULL AND aircraft_status <> 'None')
               AS aircraft_status,
           arg_max(focal, seq) FILTER (WHERE focal IS NOT NULL AND focal <> 'None') AS focal,
           arg_max(tr_status, seq) FILTER (WHERE tr_status IS NOT NULL AND tr_status <> 'None') AS tr_status,
           arg_max(new_request_date, seq) FILTER (WHERE new_request_date IS NOT NULL) AS new_request_date,
           arg_max(rts, seq) FILTER (WHERE rts IS NOT NULL) AS rts,
           bool_or(coalesce(customer, false)) AS customer_escalation,
           arg_min(edited_at, seq) FILTER (WHERE customer) AS customer_escalated_at,
           arg_min(user_id, seq) FILTER (WHERE customer) AS customer_escalated_by,
           bool_or(coalesce(internal, false)) AS internal_escalation,
           arg_min(edited_at, seq) FILTER (WHERE internal) AS internal_escalated_at,
           arg_min(user_id, seq) FILTER (WHERE internal) AS internal_escalated_by,
           bool_or(coalesce(parts, false)) AS parts_escalation,
           arg_min(edited_at, seq) FILTER (WHERE parts) AS parts_escalated_at,
           arg_min(user_id, seq) FILTER (WHERE parts) AS parts_escalated_by
    FROM batch GROUP BY dossier_id
), edited AS (
    SELECT e.dossier_id, e.operator_code_icao, c.aircraft_status, c.focal, c.tr_status,
           coalesce(c.new_request_date, e.new_request_date) AS new_request_date, coalesce(c.rts, e.rts) AS rts,
           coalesce(c.customer_escalation, false) AS customer_escalation, c.customer_escalated_at,
           c.customer_escalated_by,
           coalesce(c.internal_escalation, false) AS internal_escalation, c.internal_escalated_at,
           c.internal_escalated_by,
           coalesce(c.parts_escalation, false) AS parts_escalation, c.parts_escalated_at, c.parts_escalated_by
    FROM entry_rows e LEFT JOIN changes c ON c.dossier_id = e.dossier_id
)"""

# Case fields after the batch of edits, in DuckDB SQL.
APPLY_CASE_EDITS_SQL = f"""WITH {_EDITED_ENTRIES}
SELECT dossier_id, aircraft_status, focal, tr_status, new_request_date, rts FROM edited"""

# Edited case fields with the No Value placeholder cleared, in DuckDB SQL.
CLEAR_PLACEHOLDERS_SQL = f"""WITH {_EDITED_ENTRIES}
SELECT dossier_id, nullif(aircraft_status, 'No Value') AS aircraft_status, nullif(focal, 'No Value') AS focal,
       tr_status, new_request_date, rts
FROM edited"""

# Escalation flags, times and users after the batch, in DuckDB SQL.
RAISE_ESCALATIONS_SQL = f"""WITH {_EDITED_ENTRIES}
SELECT dossier_id, customer_escalation, customer_escalated_at, customer_escalated_by,
       internal_escalation, internal_escalated_at, internal_escalated_by,
       parts_escalation, parts_escalated_at, parts_escalated_by
FROM edited"""

# New escalation log rows, numbered after the rows already logged, in DuckDB SQL.
LOG_ESCALATIONS_SQL = f"""WITH {_EDITED_ENTRIES}, raised AS (
    SELECT dossier_id, 'Customer' AS escalation_type, 'C' AS letter, operator_code_icao, customer_escalated_by AS user_id,
           customer_escalated_at AS raised_at FROM edited WHERE customer_escalation
    UNION ALL
    SELECT dossier_id, 'Internal', 'I', operator_code_icao, internal_escalated_by, internal_escalated_at
    FROM edited WHERE internal_escalation
    UNION ALL
    SELECT dossier_id, 'Parts', 'P', operator_code_icao, parts_escalated_by, parts_escalated_at
    FROM edited WHERE parts_escalation
), logged AS (
    SELECT dossier_id, escalation_type, count(*) AS n FROM escalation_log GROUP BY dossier_id, escalation_type
)
SELECT r.dossier_id, r.escalation_type,
       r.dossier_id || '-' || CAST(coalesce(l.n, 0) + 1 AS VARCHAR) || '-' || r.letter AS escalation_id,
       r.operator_code_icao AS operator_code, r.user_id, r.raised_at
FROM raised r LEFT JOIN logged l ON l.dossier_id = r.dossier_id AND l.escalation_type = r.escalation_type"""

# 33 points per raised escalation flag, in DuckDB SQL.
ESCALATION_SCORES_SQL = f"""WITH {_EDITED_ENTRIES}
SELECT dossier_id, 33.0 * (CAST(customer_escalation AS INTEGER) + CAST(internal_escalation AS INTEGER)
                           + CAST(parts_escalation AS INTEGER)) AS score
FROM edited"""

# Status and times of every case overwritten from the latest export, in DuckDB SQL.
SYNC_CASE_STATUS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id, CASE WHEN contains(dossier_status, 'OPEN') THEN 'OPEN' ELSE 'CLSD' END AS status,
       update_time, submit_time, closure_time, update_time AS latest_action
FROM current_dossiers"""

# Aircraft RTS of every entry after spreading edited RTS dates to sibling cases, in DuckDB SQL.
PROPAGATE_RTS_SQL = f"""WITH {LABEL_RTS}, per_case AS (
    SELECT dossier_id, max(b.rts) AS msn_rts
    FROM (SELECT DISTINCT dossier_id, unnest(aircraft_msn) AS msn FROM labelled) u
    JOIN by_msn b ON b.msn = u.msn
    GROUP BY dossier_id
), entry_rows AS (
    SELECT l.dossier_id, l.rts, p.msn_rts FROM labelled l LEFT JOIN per_case p ON p.dossier_id = l.dossier_id
), rts_edits AS (
    SELECT seq, dossier_id, rts, siblings FROM case_edits
    WHERE rts IS NOT NULL AND dossier_id IN (SELECT dossier_id FROM entry_rows)
), sibling_rows AS (
    SELECT e.seq, e.rts AS value, trim(u.s) AS target
    FROM rts_edits e, unnest(coalesce(e.siblings, [])) AS u(s)
), known_siblings AS (
    SELECT s.seq, s.value, s.target, r.rts AS sibling_rts
    FROM sibling_rows s JOIN entry_rows r ON r.dossier_id = s.target
), own AS (
    SELECT e.seq, e.dossier_id AS target,
           CASE WHEN r.msn_rts IS NULL THEN e.rts
                ELSE greatest(e.rts, (SELECT max(k.sibling_rts) FROM known_siblings k WHERE k.seq = e.seq)) END AS value
    FROM rts_edits e JOIN entry_rows r ON r.dossier_id = e.dossier_id
), assignments AS (
    SELECT seq, 0 AS step, target, value FROM own
    UNION ALL
    SELECT seq, 1, target, value FROM known_siblings
), winners AS (
    SELECT target, arg_max(value, (seq, step)) AS value FROM assignments GROUP BY target
)
SELECT r.dossier_id, CASE WHEN w.target IS NULL THEN r.msn_rts ELSE w.value END AS msn_rts
FROM entry_rows r LEFT JOIN winners w ON w.target = r.dossier_id"""

# Team watch lists extended by the edited cases of their airline, in DuckDB SQL.
EXTEND_WATCHLISTS_SQL = f"""WITH {TYPED_DOSSIERS}, aliased AS (
    SELECT dossier_id, CASE WHEN operator_code_icao = 'USA' THEN 'AAL' ELSE operator_code_icao END AS code
    FROM current_dossiers
), per_code AS (
    SELECT a.code, list(e.dossier_id ORDER BY e.seq) AS ids
    FROM case_edits e JOIN aliased a ON a.dossier_id = e.dossier_id
    WHERE a.code IS NOT NULL
    GROUP BY a.code
)
SELECT t.team_id, list_concat(coalesce(t.watch_list, []), coalesce(p.ids, [])) AS watch_list
FROM teams t LEFT JOIN per_code p ON p.code = t.operator_code"""

# The escalation log after closes and undos, in DuckDB SQL.
CLEAR_ESCALATIONS_SQL = """
WITH requests AS (
    SELECT dossier_id, escalation_type, arg_max(kind, seq) AS kind
    FROM user_actions
    WHERE kind IN ('close_escalation', 'undo_escalation') AND dossier_id IS NOT NULL AND escalation_type IS NOT NULL
    GROUP BY dossier_id, escalation_type
), counts AS (
    SELECT dossier_id, escalation_type, count(*) AS n FROM escalation_log GROUP BY dossier_id, escalation_type
), removed AS (
    SELECT r.dossier_id || '-' || CAST(c.n AS VARCHAR) || '-'
           || CASE r.escalation_type WHEN 'Customer' THEN 'C' WHEN 'Internal' THEN 'I' WHEN 'Parts' THEN 'P' END
           AS escalation_id
    FROM requests r JOIN counts c ON c.dossier_id = r.dossier_id AND c.escalation_type = r.escalation_type
    WHERE r.kind = 'undo_escalation'
)
SELECT escalation_id, dossier_id, escalation_type, operator_code, user_id, raised_at
FROM escalation_log
WHERE escalation_id NOT IN (SELECT escalation_id FROM removed WHERE escalation_id IS NOT NULL)
"""

# Priority plus the latest manual bump of each bumped entry; bounds from all entries, in DuckDB SQL.
BUMP_AND_RESCORE_SQL = f"""WITH {SCORED_ENTRIES}, bumps AS (
    SELECT dossier_id, arg_max(bump, seq) AS bump FROM case_edits WHERE bump IS NOT NULL GROUP BY dossier_id
)
SELECT p.dossier_id, coalesce(b.bump, 0) AS bump, p.score + coalesce(b.bump, 0) AS score, b.bump IS NOT NULL AS bumped
FROM priority p LEFT JOIN bumps b ON b.dossier_id = p.dossier_id"""

# The stored scores after the bumps, in DuckDB SQL.
BUMP_STORED_SCORES_SQL = f"SELECT dossier_id, bump, score FROM ({BUMP_AND_RESCORE_SQL})"
