"""Jobs that show what needs attention: worklists, backlogs, answers, similar cases and broken references."""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocase.operators import edits as ed
from aerocase.operators import messages as msg
from aerocase.operators import people as pp
from aerocase.operators import scoring as sc
from aerocase.operators.chains import follow_chains
from aerocase.operators.entries import alias_operator_codes
from aerocase.operators.similar import most_similar, word_set
from aerocase.plans import edit_jobs, message_jobs
from aerocase.plans.reference_views import SCORED_ENTRIES, TYPED_DOSSIERS, TYPED_MESSAGES
from aerocase.plans.tables import CaseTables
from aerocase.session import publish, shared_dir
from aerocase.streaming import activity


def answer_chains(spark: SparkSession, root: str) -> DataFrame:
    """Follow every request through its answers: how many messages, how long, and whether it ended with a final answer.

    A chain starts at each message that answers no other one, and goes from answer to answer.
    """
    t = CaseTables(spark, root)
    columns = ["source_line", "message_id", "dossier_id", "message_answer_id", "is_message_final_answer", "submit_time"]
    messages = publish(spark, msg.dedupe_messages(t.typed_messages.select(*columns)), "answer_messages").filter("message_id is not null")
    ids = messages.select(F.col("message_id").alias("next"))
    links = messages.select(F.col("message_id").alias("id"), F.col("message_answer_id").alias("next"))
    links = links.join(ids, "next", "left_semi").select("id", "next")
    links = publish(spark, ids.select(F.col("next").alias("id")).join(links, "id", "left"), "answer_links")
    answers = links.filter("id != next").select(F.col("next").alias("id"))
    chains = follow_chains(spark, links).join(answers, "id", "left_anti")
    first = messages.select(F.col("message_id").alias("id"), "dossier_id", F.col("submit_time").alias("asked"))
    last = messages.select(F.col("message_id").alias("last"), F.coalesce("is_message_final_answer", F.lit(False)).alias("final_answer"), "submit_time")
    return chains.join(first, "id").join(last, "last").select(
        F.col("id").alias("first_message_id"), "dossier_id", F.col("last").alias("last_message_id"), F.col("length").alias("messages"),
        "loops", "final_answer", ((F.unix_micros("submit_time") - F.unix_micros("asked")) / 3_600_000_000).alias("hours"),
    )


def daily_backlog(spark: SparkSession, root: str, since: str = "2024-01-01") -> DataFrame:
    """Cases opened, closed and still open per airline and day, from ``since`` to the day before the report."""
    t = CaseTables(spark, root)
    until = t.as_of.date() - timedelta(days=1)
    first, last = F.lit(since).cast("date"), F.lit(until)
    opening, closure = F.to_date("creation_time"), F.to_date("closure_time")
    cases = alias_operator_codes(t.current).filter("creation_time is not null").select(
        F.struct(F.col("operator_code_icao").alias("airline")).alias("of"), opening.alias("opening"), F.greatest(opening, closure).alias("closing"), closure.alias("closure")
    )
    # Days before the first one count together, as the backlog that it starts with.
    moves = cases.select("of", F.explode(F.array(
        F.struct(F.col("opening").alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(F.col("closure").isNotNull(), F.col("closing")).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("move")).select("of", F.greatest("move.at", F.date_sub(first, 1)).alias("day"), F.isnotnull("move.at").alias("dated"), "move.opened", "move.closed")
    counts = moves.filter("dated").groupBy("of", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    days = cases.select("of").distinct().withColumn("day", F.explode(F.sequence(F.date_sub(first, 1), last)))
    so_far = Window.partitionBy("of").orderBy("day")
    filled = days.join(counts, ["of", "day"], "left").fillna(0, ["opened", "closed"])
    return (
        filled.withColumn("open_cases", F.sum(F.col("opened") - F.col("closed")).over(so_far))
        .filter(F.col("day") >= first)
        .select("of.airline", "day", "opened", "closed", "open_cases")
    )


#: References between tables by the column that they name: table and column; a star marks a list.
REFERENCES = {
    "dossier_feed.dossier_id": [
        "message_feed.dossier_id", "metadata_feed.dossier_id", "link_feed.dossier_id", "approval_feed.dossier_id",
        "attachment_feed.dossier_id", "case_logs.dossier_id", "case_edits.dossier_id", "escalation_log.dossier_id",
        "user_actions.dossier_id", "link_feed.linked_dossier_id", "reps.favorites*", "teams.watch_list*",
    ],
    "message_feed.message_id": ["attachment_feed.message_id", "message_feed.message_answer_id"],
    "reps.user_id": ["case_edits.user_id", "escalation_log.user_id", "user_actions.user_id", "teams.members*"],
}


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Publish, for every reference between the tables, how many of its values name nothing that exists."""
    t = CaseTables(spark, root)

    def values(place: str) -> DataFrame:
        table, column = place.rstrip("*").split(".")
        value = F.explode(column) if place.endswith("*") else F.col(column)
        return t.table(table).select(value.alias("value")).select(F.trim(F.col("value").cast("string")).alias("value")).filter("value != ''")

    def union(frames: list[DataFrame]) -> DataFrame:
        whole = frames[0]
        for frame in frames[1:]:
            whole = whole.unionByName(frame)
        return whole

    pairs = [(target, source) for target, sources in REFERENCES.items() for source in sources]
    named = union([values(s).select(F.lit(s.rstrip("*")).alias("reference"), F.lit(target).alias("target"), "value") for target, s in pairs])
    existing = union([values(target).select(F.lit(target).alias("target"), "value") for target in REFERENCES]).distinct()
    counts = named.groupBy("reference", "target", "value").agg(F.count("*").alias("n"))
    checked = counts.join(existing.withColumn("exists", F.lit(True)), ["target", "value"], "left")
    missing = F.isnull("exists")
    found = checked.groupBy("reference").agg(
        F.sum("n").alias("filled"), F.sum(F.when(missing, F.col("n"))).alias("dangling"),
        F.count_if(missing).alias("missing_ids"), F.max(F.when(~missing, F.col("n"))).alias("most_per_id"),
    )
    every = spark.createDataFrame([(s.rstrip("*"), target) for target, s in pairs], "reference string, target string")
    return publish(spark, every.join(found, "reference", "left").fillna(0), "reference_checks")


def visibility_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish when each company was given or lost sight of each case, from the exports' snapshots."""
    t = CaseTables(spark, root)
    rows = t.typed_dossiers.filter("dossier_id is not null and update_time is not null").select(
        "dossier_id", "update_time", F.col("visible_by_company_code_icao").alias("companies")
    )
    in_time = Window.partitionBy("dossier_id").orderBy("update_time")
    states = rows.select("dossier_id", "update_time").distinct().select(
        "*", F.row_number().over(in_time).alias("state"), F.lead("update_time").over(in_time).alias("next_time")
    )
    seen = rows.select("dossier_id", "update_time", F.explode("companies").alias("company")).filter("company is not null").distinct()
    seen = seen.join(states, ["dossier_id", "update_time"])
    by_company = Window.partitionBy("dossier_id", "company").orderBy("state")
    new = F.coalesce(F.lag("state").over(by_company) != F.col("state") - 1, F.lit(True))
    ends = F.coalesce(F.lead("state").over(by_company) != F.col("state") + 1, F.lit(True)) & F.col("next_time").isNotNull()
    changes = seen.select("dossier_id", "company", F.array_compact(F.array(
        F.when(new, F.struct(F.col("update_time").alias("changed_at"), F.lit(True).alias("granted"))),
        F.when(ends, F.struct(F.col("next_time").alias("changed_at"), F.lit(False).alias("granted"))),
    )).alias("changes"))
    return publish(spark, changes.select("dossier_id", "company", F.inline("changes")), "visibility_audit")


def similar_solved_cases(spark: SparkSession, root: str) -> DataFrame:
    """For every open case, the three closed cases of its ATA chapter with the most similar titles."""
    t = CaseTables(spark, root)
    cases = t.current.filter("ata_chapter is not null and dossier_status in ('OPEN', 'CLSD')").select(
        "dossier_id", "dossier_status", "closure_time", "ata_chapter", word_set(F.col("dossier_title")).alias("words")
    ).filter(F.size("words") > 0)
    cases = publish(spark, cases.withColumn("form", F.md5(F.concat_ws(" ", "ata_chapter", "words"))), "case_title_words")
    opened, solved = (cases.filter(F.col("dossier_status") == s) for s in ("OPEN", "CLSD"))
    # Of equal titles only the three latest cases can be among the best.
    latest = Window.partitionBy("form").orderBy(F.col("closure_time").desc_nulls_last(), "solved_dossier_id")
    solved = solved.withColumnRenamed("dossier_id", "solved_dossier_id").withColumn("place", F.row_number().over(latest)).filter("place <= 3")
    titles = opened.select("ata_chapter", "form", "words").dropDuplicates(["form"])
    ranked = most_similar(titles, solved, "ata_chapter", [("closure_time", "descending"), ("solved_dossier_id", "ascending")])
    return opened.select("dossier_id", "form").join(ranked, "form").select("dossier_id", "rank", "solved_dossier_id", "similarity")


def _position(group: str, score: str, tie: str, cases: DataFrame) -> DataFrame:
    """``cases`` with their ``position`` in each group, by falling score, then by ``tie``.

    Cases with equal scores are numbered apart and shifted by the count of better ones, so
    a large group is sorted by many tasks.
    """
    counts = cases.groupBy(group, score).agg(F.count("*").alias("n"))
    better = Window.partitionBy(group).orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select(group, score, F.coalesce(F.sum("n").over(better), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy(group, score).orderBy(tie))
    return cases.withColumn("within", within).join(ahead, [group, score]).withColumn("position", (F.col("ahead") + F.col("within")).cast("int"))


def team_worklists(spark: SparkSession, root: str) -> DataFrame:
    """Publish each team's open cases in the order to work them, with their edits, escalations and delivery state."""
    t = CaseTables(spark, root)
    entries = t.entries()
    edits = ed.edits_of_entries(entries, t.table("case_edits"))
    raised = ed.raise_escalations(ed.apply_case_edits(ed.propagate_rts(entries, edits), edits), edits)
    bumps = sc.latest_bumps(t.table("case_edits"))
    bumped = raised.join(bumps, "dossier_id", "left").withColumn("bump", F.coalesce("_new_bump", F.lit(0)))
    bumped = publish(spark, bumped.drop("_new_bump"), "case_entries_edited")
    scored = sc.score_entries(bumped, sc.fetch_config(t.table("scoring_configs")) or [], t.as_of_ms)

    teams = t.table("teams")
    lists = scored.filter("dossier_status = 'OPEN'").join(teams.select("team_id", "operator_code"), F.col("operator_code_icao") == F.col("operator_code"))
    watched = teams.select("team_id", F.explode("watch_list").alias("dossier_id")).distinct().withColumn("watched", F.lit(True))
    placed = _position("team_id", "score", "dossier_id", lists)
    placed = placed.join(message_jobs.delivery_state(spark, root), "dossier_id", "left").join(watched, ["team_id", "dossier_id"], "left")
    return publish(spark, placed.select(
        "team_id", "position", "dossier_id", F.col("score").cast("int").alias("score"), "aircraft_status", "focal", "tr_status",
        "customer_escalation", "internal_escalation", "parts_escalation", "msn_rts", "rdaf_state", "instruction_state",
        F.col("message_soonest_requested_answer_time").alias("answer_due"), F.coalesce("watched", F.lit(False)).alias("watched"),
    ), "team_worklists")


def stream_team_activity(spark: SparkSession, root: str) -> DataFrame:
    """Count each team's comments and escalations by hour from the stream of rep actions; resumes where it stopped."""
    t = CaseTables(spark, root)
    base = f"{shared_dir(spark)}/streams/team_activity-{hashlib.sha256(t.root.encode()).hexdigest()[:16]}"
    actions = spark.readStream.schema(t.table("user_actions").schema).option("pathGlobFilter", "user_actions*.parquet").parquet(t.root)
    activity.start_activity(actions, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    members = pp.team_members(t.table("teams"), t.table("reps")).select("team_id", "members")
    return publish(spark, activity.team_activity(spark, f"{base}/table", members), "team_activity")


# Chains of answers, followed one message at a time, in DuckDB SQL.
ANSWER_CHAINS_SQL = f"""WITH RECURSIVE {TYPED_MESSAGES}, m AS (
    SELECT message_id, dossier_id, message_answer_id AS answer, submit_time, coalesce(is_message_final_answer, false) AS final
    FROM deduped_messages WHERE message_id IS NOT NULL
), chain AS (
    SELECT message_id AS head, message_id AS here, [message_id] AS path FROM m
    WHERE message_id NOT IN (SELECT answer FROM m WHERE answer IS NOT NULL AND answer != message_id)
    UNION ALL
    SELECT head, n.message_id, list_append(path, n.message_id)
    FROM chain JOIN m ON m.message_id = chain.here JOIN m n ON n.message_id = m.answer
    WHERE NOT list_contains(path, n.message_id)
), longest AS (SELECT head, arg_max(here, len(path)) AS tail, max(len(path)) AS messages FROM chain GROUP BY head)
SELECT head AS first_message_id, a.dossier_id, tail AS last_message_id, messages,
       z.answer IS NOT NULL AND z.answer IN (SELECT message_id FROM m) AS loops, z.final AS final_answer,
       (epoch_us(z.submit_time) - epoch_us(a.submit_time)) / 3600000000 AS hours
FROM longest JOIN m a ON a.message_id = head JOIN m z ON z.message_id = tail"""

# Cases opened, closed and open per airline and day, in DuckDB SQL.
DAILY_BACKLOG_SQL = f"""WITH {TYPED_DOSSIERS}, cases AS (
    SELECT CASE operator_code_icao WHEN 'USA' THEN 'AAL' ELSE operator_code_icao END AS airline,
           CAST(creation_time AT TIME ZONE 'UTC' AS DATE) AS opening,
           greatest(CAST(closure_time AT TIME ZONE 'UTC' AS DATE), CAST(creation_time AT TIME ZONE 'UTC' AS DATE)) AS closing,
           closure_time IS NOT NULL AS is_closed
    FROM current_dossiers WHERE creation_time IS NOT NULL
), days AS (
    SELECT airline, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT airline FROM cases), range(DATE '2024-01-01', DATE '2026-05-14', INTERVAL 1 DAY) r(d)
)
SELECT d.airline, day, count(*) FILTER (opening = day) AS opened, count(*) FILTER (is_closed AND closing = day) AS closed,
       count(*) FILTER (opening <= day AND NOT (is_closed AND closing <= day)) AS open_cases
FROM days d JOIN cases c ON c.airline IS NOT DISTINCT FROM d.airline GROUP BY d.airline, day"""

_REFERENCE = """SELECT '{name}' AS reference, '{target}' AS target, count(*) AS filled, count(*) FILTER (n IS NULL) AS dangling,
    count(DISTINCT v) FILTER (n IS NULL) AS missing_ids, coalesce(max(c) FILTER (n IS NOT NULL), 0) AS most_per_id
FROM (SELECT v, count(*) OVER (PARTITION BY v) AS c FROM (SELECT trim({value}) AS v FROM {table}) WHERE v != '')
LEFT JOIN (SELECT DISTINCT trim({key}) AS n FROM {other}) ON n = v"""

# Values of every reference that name nothing, in DuckDB SQL.
DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    _REFERENCE.format(
        name=s.rstrip("*"), target=target, table=s.split(".")[0], other=target.split(".")[0], key=target.split(".")[1],
        value=f"unnest({s.split('.')[1].rstrip('*')})" if s.endswith("*") else s.split(".")[1],
    )
    for target, sources in REFERENCES.items() for s in sources
)

# Who was given or lost sight of a case, in DuckDB SQL.
VISIBILITY_AUDIT_SQL = f"""WITH {TYPED_DOSSIERS}, states AS (
    SELECT dossier_id, update_time, list_distinct(flatten(list(coalesce(visible_by_company_code_icao, [])))) AS companies
    FROM typed_dossiers WHERE dossier_id IS NOT NULL AND update_time IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT *, coalesce(lag(companies) OVER (PARTITION BY dossier_id ORDER BY update_time), []) AS before FROM states
), changes AS (
    SELECT dossier_id, update_time AS changed_at, unnest(list_filter(companies, lambda x: NOT list_contains(before, x))) AS company, true AS granted FROM steps
    UNION ALL
    SELECT dossier_id, update_time, unnest(list_filter(before, lambda x: NOT list_contains(companies, x))), false FROM steps
)
SELECT dossier_id, company, changed_at, granted FROM changes WHERE company IS NOT NULL"""

# The three most similar closed cases of every open one, comparing all pairs, in DuckDB SQL.
SIMILAR_SOLVED_CASES_SQL = f"""WITH {TYPED_DOSSIERS}, cases AS (
    SELECT dossier_id, dossier_status, closure_time, ata_chapter,
           list_distinct(regexp_extract_all(lower(dossier_title), '[\\p{{L}}\\p{{Nd}}]+')) AS words
    FROM current_dossiers
), pairs AS (
    SELECT o.dossier_id, s.dossier_id AS solved_dossier_id, s.closure_time, len(list_intersect(o.words, s.words)) AS shared,
           shared / (len(o.words) + len(s.words) - shared) AS similarity
    FROM cases o JOIN cases s ON o.ata_chapter = s.ata_chapter AND o.dossier_status = 'OPEN' AND s.dossier_status = 'CLSD'
)
SELECT dossier_id, CAST(rank AS INT) AS rank, solved_dossier_id, similarity FROM (
    SELECT *, row_number() OVER (PARTITION BY dossier_id ORDER BY similarity DESC, closure_time DESC NULLS LAST, solved_dossier_id) AS rank
    FROM pairs WHERE shared > 0
) WHERE rank <= 3"""

# Hourly activity of every team, in DuckDB SQL.
STREAM_TEAM_ACTIVITY_SQL = """
SELECT t.team_id, date_trunc('hour', a.action_time) AS hour, count(*) FILTER (a.kind = 'comment') AS comments,
       count(*) FILTER (a.kind = 'escalate') AS escalations, count(*) AS actions, max(a.action_time) AS last_action
FROM teams t JOIN reps r ON r.operator_code = t.operator_code JOIN user_actions a ON a.user_id = r.user_id
GROUP BY t.team_id, hour"""


# Each team's open cases in working order, put together from the statements of the single jobs, in DuckDB SQL.
TEAM_WORKLISTS_SQL = f"""WITH {SCORED_ENTRIES}, bumps AS (
    SELECT dossier_id, arg_max(bump, seq) AS bump FROM case_edits WHERE bump IS NOT NULL GROUP BY dossier_id
), worked AS (
    SELECT t.team_id, e.dossier_id,
           CAST(floor((5 * urgency + 4 * airline + 3 * hours + 2 * creation + x.score) / 15 + 0.5) AS INTEGER) + coalesce(b.bump, 0) AS score,
           f.aircraft_status, f.focal, f.tr_status, r.customer_escalation, r.internal_escalation, r.parts_escalation, m.msn_rts,
           d.rdaf_state, d.instruction_state, e.message_soonest_requested_answer_time AS answer_due,
           coalesce(list_contains(t.watch_list, e.dossier_id), false) AS watched
    FROM teams t JOIN entries e ON e.operator_code_icao = t.operator_code AND e.dossier_status = 'OPEN'
    JOIN scores s ON s.dossier_id = e.dossier_id
    JOIN ({edit_jobs.ESCALATION_SCORES_SQL}) x ON x.dossier_id = e.dossier_id
    JOIN ({edit_jobs.APPLY_CASE_EDITS_SQL}) f ON f.dossier_id = e.dossier_id
    JOIN ({edit_jobs.RAISE_ESCALATIONS_SQL}) r ON r.dossier_id = e.dossier_id
    JOIN ({edit_jobs.PROPAGATE_RTS_SQL}) m ON m.dossier_id = e.dossier_id
    LEFT JOIN ({message_jobs.DELIVERY_STATE_SQL}) d ON d.dossier_id = e.dossier_id
    LEFT JOIN bumps b ON b.dossier_id = e.dossier_id
)
SELECT *, CAST(row_number() OVER (PARTITION BY team_id ORDER BY score DESC, dossier_id) AS INTEGER) AS position FROM worked"""
