"""Jobs over messages, approvals and attachments, and the airline rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerocase.operators import documents as docs
from aerocase.operators import messages as msg
from aerocase.operators import rollups
from aerocase.operators.entries import alias_operator_codes
from aerocase.plans.reference_views import LIMITATION_LIFE, TYPED_DOSSIERS, TYPED_MESSAGES
from aerocase.plans.tables import CaseTables
from aerocase.session import publish


def _typed_messages(t: CaseTables, *columns: str) -> DataFrame:
    """Typed messages; with ``columns``, only these and what deduplication needs.

    Deduplication packs each message into one value, so Spark cannot drop unused columns later.
    """
    every = t.typed_messages.drop("_ingested_at", "_source_dataset", "_row_uid")
    return every.select("source_line", "message_id", *columns) if columns else every


def _as_of_us(t: CaseTables) -> int:
    return t.as_of_ms * 1000


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """The first row of every message id, in export order."""
    t = CaseTables(spark, root)
    return msg.dedupe_messages(_typed_messages(t))


def active_messages(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated messages that are open or younger than 500 hours, with their age."""
    t = CaseTables(spark, root)
    active = msg.active_messages(
        msg.dedupe_messages(_typed_messages(t, "dossier_id", "message_status", "creation_time")), _as_of_us(t)
    )
    return active.select("message_id", "dossier_id", "message_status", "creation_time", "age_hours")


def permanent_requests(spark: SparkSession, root: str) -> DataFrame:
    """External messages that request a permanent repair, from title keywords."""
    t = CaseTables(spark, root)
    return msg.flag_permanent_requests(
        msg.dedupe_messages(_typed_messages(t, "dossier_id", "message_title", "from_partner_type"))
    ).select(
        "message_id", "dossier_id", "permanent_request"
    )


def damage_reports(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose title reports damage or a preliminary or initial report."""
    t = CaseTables(spark, root)
    return msg.flag_damage_reports(msg.dedupe_messages(_typed_messages(t, "dossier_id", "message_title"))).select(
        "message_id", "dossier_id", "damage_report"
    )


def _facts(t: CaseTables) -> DataFrame:
    return msg.build_message_facts(_typed_messages(t, *msg.FACT_INPUTS), _as_of_us(t))


def message_facts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the message fact table: deduplicated active messages with flags."""
    t = CaseTables(spark, root)
    return publish(spark, _facts(t), "message_facts")


def issued_approvals(spark: SparkSession, root: str) -> DataFrame:
    """Issued approval documents, one per document id, in export order."""
    t = CaseTables(spark, root)
    return docs.issued_approvals(t.table("approval_feed")).select(*docs.ISSUED_COLUMNS)


def limitation_life(spark: SparkSession, root: str) -> DataFrame:
    """Percent of each issued temporary repair's allowance already used."""
    t = CaseTables(spark, root)
    issued = docs.issued_approvals(t.table("approval_feed"))
    return docs.limitation_life(issued, t.as_of_date).select("approval_doc_id", "life")


def attachment_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per message from its attachment names."""
    t = CaseTables(spark, root)
    return docs.attachment_documents(t.table("attachment_feed"))


def _documents(t: CaseTables) -> DataFrame:
    return docs.build_approval_documents(t.table("approval_feed"), t.table("attachment_feed"), t.as_of_date)


def approval_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the approval document table."""
    t = CaseTables(spark, root)
    return publish(spark, _documents(t), "approval_documents")


def latest_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Per case, presence and latest date of each delivery milestone."""
    t = CaseTables(spark, root)
    return docs.latest_milestones(_facts(t), _documents(t))


def delivery_state(spark: SparkSession, root: str) -> DataFrame:
    """Publish whether each case's RDAF and repair instruction arrived after its request."""
    t = CaseTables(spark, root)
    out = docs.delivery_state(docs.latest_milestones(_facts(t), _documents(t)))
    return publish(spark, out, "delivery_state")


def case_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per current case with its message, link and document counts."""
    t = CaseTables(spark, root)
    return rollups.case_activity_summary(
        t.current, msg.dedupe_messages(_typed_messages(t, "dossier_id", "message_status")), t.table("link_feed"), _documents(t)
    )


def operator_case_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cases per airline code as exported, without aliasing."""
    t = CaseTables(spark, root)
    return rollups.operator_case_counts(t.current)


def _dimension(t: CaseTables) -> DataFrame:
    return rollups.operator_dimension(alias_operator_codes(t.current))


def operator_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Publish the airline dimension: aliased codes with zeroed counters."""
    t = CaseTables(spark, root)
    return publish(spark, _dimension(t), "airlines")


def operator_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Open, closed and amber-allowance counts for the airlines that have teams."""
    t = CaseTables(spark, root)
    entries = alias_operator_codes(t.current)
    return rollups.operator_scorecard(_dimension(t), entries, rollups.listed_codes(t.table("teams")))


# Issued approvals in DuckDB SQL over the raw approval export, to check the job against.
ISSUED_APPROVALS_SQL = """
SELECT source_line, approval_doc_id, dossier_id, approval_doc_status, approval_doc_type, limitation_type,
       target_date, assigned_date
FROM (
    SELECT *, row_number() OVER (PARTITION BY approval_doc_id ORDER BY source_line) AS rn
    FROM approval_feed
    WHERE approval_doc_status IN ('SENT', 'SCOE') AND approval_doc_id IS NOT NULL
)
WHERE rn = 1
"""

# Attachment documents per message in DuckDB SQL, to check the job against.
ATTACHMENT_DOCUMENTS_SQL = """
WITH rows AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY source_line) AS rn
    FROM attachment_feed
    WHERE message_id IS NOT NULL
), kinds AS (
    SELECT message_id,
           bool_or(coalesce(upper(attachment_name) LIKE 'R%', false)) AS rd,
           bool_or(coalesce(upper(attachment_name) LIKE 'TD%', false)) AS td
    FROM rows
    GROUP BY message_id
)
SELECT k.message_id,
       CASE WHEN rd AND td THEN 'RD-TD' WHEN rd THEN 'RD' WHEN td THEN 'TD' ELSE '' END AS document_type,
       r.message_status, r.dossier_id, r.message_submit_time
FROM kinds k JOIN rows r ON r.message_id = k.message_id AND r.rn = 1
"""

# Current cases per exported airline code, in DuckDB SQL.
OPERATOR_CASE_COUNTS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT coalesce(operator_code_icao, 'None') AS operator_code, count(*) AS cases
FROM current_dossiers GROUP BY 1"""

# The airline dimension of aliased codes with zeroed counters, in DuckDB SQL.
OPERATOR_DIMENSION_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT DISTINCT coalesce(CASE WHEN operator_code_icao = 'USA' THEN 'AAL' ELSE operator_code_icao END, 'NullVal') AS icao,
       0 AS open_count, 0 AS closed_count, 0 AS ambers_allotted, 0 AS amber_count, 0 AS red_count,
       false AS red_cap_met, false AS amber_cap_met
FROM current_dossiers"""

# The first row of every message id, in DuckDB SQL.
DEDUPE_MESSAGES_SQL = f"""WITH {TYPED_MESSAGES}
SELECT * FROM deduped_messages"""

# Open or young deduplicated messages with their age, in DuckDB SQL.
ACTIVE_MESSAGES_SQL = f"""WITH {TYPED_MESSAGES}
SELECT message_id, dossier_id, message_status, creation_time, age_hours FROM active"""

# Permanent-repair requests by title keywords, in DuckDB SQL.
PERMANENT_REQUESTS_SQL = f"""WITH {TYPED_MESSAGES}
SELECT message_id, dossier_id, permanent_request FROM message_flags"""

# Damage and preliminary reports by title keywords, in DuckDB SQL.
DAMAGE_REPORTS_SQL = f"""WITH {TYPED_MESSAGES}
SELECT message_id, dossier_id, damage_report FROM message_flags"""

# The message fact table, in DuckDB SQL.
MESSAGE_FACTS_SQL = f"""WITH {TYPED_MESSAGES}
SELECT message_id, dossier_id, creation_time, submit_time, from_partner_type, from_company_name, to_company_name,
       message_status, message_title, is_message_acknowledged, age_hours, permanent_request, damage_report
FROM active"""

# Issued approvals and attachment documents as one document table, in DuckDB SQL (life left out).
_DOCUMENTS = f"""documents AS (
    SELECT approval_doc_id AS document_id, dossier_id, approval_doc_type AS document_type,
           approval_doc_status AS status, assigned_date AS start_date
    FROM ({ISSUED_APPROVALS_SQL})
    UNION ALL
    SELECT message_id, dossier_id, document_type, message_status, message_submit_time
    FROM ({ATTACHMENT_DOCUMENTS_SQL})
), milestones AS (
    SELECT dossier_id,
           bool_or(kind = 'request') AS has_request, max(ts) FILTER (WHERE kind = 'request') AS latest_request,
           bool_or(kind = 'rdaf') AS has_rdaf, max(ts) FILTER (WHERE kind = 'rdaf') AS latest_rdaf,
           bool_or(kind = 'instruction') AS has_instruction,
           max(ts) FILTER (WHERE kind = 'instruction') AS latest_instruction
    FROM (
        SELECT dossier_id, 'request' AS kind, submit_time AS ts FROM active WHERE permanent_request
        UNION ALL
        SELECT dossier_id, 'rdaf', start_date FROM documents WHERE document_type = 'RDAF' AND status = 'SENT'
        UNION ALL
        SELECT dossier_id, 'instruction', start_date FROM documents WHERE document_type <> 'RDAF'
    )
    WHERE dossier_id IS NOT NULL
    GROUP BY dossier_id
)"""

# Presence and latest date of each delivery milestone per case, in DuckDB SQL.
LATEST_MILESTONES_SQL = f"""WITH {TYPED_MESSAGES}, {_DOCUMENTS}
SELECT * FROM milestones"""

# Whether the RDAF and the instruction arrived after the latest request, in DuckDB SQL.
DELIVERY_STATE_SQL = f"""WITH {TYPED_MESSAGES}, {_DOCUMENTS}
SELECT dossier_id,
       CASE WHEN has_rdaf AND (NOT has_request OR latest_request IS NULL
                               OR latest_request <= coalesce(latest_rdaf, TIMESTAMPTZ '2000-01-03 00:00:00+00'))
            THEN 'RDAF Delivered' ELSE 'RDAF Not Delivered' END AS rdaf_state,
       CASE WHEN has_instruction AND (NOT has_request OR latest_request IS NULL
                                      OR coalesce(latest_request <= latest_instruction, false))
            THEN 'Instruction Delivered' ELSE 'Instruction Not Delivered' END AS instruction_state
FROM milestones"""

# Message, link and document counts of every current case, in DuckDB SQL.
CASE_ACTIVITY_SUMMARY_SQL = f"""WITH {TYPED_DOSSIERS}, {TYPED_MESSAGES}, {_DOCUMENTS},
message_counts AS (
    SELECT dossier_id, count(*) AS messages, count(*) FILTER (WHERE message_status = 'OPEN') AS open_messages
    FROM deduped_messages GROUP BY dossier_id
), link_counts AS (
    SELECT d AS dossier_id, count(*) AS links
    FROM (SELECT DISTINCT link_id, unnest([trim(dossier_id), trim(linked_dossier_id)]) AS d FROM link_feed)
    GROUP BY d
), document_counts AS (
    SELECT dossier_id, count(*) AS documents FROM documents GROUP BY dossier_id
)
SELECT c.dossier_id, coalesce(m.messages, 0) AS messages, coalesce(m.open_messages, 0) AS open_messages,
       coalesce(l.links, 0) AS links, coalesce(d.documents, 0) AS documents
FROM current_dossiers c
LEFT JOIN message_counts m ON m.dossier_id = c.dossier_id
LEFT JOIN link_counts l ON l.dossier_id = c.dossier_id
LEFT JOIN document_counts d ON d.dossier_id = c.dossier_id"""

# Open and closed counts and amber allowance of airlines with teams, in DuckDB SQL.
OPERATOR_SCORECARD_SQL = f"""WITH {TYPED_DOSSIERS}, aliased AS (
    SELECT dossier_status,
           coalesce(CASE WHEN operator_code_icao = 'USA' THEN 'AAL' ELSE operator_code_icao END, 'NullVal') AS icao
    FROM current_dossiers
), listed AS (
    SELECT DISTINCT regexp_replace(operator_code, '[\\[\\]"]', '', 'g') AS icao
    FROM teams WHERE operator_code IS NOT NULL
), counts AS (
    SELECT icao, CAST(count(*) FILTER (WHERE dossier_status = 'OPEN') AS INTEGER) AS open_count,
           CAST(count(*) FILTER (WHERE dossier_status = 'CLSD') AS INTEGER) AS closed_count
    FROM aliased GROUP BY icao
)
SELECT c.icao,
       CASE WHEN l.icao IS NOT NULL THEN c.open_count ELSE 0 END AS open_count,
       CASE WHEN l.icao IS NOT NULL THEN c.closed_count ELSE 0 END AS closed_count,
       CASE WHEN l.icao IS NOT NULL THEN CAST(floor(c.open_count / 10 + 0.5) AS INTEGER) - 1 ELSE 0 END
           AS ambers_allotted,
       0 AS amber_count, 0 AS red_count, false AS red_cap_met, false AS amber_cap_met
FROM counts c LEFT JOIN listed l ON l.icao = c.icao"""

# Percent of each issued temporary repair's allowance used, worst term, in DuckDB SQL.
LIMITATION_LIFE_SQL = f"""WITH {LIMITATION_LIFE}
SELECT approval_doc_id, life FROM limitation_life"""

# Issued approvals with their life, then attachment documents, in DuckDB SQL.
APPROVAL_DOCUMENTS_SQL = f"""WITH {LIMITATION_LIFE}
SELECT approval_doc_id AS document_id, dossier_id, approval_doc_type AS document_type, approval_doc_status AS status,
       assigned_date AS start_date, life, 'approval' AS origin
FROM limitation_life
UNION ALL
SELECT message_id, dossier_id, document_type, message_status, message_submit_time, CAST(NULL AS INTEGER), 'attachment'
FROM ({ATTACHMENT_DOCUMENTS_SQL})"""
