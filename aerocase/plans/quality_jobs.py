"""Reconciliation, data-quality, lifecycle, legacy-layout and streaming jobs."""

from __future__ import annotations

import hashlib
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import ingest
from aerocase.operators import lifecycle as lc
from aerocase.operators import quality as qa
from aerocase.operators import reconcile as rc
from aerocase.operators.entries import alias_operator_code
from aerocase.plans import case_jobs
from aerocase.plans.reference_views import SNAPSHOT_DIFF, TYPED_DOSSIERS, TYPED_MESSAGES
from aerocase.plans.tables import CaseTables
from aerocase.session import publish, shared_dir
from aerocase.sources import layouts
from aerocase.sources.part_table import read_parts
from aerocase.streaming import upserts

KEY = "dossier_internal_id"


def snapshot_diff(t: CaseTables, cutoff=None) -> DataFrame:
    """Diff of each case's first and latest export (as known at ``cutoff``), by internal id."""
    typed = t.typed_dossiers.drop("_ingested_at", "_source_dataset").where(F.col(KEY).isNotNull())
    if cutoff is not None:
        typed = typed.where(F.col("update_time") <= F.lit(cutoff).cast("timestamp"))
    fields = rc.dossier_snapshot_fields()
    pairs = ingest.first_and_latest(typed, KEY, sorted({f.left for f in fields}))
    airline = alias_operator_code(F.col("latest.operator_code_icao"))
    pairs = pairs.withColumn("latest", F.col("latest").withField("operator_code_icao", airline))
    return rc.paired_diff(pairs, KEY, "first", "latest", fields)


def case_table_drift(spark: SparkSession, root: str) -> DataFrame:
    """Check the stored current table, kept up to date by merges, against a full rebuild from the exports.

    Publishes every value that differs; without any, the two are compared by digests alone.
    """
    t = CaseTables(spark, root)
    case_jobs.current_dossiers(spark, root)
    stored = read_parts(spark, case_jobs.case_table(t))
    if stored is None:
        stored = t.current
    fields = rc.dossier_snapshot_fields()
    return publish(spark, rc.table_diff(stored, t.current, "dossier_id", fields).filter("not matches"), "case_table_drift")


def reconcile_dossier_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Publish the field-by-field diff of each case's first and latest export."""
    t = CaseTables(spark, root)
    return publish(spark, snapshot_diff(t), "dossier_snapshot_diff")


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Publish per-field match statistics next to the published diff."""
    t = CaseTables(spark, root)
    diff = publish(spark, snapshot_diff(t), "dossier_snapshot_diff")
    return publish(spark, rc.diff_summary(diff, KEY), "dossier_snapshot_diff_summary")


def match_rate_alert(spark: SparkSession, root: str, lookback_days: int = 30) -> DataFrame:
    """Fields below a 99.5% match rate in two reconciliation runs in a row.

    The runs are the reconciliation as it stood ``lookback_days`` before
    ``as_of`` and as it stands at ``as_of``.
    """
    t = CaseTables(spark, root)
    earlier = t.as_of - timedelta(days=lookback_days)
    runs = []
    for run_at, cutoff in ((earlier, earlier), (t.as_of, None)):
        summary = rc.diff_summary(snapshot_diff(t, cutoff), KEY)
        runs.append(summary.select(F.lit(run_at).cast("timestamp").alias("run_at"), "field_name", "match_pct"))
    return rc.match_rate_alert(runs[0].unionByName(runs[1]))


def feed_null_rates(spark: SparkSession, root: str) -> DataFrame:
    """Publish row count and null rates of every column of the raw dossier export."""
    t = CaseTables(spark, root)
    return publish(spark, qa.feed_null_rates(t.feed("dossier_feed", layouts.DOSSIER_INDEX)), "dossier_feed_checks")


def case_lifecycle_state(spark: SparkSession, root: str) -> DataFrame:
    """Each case's lifecycle state from its ordered rep actions and edits."""
    t = CaseTables(spark, root)
    return lc.case_lifecycle_state(lc.case_events(t.table("user_actions"), t.table("case_edits")))


def legacy_dossier_layout(spark: SparkSession, root: str) -> DataFrame:
    """Typed dossier rows renamed to legacy names, each time pair folded into one column."""
    t = CaseTables(spark, root)
    typed = t.typed_dossiers.drop(*ingest.LINEAGE_COLUMNS)
    return ingest.to_legacy_layout(ingest.to_legacy_layout(typed))


def legacy_message_layout(spark: SparkSession, root: str) -> DataFrame:
    """Publish the message and approval tables in the legacy layout; return the messages."""
    t = CaseTables(spark, root)
    approvals = ingest.to_legacy_layout(t.table("approval_feed"), ingest.LEGACY_APPROVAL_NAMES, {})
    publish(spark, approvals, "legacy_approvals")
    messages = ingest.to_legacy_layout(
        t.typed_messages, ingest.LEGACY_MESSAGE_NAMES, ingest.LEGACY_MESSAGE_TIMES, key="message_id"
    )
    return publish(spark, messages, "legacy_messages")


def _stream_dirs(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    """Table and checkpoint of the stream that follows ``root``: the same in every run, so it resumes."""
    base = f"{shared_dir(spark)}/streams/{name}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"
    return f"{base}/table", f"{base}/checkpoint"


def _streamed(spark: SparkSession, table: str, exports: DataFrame) -> DataFrame:
    """The table that a stream of ``exports`` keeps; without rows as long as the exports have none."""
    current = upserts.read_current(spark, table)
    return spark.createDataFrame([], exports.drop("_row_uid").schema) if current is None else current


def stream_dossier_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the dossier exports of a folder into a current table; return the table."""
    CaseTables(spark, root)
    table, checkpoint = _stream_dirs(spark, "current_dossiers", root)
    q = upserts.stream_dossier_upsert(spark, root, table, checkpoint)
    q.awaitTermination()
    return _streamed(spark, table, upserts.dossier_export_stream(spark, root))


def stream_message_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Stream the message exports of a folder into a deduplicated message table."""
    CaseTables(spark, root)
    table, checkpoint = _stream_dirs(spark, "messages", root)
    q = upserts.stream_message_dedupe(spark, root, table, checkpoint)
    q.awaitTermination()
    return _streamed(spark, table, upserts.message_export_stream(spark, root))


# Null and sentinel counts of every raw dossier column, in DuckDB SQL.
FEED_NULL_RATES_SQL = """
WITH cells AS (
    SELECT * FROM dossier_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), total AS (SELECT count(*) AS n FROM dossier_feed)
SELECT column_name, any_value(total.n) AS rows,
       count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS nulls,
       count(*) FILTER (WHERE v IS NOT NULL AND (trim(v) = '' OR lower(trim(v)) IN ('null', 'none')))
           AS blank_or_sentinel,
       (count(*) FILTER (WHERE v IS NULL OR trim(v) = '')) / any_value(total.n) AS null_rate
FROM cells, total
GROUP BY column_name
"""

# The current table the dossier stream keeps, in DuckDB SQL.
STREAM_DOSSIER_UPSERT_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT * EXCLUDE (snapshots) FROM current_dossiers"""

# One row per message id, latest update first, then export order, in DuckDB SQL.
STREAM_MESSAGE_DEDUPE_SQL = f"""WITH {TYPED_MESSAGES}
SELECT * EXCLUDE (_rank)
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY last_update_time DESC NULLS LAST, source_line)
                AS _rank
      FROM typed_messages)
WHERE _rank = 1"""

# Field-by-field diff of each case's first and latest export, in DuckDB SQL.
RECONCILE_DOSSIER_SNAPSHOTS_SQL = f"""WITH {SNAPSHOT_DIFF}
SELECT * FROM snapshot_diff"""

# Per-field match statistics of the snapshot diff with sample mismatching keys, in DuckDB SQL.
DIFF_SUMMARY_SQL = f"""WITH {SNAPSHOT_DIFF}
SELECT field_name, count(*) AS total,
       count(*) FILTER (WHERE match_kind = 'exact') AS exact,
       count(*) FILTER (WHERE match_kind = 'both_null') AS both_null,
       count(*) FILTER (WHERE match_kind = 'tz_offset_equivalent') AS tz_offset_equivalent,
       count(*) FILTER (WHERE match_kind = 'v1_null') AS v1_null,
       count(*) FILTER (WHERE match_kind = 'v2_null') AS v2_null,
       count(*) FILTER (WHERE match_kind = 'mismatch') AS mismatch,
       round(count(*) FILTER (WHERE match_kind IN ('exact', 'both_null')) / count(*) * 100, 2) AS match_pct,
       coalesce(list(dossier_internal_id ORDER BY dossier_internal_id) FILTER (WHERE match_kind = 'mismatch'), [])[1:5]
           AS sample_keys
FROM snapshot_diff GROUP BY field_name"""
