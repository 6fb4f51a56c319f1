"""Jobs over the dossier export: ingest, current view, case entries, rollups.

Every job takes the Spark session and the folder holding the tables and
returns the result DataFrame. Jobs whose result is a table of record also
publish it as a new snapshot in the shared folder and return the re-read
snapshot.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import entries as ent
from aerocase.operators import ingest
from aerocase.plans.reference_views import LABEL_RTS, TYPED_DOSSIERS, TYPED_MESSAGES
from aerocase.plans.tables import LINEAGE, CaseTables
from aerocase.session import prepare, publish, shared_dir
from aerocase.sources import layouts
from aerocase.sources.part_table import merge_rows, read_parts, write_parts
from aerocase.sources.scan import BAD_ROW, scan_csv_feed


def ingest_dossier_feed(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw dossier export into the bronze dossier table, replacing the last one."""
    t = CaseTables(spark, root)
    return publish(spark, t.typed_dossiers, "bronze_dossier_index")


def ingest_message_feed(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw message export into the bronze message table."""
    t = CaseTables(spark, root)
    return publish(spark, t.typed_messages, "bronze_messages")


def ingest_link_feed(spark: SparkSession, root: str) -> DataFrame:
    """Type the raw link export into the bronze link table; link types not validated."""
    t = CaseTables(spark, root)
    return publish(spark, t.typed_links, "bronze_dossier_links")


def ingest_dossier_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Type the dossier metadata export into its bronze table."""
    t = CaseTables(spark, root)
    typed = ingest.ingest_dossier_metadata(t.feed("metadata_feed", layouts.DOSSIER_METADATA))
    return publish(spark, typed, "bronze_dossier_metadata")


def ingest_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Type a CSV export of the dossier metadata into its bronze table; rows that do not parse go to ``bad_csv_rows``."""
    columns = layouts.raw_columns(layouts.DOSSIER_METADATA)
    # written once: a CSV scan finds bad rows only when it reads all columns
    raw = publish(prepare(spark), scan_csv_feed(spark, path, columns), "raw_dossier_metadata")
    publish(spark, raw.filter(F.col(BAD_ROW).isNotNull()).select(BAD_ROW), "bad_csv_rows")
    good = raw.filter(F.col(BAD_ROW).isNull()).drop(BAD_ROW)
    return publish(spark, ingest.ingest_dossier_metadata(good), "bronze_dossier_metadata")


def dossier_interruptions(spark: SparkSession, root: str) -> DataFrame:
    """Publish interruption, post-treatment and company facts of the dossiers; return the interruptions."""
    parts = ingest.split_dossier_metadata(ingest_dossier_metadata(spark, root))
    publish(spark, parts["post_treatments"], "dossier_post_treatments")
    publish(spark, parts["companies"], "requestor_companies")
    return publish(spark, parts["interruptions"], "dossier_interruptions")


def case_table(t: CaseTables) -> str:
    """Where the stored current table that follows the exports of a folder lies."""
    return f"{shared_dir(t.spark)}/tables/case_table/{hashlib.sha256(t.root.encode()).hexdigest()[:16]}"


def current_dossiers(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the dossier export into the stored current table and return its cases as they are now.

    ``table`` is the stored table's folder; exports in other folders can be merged into the same
    one. The merge is order-free (latest update time, then fingerprint) and writes only buckets
    with a changed case, so a rerun over the same export writes nothing.
    """
    t = CaseTables(spark, root)
    table = table or case_table(t)
    typed = t.typed_dossiers.drop("_ingested_at", "_source_dataset")
    merge_rows(spark, table, typed, "dossier_id", ingest.snapshot_rank())
    stored = read_parts(spark, table)
    if stored is None:
        return t.current_dossiers
    counts = t.typed_dossiers.groupBy(F.col("dossier_id").alias("id")).agg(F.count("*").cast("int").alias("snapshots"))
    return stored.drop("_row_uid").join(counts, F.col("dossier_id").eqNullSafe(F.col("id"))).drop("id")


def merge_case_export(spark: SparkSession, export: DataFrame, table: str) -> DataFrame:
    """Merge typed dossier rows into the current table stored at ``table``; return what became of each case.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``; an updated case names its changed columns in
    table order. Cases that the export does not name stay as they are.
    """
    columns = [c for c in export.columns if c not in LINEAGE]
    merged = merge_rows(spark, table, export.drop("_ingested_at", "_source_dataset"), "dossier_id", ingest.snapshot_rank())
    after = merged.changed.select(F.col("dossier_id").alias("id"), F.struct(*columns).alias("new"))
    before = after.limit(0).withColumnRenamed("new", "old")
    if merged.before is not None:
        before = merged.before.select(F.col("dossier_id").alias("id"), F.struct(*columns).alias("old"))
    same = lambda a, b: F.col(f"{a}.id").eqNullSafe(F.col(f"{b}.id"))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in columns]))
    differences = (
        after.alias("a").join(before.alias("b"), same("a", "b"), "left")
        .select("a.id", F.when(F.col("old").isNotNull(), differs).alias("columns"), F.col("new.update_time").alias("new_time"), F.lit(True).alias("won"))
    )
    times = before.select("id", F.col("old.update_time").alias("old_time"))
    updated = F.size("columns") > 0
    return (
        export.select(F.col("dossier_id").alias("id")).distinct().alias("e")
        .join(differences.alias("d"), same("e", "d"), "left")
        .join(times.alias("t"), same("e", "t"), "left")
        .select(
            F.col("e.id").alias("dossier_id"),
            F.when(F.col("won") & F.col("columns").isNull(), "inserted").when(updated, "updated").otherwise("unchanged").alias("change"),
            F.when(updated, F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            F.col("old_time").alias("old_update_time"),
            F.when(F.col("won"), F.col("new_time")).otherwise(F.col("old_time")).alias("new_update_time"),
        )
    )


def partitioned_case_write(spark: SparkSession, root: str) -> DataFrame:
    """Publish current dossiers partitioned by program and airline, for pruned reads."""
    t = CaseTables(spark, root)
    cols = t.current.columns
    keys = ["aircraft_program_code", "operator_code_icao"]
    # Cluster rows by the partition values so each task writes few files; a
    # rebalance (unlike a plain repartition) lets adaptive execution split a
    # partition value that holds a large share of the cases over several tasks.
    df = t.current.hint("rebalance", *keys)
    back = publish(spark, df, "current_dossiers_by_program", partition_by=keys)
    return back.select(*cols)


def refresh_program(spark: SparkSession, cases: DataFrame, program: str, table: str) -> DataFrame:
    """Store the cases of one aircraft program anew in ``table``; the files of other programs stay as they are."""
    code = F.col("aircraft_program_code")
    write_parts(spark, table, cases.filter(code == program), code)
    return read_parts(spark, table)


def rts_from_labels(spark: SparkSession, root: str) -> DataFrame:
    """Return-to-service date mined from every current case's label."""
    t = CaseTables(spark, root)
    return ent.extract_rts_dates(t.current, t.as_of.year).select("dossier_id", "rts")


def program_tags(spark: SparkSession, root: str) -> DataFrame:
    """ALTEN, ESG and ITD program flags of every current case."""
    t = CaseTables(spark, root)
    return ent.tag_programs(t.current).select("dossier_id", "alten", "esg", "itd")


def case_state_flags(spark: SparkSession, root: str) -> DataFrame:
    """Back-office closure and RDAF / repair-instruction flags of every current case."""
    t = CaseTables(spark, root)
    return ent.flag_case_state(t.current).select(
        "dossier_id", "closed_by_back_office", "rdaf_delivered", "instruction_provided"
    )


def latest_case_action(spark: SparkSession, root: str) -> DataFrame:
    """Each case's latest action time by calendar day, with its source column."""
    t = CaseTables(spark, root)
    return ent.latest_case_action(t.current).select("dossier_id", "latest_action", "latest_action_source")


def serials_from_aircraft_ids(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft serial numbers derived from each case's manufacturer aircraft ids."""
    t = CaseTables(spark, root)
    return ent.extract_serials(t.current).select("dossier_id", "serials")


def rts_by_aircraft(spark: SparkSession, root: str) -> DataFrame:
    """Publish the latest return-to-service date per aircraft serial."""
    t = CaseTables(spark, root)
    e = ent.extract_rts_dates(t.current, t.as_of.year)
    return publish(spark, ent.rts_by_aircraft(e), "rts_by_aircraft")


def aircraft_rts_per_case(spark: SparkSession, root: str) -> DataFrame:
    """Each case with the latest return-to-service date of any of its aircraft."""
    t = CaseTables(spark, root)
    e = ent.extract_rts_dates(t.current, t.as_of.year)
    return ent.attach_aircraft_rts(e, ent.rts_by_aircraft(e)).select("dossier_id", "msn_rts")


def build_case_entries(spark: SparkSession, root: str) -> DataFrame:
    """Publish the case entry table and the RTS-by-aircraft table it derives from."""
    t = CaseTables(spark, root)
    entries = ent.build_entries(t.current, t.as_of.year)
    entries = publish(spark, entries, "case_entries")
    publish(spark, ent.rts_by_aircraft(entries), "rts_by_aircraft")
    return entries


def close_confirmed_cases(spark: SparkSession, root: str) -> DataFrame:
    """Set the workflow status of back-office-closed cases to CLSD and publish the whole entries."""
    from aerocase.operators import edits

    t = CaseTables(spark, root)
    entries = publish(spark, edits.close_confirmed_cases(ent.build_entries(t.current, t.as_of.year)), "case_entries")
    return entries.select("dossier_id", "dossier_status", "closed_by_back_office", "status")


def hash_sample(spark: SparkSession, root: str) -> DataFrame:
    """Repeatable 1/256 sample of current cases by the hash of their internal id."""
    from aerocase.operators.reconcile import hash_sample as sample

    t = CaseTables(spark, root)
    return sample(t.current, "dossier_internal_id")


# The typed link table and its row fingerprint, in DuckDB SQL.
INGEST_LINK_FEED_SQL = """
WITH typed AS (
    SELECT nullif(trim(link_id), '') AS link_id, nullif(trim(dossier_id), '') AS dossier_id,
           nullif(trim(dossier_internal_id), '') AS dossier_internal_id,
           nullif(trim(dossier_domain), '') AS dossier_domain,
           nullif(trim(linked_dossier_id), '') AS linked_dossier_id,
           nullif(trim(linked_dossier_internal_id), '') AS linked_dossier_internal_id,
           nullif(trim(linked_dossier_domain), '') AS linked_dossier_domain,
           nullif(trim(linked_type), '') AS linked_type
    FROM link_feed
)
SELECT *, 'link_feed' AS _source_dataset,
       sha256(concat_ws('|', link_id, dossier_id, dossier_internal_id, dossier_domain, linked_dossier_id,
                        linked_dossier_internal_id, linked_dossier_domain, linked_type)) AS _row_uid
FROM typed
"""

# The typed dossier export with its fingerprint and source name, in DuckDB SQL.
INGEST_DOSSIER_FEED_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT *, 'dossier_feed' AS _source_dataset FROM fingerprinted"""

# One current row per dossier with its snapshot count, in DuckDB SQL.
CURRENT_DOSSIERS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT * FROM current_dossiers"""

# The 1/256 hash sample of current dossiers, in DuckDB SQL.
HASH_SAMPLE_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT * EXCLUDE (snapshots) FROM current_dossiers WHERE starts_with(sha256(dossier_internal_id), '00')"""

# Program flags of current dossiers, in DuckDB SQL.
PROGRAM_TAGS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id,
       coalesce(contains(dossier_title, 'ALTEN'), false) OR coalesce(contains(dossier_label, 'ALTEN'), false) AS alten,
       coalesce(contains(dossier_title, 'ESG'), false) OR coalesce(contains(dossier_label, 'ESG'), false) AS esg,
       coalesce(contains(dossier_title, 'ITD'), false) OR coalesce(contains(dossier_label, 'ITD'), false) AS itd
FROM current_dossiers"""

# Closure and document flags of current dossiers, in DuckDB SQL.
CASE_STATE_FLAGS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id, coalesce(dossier_status = 'CLSD', false) AS closed_by_back_office,
       coalesce(list_contains(approval_doc_type, 'RDAF'), false) AS rdaf_delivered,
       coalesce(list_contains(approval_doc_type, 'TD'), false) AS instruction_provided
FROM current_dossiers"""

# Latest action time by calendar day, earlier candidate winning ties, in DuckDB SQL.
LATEST_CASE_ACTION_SQL = f"""WITH {TYPED_DOSSIERS}, candidates AS (
    SELECT dossier_id, t.ts, t.src, t.k
    FROM current_dossiers,
         unnest([{{'ts': creation_time, 'src': 'creation_time', 'k': 1}},
                 {{'ts': update_time, 'src': 'update_time', 'k': 2}},
                 {{'ts': submit_time, 'src': 'submit_time', 'k': 3}},
                 {{'ts': closure_time, 'src': 'closure_time', 'k': 4}}]) AS u(t)
), picked AS (
    SELECT dossier_id, ts, src,
           row_number() OVER (PARTITION BY dossier_id ORDER BY CAST(timezone('UTC', ts) AS DATE) DESC, k) AS r
    FROM candidates WHERE ts IS NOT NULL
)
SELECT c.dossier_id, p.ts AS latest_action, p.src AS latest_action_source
FROM current_dossiers c LEFT JOIN picked p ON p.dossier_id = c.dossier_id AND p.r = 1"""

# Serial numbers read after the first hyphen of each manufacturer aircraft id, in DuckDB SQL.
SERIALS_FROM_AIRCRAFT_IDS_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT dossier_id,
       list_transform(
           list_filter(list_transform(manufacturer_aircraft_id,
                                      lambda x: regexp_extract(x, '^[^-]*-([0-9]+)', 1)),
                       lambda d: d IS NOT NULL AND d <> ''),
           lambda d: CAST(d AS INTEGER)) AS serials
FROM current_dossiers"""

# Return-to-service dates mined from labels, in DuckDB SQL.
RTS_FROM_LABELS_SQL = f"""WITH {LABEL_RTS}
SELECT dossier_id, rts FROM labelled"""

# Latest return-to-service date per aircraft serial, in DuckDB SQL.
RTS_BY_AIRCRAFT_SQL = f"""WITH {LABEL_RTS}
SELECT msn, rts FROM by_msn"""

# Latest aircraft return-to-service date of each case, in DuckDB SQL.
AIRCRAFT_RTS_PER_CASE_SQL = f"""WITH {LABEL_RTS}, per_case AS (
    SELECT dossier_id, max(b.rts) AS msn_rts
    FROM (SELECT DISTINCT dossier_id, unnest(aircraft_msn) AS msn FROM labelled) u
    JOIN by_msn b ON b.msn = u.msn
    GROUP BY dossier_id
)
SELECT l.dossier_id, p.msn_rts FROM labelled l LEFT JOIN per_case p ON p.dossier_id = l.dossier_id"""

# The typed message export with its fingerprint and source name, in DuckDB SQL.
INGEST_MESSAGE_FEED_SQL = f"""WITH {TYPED_MESSAGES}
SELECT *, 'message_feed' AS _source_dataset FROM fingerprinted_messages"""

# Current dossiers as written to the partitioned table, in DuckDB SQL.
PARTITIONED_CASE_WRITE_SQL = f"""WITH {TYPED_DOSSIERS}
SELECT * EXCLUDE (snapshots) FROM current_dossiers"""
