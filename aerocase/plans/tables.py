"""The case tables of one folder, and the shared views built from them.

``CaseTables(spark, root)`` reads ``<root>/<name>.parquet`` tables and builds
the views most jobs start from: typed feeds, current dossiers and the
scoring-ready entries. Views are plain lazy DataFrames; Spark reuses the
exchanges they share within one plan.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import entries as ent
from aerocase.operators import ingest
from aerocase.session import prepare, publish_once
from aerocase.sources import layouts
from aerocase.sources.scan import scan_parquet_feed, scan_table, spread_scan

LINEAGE = ingest.LINEAGE_COLUMNS

# Tables of a fixed, small size: read as they are, never spread.
FIXED_TABLES = {"teams", "scoring_configs"}


def parse_instant(text: str) -> datetime:
    """An ISO-8601 instant (``Z`` allowed) as an aware UTC datetime."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


def epoch_ms(instant: datetime) -> int:
    return int(instant.timestamp() * 1000)


class CaseTables:
    """Tables under one folder plus the derived views the jobs share."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = "2026-05-14T00:00:00Z"):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.as_of = parse_instant(as_of)

    @property
    def as_of_ms(self) -> int:
        return epoch_ms(self.as_of)

    @property
    def as_of_date(self) -> str:
        return self.as_of.date().isoformat()

    def _spread(self, df: DataFrame) -> DataFrame:
        return spread_scan(df, self.spark.sparkContext.defaultParallelism)

    def table(self, name: str) -> DataFrame:
        df = scan_table(self.spark, self.root, name)
        return df if name in FIXED_TABLES else self._spread(df)

    def feed(self, name: str, layout) -> DataFrame:
        return self._spread(scan_parquet_feed(self.spark, f"{self.root}/{name}.parquet", layout))

    # -- typed feeds ----------------------------------------------------------

    @cached_property
    def typed_dossiers(self) -> DataFrame:
        """Every export row of the dossier index, typed, with lineage."""
        return ingest.ingest_dossier_index(self.feed("dossier_feed", layouts.DOSSIER_INDEX))

    @cached_property
    def typed_messages(self) -> DataFrame:
        return ingest.ingest_messages(self.feed("message_feed", layouts.MESSAGES))

    @cached_property
    def typed_links(self) -> DataFrame:
        return ingest.ingest_dossier_links(self.feed("link_feed", layouts.DOSSIER_LINKS))

    # -- current dossiers and entries --------------------------------------------

    @property
    def current_dossiers_plan(self) -> DataFrame:
        """The lazy plan of the current dossiers (see ``current_dossiers``)."""
        typed = self.typed_dossiers.drop("_ingested_at", "_source_dataset")
        return ingest.latest_snapshot(typed).drop("_row_uid")

    @cached_property
    def current_dossiers(self) -> DataFrame:
        """One row per dossier: the latest snapshot, with its snapshot count.

        Published to the shared folder and re-read. Jobs scan this compact table
        instead of typing and merging the whole export each time; it is built
        anew only when the export's files have changed.
        """
        return publish_once(self.spark, self.current_dossiers_plan, "current_dossiers", f"{self.root}/dossier_feed.parquet")

    @cached_property
    def current(self) -> DataFrame:
        """Current dossiers without the snapshot count."""
        return self.current_dossiers.drop("snapshots")

    def entries(self, with_aircraft_rts: bool = True) -> DataFrame:
        """Scoring-ready entries: aliased airline, mined RTS, workflow defaults."""
        e = ent.alias_operator_codes(self.current)
        e = ent.extract_rts_dates(e, self.as_of.year)
        if with_aircraft_rts:
            e = ent.attach_aircraft_rts(e, ent.rts_by_aircraft(e))
        else:
            e = e.withColumn("msn_rts", F.lit(None).cast("date"))
        return e.withColumns(
            {
                "new_request_date": F.to_date("message_soonest_requested_answer_time"),
                "aircraft_status": F.lit(None).cast("string"),
                "focal": F.lit(None).cast("string"),
                "tr_status": F.lit(None).cast("string"),
                "customer_escalation": F.lit(False),
                "customer_escalated_at": F.lit(None).cast("timestamp"),
                "customer_escalated_by": F.lit(None).cast("string"),
                "internal_escalation": F.lit(False),
                "internal_escalated_at": F.lit(None).cast("timestamp"),
                "internal_escalated_by": F.lit(None).cast("string"),
                "parts_escalation": F.lit(False),
                "parts_escalated_at": F.lit(None).cast("timestamp"),
                "parts_escalated_by": F.lit(None).cast("string"),
                "bump": F.lit(0),
            }
        )
