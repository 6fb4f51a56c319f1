"""Scores kept in a stored table, so that a bump rescores its own case and reads no other.

Span parameters compare a case with the largest and smallest value of all cases. These bounds are
kept for each part of the table and merged; only parts that were written since are read for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.operators import scoring as sc
from aerocase.sources.part_table import bucket_of, merge_rows, read_parts, summarize_parts, write_parts

ENDS = {"max": F.max, "min": F.min}


def _bounded_values() -> dict[str, Column]:
    """What the bounds of each parameter are taken of; dates as instants, so that they hold at any time."""
    numbers = {key: F.coalesce(F.col(key).cast("double"), F.lit(0.0)) for key in sc.NUMERIC_KEYS}
    return numbers | {key: F.unix_millis(F.col(column).cast("timestamp")) for key, column in sc.DATE_KEYS.items()}


def stored_bounds(spark: SparkSession, table: str, as_of_ms: int) -> dict:
    """The largest and smallest value of every parameter that can be a span, as ``population_bounds`` gives them."""
    values = _bounded_values()
    names = {key: key.lower().replace(" ", "_") for key in values}
    of_part = [f(value).alias(f"{names[key]}_{end}") for key, value in values.items() for end, f in ENDS.items()]
    parts = summarize_parts(spark, table, "bounds", of_part)
    if parts is None:
        return dict.fromkeys(values, (0.0, 0.0))
    row = parts.agg(*[f(f"{n}_{end}").alias(f"{n}_{end}") for n in names.values() for end, f in ENDS.items()]).first()

    def bound(key: str, end: str) -> float:
        value = row[f"{names[key]}_{end}"]
        if value is None:
            return 0.0
        return (value - as_of_ms) / sc.MS_PER_DAY if key in sc.DATE_KEYS else value

    return {key: (bound(key, "max"), bound(key, "min")) for key in values}


def store_scores(spark: SparkSession, table: str, entries: DataFrame, slots, as_of_ms: int) -> None:
    """Score all ``entries`` and store them anew; ``bumped_seq`` is the last bump in a score (-1: none)."""
    scored = sc.score_entries(entries, slots, as_of_ms).withColumn("bumped_seq", F.lit(-1).cast("long"))
    write_parts(spark, table, scored, bucket_of("dossier_id"), everything=True)


def bump_stored_scores(spark: SparkSession, table: str, edits: DataFrame, slots, as_of_ms: int) -> None:
    """Give each case the bump of its latest edit that sets one, and rescore these cases alone.

    Edits that are in the scores already change nothing, so all edits of the day can be given each
    time. Only parts of the table with an edited case are read, and only those with a new bump are written.
    """
    bumps = edits.where(F.col("bump").isNotNull() & F.col("dossier_id").isNotNull()).groupBy("dossier_id").agg(
        F.max_by("bump", "seq").cast("int").alias("_bump"), F.max("seq").alias("_seq")
    )
    parts = [r[0] for r in bumps.select(bucket_of("dossier_id")).distinct().collect()]
    cases = read_parts(spark, table, parts)
    if cases is None:
        return
    due = cases.join(bumps, "dossier_id").where(F.col("_seq") > F.col("bumped_seq"))
    due = due.withColumns({"bump": F.col("_bump"), "bumped_seq": F.col("_seq")}).drop("score")
    scored = sc.score_entries(due, slots, as_of_ms, bounds=stored_bounds(spark, table, as_of_ms))
    merge_rows(spark, table, scored.select(*cases.columns), "dossier_id", F.col("bumped_seq"))
