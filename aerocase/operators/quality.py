"""Data-quality checks of raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTINEL_WORDS = ("null", "none")


def feed_null_rates(raw: DataFrame) -> DataFrame:
    """Row count and null rate of every column, from one aggregate pass.

    ``nulls`` counts NULL or blank (after trimming spaces) values;
    ``blank_or_sentinel`` counts non-NULL values that are blank or the words
    ``null`` / ``none`` in any case. The single-row result is unpivoted to
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(raw.columns):
        t = F.trim(F.col(c).cast("string"))
        aggs.append(F.count_if(F.col(c).isNull() | (t == "")).alias(f"n{i}"))
        aggs.append(F.count_if(F.col(c).isNotNull() & ((t == "") | F.lower(t).isin(*SENTINEL_WORDS))).alias(f"s{i}"))
    row = raw.agg(*aggs)
    items = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"s{i}").alias("blank_or_sentinel"))
            for i, c in enumerate(raw.columns)
        ]
    )
    out = row.select(F.col("_rows").alias("rows"), F.inline(items))
    return out.select(
        "column_name", F.col("rows").cast("bigint").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        F.col("blank_or_sentinel").cast("bigint").alias("blank_or_sentinel"),
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("nulls") / F.col("rows")).alias("null_rate"),
    )

