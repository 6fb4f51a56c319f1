"""Scans of exports and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocase.sources.layouts import raw_columns


def text_schema(columns, typed: dict | None = None) -> T.StructType:
    """An all-text schema for ``columns``; ``typed`` overrides single columns."""
    typed = typed or {}
    return T.StructType(
        [T.StructField(c, typed.get(c, T.StringType()), True) for c in columns]
    )


def layout_schema(layout) -> T.StructType:
    """All-text read schema of a layout's export; ``long`` columns stay numbers."""
    typed = {name: T.LongType() for name, kind in layout if kind == "long"}
    return text_schema(raw_columns(layout), typed)


#: Column of a CSV scan that holds the text of rows that do not parse.
BAD_ROW = "_bad_row"


def scan_csv_feed(spark: SparkSession, path: str, columns=None, multiline: bool = True) -> DataFrame:
    """Read a header CSV export with every value as text.

    Quoted fields may span lines and escape quotes by doubling them; spaces are kept and empty
    fields are NULL. With ``columns`` the result has exactly those columns, matched by name: missing
    ones are NULL, extra ones dropped. A row with more or fewer fields than the header is kept whole in
    ``_bad_row``, which is NULL for all others. ``multiline`` makes each file one task;
    turn it off for exports without embedded newlines so large files split.
    """
    reader = spark.read.option("header", True).option("multiLine", multiline).option("quote", '"').option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    names = reader.option("inferSchema", False).csv(path).columns
    df = reader.option("columnNameOfCorruptRecord", BAD_ROW).schema(text_schema([*names, BAD_ROW])).csv(path)
    columns = names if columns is None else columns
    return df.select(*[(F.col(c) if c in names else F.lit(None)).cast("string").alias(c) for c in columns], BAD_ROW)


def scan_parquet_feed(spark: SparkSession, path: str, layout) -> DataFrame:
    """Read a Parquet export with a fixed all-text schema; nothing is inferred."""
    return spark.read.schema(layout_schema(layout)).parquet(path)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read stored table ``name`` under folder ``root``.

    A table is ``<root>/<name>.parquet`` (a file or a folder of parts); an
    unknown name raises the scan's path-not-found error.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread_scan(df: DataFrame, parallelism: int) -> DataFrame:
    """``df`` spread over at least ``parallelism`` partitions when its scan has fewer.

    Typing and text rules are CPU-bound, and an export written as one file
    with one row group is read by one task. A large export already arrives as
    many splits, so this adds no shuffle there; only a scan with fewer splits
    than cores pays one small round-robin exchange.
    """
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
