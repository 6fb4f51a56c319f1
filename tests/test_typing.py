"""Typing of exported text: odd values become NULL, never an error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from aerocase.functions import typing as ty


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integers_accept_padding_and_leading_zeros_only(spark):
    got = _one_column(spark, [" 007 ", "12,5", "n/a", "", None, "-3", "99999999999"], ty.to_integer)
    assert got == [7, None, None, None, None, -3, None]


def test_doubles_reject_words_and_commas(spark):
    got = _one_column(spark, ["12.5", " 0003.0 ", "12,5", "null", ".5", "1e3"], ty.to_double)
    assert got == [12.5, 3.0, None, None, 0.5, None]


def test_flags_take_three_words_each_way(spark):
    got = _one_column(spark, ["TRUE", " t ", "1", "False", "f", "0", "yes", "", None], ty.to_flag)
    assert got == [True, True, True, False, False, False, None, None, None]


def test_time_pairs_read_in_their_offset(spark):
    rows = [
        ("2025-03-01 10:00:00", "-05:00"),
        ("2025-03-01 10:00:00", None),
        ("2025-03-01 10:00:00", " "),
        ("2025-02-31 10:00:00", "+00:00"),  # impossible date
        ("2025-03-01", "+00:00"),  # date only
        ("2025-03-01T10:00:00Z", None),  # already zoned
        ("None", None),
    ]
    df = spark.createDataFrame(rows, "t string, t_tz string")
    got = [r[0] for r in df.select(ty.to_utc_instant("t", "t_tz")).collect()]
    assert got == [dt.datetime(2025, 3, 1, 15), dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 1, 10),
                   None, None, None, None]


def test_lists_trim_unquote_and_keep_bad_items_as_null(spark):
    texts = _one_column(spark, ['["a", " b ", ""]', "[]", "", None], ty.to_text_list)
    assert texts == [["a", "b", None], [], [], []]
    ints = _one_column(spark, ["[1, x, 003]", "[]"], ty.to_int_list)
    assert ints == [[1, None, 3], []]


def test_scan_is_spread_only_when_it_has_fewer_splits_than_cores(spark, tmp_path):
    from aerocase.sources.scan import spread_scan

    path = str(tmp_path / "one_file")
    spark.range(1000).coalesce(1).write.parquet(path)
    narrow = spark.read.parquet(path)
    spread = spread_scan(narrow, 8)
    assert spread.rdd.getNumPartitions() == 8
    assert sorted(r.id for r in spread.collect()) == list(range(1000))
    wide = spark.range(0, 1000, numPartitions=16)
    assert spread_scan(wide, 8) is wide
