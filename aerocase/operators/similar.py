"""The most similar texts of another set, by the words they share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows, and words in all, that one task compares at a time on either side.
BLOCK_ROWS = 16_384
BLOCK_WORDS = 524_288


def word_set(text: Column) -> Column:
    """Distinct runs of letters and digits in any script, in lower case and sorted."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def _blocks(rows: DataFrame, group: str, name: str) -> DataFrame:
    """Number of blocks that each group's rows are dealt into."""
    needed = F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.size("words")) / BLOCK_WORDS)
    return rows.groupBy(group).agg(F.greatest(F.ceil(needed), F.lit(1)).alias(name))


def _words(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """All words of a block in one array, and the number of each row's words."""
    lists = rows["words"].combine_chunks()
    return lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)


def _compare(order: list[tuple[str, str]], k: int):
    """Finds the ``k`` best rows of a block of known ones for each row of a block of asked ones."""
    columns = [name for name, _ in order]

    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        # The first of equally similar rows is the one to keep.
        known = known.take(pc.sort_indices(known, sort_keys=order, null_placement="at_end"))
        words, sizes = _words(known)
        vocabulary = words.unique()
        codes = pc.index_in(words, value_set=vocabulary).to_numpy(zero_copy_only=False)
        by_word = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(vocabulary)))
        rows_with = np.split(np.repeat(np.arange(len(sizes)), sizes)[by_word], ends[:-1])

        words, asked_sizes = _words(asked)
        codes = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
        found = []
        for row, (size, end) in enumerate(zip(asked_sizes, np.cumsum(asked_sizes))):
            holders = [rows_with[code] for code in codes[end - size : end] if code >= 0]
            if not holders:
                continue
            shared = np.bincount(np.concatenate(holders), minlength=len(sizes))
            similarity = shared / (size + sizes - shared)
            for _ in range(k):
                best = similarity.argmax()
                if similarity[best] == 0:
                    break
                found.append((row, best, similarity[best]))
                similarity[best] = 0
        at, best, similarity = zip(*found) if found else ((), (), ())
        partners = known.select(columns).take(pa.array(best, pa.int64()))
        forms = asked["form"].take(pa.array(at, pa.int64()))
        return pa.table([forms, *partners.columns, pa.array(similarity, pa.float64())], names=["form", *columns, "similarity"])

    return compare


def most_similar(asked: DataFrame, known: DataFrame, group: str, order: list[tuple[str, str]], k: int = 3) -> DataFrame:
    """For each word set of ``asked``, the ``k`` rows of ``known`` with the most similar ones.

    Both tables have ``group`` and ``words``, ``asked`` also ``form``, a name that no two rows share. Only rows of one
    group are compared; similarity is the share of all their words that both have, and must be above 0.
    Ties go by ``order``: columns of ``known``, each "ascending" or "descending", nulls last.
    Returns ``form``, the columns of ``order``, ``similarity`` and ``rank``.

    Every pair is compared. The groups are dealt into blocks of bounded size, and each pair of blocks is
    compared in memory and gives only its best rows, so the number of pairs costs time but no storage.
    """
    columns = [name for name, _ in order]
    grid = F.broadcast(_blocks(asked, group, "asked_blocks").join(_blocks(known, group, "known_blocks"), group))

    def dealt(rows: DataFrame, key: list[str], own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side."""
        rows = rows.join(grid, group).withColumn(own, F.pmod(F.xxhash64(*key), F.col(f"{own}s")))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))

    keys = [group, "asked_block", "known_block"]
    left = dealt(asked, ["form"], "asked_block", "known_block").select(*keys, "form", "words").groupBy(*keys)
    # Columns of their own, as both tables may come from the same one.
    right = dealt(known, columns, "known_block", "asked_block").select(*[F.col(c).alias(c) for c in (*keys, "words", *columns)]).groupBy(*keys)
    schema = T.StructType([asked.schema["form"], *[known.schema[c] for c in columns], T.StructField("similarity", T.DoubleType())])
    pairs = left.cogroup(right).applyInArrow(_compare(order, k), schema)

    ties = [F.col(c).desc_nulls_last() if way == "descending" else F.col(c).asc_nulls_last() for c, way in order]
    best = Window.partitionBy("form").orderBy(F.desc("similarity"), *ties)
    return pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
