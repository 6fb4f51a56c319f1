"""Near-duplicate documents by word shingles, through an inverted index of MinHash signatures.

A document's signature has one minimum per coordinate. Each (coordinate, value) pair is a
posting list of documents. Two documents whose shingle sets are similar enough agree in
at least ``MATCHES`` coordinates, so they meet in a list even if each is posted only under
its rarest values (the prefix) and the common ones are skipped. Collisions are then counted
on whole signatures, and similarity is confirmed on full shingle sets.

Documents with equal sets stand as one. Pairs are never written out, since a large group of
copies has too many. Candidates are first gathered into families: every document meets the most
typical one of its lists, then members of different families that share a list are compared by
signature. All pairs of a family are then compared on full sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import blocks, texts
from aerocase.operators.components import connected_groups
from aerocase.session import publish

#: Signature coordinates.
COORDINATES = 64
#: Least agreeing coordinates of a candidate pair. At similarity 0.8 a pair agrees in 51 of
#: 64 on average; fewer than 34 has a chance under one in a million.
MATCHES = 34
SIMILARITY = 80

_SEEDS = np.random.default_rng(7).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and each row's range of them.

    A text with fewer words than ``width`` has one shingle, all its words; one without
    words has none.
    """
    found = texts.words(column, lower=True)
    counts = np.diff(found.edges)
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), number)
    start = found.edges[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    values = texts.Spans(found.hashes)(start, np.minimum(start + width, found.edges[row + 1]))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    values, row = values[new], row[new]
    return values, np.searchsorted(row, np.arange(len(counts) + 1))


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Slices of ``values`` as binary, one per row."""
    edges = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(values)])


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit print of the set and the signature of each document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            values, edges = shingles(batch.column("text"), width)
            size = np.diff(edges)
            some = np.flatnonzero(size)
            prints = np.zeros((2, len(size)), np.uint64)
            lows = np.zeros((len(size), COORDINATES), np.uint32)
            if len(some):
                at = edges[some]
                prints[0, some] = np.add.reduceat(texts.mix(values), at)
                prints[1, some] = np.bitwise_xor.reduceat(texts.mix(values * _SEEDS[0]), at)
                for k, seed in enumerate(_SEEDS):
                    lows[some, k] = np.minimum.reduceat(((values ^ (values >> np.uint64(29))) * seed >> np.uint64(32)).astype(np.uint32), at)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(size), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64))]
                + [_binary(lows.ravel(), np.arange(len(size) + 1) * COORDINATES)],
                ["row", "doc_id", "n_shingles", "p", "q", "signature"],
            )

    return docs.select("row", "doc_id", "text").mapInArrow(
        run, "row struct<id: bigint, print: bigint>, doc_id bigint, n_shingles bigint, p bigint, q bigint, signature binary"
    )


def _postings(sets: DataFrame, matches: int) -> DataFrame:
    """Each set under its rarest signature values that another set has too.

    Two sets with ``matches`` common values share one among the first
    ``COORDINATES - matches + 1`` values of each, in any one order of all values.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lows, _ = texts.text_bytes(batch.column("signature"))
            lows = lows.view(np.uint32).astype(np.int64) | np.tile(np.arange(COORDINATES) << 32, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set").take(pa.array(np.repeat(np.arange(batch.num_rows), COORDINATES))), pa.array(lows)], ["set", "value"]
            )

    every = sets.select("set", "signature").mapInArrow(run, "set bigint, value bigint")
    # published on its own, so that the join below can split a value with very many sets
    often = publish(sets.sparkSession, every.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "shared_values")
    listed = every.join(often, "value").groupBy("set").agg(
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values")
    )
    # values that no other set has come first in the order and need no posting
    left = F.size("values") - F.lit(matches - 1)
    return (
        listed.filter(left > 0)
        .select("set", F.aggregate("values", F.lit(0).cast("bigint"), lambda a, v: a + v["n"]).alias("typical"), F.slice("values", F.lit(1), left).alias("values"))
        .select("set", "typical", F.explode("values.value").alias("value"))
    )


def _agreeing(a: Column, b: Column) -> Column:
    """Number of equal coordinates of two signatures."""

    @F.pandas_udf("int")
    def count(x, y):
        import pandas as pd

        both = [np.frombuffer(b"".join(s), np.uint32).reshape(-1, COORDINATES) for s in (x, y)]
        return pd.Series((both[0] == both[1]).sum(1, dtype=np.int32))

    return count(a, b)


def _forest(part: pa.Table, node: str, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links with the same groups as all pairs a-b of a cell, one for each member at most."""
    root = blocks.roots(part.num_rows, a, b)
    tied = np.flatnonzero(root != np.arange(len(root)))
    ids = part.column(node).to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[root[tied]])], ["a", "b"])


def _across_families(postings: DataFrame, families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between families whose members share a list and agree enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, second in blocks.each_cell(batches):
            family = part.column("family").to_numpy()
            if (family == family[0]).all():
                continue
            lows = texts.text_bytes(part.column("signature").chunk(0))[0].view(np.uint32).reshape(-1, COORDINATES)
            near = (lows[first, None] == lows[None, second]).sum(2) >= MATCHES
            i, j = np.nonzero(near & (family[first, None] != family[second]))
            yield _forest(part, "set", first[i], second[j])

    placed = postings.join(families, F.col("set") == F.col("id"), "left").select("value", "set", F.coalesce("root", "set").alias("family"))
    several = placed.groupBy("value").agg(F.min("family").alias("low"), F.max("family").alias("high")).filter("low != high")
    several = publish(sets.sparkSession, several.select("value"), "divided_values")
    found = blocks.cells(placed.join(several, "value"), "value", "set", ["family"]).join(sets.select("set", "signature"), "set")
    return blocks.sorted_cells(found).mapInArrow(compare, "a bigint, b bigint")


def _confirmed(families: DataFrame, docs: DataFrame, sets: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links within families by full shingle sets."""

    def full(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("set"), _binary(*shingles(batch.column("text"), width))], ["set", "shingles"]
            )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, first, second in blocks.each_cell(batches):
            values, edges = texts.text_bytes(part.column("shingles").chunk(0))
            size = np.diff(edges) // 8
            values, owner = np.unique(values.view(np.uint64), return_inverse=True)[1], np.repeat(np.arange(len(size)), size)
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            common = np.zeros((len(first), len(second)), np.float32)
            # which sets hold a shingle, as a table of bounded width at a time
            wide = min(1 << 14, int(values[-1]) + 1)
            for a in range(0, int(values[-1]) + 1, wide):
                here = slice(*np.searchsorted(values, (a, a + wide)))
                held = np.zeros((len(size), wide), np.float32)
                held[owner[here], values[here] - a] = 1
                common += held[first] @ held[second].T
            both = size[first, None] + size[second] - common
            i, j = np.nonzero(100 * common >= similarity * both)
            yield _forest(part, "set", first[i], second[j])

    wanted = sets.join(families, F.col("set") == F.col("id")).select("row", "set")
    kept = docs.select("row", "text").join(wanted, "row").select("set", "text").mapInArrow(full, "set bigint, shingles binary")
    found = blocks.cells(families.withColumnRenamed("id", "set"), "root", "set", []).join(kept.dropDuplicates(["set"]), "set")
    return blocks.sorted_cells(found).mapInArrow(compare, "a bigint, b bigint")


def group_near_copies(spark: SparkSession, docs: DataFrame, width: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents linked by shingle sets with ``similarity`` percent in common or more.

    Words are lower-cased (A-Z only) and ``width`` of them make a shingle. Returns one row for
    each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (doc_id is that smallest one), with ``row`` to join on.

    A text without words, or null, has an empty set and links with nothing. Texts with fewer
    words than ``width`` are one shingle. Repeated rows are kept alike. A null doc_id counts as
    larger than any other. An empty table gives an empty result; other columns are ignored.
    """
    docs = texts.corpus(docs)
    scanned = publish(spark, signatures(docs, width), "signatures")
    alike = F.when(F.col("n_shingles") > 0, F.struct("n_shingles", "p", "q"))
    # one row for each distinct set; ``set`` is a 64-bit name that is unique within the table
    sets = publish(
        spark,
        scanned.filter("n_shingles > 0")
        .groupBy("n_shingles", "p", "q")
        # the smallest id apart from the row that stands for the set, whose id can be null
        .agg(F.min_by(F.struct("row", "signature"), F.struct("doc_id", "row")).alias("one"), F.min("doc_id").alias("lowest"))
        .select("n_shingles", "p", "q", "one.*", "lowest", F.monotonically_increasing_id().alias("set")),
        "shingle_set_list",
    )
    postings = publish(spark, _postings(sets, MATCHES), "signature_postings")
    prints = sets.select("set", "signature")

    def candidates(pairs: DataFrame) -> DataFrame:
        x, y = (prints.select(F.col("set").alias(s), F.col("signature").alias(c)) for s, c in (("a", "x"), ("b", "y")))
        pairs = pairs.join(x, "a").join(y, "b").withColumn("agree", _agreeing(F.col("x"), F.col("y")))
        return pairs.filter(F.col("agree") >= MATCHES).select("a", "b")

    # every set meets the most typical set of its lists
    hubs = publish(spark, postings.groupBy("value").agg(F.max_by("set", F.struct("typical", "set")).alias("b")), "typical_sets")
    met = postings.join(hubs, "value").select(F.col("set").alias("a"), "b").filter("a != b").distinct()
    links = publish(spark, candidates(met), "family_links")
    families = connected_groups(spark, links)
    links = links.unionAll(_across_families(postings, families, sets))
    families = publish(spark, connected_groups(spark, links), "families")
    links = _confirmed(families, docs, sets, width, similarity)

    groups = connected_groups(spark, links)
    named = sets.join(groups, F.col("set") == F.col("id"), "left").select("n_shingles", "p", "q", "lowest", F.coalesce("root", "set").alias("root"))
    lowest = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = named.join(lowest, "root").select(F.struct("n_shingles", "p", "q").alias("alike"), "component_id")
    return (
        scanned.withColumn("alike", alike)
        .join(named, "alike", "left")
        .select("row", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
