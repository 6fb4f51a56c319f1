"""Stretches of text that can hold a repeated window, found without moving the text.

Two equal windows hold the same smallest gram (by hash), at the same place. So each
document is cut into stretches of windows that share their smallest gram, its
*marker*; only stretches whose marker occurs again somewhere can hold a repeated
window, and equal windows always meet under one marker. Units are words or bytes.

Identical stretches are counted and then stand as one, so a group of many copies
costs as much as a single text. Hash keys are 128 bits wide (marker and content).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import texts
from aerocase.llm.key_counts import count_keys
from aerocase.session import publish

#: A marker with more different stretches than this is resolved window by window,
#: spread over all tasks, instead of as one group in one task. The result is the same.
GROUP_STRETCHES = 256

_ROW = "row struct<id: bigint, print: bigint>"
_STRETCH = "marker bigint, content bigint, first int, n int, at int"

#: The units of a slice of texts (one 64-bit code each) and each row's range of them.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def word_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = texts.words(column)
    return found.hashes, found.edges


def byte_units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, edges = texts.text_bytes(column)
    return texts.BYTE_CODES[data], edges


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut(units: np.ndarray, edges: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Stretches of all rows: row, marker and content hash, first window, number of windows
    and the marker's distance ``at`` from the first window."""
    none = {k: np.zeros(0, np.int64) for k in ("row", "marker", "content", "first", "n", "at")}
    n = len(units)
    if n < window:
        return none
    spans = texts.Spans(units)
    grams = spans.every(gram)
    low = _sliding_min(grams, window - gram + 1)
    # windows that lie within one row
    marks = np.zeros(len(low) + 1, np.int32)
    np.add.at(marks, np.clip(edges[1:-1] - window + 1, 0, len(low)), 1)
    np.add.at(marks, np.clip(edges[1:-1], 0, len(low)), -1)
    inside = np.cumsum(marks[:-1]) == 0
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none
    low = low[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (low[1:] != low[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    marker = low[new]
    out = []
    reach = np.arange(window - gram + 1)
    while len(first):  # again only where a marker occurs twice within one window
        at = np.empty(len(first), np.int64)
        for k in range(0, len(first), 20_000):
            here = slice(k, k + 20_000)
            at[here] = (grams[first[here, None] + reach] == marker[here, None]).argmax(1)
        to = np.minimum(last, first + at)
        out.append((first, to, marker, at))
        more = to < last
        first, last, marker = to[more] + 1, last[more], marker[more]
    first, to, marker, at = (np.concatenate(x) for x in zip(*out))
    row = np.searchsorted(edges, first, side="right") - 1
    return {
        "row": row,
        "marker": marker.view(np.int64),
        "content": spans(first, to + window).view(np.int64),
        "first": first - edges[row],
        "n": to - first + 1,
        "at": at,
    }


def _stretches(docs: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            found = cut(*units(batch.column("text")), window, gram)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(found["row"])), pa.array(found["marker"]), pa.array(found["content"])]
                + [pa.array(found[k].astype(np.int32)) for k in ("first", "n", "at")],
                ["row", "marker", "content", "first", "n", "at"],
            )

    return docs.select("row", "text").mapInArrow(run, f"{_ROW}, {_STRETCH}")


def _contents(docs: DataFrame, wanted: DataFrame, units: Units, window: int) -> DataFrame:
    """The units of each wanted stretch, cut out of the document that ``row`` names."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            codes, edges = units(batch.column("text"))
            lists = batch.column("wanted")
            row = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            flat = lists.flatten()
            first = flat.field("first").to_numpy() + edges[row]
            size = flat.field("n").to_numpy().astype(np.int64) + window - 1
            ends = np.cumsum(size)
            body = codes[np.repeat(first - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
            body = pa.Array.from_buffers(
                pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends * 8).astype(np.int32)), pa.py_buffer(body)]
            )
            yield pa.RecordBatch.from_arrays(
                [flat.field(k) for k in ("marker", "content", "copies", "n", "at")] + [body],
                ["marker", "content", "copies", "n", "at", "units"],
            )

    lists = wanted.groupBy("row").agg(
        F.collect_list(F.struct("marker", "content", "copies", "first", "n", "at")).alias("wanted")
    )
    # rows that repeat an id and a text are one here, however many there are
    return (
        docs.select("row", "text").join(lists, "row").dropDuplicates(["row"])
        .select("text", "wanted")
        .mapInArrow(run, "marker bigint, content bigint, copies bigint, n int, at int, units binary")
    )


def _by_window(spark: SparkSession, stretches: DataFrame, window: int) -> DataFrame:
    """Repeated windows of crowded markers: every window is counted by its whole content.

    Windows are counted as packed lists of keys, so a crowd of stretches makes few rows and
    spreads over all tasks.
    """
    names = "chunk bigint, marker array<bigint>, content array<bigint>, n array<int>, place binary, words binary, seen binary"

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                n = part.column("n").to_numpy().astype(np.int64)
                codes, edges = texts.text_bytes(part.column("units"))
                row = np.repeat(np.arange(len(n)), n)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                keys = texts.Spans(codes.view(np.uint64)).every(window)[edges[row] // 8 + offset]
                keys = texts.mix(keys + part.column("marker").to_numpy().view(np.uint64)[row])
                words, place = np.unique(keys, return_inverse=True)
                seen = np.bincount(place, part.column("copies").to_numpy()[row]).astype(np.uint32)
                lists = [pa.array([part.column(c).to_numpy()]) for c in ("marker", "content", "n")]
                packed = [pa.array([x.tobytes()]) for x in (place.astype(np.uint32), words, seen)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), *lists, *packed], ["chunk", "marker", "content", "n", "place", "words", "seen"]
                )
                number += 1

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                again = np.concatenate([np.frombuffer(c["counts"], np.int64) for c in row["counted"]]) > 1
                again = again[np.frombuffer(row["place"], np.uint32)]
                n = np.array(row["n"])
                flags = np.zeros((len(n), n.max()), bool)
                flags[np.arange(n.max()) < n[:, None]] = again
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["marker"]), pa.array(row["content"]), pa.array(ranges(flags), pa.list_(pa.int32()))],
                    ["marker", "content", "repeats"],
                )

    chunks = publish(spark, stretches.mapInArrow(pack, names), "crowded_stretches")
    lists = count_keys(chunks).filter("chunk is not null").groupBy("chunk")
    lists = lists.agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("counted"))
    return chunks.join(lists, "chunk").mapInArrow(unpack, "marker bigint, content bigint, repeats array<int>")


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from input sorted by ``key``, no key cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        edge = int(np.searchsorted(keys, keys[-1]))
        if edge:
            yield table.slice(0, edge)
        held = table.slice(edge).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def ranges(flags: np.ndarray) -> list[np.ndarray]:
    """First and last column of each run of true values, row by row, as flat pairs."""
    wide = np.zeros((flags.shape[0], flags.shape[1] + 2), np.int8)
    wide[:, 1:-1] = flags
    step = np.diff(wide, axis=1)
    row, first = np.nonzero(step == 1)
    last = np.nonzero(step == -1)[1] - 1
    return np.split(np.stack([first, last], 1).ravel(), 2 * np.cumsum(np.bincount(row, minlength=len(flags)))[:-1])


#: Marks the repeated windows of groups: (group of each stretch, copies, n, at, units and
#: their edges) to a table of flags, one row a stretch and one column a window.
Resolve = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def repeated_windows(
    spark: SparkSession, docs: DataFrame, units: Units, window: int, gram: int, resolve: Resolve, block: int
) -> DataFrame:
    """Ranges of repeated windows of each document.

    ``docs`` comes from :func:`texts.corpus`. ``resolve`` compares the stretches of whole
    groups, about ``block`` stretches at a time. Returns ``row`` and ``repeats``: an array of
    structs ``first`` and ``last`` (windows by their start).
    """
    found = _stretches(docs, units, window, gram)
    # published on its own, so that the join below can split a marker with very many stretches
    again = publish(spark, found.groupBy("marker").agg(F.count("*").alias("total")).filter("total > 1"), "repeated_markers")
    shared = publish(spark, found.join(again.select("marker"), "marker"), "shared_stretches")
    kinds = shared.groupBy("marker", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first", "n", "at")).alias("one")
    ).select("marker", "content", "copies", "one.*")
    crowd = kinds.groupBy("marker").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    mixed = publish(spark, _contents(docs, kinds.join(crowd.select("marker"), "marker"), units, window), "mixed_stretches")
    crowd = mixed.groupBy("marker").agg(F.count("*").alias("kinds")).filter(F.col("kinds") > GROUP_STRETCHES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "marker", block):
            table = table.combine_chunks()
            col = lambda c: table.column(c).to_numpy()
            codes, edges = texts.text_bytes(table.column("units").chunk(0))
            marker = col("marker")
            group = np.cumsum(np.append(0, marker[1:] != marker[:-1]))
            flags = resolve(group, col("copies"), col("n").astype(np.int64), col("at").astype(np.int64), codes.view(np.uint64), edges // 8)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marker), pa.array(col("content")), pa.array(ranges(flags), pa.list_(pa.int32()))],
                ["marker", "content", "repeats"],
            )

    grouped = (
        mixed.join(crowd, "marker", "left_anti")
        .repartition("marker")
        .sortWithinPartitions("marker")
        .mapInArrow(run, "marker bigint, content bigint, repeats array<int>")
    )
    crowded = _by_window(spark, mixed.join(crowd, "marker", "left_semi"), window)
    answers = grouped.unionByName(crowded)
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("repeats") - 2, F.lit(2)),
        lambda k: F.struct(
            (F.col("first") + F.get("repeats", k)).alias("first"), (F.col("first") + F.get("repeats", k + 1)).alias("last")
        ),
    )
    # A stretch without an answer is the only kind under its marker: it repeats as a whole.
    return (
        shared.join(answers, ["marker", "content"], "left")
        .withColumn("repeats", F.coalesce("repeats", F.array(F.lit(0), F.col("n") - 1)))
        .filter(F.size("repeats") > 0)
        .groupBy("row")
        .agg(F.flatten(F.collect_set(pairs)).alias("repeats"))  # a set, as repeated rows bring the same pairs
    )


def covered(repeats: pa.ListArray, edges: np.ndarray, window: int) -> np.ndarray:
    """Which units the repeated windows of each row cover."""
    marks = np.zeros(int(edges[-1]) + 1, np.int64)
    row = np.repeat(np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = repeats.flatten()
    np.add.at(marks, flat.field("first").to_numpy() + edges[row], 1)
    np.add.at(marks, flat.field("last").to_numpy() + edges[row] + window, -1)
    return np.cumsum(marks[:-1]) > 0
