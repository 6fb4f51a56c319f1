"""Packing of tokenized documents into training sequences of a fixed length.

Documents become pieces of at most one sequence. How pieces combine depends on lengths alone,
so it is planned on the histogram of lengths, which has as many entries as a sequence has
tokens, whatever the size of the corpus. For the longest length left, an index of lengths
that are still available is asked for its exact complement: one piece, a pair or a triple
that fills the gap to the last token. A combination is used as often as its scarcest length
allows. What no combination completes is packed by best fit. Pieces then take their places in
the plan by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocase.llm import texts
from aerocase.session import publish

LENGTH = 2048
#: Token that ends every document.
END = 0
#: Pieces that are ranked in one group.
RANKED_TOGETHER = 500_000

#: Shares of short pieces that are held back from exact fills, tried in turn; 1 leaves all pieces to best fit.
HELD_BACK = (0, 0.05, 0.2, 0.4, 0.7, 1)

#: How the vocabulary's tokenizer cuts text before merging bytes.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(folder: str):
    """The byte-level tokenizer of ``folder``, from its rank file, once per process."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": len(ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _patient_encoder(folder: str):
    """The same tokenizer by another library: slower, but it takes runs of white space of any length."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    """Token ids of a text of any kind and length."""
    try:
        return encoder(folder).encode(text, allowed_special="all")
    except ValueError:  # a run of white space too long for the pattern's stack
        return _patient_encoder(folder).encode(text, add_special_tokens=False).ids


def pieces(docs: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, with their token ids.

    A longer document's first piece takes what full pieces leave over.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            row, piece, start, size, crc = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*token_ids(text or "", folder), END], "<u4")
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for n, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(k)
                    piece.append(n)
                    start.append(a)
                    size.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(row, pa.int64())) for c in ("row", "doc_id")]
                + [pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))],
                ["row", "doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("row", "doc_id", "text").mapInArrow(
        run, "row struct<id: bigint, print: bigint>, doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    )


def _complement(free: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, the longest first."""
    if free[gap]:
        return (gap,)
    some = np.flatnonzero(free[:gap])[::-1]
    pair = some[free[gap - some] > 0]
    for a in pair:
        if 2 * a != gap or free[a] > 1:
            return (int(a), int(gap - a))
    for a in some:
        free[a] -= 1
        rest = int(gap - a)
        other = some[some < rest]
        for b in other[free[rest - other] > 0]:
            if free[b] and (2 * b != rest or free[b] > 1):
                free[a] += 1
                return (int(a), int(b), int(rest - b))
        free[a] += 1
    return None


def _best_fit(left: np.ndarray, length: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack lengths, longest first, each into the fullest open sequence that still takes it."""
    left = left.copy()
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for size in np.flatnonzero(left)[::-1].tolist():
        while left[size]:
            open_at = min((g for g in room if g >= size and room[g]), default=None)
            if open_at is None:
                each = min(length // size, int(left[size]))
                parts, times, rest = (size,) * each, int(left[size]) // each, length - each * size
            else:
                each = 1
                parts, times = room[open_at].pop()
                if times > left[size]:
                    room[open_at].append((parts, times - int(left[size])))
                    times = int(left[size])
                parts, rest = (*parts, size), open_at - size
            left[size] -= times * each
            room[rest].append((parts, times))
    return [x for same in room.values() for x in same]


def _exact_fills(free: np.ndarray, length: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Sequences filled to the last token, longest pieces first, and what no combination completes."""
    free, left, done = free.copy(), np.zeros_like(free), []
    if free[length]:
        done.append(((length,), int(free[length])))
    for size in range(length - 1, 0, -1):
        while free[size]:
            free[size] -= 1
            found = _complement(free, length - size)
            free[size] += 1
            if not found:
                left[size], free[size] = free[size], 0
                break
            parts = (size, *found)
            times = min(int(free[p]) // parts.count(p) for p in parts)
            for p in parts:
                free[p] -= times
            done.append((parts, times))
    return done, left


def plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how many sequences use each; ``counts`` is the histogram.

    Exact fills may use up the short pieces that best fit needs to close the rest. So a share of
    the shortest eighth of lengths is held back for it: the smallest share that needs the fewest
    sequences. Only where even the largest needs more than best fit alone is all packed by that.
    """
    every = np.zeros(length + 1, np.int64)
    for size, n in counts.items():
        every[size] = n
    least = -(-int(every @ np.arange(length + 1)) // length)
    best, fewest = None, None
    for share in HELD_BACK:
        held = np.ceil(every * share).astype(np.int64)
        held[max(1, length // 8) + 1 :] = 0
        done, left = _exact_fills(every - held, length) if share < 1 else ([], every)
        found = done + _best_fit(left + held * (share < 1), length)
        needed = sum(times for _, times in found)
        if fewest is None or needed < fewest:
            best, fewest = found, needed
        if fewest == least:
            break
    return best


def pack(spark: SparkSession, docs: DataFrame, folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pack all rows of ``docs`` into as few sequences of ``length`` tokens as it can.

    ``folder`` holds the tokenizer's rank file; TOKENIZER_DIR by default. A document is its
    token ids and one end token, so null and empty texts have one. Only documents longer than
    a sequence are cut. Returns one row for each piece: ``doc_id``, ``piece``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Repeated rows are packed each; an empty table gives an empty result; other columns are
    ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    cut = publish(spark, pieces(texts.corpus(docs), folder, length), "token_pieces")
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    keys, first, offset, top = [], [], [], 0
    taken: dict[int, int] = defaultdict(int)
    for parts, times in plan(counts, length):
        at = 0
        for size in parts:
            keys.append((size, taken[size]))
            first.append(top)
            offset.append(at)
            taken[size] += times
            at += size
        top += times
    # the plan as sorted arrays; it has a few entries for each length
    wide = max([1, *counts.values()]) + 1
    keys = np.array([size * wide + rank for size, rank in keys], np.int64)
    order = np.argsort(keys)
    keys, first, offset = keys[order], np.array(first, np.int64)[order], np.array(offset, np.int64)[order]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() * wide + batch.column("rank").to_numpy()
            k = np.searchsorted(keys, key, side="right") - 1
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(first[k] + key - keys[k]), pa.array(offset[k])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    # ranks within a length: in many groups of bounded size, each behind the sizes of those before
    groups = max(64, sum(counts.values()) // RANKED_TOGETHER)
    cut = cut.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    sizes = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece"))
    ranked = cut.withColumn("within", within).join(sizes, ["length", "part"])
    return ranked.withColumn("rank", F.col("before") + F.col("within") - 1).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
