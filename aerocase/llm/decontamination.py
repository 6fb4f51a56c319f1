"""Documents that hold benchmark items, by latent semantic retrieval.

Passages of the corpus and the benchmark items are TF-IDF vectors over the benchmark's words;
other words cannot bring a passage closer to an item. A randomised SVD finds a space of a few
dozen dimensions for them: one pass over the corpus multiplies its passage matrix with a random
matrix (each task sums its share), and the small rest is solved at once. In a second pass every
passage is compared with all items in this space. Candidates must then hold most of the item's
words in order (longest common subsequence) and the words of its answer, its last sentence.
An item longer than a passage is also searched by its pieces, and the words of the whole item
are then checked. Very short items have too few words for this and are searched word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import texts
from aerocase.llm.sums import summed
from aerocase.session import publish

#: Dimensions of the latent space.
RANK = 64
#: Passages have three steps of words; one begins at every step.
STEP, STEPS = 16, 3
#: Least cosine of a candidate.
COSINE = 0.5
#: Share of an item's length that a passage's vector counts as having at least.
SHORTEST = 0.6
#: Least share of an item's words that a document holds in order, and of its answer's words.
IN_ORDER, ANSWER = 0.7, 0.5
#: Share of the benchmark's words above which a word only fills texts.
FILLING = 0.002
#: Items with fewer words must occur word for word.
LEAST_WORDS = 8
#: Distinct words of an item, its rarest, that always tell, however often the benchmark has them.
LEAST_TELLING = 8
#: Text bytes of the items that are searched together; a larger benchmark takes more passes.
BLOCK_BYTES = 200_000


@dataclass
class Items:
    """Benchmark items of one block: ids, words as places in the sorted vocabulary, answers.

    Items with the same words and answer stand as one with several ids. ``pieces`` are the words
    of each item and, if it is longer than a passage, of its parts; those of item k begin at
    ``first[k]``. ``telling`` marks the words that vectors are made of, not those that fill every
    text. It has one more place, for words outside the vocabulary. ``short`` has the word hashes
    and ids of items that are too short for a vector.
    """

    ids: list[list]
    vocabulary: np.ndarray
    telling: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    pieces: list[np.ndarray]
    first: np.ndarray
    short: list[tuple[np.ndarray, list]]

    @classmethod
    def read(cls, rows: list) -> Items:
        def split(column):
            found = texts.words(pa.array(column, pa.string()), lower=True, gaps=texts.SIGNS)
            return [found.hashes[a:b] for a, b in zip(found.edges, found.edges[1:])]

        last = [([p for p in re.split(r"[.?!\n]+", r.text or "") if p.strip()] or [""])[-1] for r in rows]
        distinct: dict[tuple[bytes, bytes], tuple[np.ndarray, np.ndarray, list]] = {}
        for row, words, answer in zip(rows, split([r.text for r in rows]), split(last), strict=True):
            distinct.setdefault((words.tobytes(), answer.tobytes()), (words, answer, []))[2].append(row.item_id)
        kept = [k for k in distinct.values() if len(k[0]) >= LEAST_WORDS]
        short = [(words, ids) for words, _, ids in distinct.values() if 0 < len(words) < LEAST_WORDS]
        every = np.concatenate([k[0] for k in kept]) if kept else np.zeros(0, np.uint64)
        vocabulary, counts = np.unique(every, return_counts=True)
        telling = np.append(counts <= max(3, FILLING * counts.sum()), False)
        words = [np.searchsorted(vocabulary, k[0]) for k in kept]
        pieces, first = [], []
        for item in words:
            first.append(len(pieces))
            parts = -(-len(item) // (STEP * STEPS))
            pieces += [item, *(np.array_split(item, parts) if parts > 1 else [])]
        for piece in pieces:
            own = np.unique(piece)
            telling[own[counts[own] <= np.sort(counts[own])[:LEAST_TELLING][-1]]] = True
        answers = [np.unique(np.searchsorted(vocabulary, k[1])) for k in kept]
        return cls([k[2] for k in kept], vocabulary, telling, words, answers, pieces, np.array(first, np.int64), short)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, or -1."""
        first = np.zeros(1 << 20, bool)
        first[self.vocabulary >> np.uint64(44)] = True
        out = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(first[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[maybe]
        out[maybe[same]] = at[same]
        return out


def _steps(edges: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word's step of ``step`` words and of each row's first step (and the end)."""
    count = np.diff(edges)
    first = np.append(0, np.cumsum(-(-count // step)))
    row = np.repeat(np.arange(len(count)), count)
    return first[row] + (np.arange(len(row)) - edges[row]) // step, first


def _sums(rows: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``rows`` for each of ``n`` groups; ``group`` is sorted."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(group):
        start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        out[group[start]] = np.add.reduceat(rows, start, axis=0)
    return out


def latent_space(docs: DataFrame, items: Items, rank: int) -> np.ndarray | None:
    """A latent vector for each word of the vocabulary; None for an empty corpus."""
    size = len(items.vocabulary)
    test = np.random.default_rng(3).standard_normal((size, rank)).astype(np.float32)

    def measure(batch: pa.RecordBatch) -> np.ndarray:
        counts, product, total = np.zeros(size), np.zeros((size, rank), np.float32), 0
        for part in texts.slices([batch]):
            found = texts.words(part.column("text"), lower=True, gaps=texts.SIGNS)
            place = items.places(found.hashes)
            passage, first = _steps(found.edges, STEP * STEPS)
            known = np.flatnonzero(items.telling[place])
            place, passage = place[known], passage[known]
            of_passage = _sums(test[place], passage, first[-1])
            order = np.argsort(place, kind="stable")
            product += _sums(of_passage[passage[order]], place[order], size)
            counts += np.bincount(place, minlength=size)
            total += len(found.hashes)
        return np.concatenate(([total], counts, product.ravel()))

    found = summed(docs.select("text"), measure)
    if found is None:
        return None
    rarity = np.log((found[0] + 2) / (found[1 : size + 1] + 1)) ** 2
    rarity[~items.telling[:-1]] = 0
    corpus = rarity[:, None] * found[size + 1 :].reshape(size, rank)
    test = test / np.where(rarity, rarity, np.inf)[:, None]
    own = np.zeros((len(items.pieces), size))
    for k, words in enumerate(items.pieces):
        np.add.at(own[k], words, rarity[words])
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
    own = own.T @ (own @ test)
    # items and corpus weigh the same, so that the space tells items apart
    sketch = own / np.linalg.norm(own) + corpus / (np.linalg.norm(corpus) + 1e-9)
    core = test.T @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > 1e-9 * values.max()
    space, _, _ = np.linalg.svd(sketch @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)
    return (rarity[:, None] * space).astype(np.float32)


def in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    marks: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        marks[word] = marks.get(word, 0) | 1 << k
    full = left = (1 << len(item)) - 1
    for word in text.tolist():
        if hit := left & marks.get(word, 0):
            left = ((left + hit) | (left - hit)) & full
    return len(item) - left.bit_count()


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, rank: int = RANK, cosine: float = COSINE) -> DataFrame:
    """Benchmark items that documents hold, reworded ones included.

    Returns a row for each document and item found in it: ``row`` (to join on), ``doc_id``,
    ``item_id``, ``cosine`` and ``in_order`` (share of the item's words found in order). Documents
    without one are absent.

    Null and empty texts hold nothing; repeated rows are reported each; items without words are
    not searched. Items with fewer than ``LEAST_WORDS`` words are found only word for word, in
    any text that has them. An empty table on either side gives an empty result. Other columns
    are ignored.
    """
    docs = texts.corpus(docs)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    kind = "row struct<id: bigint, print: bigint>, doc_id bigint, item_id bigint, cosine double, in_order double"
    every = [spark.createDataFrame([], kind)]
    items_by_block = benchmark.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(max(blocks, 1))))
    short = []
    for block in range(blocks):
        items = Items.read(items_by_block.filter(F.col("block") == block).select("item_id", "text").collect())
        short += items.short
        words = latent_space(docs, items, rank) if items.ids else None
        if words is not None:
            every.append(publish(spark, docs.mapInArrow(_search(items, words, cosine), kind), "leaks"))
    if short:
        every.append(publish(spark, docs.mapInArrow(_search_short(short), kind), "short_leaks"))
    out = every[-1]
    for part in every[:-1]:
        out = out.unionAll(part)
    return out


def _found(batch: pa.RecordBatch, best: dict[tuple[int, int], tuple[float, float]], ids: list[list]) -> pa.RecordBatch:
    """A row for each id of the items in ``best``: (row, item) to the share in order and the cosine."""
    every = [(row, one, *best[row, item]) for row, item in best for one in ids[item]]
    row, one, share, near = zip(*every, strict=True) if every else ((), (), (), ())
    rows = pa.array(row, pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch.column("row").take(rows), batch.column("doc_id").take(rows)]
        + [pa.array(one, pa.int64()), pa.array(near, pa.float64()), pa.array(share, pa.float64())],
        ["row", "doc_id", "item_id", "cosine", "in_order"],
    )


def _search_short(short: list[tuple[np.ndarray, list]]):
    """Search for items by the exact sequence of all their words."""
    ids = [one for _, one in short]
    by_length = {}
    for n in {len(words) for words, _ in short}:
        items = np.array([k for k, (words, _) in enumerate(short) if len(words) == n])
        by_length[n] = items, np.array([texts.Spans(short[k][0]).every(n)[0] for k in items])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            found = texts.words(batch.column("text"), lower=True, gaps=texts.SIGNS)
            spans, best = texts.Spans(found.hashes), {}
            for n, (items, wanted) in by_length.items():
                here = spans.every(n)
                at = np.flatnonzero(np.isin(here, wanted))
                row = np.searchsorted(found.edges, at, side="right") - 1
                inside = at + n <= found.edges[row + 1]
                for k, value in set(zip(row[inside].tolist(), here[at[inside]].tolist(), strict=True)):
                    best |= {(k, int(item)): (1.0, 1.0) for item in items[wanted == np.uint64(value)]}
            yield _found(batch, best, ids)

    return run


def _search(items: Items, words: np.ndarray, cosine: float):
    goal = np.stack([words[w].sum(0) for w in items.pieces])
    length = np.maximum(np.linalg.norm(goal, axis=1), 1e-9)
    least = SHORTEST * cosine * length.min()
    goal = (goal / length[:, None]).T

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            found = texts.words(batch.column("text"), lower=True, gaps=texts.SIGNS)
            place = items.places(found.hashes)
            step, first = _steps(found.edges, STEP)
            known = np.flatnonzero(items.telling[place])
            part = _sums(words[place[known]], step[known], first[-1])
            passage = part.copy()
            last = np.repeat(first[1:], np.diff(first))
            for k in range(1, STEPS):
                at = np.flatnonzero(np.arange(len(part)) + k < last)
                passage[at] += part[at + k]
            size = np.linalg.norm(passage, axis=1)
            some = np.flatnonzero(size >= least)
            # a passage with little in common with any item is not close to one, however short it is
            near = passage[some] @ goal / np.maximum(size[some, None], SHORTEST * length)
            near = np.maximum.reduceat(near, items.first, axis=1)
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for k, item in zip(*np.nonzero(near >= cosine), strict=True):
                at = some[k]
                row = int(np.searchsorted(first, at, side="right")) - 1
                want = items.words[item]
                start = found.edges[row] + (at - first[row]) * STEP
                text = place[max(found.edges[row], start - len(want)) : min(found.edges[row + 1], start + STEP * STEPS + len(want))]
                share = in_order(want, text) / len(want)
                if share >= IN_ORDER and np.isin(items.answers[item], text).mean() >= ANSWER:
                    key = (row, int(item))
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, float(near[k, item])))
            yield _found(batch, best, items.ids)

    return run
