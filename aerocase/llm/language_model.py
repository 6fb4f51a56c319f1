"""Language-model scores of documents from a hidden Markov model.

The corpus is encoded once into chunks of a few megabytes: a sorted list of the distinct words
(as 64-bit hashes) and every document's words as places in that list. All later passes read
these chunks.

Words fall into classes by the first bits of their hash. Latent states emit classes; a class
emits its words by their counts in the training text. So the states' parameters have a fixed
size, while word counts cover the whole vocabulary, which is never in one place: each hash
range is counted in a task of its own, and a chunk gets back the counts of its own words.

States are trained by Baum-Welch: each pass sums expected counts over all partitions. The first
estimate comes from one chunk. Scores are exact likelihoods by the scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import texts
from aerocase.llm.key_counts import CLASS_BITS, count_keys
from aerocase.llm.sums import summed
from aerocase.session import publish

STATES = 8
#: Passes over all training text, after a first estimate with more passes over one chunk.
PASSES, FIRST_PASSES = 2, 16
CHUNK_BYTES = 4 << 20
#: Training text is cut into runs of so many words, which pass through the states side by side.
RUN = 128
#: Words that a class is thought to have seen, spread over the states as all words are. Keeps
#: rare classes from belonging to one state.
PRIOR = 3.0

#: The token that ends every document.
END = np.uint64(0x5851F42D4C957F2D)


def encode(docs: DataFrame, train: Column) -> DataFrame:
    """Chunks of the corpus: ids, training flags and lengths of documents, their words, the
    chunk's distinct words and how often each occurs in its training documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in texts.slices(batches, size=CHUNK_BYTES):
            found = [(texts.words(s.column("text"), lower=True)) for s in texts.slices([batch])]
            size = np.concatenate([np.diff(f.edges) for f in found]) + 1
            ends = np.cumsum(size)
            tokens = np.full(ends[-1], END)
            inner = np.ones(len(tokens), bool)
            inner[ends - 1] = False
            tokens[inner] = np.concatenate([f.hashes for f in found])
            words, place = np.unique(tokens, return_inverse=True)
            learn = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)
            seen = np.bincount(place[np.repeat(learn, size)], minlength=len(words))
            yield pa.RecordBatch.from_pydict(
                {
                    "chunk": pa.array([number]),
                    "doc_id": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "train": pa.array([learn]),
                    "size": pa.array([size.astype(np.int64)]),
                    "tokens": pa.array([pa.compress(place.astype(np.uint32).tobytes(), "zstd", asbytes=True)]),
                    "words": pa.array([words.tobytes()]),
                    "seen": pa.array([seen.astype(np.uint32).tobytes()]),
                }
            )
            number += 1

    return docs.select("doc_id", "text", train.alias("train")).mapInArrow(
        run,
        "chunk bigint, doc_id array<bigint>, train array<boolean>, size array<bigint>, tokens binary, words binary, seen binary",
    )


@dataclass
class Model:
    """Start, step and class probabilities of the states (classes by states)."""

    start: np.ndarray
    step: np.ndarray
    classes: np.ndarray

    def expected(self, kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Expected counts over runs of classes: starts, steps and classes, one after the other."""
        k = len(self.start)
        order = np.argsort(-sizes, kind="stable")
        first = (np.cumsum(sizes) - sizes)[order]
        sizes = sizes[order]
        live = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
        emit, ahead, scale = [], [], []
        for t, n in enumerate(live):
            emit.append(self.classes[kinds[first[:n] + t]])
            now = emit[t] * (ahead[-1][:n] @ self.step if t else self.start)
            scale.append(now.sum(1, keepdims=True))
            ahead.append(now / scale[t])
        steps, classes = np.zeros((k, k)), np.zeros((len(self.classes), k))
        back = np.ones((0, k))
        posterior, kind = [], []
        for t in range(len(live) - 1, -1, -1):
            rest = np.ones((live[t], k))
            if len(back):
                later = back * emit[t + 1] / scale[t + 1]
                steps += ahead[t][: len(back)].T @ later
                rest[: len(back)] = later @ self.step.T
            back = rest
            posterior.append(ahead[t] * back)
            kind.append(kinds[first[: live[t]] + t])
        start = posterior[-1].sum(0) if posterior else np.zeros(k)
        if kind:
            kind, posterior = np.concatenate(kind), np.concatenate(posterior)
            for s in range(k):
                classes[:, s] = np.bincount(kind, posterior[:, s], len(classes))
        return np.concatenate((start, (steps * self.step).ravel(), classes.ravel()))

    @classmethod
    def estimate(cls, counts: np.ndarray, share: np.ndarray, states: int) -> Model:
        """From expected counts; ``share`` is each class's overall share."""
        start, step = counts[:states] + 1, counts[states : states * (states + 1)].reshape(states, states) + 1
        classes = counts[states * (states + 1) :].reshape(len(share), states)
        usual = (classes.sum(0) + 1) / (classes.sum() + states)
        classes = share[:, None] * (classes + PRIOR * usual) / (classes.sum(1, keepdims=True) + PRIOR)
        return cls(start / start.sum(), step / step.sum(1, keepdims=True), classes / classes.sum(0))

    def log_chance(self, kinds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log likelihood of each whole sequence of classes."""
        order = np.argsort(-sizes, kind="stable")
        first, length = (np.cumsum(sizes) - sizes)[order], sizes[order]
        live = np.searchsorted(-length, -np.arange(1, length.max(initial=0) + 1), side="right")
        total = np.zeros(len(sizes))
        state = None
        for t, n in enumerate(live):
            state = self.classes[kinds[first[:n] + t]] * (self.start if state is None else state[:n] @ self.step)
            scale = state.sum(1)
            total[:n] += np.log(scale)
            state /= scale[:, None]
        out = np.empty_like(total)
        out[order] = total
        return out


def _kinds(row: dict, learn: bool) -> tuple[np.ndarray, np.ndarray]:
    """Classes and lengths of a chunk's documents; with ``learn``, of runs of its training text."""
    size = np.asarray(row["size"])
    tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * int(size.sum()), "zstd"), np.uint32)
    kinds = (np.frombuffer(row["words"], np.uint64) >> np.uint64(64 - CLASS_BITS)).astype(np.int64)[tokens]
    if not learn:
        return kinds, size
    train = np.asarray(row["train"], bool)
    kinds, size = kinds[np.repeat(train, size)], size[train]
    runs = -(-size // RUN)
    lengths = np.full(runs.sum(), RUN)
    lengths[np.cumsum(runs) - 1] = size - (runs - 1) * RUN
    return kinds, lengths


def _expected(chunks: DataFrame, model: Model) -> np.ndarray:
    """Expected counts summed over all chunks."""
    return summed(
        chunks.select("train", "size", "tokens", "words"),
        lambda batch: sum(model.expected(*_kinds(row, True)) for row in batch.to_pylist()),
    )


def train_model(chunks: DataFrame, share: np.ndarray, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all training text, from a first estimate on one chunk."""
    wide = states * (states + 1) + len(share) * states
    random = np.random.default_rng(11)
    noise = np.zeros(wide)
    noise[states : states * (states + 1)] = (np.eye(states) * 50 * states).ravel()  # states tend to last
    noise[states * (states + 1) :] = (share[:, None] * random.gamma(2.0, size=(len(share), states)) * 1e6).ravel()
    model = Model.estimate(noise, share, states)
    some = chunks.filter(F.exists("train", lambda t: t))
    first = some.agg(F.min("chunk")).first()[0]  # one number from each task, and then one chunk from one task
    for row in some.filter(F.col("chunk") == first).select("train", "size", "tokens", "words").collect() if first is not None else ():
        for _ in range(FIRST_PASSES):
            model = Model.estimate(model.expected(*_kinds(row.asDict(), True)), share, states)
        for _ in range(passes):
            model = Model.estimate(_expected(some, model), share, states)
    return model


def score_documents(
    spark: SparkSession, docs: DataFrame, train: Column, states: int = STATES, passes: int = PASSES
) -> DataFrame:
    """Score every row of ``docs`` after learning from those where ``train`` is true.

    Texts are lower-cased (A-Z) and split into words, followed by one end token. Returns
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training text), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts alone) and ``score`` (log10
    probability by the model).

    A null text has only its end token. Repeated rows are scored, and learnt from, each. Without
    training rows all words are unknown and both scores rest on smoothing. An empty table gives an
    empty result; other columns are ignored.
    """
    chunks = publish(spark, encode(docs, F.coalesce(train, F.lit(False))), "encoded_chunks")
    counted = publish(spark, count_keys(chunks), "word_counts")
    totals = [np.frombuffer(r.counts, np.int64).reshape(2, -1) for r in counted.filter("chunk is null").orderBy("part").collect()]
    every = np.concatenate(totals, 1) if totals else np.zeros((2, 1 << CLASS_BITS), np.int64)
    n_train, n_words = int(every[0].sum()), int(every[1].sum())
    # a class holds its words and one place for unknown ones
    weight = every[0] + 0.5 * every[1] + 0.5
    model = train_model(chunks, weight / weight.sum(), states, passes)
    base_weight = np.log10(n_train + 0.5 * (n_words + 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.concatenate([np.frombuffer(c["counts"], np.int64) for c in row["counted"]])
                kinds, size = _kinds(row, False)
                tokens = np.frombuffer(pa.decompress(row["tokens"], 4 * int(size.sum()), "zstd"), np.uint32)
                edges = np.cumsum(size) - size
                word = np.log10(counts + 0.5)[tokens]
                own = np.add.reduceat(word, edges)
                within = own - np.add.reduceat(np.log10(weight)[kinds], edges)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_id"], pa.int64()), pa.array(size), pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), edges)),
                        pa.array(np.full(len(size), n_train)), pa.array(own - size * base_weight),
                        pa.array(model.log_chance(kinds, size) / np.log(10) + within),
                    ],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    lists = counted.filter("chunk is not null").groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("part", "counts"))).alias("counted"))
    return (
        chunks.join(lists, "chunk").select("doc_id", "train", "size", "tokens", "words", "counted")
        .mapInArrow(run, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    )
