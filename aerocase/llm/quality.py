"""Text quality by regularised quadratic discriminant analysis.

Whole texts are reduced to a few shape statistics, transformed to be roughly normal. Each
class has its own mean and covariance, the latter shrunk towards a common diagonal. A text's
score is the chance of the good class, from the difference of the two log densities
(Mahalanobis distances through Cholesky factors that are computed once per fit).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocase.llm import texts
from aerocase.session import publish

#: Share of the pooled diagonal in each class covariance.
SHRINKAGE = 0.05
#: Least score of a text that counts as good.
GOOD = 0.3

#: The statistics, in order; shares are between 0 and 1.
STATISTICS = (
    "log_words", "mean_word_length", "word_length_spread", "symbol_share", "separator_share", "capital_share",
    "digit_share", "echo_share", "distinct_share", "line_share", "sentence_share", "short_word_share",
)
_SHARES = [k for k, name in enumerate(STATISTICS) if name.endswith("_share")]


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes("#$%&*+<=>@^_`~!{}[]\\/")
_BARS = _bytes("|;:")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = _bytes("0123456789")
_LINES = _bytes("\n")
_STOPS = _bytes(".?!")


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; an empty or null text is all zeros."""
    found = texts.words(column)
    data, edges = texts.text_bytes(column)
    n_words = np.diff(found.edges)
    # shares of short texts are drawn towards zero: a few words say little
    n_bytes, counted = np.diff(edges) + 100, n_words + 15
    some = np.maximum(n_words, 1)
    total = lambda values, at: np.diff(np.append(0.0, np.cumsum(values, dtype=np.float64))[at])
    length = (found.ends - found.starts).astype(np.float64)
    mean = total(length, found.edges) / some
    spread = np.sqrt(np.maximum(total(length**2, found.edges) / some - mean**2, 0))
    row = found.rows
    echo = np.zeros(len(row), bool)
    echo[1:] = (found.hashes[1:] == found.hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((found.hashes, row))
    new = np.ones(len(row), bool)
    new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (row[1:] != row[:-1])
    out = np.stack(
        [np.log1p(n_words), np.log1p(mean), np.log1p(spread)]
        + [total(kind[data], edges) / n_bytes for kind in (_SYMBOLS, _BARS, _CAPITALS, _DIGITS)]
        + [total(echo, found.edges) / counted]
        + [total(new, found.edges) / counted**0.8]  # a long text repeats more words
        + [total(x, at) / counted for x, at in ((_LINES[data], edges), (_STOPS[data], edges), (length <= 3, found.edges))],
        1,
    )
    out[:, _SHARES] = np.log(out[:, _SHARES] + 0.01) - np.log(0.01)
    out[n_words == 0] = 0
    return out


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row, in one pass over whole texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            values = statistics(batch.column("text"))
            edges = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(edges, values.ravel())], ["doc_id", "statistics"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, statistics array<double>")


def measured(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """:func:`measure`, published, for use in both fitting and scoring."""
    return publish(spark, measure(docs), "text_statistics")


@dataclass
class Discriminant:
    """Per class (0 and 1): mean, inverse Cholesky factor of the covariance, log weight."""

    means: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray

    def chance(self, values: np.ndarray) -> np.ndarray:
        """Chance that each row belongs to class 1."""
        density = [
            w - 0.5 * (((values - m) @ white.T) ** 2).sum(1)
            for m, white, w in zip(self.means, self.whiten, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(measured: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to all rows of ``measured`` that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    Counts, sums and products are aggregated by Spark; the result has a few hundred numbers
    at any corpus size. Rows with a null label are ignored. A class without rows has the
    other's shape, so all scores equal the share of class 1, or 0.5 without labels.
    """
    p = len(STATISTICS)
    known = measured.join(labels.filter("label in (0, 1)").select("doc_id", "label"), "doc_id")
    terms = F.concat(
        F.array(F.lit(1.0)),
        "statistics",
        F.flatten(F.transform("statistics", lambda a: F.transform("statistics", lambda b: a * b))),
    )
    sums = known.select("label", F.posexplode(terms)).groupBy("label", "pos").agg(F.sum("col").alias("total"))
    moments = np.zeros((2, 1 + p + p * p))
    for row in sums.collect():
        moments[int(row.label), row.pos] = row.total
    count = moments[:, 0]
    means, spread = np.zeros((2, p)), np.zeros((2, p, p))
    for k in (0, 1):
        source = moments[k if count[k] else 1 - k]
        n = max(source[0], 1)
        means[k] = source[1 : p + 1] / n
        spread[k] = source[p + 1 :].reshape(p, p) / n - np.outer(means[k], means[k])
    common = np.diag(np.average(spread.diagonal(axis1=1, axis2=2), axis=0, weights=count + 1) + 1e-4)
    lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
    shares = (count + 1e-9) / (count + 1e-9).sum()
    weights = np.log(shares) - np.log(lower.diagonal(axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(lower), weights)


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every measured row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.chance(values))], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: Discriminant, least: float = GOOD) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            yield batch.filter(pa.array(model.chance(statistics(batch.column("text"))) >= least))

    return docs.mapInArrow(run, docs.schema)
