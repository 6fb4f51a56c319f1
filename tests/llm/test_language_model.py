"""The language model: exact counts, exact likelihoods and held-out text."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerocase.llm import language_model as lm


def test_likelihood_sums_over_all_state_paths():
    r = np.random.default_rng(0)
    p = lambda *shape: (x := r.random(shape)) / x.sum(-1, keepdims=True)
    model = lm.Model(p(3), p(3, 3), p(3, 5).T)
    sequences = [[0, 4, 2, 2], [1], [3, 3, 0]]
    got = model.log_chance(np.concatenate(sequences), np.array([4, 1, 3]))
    for s, value in zip(sequences, got, strict=True):
        total = 0
        for path in itertools.product(range(3), repeat=len(s)):
            chance = model.start[path[0]] * model.classes[s[0], path[0]]
            for a, b, c in zip(path, path[1:], s[1:]):
                chance *= model.step[a, b] * model.classes[c, b]
            total += chance
        assert value == pytest.approx(math.log(total))
    counts = model.expected(np.concatenate(sequences), np.array([4, 1, 3]))
    assert counts[:3].sum() == pytest.approx(3) and counts[3:12].sum() == pytest.approx(5) and counts[12:].sum() == pytest.approx(8)


def test_scores(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "THE zzzzqq\x0bthe"), (None, "the")], docs.schema))
    train = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    got = {r.doc_id: r for r in lm.score_documents(spark, docs, train).collect()}
    rows = docs.withColumn("train", train).collect()
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")), None] for r in rows}
    seen = Counter(t for r in rows if r.train for t in tokens[r.doc_id])
    total = sum(seen.values())
    assert len(got) == len(rows)
    for r in rows:
        own, one = tokens[r.doc_id], got[r.doc_id]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in own)
        assert (one.n_tokens, one.n_known, one.train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert one.base_score == pytest.approx(base)
    out = [got[r.doc_id] for r in rows if r.train is False]
    per_token = [sum(getattr(r, c) for r in out) / sum(r.n_tokens for r in out) for c in ("score", "base_score")]
    print("log10 per token, model and base:", per_token)
    assert per_token[0] > per_token[1] + 0.1


def test_no_rows_and_no_training(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert lm.score_documents(spark, docs.limit(0), F.lit(True)).count() == 0
    rows = lm.score_documents(spark, docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
