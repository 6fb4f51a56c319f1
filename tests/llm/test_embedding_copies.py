"""Embedding links against all pairs of each label."""

import numpy as np
import pytest

from aerocase.llm import embedding_copies


def brute_force(ids, unit, labels, cosine):
    near = (unit @ unit.T >= cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.array(ids)
    while True:
        low = np.minimum(root, np.where(near, root[None, :], root[:, None]).min(1))
        if (low == root).all():
            return near.sum(1), root
        root = low


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.standard_normal((300, 24))
    pick = np.concatenate([r.integers(0, 300, 1200), np.zeros(250, int)])  # one large group
    x = centres[pick] + r.standard_normal((len(pick), 24)) * r.choice([0.05, 0.15, 0.4], len(pick))[:, None]
    labels = pick % 4
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    rows = [(i, v, int(k)) for i, (v, k) in enumerate(zip(x.tolist(), labels, strict=True))]
    got = embedding_copies.link_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    got = got.sort_values("vec_id")
    links, root = brute_force(range(len(x)), unit, labels, 0.93)
    assert got.n_links.sum() >= 0.99 * links.sum()
    assert (got.n_links.to_numpy() <= links).all()
    assert (got.component_id.to_numpy() == root).mean() > 0.98
    assert (got.kept == (got.vec_id == got.component_id)).all()


@pytest.mark.parametrize("together", [0, 0.7, 0.8, 0.85])
def test_pairs_in_a_label_that_points_one_way(spark, together):
    r = np.random.default_rng(6)
    away = r.standard_normal((5000, 64))
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.sqrt(1 - together) * away
    x[:, 0] += np.sqrt(together)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = r.standard_normal(x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    near = 0.933 * x + np.sqrt(1 - 0.933**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    unit = np.concatenate([x, near])
    rows = [(i, v, 1) for i, v in enumerate(unit.tolist())]
    got = embedding_copies.link_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).toPandas()
    links = (unit @ unit.T >= 0.93).sum() - len(unit)
    assert links >= 10_000
    assert 0.99 * links <= got.n_links.sum() <= links + 2


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (5, [1.0, 2.0], 1), (3, [2.0, 4.0], 1), (4, [1.0, 2.0], 2), (6, [1.0, 2.0], None), (7, None, 1), (8, [0.0, 0.0], 1),
        (9, [nan, 1.0], 1), (10, [inf, 1.0], 1), (11, [None, 1.0], 1), (12, [1.0, 2.0, 0.0], 1), (13, [], 1), (5, [1.0, 2.0], 1),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in embedding_copies.link_embeddings(spark, vectors).collect())
    linked = [(3, 1, 3, True), (5, 1, 3, False), (5, 1, 3, False)]
    assert got == sorted(linked + [(i, 0, i, True) for i in (4, 6, 7, 8, 9, 10, 11, 12, 13)])
    assert embedding_copies.link_embeddings(spark, vectors.limit(0)).count() == 0
