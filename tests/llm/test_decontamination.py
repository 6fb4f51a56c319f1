"""Benchmark leaks: verbatim passages of the tables, reworded ones, and odd rows."""

import random

from aerocase.llm import decontamination as dc


def test_subsequence():
    import numpy as np

    assert dc.in_order(np.array([1, 2, 3, 4]), np.array([9, 1, 3, 2, 4, 4])) == 3
    assert dc.in_order(np.array([1, 1]), np.array([2])) == 0


def test_tables(spark, data_dir):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda t: " ".join(t.split())
    wanted = [(i.item_id, plain(i.text)) for i in items.collect()]
    verbatim = {(d.doc_id, i) for d in docs.select("doc_id", "text").collect() for i, t in wanted if t in plain(d.text or "")}
    got = {(r.doc_id, r.item_id) for r in dc.find_leaks(spark, docs, items).collect()}
    assert len(verbatim) > 200
    assert len(verbatim - got) <= 0.01 * len(verbatim)
    assert len(got - verbatim) < 15  # copies whose last word runs on into the next


def test_reworded_and_odd_rows(spark, medium):
    r = random.Random(8)
    items = spark.read.parquet(f"{medium}/benchmark.parquet")
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    hosts = [d.text for d in docs.limit(200).collect()]
    rows, planted = [], set()
    for k, item in enumerate(items.collect()):  # every seventh word replaced, made up for the test
        words = item.text.split()
        for at in range(3, len(words), 7):
            words[at] = "replaced"
        host = r.choice(hosts).split(" ")
        host[len(host) // 2 : len(host) // 2] = words
        rows.append((10_000 + k, " ".join(host), 1))
        planted.add((10_000 + k, item.item_id))
    rows += [(1, None, 1), (2, "", 1), (None, "a b", 1)]
    made = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    got = {(x.doc_id, x.item_id) for x in dc.find_leaks(spark, made, items).collect()}
    assert len(planted & got) >= 0.9 * len(planted)
    assert dc.find_leaks(spark, made.limit(0), items).count() == 0
    assert dc.find_leaks(spark, made, items.limit(0)).count() == 0


def leaks(spark, docs, items):
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    return sorted((x.doc_id, x.item_id) for x in dc.find_leaks(spark, docs, items).collect())


def some_words(seed, n, kinds=5000):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(kinds)}" for _ in range(n))


def test_long_items(spark):
    items = [(k, some_words(k, n)) for k, n in enumerate((30, 300, 1500))]
    docs = [(k, f"{some_words(50 + k, 100)} {text} {some_words(90 + k, 70)}") for k, text in items]
    assert leaks(spark, docs + [(9, some_words(99, 2000))], items) == [(0, 0), (1, 1), (2, 2)]


def test_repeated_items(spark):
    text = some_words(1, 30)
    items = [(k, text) for k in range(5)] + [(5 + k, f"{some_words(2, 30)} v{k}") for k in range(5)] + [(10, some_words(3, 40))]
    docs = [(1, f"{some_words(4, 60)} {text}"), (2, f"{some_words(2, 30)} v3"), (3, some_words(5, 90))]
    assert leaks(spark, docs, items) == [(1, k) for k in range(5)] + [(2, 5 + k) for k in range(5)]


def test_short_items(spark):
    items = [(1, "Who wrote Faust?"), (2, "who wrote faust"), (3, "Name the seven seas."), (4, "?"), (5, None), (6, some_words(3, 40))]
    docs = [(1, "So: who wrote\nFaust? Goethe."), (2, "who then wrote faust"), (3, "name the seven"), (4, "seas"), (5, None), (6, "Name the seven seas")]
    assert leaks(spark, docs, items) == [(1, 1), (1, 2), (6, 3)]
