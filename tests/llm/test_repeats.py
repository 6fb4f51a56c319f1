"""Repeated passages and byte strings against a brute-force search."""

import hashlib
import random
import re
from collections import Counter

import pytest

from aerocase.llm import stretches
from aerocase.llm.repeated_bytes import drop_repeated_bytes
from aerocase.llm.repeated_passages import drop_repeated_passages

SCHEMA = "doc_id long, text string, n_words string, kept int"


def expected(units, window):
    """Which units of each text lie in a window that starts anywhere else."""
    seen = Counter(tuple(u[i : i + window]) for u in units for i in range(len(u) - window + 1))
    marks = []
    for u in units:
        gone = [False] * len(u)
        for i in range(len(u) - window + 1):
            if seen[tuple(u[i : i + window])] > 1:
                gone[i : i + window] = [True] * window
        marks.append(gone)
    return marks


def made_up_texts():
    """Random words with copies, shared passages, periodic text and odd rows."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdé") for _ in range(r.randint(1, 6)))
    passage = " ".join(word() for _ in range(30))
    out = [" ".join(word() for _ in range(r.randint(0, 120))) for _ in range(40)]
    out += out[:6] + [f"{out[k]}\t{passage}  {out[k + 1]}" for k in range(25)] + [passage, "a " * 90, "b" * 90]
    out += [out[3].replace("a", "e", 2), None, "", " \n", "a b \x0b c", "a " * 90]
    return out


@pytest.mark.parametrize("crowded", [1, 256])
def test_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(stretches, "GROUP_STRETCHES", crowded)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    got = {r.doc_id: r for r in drop_repeated_passages(spark, docs, window=7, gram=3).collect()}
    assert len(got) == len(texts)
    for i, gone in enumerate(expected(words, 7)):
        kept = " ".join(w for w, g in zip(words[i], gone, strict=True) if not g)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words[i]), sum(gone), kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("crowded", [1, 256])
def test_bytes_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(stretches, "GROUP_STRETCHES", crowded)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    raw = [(t or "").encode() for t in texts]
    got = {r.doc_id: r for r in drop_repeated_bytes(spark, docs, window=30, gram=6, period=8).collect()}
    assert len(got) == len(texts)
    for i, gone in enumerate(expected(raw, 30)):
        kept = bytes(b for b, g in zip(raw[i], gone, strict=True) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(raw[i]), sum(gone), runs, kept)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "other " + text), (2, "a b c")], "doc_id long, text string")
    rows = drop_repeated_passages(spark, docs, window=7, gram=3).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in rows) == [(0, 12, "other"), (1, 12, ""), (1, 12, ""), (2, 0, "a b c")]
    assert drop_repeated_passages(spark, docs.limit(0)).count() == 0
    assert drop_repeated_bytes(spark, docs.limit(0)).count() == 0


@pytest.mark.parametrize("drop", [drop_repeated_passages, drop_repeated_bytes])
def test_thousands_of_rows_without_an_id(spark, drop):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.range(6000).selectExpr("cast(null as long) doc_id", f"'{text}' text").union(
        spark.createDataFrame([(1, text + " and more of it"), (2, "start " + text)], "doc_id long, text string")
    )
    column = "n_words" if drop is drop_repeated_passages else "n_bytes"
    rows = drop(spark, docs).groupBy("doc_id", column, "n_removed").count().collect()
    size = 60 if column == "n_words" else len(text)
    extra = {1: 4, 2: 1} if column == "n_words" else {1: 15, 2: 6}
    assert {(r.doc_id, r[1], r.n_removed, r["count"]) for r in rows} == {(None, size, size, 6000), *((k, size + x, size, 1) for k, x in extra.items())}
