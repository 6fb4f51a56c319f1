"""Jobs over the text tables return a row for every document, and secret digests match the texts."""

import hashlib
import re

import pytest

from aerocase.llm import jobs


def test_secret_digests(spark, medium):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = jobs.find_secrets(spark, medium).collect()
    assert len(rows) == len(texts) and sum(r.n_hex for r in rows) > 0
    for r in rows:
        hexes = [m for m in re.finditer("[0-9a-f]+", texts[r.doc_id]) if len(m[0]) >= 32]
        assert r.n_hex == len(hexes)
        assert all(f"hex:{m.start()}:{m.end()}" in r.spans.split(",") for m in hexes)
        if r.n_assign + r.n_access + r.n_hex == 0:
            assert r.base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("job", [jobs.score_quality, jobs.shard_documents, jobs.pack_documents])
def test_every_document_comes_back(spark, small, job):
    n = spark.read.parquet(f"{small}/documents.parquet").count()
    assert job(spark, small).select("doc_id").distinct().count() == n
