"""The corpus pipeline keeps clean documents and acts on the rest."""

import corpus_pipeline as cp


def test_stages(spark, small, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    before = docs.count()
    clean = next(r for r in docs.filter("source = 'src1' and length(text) between 800 and 2000").collect())
    rows = [
        (90_001, clean.text, clean.lang, "x", 1), (90_002, None, None, None, None), (90_003, "", None, None, 0),
        (90_004, clean.text + " token = 'madeupfortests1'", clean.lang, "x", 5),  # not a real credential
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema))
    at = docs
    for name, stage in cp.STAGES[:-1]:
        at = spark.createDataFrame(stage(spark, at, medium).collect(), docs.schema)
        kept = at.count()
        assert at.columns == docs.columns and 0.5 * before < kept <= before + 4, name
        before = kept
        if name == "near_copies":
            assert at.filter("doc_id in (90001, 90004)").count() == 0
    assert at.filter("text rlike \"token = '?[a-z0-9]{9}\"").count() == 0
    packed = cp.pack_sequences(spark, at, medium)
    assert packed.select("doc_id").distinct().count() == at.count()
    empty = docs.limit(0)
    for _, stage in cp.STAGES:
        assert stage(spark, empty, medium).count() == 0


def test_run(spark, small):
    assert cp.run(spark, small).count() > 100
