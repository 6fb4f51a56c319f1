"""Packing: token ids, gapless places and how full the sequences are."""

import os
import random
from collections import defaultdict

from aerocase.llm import packing


def test_ids_match_the_tokenizer_file():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    r = random.Random(1)
    odd = ["", " ", "a  b\n\n c\t", "it's I'LL 12345 ½ ²", "é́ 漢字 🙂👍🏽", "x<|endoftext|>y", "<|endoftext|", "\x00\x0b\x85 z", "a" * 3000]
    odd += ["".join(chr(r.choice([r.randrange(32, 127), r.randrange(160, 9000), 10, 32, 32])) for _ in range(60)) for _ in range(300)]
    for text in odd:
        mine = packing.encoder(folder).encode(text, allowed_special="all")
        assert mine == other.encode(text, add_special_tokens=False).ids, text


def test_long_runs_of_white_space_are_encoded():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in (" " * 2_000_000, "x" + "\t" * 1_000_000 + "y"):
        assert packing.token_ids(text, folder) == other.encode(text, add_special_tokens=False).ids


def test_most_sequences_are_exact_fills():
    r = random.Random(3)
    sizes = [min(2048, int(r.lognormvariate(5.5, 1.2)) + 1) for _ in range(20_000)]
    counts = {k: sizes.count(k) for k in set(sizes)}
    found = packing.plan(counts)
    full = sum(times for parts, times in found if sum(parts) == 2048)
    bins = sum(times for _, times in found)
    assert bins <= -(-sum(sizes) // 2048) + 1 and full > 0.9 * bins


def test_plan_uses_every_piece_and_is_tight():
    r = random.Random(2)
    for counts in ({5: 3}, {}, {10: 7, 1: 1}, {6: 5, 5: 2, 4: 3, 3: 1, 1: 2}, {r.randint(1, 200): r.randint(1, 50) for _ in range(150)}):
        length = 10 if max([1, *counts]) <= 10 else 200
        used, bins = defaultdict(int), 0
        for parts, times in packing.plan(counts, length):
            assert sum(parts) <= length and times > 0
            bins += times
            for p in parts:
                used[p] += times
        assert used == counts
        alone = sum(v for k, v in counts.items() if 2 * k > length)  # no two of these fit together
        assert bins <= max(alone, -(-sum(k * v for k, v in counts.items()) // length)) + 2


def test_pack(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "a"), (-3, "a"), (None, "b")], docs.schema))
    rows = packing.pack(spark, docs, length=512).toPandas()
    total = rows.length.sum()
    rows = rows.sort_values(["sequence_id", "offset"])
    at = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (at == rows.offset).all()
    sizes = rows.groupby("sequence_id").length.sum()
    assert sizes.max() <= 512 and len(sizes) <= 1.01 * total / 512
    whole = rows[rows.doc_id >= 0].sort_values(["doc_id", "piece"])
    assert (whole.groupby("doc_id").length.cumsum() - whole.length == whole.start).all()
    assert (whole[whole.piece > 0].length == 512).all()
    assert (rows.doc_id == -3).sum() == 2 and rows.doc_id.isna().sum() == 1
    assert packing.pack(spark, docs.limit(0)).count() == 0
