"""Windows keep to the budget, can be read back exactly and teach each answer once; all turns are made up."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from aerocase.llm import chat_windows as cw

SCHEMA = "conv_id long, turn long, role string, text string, place string, tokens string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up():
    rows = []
    for conv in range(40):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "Be brief. " * (1 + conv % 5)))
        for turn in range(1, 2 + conv * 3):
            rows.append((conv, turn, "assistant" if turn % 2 == 0 else "user", f"{turn} <|im_end|> <\\|x " * ((turn * 7 + conv) % 23)))
    return rows + [
        (100, 0, "system", "alone"), (101, 0, "system", "long " * 500), (101, 1, "user", "a"), (101, 2, "assistant", "é<|" * 900),
        (101, 3, "user", "b"), (102, None, None, None), (None, 1, "to\nol<|\\n", "x\n"), (None, 2, "assistant", ""), (103, 0, "assistant", "<" * 9 + "|"),
    ]


def test_round_trip(spark):
    rows = made_up()
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    windows = cw.format_windows(spark, table, budget=200, history=60)
    texts = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])):
        texts[conv].append((role or "", text or ""))
    found = {r.conv_id: r for r in cw.read_back(windows).collect()}
    assert found.keys() == texts.keys()
    for conv, turns in texts.items():
        learnt = "".join(t for role, t in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns)), conv
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), sha(learnt))
    assert sum(r.formatted_chars for r in found.values()) == windows.agg(F.sum(F.length("text"))).first()[0]
    assert cw.format_windows(spark, table.limit(0)).count() == 0


def test_budget_history_and_system_turn(spark):
    table = spark.createDataFrame([(*r, "x", "y") for r in made_up()], SCHEMA)
    windows = cw.format_windows(spark, table, budget=200, history=60, tokens="length(text)").collect()
    long = [w for w in windows if w.conv_id is not None and w.conv_id < 100]
    assert len(long) > 100 and any(w.repeated > 1 for w in long)
    for w in long:
        parts = w.text.split(cw.CLOSE)[:-1]
        bodies = [p.split("\n", 1)[1].replace("<\\", "<") for p in parts]
        size = sum(len(b) + cw.MARK_TOKENS for b in bodies)
        new = [p for p in parts[w.repeated :] if not p.startswith("<|im_start|>system")]
        assert size <= 200 or len(new) == 1
        if w.conv_id % 3 == 0:
            assert parts[0].startswith("<|im_start|>system\n")


def test_a_conversation_over_many_blocks(spark):
    rows = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id) text")
    row = cw.read_back(cw.format_windows(spark, rows)).first()
    assert row.n_turns == 20_000
    assert row.turns_sha256 == sha("".join(f"{'assistant' if k % 2 else 'user'}\nTurn {k}\n" for k in range(20_000)))
    assert row.loss_sha256 == sha("".join(f"Turn {k}" for k in range(1, 20_000, 2)))
