"""Repairs cost the least and have the least audit, compared with trying all edits; all turns are made up."""

import hashlib
import itertools
import re

from aerocase.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit int"


def by_trying_all(letters):
    """Cheapest cost and least audit over every choice of edits with up to two inserts at each gap."""
    options = []
    for x in letters:
        fault, initial = cr.FAULTS[x % 4], cr.INITIALS[x // 4]
        more = fault == "truncated"
        stay = [("K", initial or "?", more), ("R", "u", 2 + more), ("R", "a", 2 + more)]
        options.append([("D", "", 3)] + (stay if fault in ("none", "truncated") else []))
    inserts = [("", "", 0), ("I", "u", 2), ("I", "a", 2), ("II", "ua", 4), ("II", "au", 4)]
    ways = itertools.product(inserts, *itertools.chain(*[(o, inserts) for o in options]))
    whole = (w for w in ways if re.fullmatch("(s?(ua)+)?", "".join(x[1] for x in w)))
    return min((sum(x[2] for x in w), "".join(x[0] for x in w)) for w in whole)


def test_cheapest_and_least():
    for n in (1, 2, 3):
        for letters in itertools.product(range(16) if n < 3 else (0, 2, 4, 5, 8), repeat=n):
            done = list(cr.cheapest_edits(bytes(letters)))
            audit = re.sub("[ua]", "", "".join(done))
            assert (cr._measure(bytes(letters), done, "first")["cost"], audit) == by_trying_all(letters), letters


def test_long_conversation_is_solved_alike():
    part = bytes([4, 8, 5, 8, 6, 4])
    done = list(cr.cheapest_edits(part * 20_000))
    assert len(done) == 120_000
    assert "".join(done).count("D") >= 20_000
    roles = {"Iu": "u", "Ia": "a", "Ru": "u", "Ra": "a", "D": ""}
    said = "".join(roles.get(e, cr.INITIALS[x // 4]) for x, turn in zip(part * 20_000, done) for e in re.findall("[A-Z][ua]?", turn))
    assert re.fullmatch("s?(ua)*", said)


def test_repair(spark):
    rows = [
        (1, 0, "user", "Is the door closed?"), (1, 1, "assistant", "It is."), (1, 2, "user", " \n"), (1, 5, "user", "And now"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", "Two!"),
        (3, None, None, None),
        (None, 0, "assistant", "Hello."), (None, None, "system", "Be brief."),
    ]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)
    found = cr.repair(spark, table)
    report = {r.conv_id: r[1:] for r in found.report.collect()}
    assert report == {
        1: (2, 1, 0, 1, 1, 3 + 3, "KKDD"),
        2: (0, 0, 1, 0, 1, 3, "KDK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 1, 2, "KIK"),
    }
    texts = {1: "user:Is the door closed?\nassistant:It is.", 2: "user:One.\nassistant:Two!",
             None: "system:Be brief.\nuser:\nassistant:Hello."}
    digests = {r.conv_id: r.repaired_sha256 for r in cr.digests(found.turns).collect()}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in texts.items()}
    assert cr.repair(spark, table.limit(0)).report.count() == 0


def test_a_conversation_over_many_blocks(spark):
    rows = spark.range(20_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text"
    )
    odd = rows.filter("turn = 9000").selectExpr("conv_id", "19999L turn", "role", "text")
    found = cr.repair(spark, rows.unionByName(odd))
    row = found.report.first()
    assert (row.duplicate, row.cost, len(row.audit), row.audit.count("D")) == (1, 3, 20_001, 1)
    said = "\n".join(f"{'assistant' if k % 2 else 'user'}:Turn {k}." for k in range(20_000))
    assert cr.digests(found.turns).first().repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
