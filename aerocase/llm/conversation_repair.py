"""Repair of conversations whose turns are blank, repeated, cut off or out of turn.

A whole conversation is an optional system turn, then user and assistant in alternation, at least
once. The cheapest edits that reach this form are found by dynamic programming over four states.
The walk back from the end stores its cost vectors only at checkpoints, a square root of the
number of turns apart; the walk forward recomputes one stretch between checkpoints at a time and
emits its edits. A task holds one letter per turn of a conversation for that, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocase.llm.turns import in_order
from aerocase.session import publish

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn costs more if it stays.
TRUNCATED_COST = 1

#: A turn's letter stands for its fault and the initial of its role (the last: any other).
FAULTS = ("none", "truncated", "blank", "duplicate")
INITIALS = ("s", "u", "a", "")

#: States: nothing said yet, after a system, a user, an assistant turn. The state that a turn with a
#: given initial leads to, by the state before it; -1 where it can't come.
_AFTER = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1), "": (-1, -1, -1, -1)}
#: In each state, the only role that may be inserted or given to a turn, and the state after it.
_ROLE = ("u", "u", "a", "u")
_NEXT = (2, 2, 3, 2)
#: What completes a conversation that ends in a state, and its cost.
_CLOSING = ("", "IuIa", "Ia", "")
_END = (0, 4, 2, 0)
_PAIRS = {"su", "ua", "au"}

#: Letters of conversations whose edits a task hands on together.
_BATCH = 1 << 16

Costs = tuple[int, ...]


def _ways(letter: int, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn in a state: the edit with its role, the state after it, its cost."""
    fault, initial = FAULTS[letter % 4], INITIALS[letter // 4]
    found = [(DELETE, state, COST[DELETE])]
    if fault in ("none", "truncated"):
        more = TRUNCATED_COST if fault == "truncated" else 0
        found.append((REROLE + _ROLE[state], _NEXT[state], COST[REROLE] + more))
        if _AFTER[initial][state] >= 0:
            found.append((KEEP, _AFTER[initial][state], COST[KEEP] + more))
    return found


@cache
def _before(after: Costs, letter: int) -> Costs:
    """Least cost of all edits from a turn on, by the state before it, from the costs after it."""
    costs = [min(cost + after[to] for _, to, cost in _ways(letter, state)) for state in range(4)]
    for _ in range(2):  # turns inserted before it; more than two never help
        costs = [min(costs[state], COST[INSERT] + costs[_NEXT[state]]) for state in range(4)]
    return tuple(costs)


@cache
def _relative(costs: Costs) -> Costs:
    """Costs less their minimum: few such vectors occur, so that steps are computed once."""
    return tuple(c - min(costs) for c in costs)


@cache
def _emit(after: Costs, letter: int, state: int) -> tuple[str, int]:
    """A turn's cheapest edits with the least letters, inserts before it included, and the state after it."""
    before, done = _before(after, letter), ""
    while True:
        ways = [(edit, to, cost + after[to]) for edit, to, cost in _ways(letter, state)]
        ways.append((INSERT + _ROLE[state], _NEXT[state], COST[INSERT] + before[_NEXT[state]]))
        edit, to, _ = min(way for way in ways if way[2] == before[state])
        done, state = done + edit, to
        if edit[0] != INSERT:
            return done, state


def cheapest_edits(letters: bytes) -> Iterator[str]:
    """The edits of each turn in order; the last turn's include those that close the conversation.

    An edit is its initial and, if it gives a role, that role's initial. Of all cheapest edits
    of the conversation, these have the least edit initials in ASCII order.
    """
    n, step = len(letters), max(1, isqrt(len(letters)))
    checkpoints, costs = {}, _END
    for k in reversed(range(n)):
        if k == n - 1 or (k + 1) % step == 0:
            checkpoints[k // step] = costs
        costs = _relative(_before(costs, letters[k]))
    state = 0
    for first in range(0, n, step):
        after = [checkpoints[first // step]]
        for k in reversed(range(first + 1, min(n, first + step))):
            after.append(_relative(_before(after[-1], letters[k])))
        for k in range(first, min(n, first + step)):
            edits, state = _emit(after.pop(), letters[k], state)
            yield edits if k < n - 1 else edits + _CLOSING[state]


def _measure(letters: bytes, edits: list[str], last: str) -> dict[str, int]:
    """Faults of a stretch of turns that follows a turn with the initial ``last``, and the cost of its edits."""
    joined = "".join(edits)
    initials = [last, *(INITIALS[x // 4] for x in letters)]
    return {
        **{fault: sum(x % 4 == k for x in letters) for k, fault in enumerate(FAULTS) if k},
        "illegal": sum(a + b not in _PAIRS for a, b in zip(initials, initials[1:]) if a != "first"),
        "cost": sum(cost * joined.count(edit) for edit, cost in COST.items())
        + TRUNCATED_COST * sum(FAULTS[x % 4] == "truncated" and DELETE not in e for x, e in zip(letters, edits)),
    }


def _solve(schema: pa.Schema):
    """Edits and measures of every block of every conversation."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                conv, blocks = (batch.column(c)[k].as_py() for c in ("conv", "blocks"))
                blocks = [(b["first"], b["letters"].encode().translate(_NUMBERS)) for b in blocks]
                edits, last = cheapest_edits(b"".join(letters for _, letters in blocks)), "first"
                for first, letters in blocks:
                    done = [next(edits) for _ in letters]
                    rows.append({"conv": conv, "first": first, "edits": " ".join(done), **_measure(letters, done, last)})
                    last, held = INITIALS[letters[-1] // 4], held + len(letters)
                    if held >= _BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


#: Letters travel as A, B, C and so on.
_NUMBERS = bytes((k - 65) % 256 for k in range(256))


class Repaired(NamedTuple):
    """``turns``: conv_id, place, step, edit, role, text, deleted turns included; ``report``: one row per conversation."""

    turns: DataFrame
    report: DataFrame


def _letters(turns: DataFrame) -> DataFrame:
    """Each turn's letter: the first fault that holds and the initial of its role."""
    prints = [F.xxhash64(F.lit(seed), "role", "text").alias(f"print{seed}") for seed in (1, 2)]
    shown = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    narrow = turns.select("conv", "block", "place", *prints, F.left("role", F.lit(1)).alias("initial"), F.right(shown, F.lit(1)).alias("end"))
    same = ["conv", "print1", "print2"]
    repeated = narrow.filter("end != ''").groupBy(same).agg(F.min("place").alias("earliest"), F.count("*").alias("n")).filter("n > 1")
    fault = (
        F.when(F.col("end") == "", 2).when(F.col("place") > F.col("earliest"), 3).when(F.col("end").isin(".", "!", "?"), 0).otherwise(1)
    )
    initial = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    return narrow.join(repeated.drop("n"), same, "left").select("conv", "block", "place", F.char(65 + 4 * initial + fault).alias("letter"))


def repair(spark: SparkSession, conversations: DataFrame) -> Repaired:
    """The cheapest repair of every conversation.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A null role or text is
    empty. Turns come in order, null turns first; turns with the same number are ordered by a hash
    of role and text. Of a turn's faults the first counts: blank (white space alone), duplicate
    (role and text seen earlier in the conversation) or truncated (not ending in ``.``, ``!`` or
    ``?``). Blank and duplicate turns are deleted; texts are never changed. A null ``conv_id`` is a
    conversation like any other; an empty table gives no rows.

    ``turns`` has the repaired turns in the order of ``place`` and ``step``, each with its ``edit``.
    ``report`` has ``conv_id``, ``gaps`` (numbers missing between the least and the greatest turn),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``audit`` (the initials of all edits, the least in ASCII order among the cheapest).
    """
    turns = in_order(spark, conversations.fillna("", ["role", "text"]), "repair_turns")
    by_place = lambda *c: F.array_sort(F.collect_list(F.struct(*c)))
    blocks = _letters(turns).groupBy("conv", "block").agg(by_place("place", "letter").alias("all"))
    blocks = blocks.select("conv", F.col("all")[0]["place"].alias("first"), F.array_join("all.letter", "").alias("letters"))
    whole = blocks.groupBy("conv").agg(by_place("first", "letters").alias("blocks"))
    measures = ["blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([blocks.schema["conv"], T.StructField("first", T.LongType()), T.StructField("edits", T.StringType())])
    for name in measures:
        schema = schema.add(name, T.LongType())
    edits = publish(spark, whole.mapInArrow(_solve(_arrow(schema)), schema), "repair_edits")

    numbers = turns.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    audit = F.translate(F.array_join(F.array_sort(F.collect_list(F.struct("first", "edits")))["edits"], ""), " ua", "")
    report = edits.groupBy("conv").agg(*[F.sum(m).alias(m) for m in measures], audit.alias("audit"))
    report = report.join(numbers, "conv").select("conv.conv_id", "gaps", *measures, "audit")

    each = edits.select("first", F.posexplode(F.split("edits", " ")).alias("n", "edits"))
    steps = each.select((F.col("first") + F.col("n")).alias("place"), F.posexplode(F.regexp_extract_all("edits", F.lit("[A-Z][ua]?"), F.lit(0))).alias("step", "edit"))
    kind, role = F.left("edit", F.lit(1)), F.right("edit", F.lit(1))
    repaired = turns.join(steps, "place").select(
        "conv.conv_id", "place", "step", kind.alias("edit"),
        F.when(role == "u", "user").when(role == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(kind == INSERT, "").otherwise(F.col("text")).alias("text"),
    )
    return Repaired(repaired, report)


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def digests(turns: DataFrame) -> DataFrame:
    """A digest of each conversation's repaired turns: ``role:text`` with line breaks between.

    Texts stream through a task in order and are not gathered, however long the conversation.
    """
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = _arrow(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if digest is None or conv != current:
                    if digest:
                        done.append({"conv_id": current, "repaired_sha256": digest.hexdigest()})
                    current, digest = conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if digest:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, "repaired_sha256": digest.hexdigest()}], arrow)

    kept = turns.filter(F.col("edit") != DELETE)
    return kept.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "role", "text").mapInArrow(run, schema)
