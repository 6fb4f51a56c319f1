"""Training windows of conversations: whole turns in a chat template, under a token budget.

Prefix sums of the turns' token counts cut each conversation into spans of whole turns. Every
window holds the conversation's system turn, a limited stretch of earlier turns as context, and
one span of new turns. Only new assistant turns are under the loss mask, so each is learnt once.
All of it is Spark SQL; a conversation of any length is spread over blocks of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocase.llm.turns import in_order

#: Tokens of a window, and tokens of earlier turns that it may repeat.
BUDGET = 2048
HISTORY = 512
#: Tokens that the template adds to a turn, and bytes of text counted as one token.
MARK_TOKENS = 5
TOKEN_BYTES = 4

OPEN, CLOSE, BREAK = "<|im_start|>", "<|im_end|>\n", "<|break|>"


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash more in every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def estimated_tokens(text: Column) -> Column:
    """Tokens of a text when nothing better is known: one for every four bytes, rounded up."""
    return F.ceil(F.octet_length(text) / TOKEN_BYTES)


def _measured(turns: DataFrame, budget: int) -> DataFrame:
    """Each turn's tokens and those before it, without its text.

    The system turn that opens a conversation is set apart (``system``) if it takes at most
    half the budget and others follow; the rest of the budget is the conversation's ``room``.
    """
    blocks = turns.groupBy("conv", "block").agg(
        F.sum("tokens").alias("in_block"),
        F.count("*").alias("turns"),
        F.min(F.struct("place", (F.col("role") == "system").alias("system"), "tokens")).alias("head"),
    )
    whole = Window.partitionBy("conv")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv", "block",
        F.coalesce(F.sum("in_block").over(earlier), F.lit(0)).alias("before"),
        F.min("head").over(whole).alias("head"),
        F.sum("turns").over(whole).alias("turns"),
    )
    apart = F.coalesce(F.col("head.system"), F.lit(False)) & (F.col("head.tokens") <= budget // 2) & (F.col("turns") > 1)
    taken = F.when(apart, F.col("head.tokens")).otherwise(0)
    to_here = Window.partitionBy("conv", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("tokens").over(to_here) - taken
    return turns.join(blocks, ["conv", "block"]).select(
        "conv", "place", "tokens",
        (apart & (F.col("place") == F.col("head.place"))).alias("system"),
        (end - F.col("tokens")).alias("start"), end.alias("end"),
        (F.lit(budget) - taken).alias("room"),
    )


def _placements(measured: DataFrame, history: int) -> DataFrame:
    """Which turns each window holds: ``window``, ``place`` and whether the turn is ``new`` there.

    Turns that start within the same half of the room share a window; they fit, as each is at
    most half a room long. A longer turn has a window to itself. Windows are numbered so that a
    turn can only be repeated in the next few numbers.
    """
    half = F.floor(F.col("room") / 2)
    cell = lambda at: F.floor(at / half)
    kept = F.least(half, F.lit(history))
    spans = measured.filter(~F.col("system")).select(
        "*", (2 * cell(F.col("start")) + (F.col("tokens") > half).cast("long")).alias("own"), kept.alias("kept"),
        (2 * cell(F.col("start") + kept) + 1).alias("reach"),
    )
    windows = spans.groupBy("conv", F.col("own").alias("window")).agg(F.min("start").alias("first"), F.max("end").alias("last"))
    repeated = (F.col("first") - F.col("start") <= F.col("kept")) & (F.col("last") - F.col("start") <= F.col("room"))
    held = (
        spans.withColumn("window", F.explode(F.sequence("own", "reach")))
        .join(windows, ["conv", "window"])
        .filter((F.col("window") == F.col("own")) | repeated)
        .select("conv", "window", "place", (F.col("window") == F.col("own")).alias("new"))
    )
    systems = measured.filter("system").select("conv", "place")
    return held.unionByName(windows.join(systems, "conv").select("conv", "window", "place", (F.col("first") == 0).alias("new")))


def format_windows(spark: SparkSession, conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: str | None = None) -> DataFrame:
    """Conversations as training windows of at most ``budget`` tokens.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``tokens`` is a
    SQL expression over ``text`` for a turn's token count; without it, counts are estimated.

    Returns per window: ``conv_id``, ``window`` (rising within a conversation, with gaps),
    ``text``, ``repeated`` (how many of its first turns an earlier window holds too) and
    ``loss``, the ranges of ``text`` to learn from, in code points from 0: the texts of new
    assistant turns.

    A null role or text is empty. Turns come in order, null turns first; repeated rows are
    turns like any other. A turn longer than half of what the system turn leaves is never cut:
    it has a window of its own, over budget if the turn alone is. A system turn over half the
    budget is not repeated. A null ``conv_id`` is a conversation too; an empty table gives no windows.
    """
    text = F.coalesce("text", F.lit(""))
    turns = in_order(spark, conversations, "chat_turns").withColumns({"role": F.coalesce("role", F.lit("")), "text": text})
    count = F.expr(tokens) if tokens else estimated_tokens(F.col("text"))
    sized = turns.select("conv", "block", "place", "role", (count + MARK_TOKENS).cast("long").alias("tokens"))
    placed = _placements(_measured(sized, budget), history)

    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
    pieces = turns.select(
        "place", head.alias("head"), escape(F.col("text")).alias("body"), (F.col("role") == "assistant").alias("answer")
    )
    to_here = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    piece = F.concat("head", "body", F.lit(CLOSE))
    body_end = F.sum(F.length(piece)).over(to_here) - len(CLOSE)
    learnt = F.when(F.col("new") & F.col("answer"), F.struct((body_end - F.length("body")).alias("start"), F.length("body").cast("long").alias("length")))
    return (
        placed.join(pieces, "place")
        .select("conv", "window", "place", "new", piece.alias("piece"), learnt.alias("learnt"))
        .groupBy("conv", "window")
        .agg(
            F.array_sort(F.collect_list(F.struct("place", "piece"))).alias("pieces"),
            F.count_if(~F.col("new")).alias("repeated"),
            F.array_sort(F.collect_list("learnt")).alias("loss"),
        )
        .select("conv.conv_id", "window", F.array_join("pieces.piece", "").alias("text"), "repeated", "loss")
    )


def read_turns(window: Column, repeated: Column) -> Column:
    """The new turns of a formatted window: role, line break and text of each, as they were."""
    parts = F.split(window, r"<\|im_end\|>\n")
    new = F.slice(parts, repeated + 1, F.size(parts) - 1 - repeated)
    return F.transform(new, lambda p: unescape(F.replace(F.substring(p, len(OPEN) + 1, 2**31 - 1), F.lit(BREAK), F.lit("\n"))))


def read_learnt(window: Column, loss: Column) -> Column:
    """The texts under a window's loss mask, as they were."""
    return F.transform(loss, lambda s: unescape(F.substring(window, s["start"].cast("int") + 1, s["length"].cast("int"))))


def read_back(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, read from their text alone.

    Returns ``conv_id``, ``n_turns``, a digest of all turns, the length and a digest of all that
    is learnt, and the length of all windows. A digest covers a whole conversation, so one
    conversation's text must fit into one value here.
    """
    turns = read_turns(F.col("text"), F.col("repeated").cast("int"))
    parts = windows.select(
        F.struct("conv_id").alias("conv"), "window", F.size(turns).alias("n_turns"), F.length("text").alias("chars"),
        F.array_join(F.transform(turns, lambda t: F.concat(t, F.lit("\n"))), "").alias("turns"),
        F.array_join(read_learnt(F.col("text"), F.col("loss")), "").alias("learnt"),
    )
    whole = parts.groupBy("conv").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "turns", "learnt"))).alias("parts"),
    )
    learnt = F.array_join("parts.learnt", "")
    return whole.select(
        "conv.conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
