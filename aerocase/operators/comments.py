"""Comment logs: unnest, pack, resolve mentions, summarize, render, append.

The working form of a log is a long table with one row per comment and a
``pos`` column for its place in the stored array; the stored arrays of
delimited strings are an import and export layout. Three layouts exist:

* case comments ``ts.author.code.body``
* linked comments ``source_dossier.ts.body``
* team feed ``ts%*dossier%*author%*code%*body``

Bodies keep any further separators. A time is epoch milliseconds, or ISO
text when it contains ``-``.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocase.functions.text import epoch_millis_of

# The comment categories, in display order.
COMMENT_CODES = ["Parts", "Technical", "Customer Support"]
CODE_COLUMNS = {"Parts": "parts", "Technical": "technical", "Customer Support": "customer_support"}

_WS = r"[\s\u00A0\uFEFF\u2007\u202F]"


def strip_ws(c: Column) -> Column:
    """Trim all white space (not only spaces) from both ends."""
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


def _explode_log(df: DataFrame, owner: str, log: str) -> DataFrame:
    return df.select(F.col(owner), F.posexplode_outer(F.col(log)).alias("pos", "_item")).where(
        F.col("_item").isNotNull() & (strip_ws(F.col("_item")) != "")
    )


def unnest_case_comments(logs: DataFrame, owner: str = "dossier_id", log: str = "comments") -> DataFrame:
    """One row per valid ``ts.author.code.body`` item, with its position.

    Fewer than three dots, an unreadable time or an unknown code drop the
    item; so does an ISO time with fractional seconds, whose dot breaks the
    layout.
    """
    items = _explode_log(logs, owner, log)
    pat = r"(?s)^([^.]*)\.([^.]*)\.([^.]*)\.(.*)$"
    ok = F.col("_item").rlike(pat)
    parts = items.where(ok).select(
        owner, F.col("pos").cast("int").alias("pos"),
        epoch_millis_of(F.regexp_extract("_item", pat, 1)).alias("ts_ms"),
        strip_ws(F.regexp_extract("_item", pat, 2)).alias("author"),
        strip_ws(F.regexp_extract("_item", pat, 3)).alias("code"),
        strip_ws(F.regexp_extract("_item", pat, 4)).alias("body"),
    )
    return parts.where(F.col("ts_ms").isNotNull() & F.col("code").isin(*COMMENT_CODES))


def unnest_linked_comments(logs: DataFrame, owner: str = "dossier_id", log: str = "linked_comments") -> DataFrame:
    """One row per valid ``source.ts.body`` item; sources over 9 characters drop."""
    items = _explode_log(logs, owner, log)
    pat = r"(?s)^([^.]*)\.([^.]*)\.(.*)$"
    parts = items.where(F.col("_item").rlike(pat)).select(
        owner, F.col("pos").cast("int").alias("pos"),
        epoch_millis_of(F.regexp_extract("_item", pat, 2)).alias("ts_ms"),
        strip_ws(F.regexp_extract("_item", pat, 1)).alias("source_dossier_id"),
        strip_ws(F.regexp_extract("_item", pat, 3)).alias("body"),
    )
    src_len = F.length("source_dossier_id")
    return parts.where(F.col("ts_ms").isNotNull() & (src_len >= 1) & (src_len <= 9))


def unnest_team_comments(teams: DataFrame, owner: str = "team_id", log: str = "comments") -> DataFrame:
    """One row per valid ``ts%*dossier%*author%*code%*body`` item; bodies keep ``%*``."""
    items = _explode_log(teams, owner, log)
    pat = r"(?s)^(.*?)%\*(.*?)%\*(.*?)%\*(.*?)%\*(.*)$"
    parts = items.where(F.col("_item").rlike(pat)).select(
        owner, F.col("pos").cast("int").alias("pos"),
        epoch_millis_of(F.regexp_extract("_item", pat, 1)).alias("ts_ms"),
        strip_ws(F.regexp_extract("_item", pat, 2)).alias("dossier_id"),
        strip_ws(F.regexp_extract("_item", pat, 3)).alias("author"),
        strip_ws(F.regexp_extract("_item", pat, 4)).alias("code"),
        strip_ws(F.regexp_extract("_item", pat, 5)).alias("body"),
    )
    return parts.where(F.col("ts_ms").isNotNull() & F.col("code").isin(*COMMENT_CODES))


def comment_text(layout: str) -> Column:
    """The stored text of a long-table row in ``layout`` (case, linked or team)."""
    ts = F.col("ts_ms").cast("string")
    if layout == "case":
        return F.concat_ws(".", ts, F.col("author"), F.col("code"), F.col("body"))
    if layout == "linked":
        return F.concat_ws(".", F.col("source_dossier_id"), ts, F.col("body"))
    if layout == "team":
        return F.concat_ws("%*", ts, F.col("dossier_id"), F.col("author"), F.col("code"), F.col("body"))
    raise ValueError(f"unknown comment layout {layout!r}")


def ordered_texts(order: Column, text: Column) -> Column:
    """Aggregate: the texts of a group as an array sorted by ``order``."""
    return F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), text.alias("t")))), lambda x: x["t"])


def pack_comment_logs(comments: DataFrame, layout: str = "case", owner: str = "dossier_id",
                      out: str = "comments") -> DataFrame:
    """The long table back to one ordered stored log per owner."""
    return comments.groupBy(owner).agg(ordered_texts(F.col("pos"), comment_text(layout)).alias(out))


# -- mentions ---------------------------------------------------------------------

#: Characters of all user ids, and of the longest one, up to which one pattern looks for them all.
PATTERN_CHARS, PATTERN_DEPTH = 200_000, 100


def any_of(words: list[str]) -> str:
    """A pattern for any of some words of one length, given sorted; words share the pattern of what they begin with.

    The work at a place of the text depends on the length of the words, not on their number.
    """
    if not words[0]:
        return ""
    branches = [
        (first if first.isalnum() else "\\" + first) + any_of([w[1:] for w in same])
        for first, same in groupby(words, key=lambda w: w[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"


def _id_pieces(known: DataFrame, body: str) -> Column | None:
    """The pieces of ``body`` that can be user ids, or None if there are no users.

    A directory of moderate size becomes one pattern for each length of its ids, which finds just the
    ids. For a larger one, every piece as long as an id is returned.
    """
    lengths = known.groupBy(F.length("_id").alias("size")).agg(F.count("*").alias("ids")).collect()
    if not lengths:
        return None
    sizes = sorted(r["size"] for r in lengths)
    if sum(r["size"] * r["ids"] for r in lengths) <= PATTERN_CHARS and sizes[-1] <= PATTERN_DEPTH:
        ids = sorted({r[0] for r in known.select("_id").collect()})
        # looking ahead takes no text, so ids that overlap are found too
        patterns = [f"(?=({any_of([i for i in ids if len(i) == n])}))" for n in sorted({len(i) for i in ids})]
        return F.concat(*[F.regexp_extract_all(body, F.lit(p), F.lit(1)) for p in patterns])

    def cut(size):
        starts = F.sequence(F.lit(1), F.length(body) - size + 1)
        pieces = F.transform(starts, lambda at: F.substring(F.col(body), at, F.lit(size)))
        return F.when(F.length(body) >= size, pieces).otherwise(F.array().cast("array<string>"))

    return F.concat(*[cut(n) for n in sizes])


def resolve_mentions(df: DataFrame, users: DataFrame, body: str = "body", user_id: str = "user_id",
                     name: str = "name", keys=("dossier_id", "pos")) -> DataFrame:
    """Replace every occurrence of a known user id in ``body`` with the user's name.

    Ids are found wherever they stand, also inside words, in a directory of any size. A user without
    a name keeps the id. ``keys`` identify a row of ``df``. Where ids overlap, the smaller id is
    replaced first.
    """
    known = users.where((F.col(user_id) != "") & F.col(name).isNotNull()).select(
        F.col(user_id).alias("_id"), F.col(name).alias("_name")
    )
    pieces = _id_pieces(known, body)
    if pieces is None:
        return df
    keys = list(keys)
    pieces = df.select(*keys, F.explode(F.array_distinct(pieces)).alias("_id"))
    found = pieces.join(known, "_id").groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("_id", "_name"))).alias("_found"))
    resolved = F.aggregate("_found", F.col(body), lambda text, user: F.replace(text, user["_id"], user["_name"]))
    return df.join(found, keys, "left").withColumn(body, F.coalesce(resolved, body)).select(df.columns)


# -- views ----------------------------------------------------------------------------


def comments_by_code(comments: DataFrame, code: str) -> DataFrame:
    """One category of comments, positions kept."""
    return comments.where(F.col("code") == code)


def _newest(body: Column, ts: Column, pos: Column, when: Column) -> Column:
    return F.max_by(body, F.when(when, F.struct(ts, -pos)))


def latest_comments(logs: DataFrame, comments: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Newest body per case for each code; ties to the earliest position; NULL if none."""
    aggs = [
        _newest(F.col("body"), F.col("ts_ms"), F.col("pos"), F.col("code") == code).alias(f"latest_{col}")
        for code, col in CODE_COLUMNS.items()
    ]
    latest = comments.groupBy(owner).agg(*aggs)
    return logs.select(owner).join(latest, owner, "left")


def foreign_linked(linked: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Linked comments that came from another case."""
    return linked.where(F.col("source_dossier_id") != F.col(owner))


def latest_linked_comment(logs: DataFrame, linked: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Newest body and source of the comments that reached each case from another."""
    best = foreign_linked(linked, owner).groupBy(owner).agg(
        F.max_by(F.struct("body", "source_dossier_id"), F.struct(F.col("ts_ms"), -F.col("pos"))).alias("_b")
    )
    return logs.select(owner).join(best, owner, "left").select(
        owner, F.col("_b.body").alias("latest_linked_body"), F.col("_b.source_dossier_id").alias("latest_linked_source")
    )


def linked_comment_counts(logs: DataFrame, linked: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """All-time count of foreign linked comments per case; 0 if none."""
    counts = foreign_linked(linked, owner).groupBy(owner).agg(F.count(F.lit(1)).alias("linked_count"))
    return logs.select(owner).join(counts, owner, "left").select(
        owner, F.coalesce("linked_count", F.lit(0)).cast("bigint").alias("linked_count")
    )


def summary_text(parts: Column, tech: Column, cs: Column, link: Column) -> Column:
    """`` Parts: p \\n Tech: t \\n CS: c \\n Link: l``, or empty when all are 0."""
    text = F.format_string(" Parts: %d \n Tech: %d \n CS: %d \n Link: %d", parts, tech, cs, link)
    return F.when((parts + tech + cs + link) == 0, F.lit("")).otherwise(text)


def unread_breakdown(logs: DataFrame, comments: DataFrame, linked: DataFrame, since_ms: int | None,
                     owner: str = "dossier_id") -> DataFrame:
    """Counts per code and of foreign linked comments at or after ``since``, with a summary.

    ``since_ms`` None counts everything.
    """
    fresh = (lambda df: df) if since_ms is None else (lambda df: df.where(F.col("ts_ms") >= since_ms))
    per_code = fresh(comments).groupBy(owner).agg(
        *[F.count_if(F.col("code") == code).alias(col) for code, col in CODE_COLUMNS.items()]
    )
    per_link = fresh(foreign_linked(linked, owner)).groupBy(owner).agg(F.count(F.lit(1)).alias("linked"))
    j = logs.select(owner).join(per_code, owner, "left").join(per_link, owner, "left")
    cols = ["parts", "technical", "customer_support", "linked"]
    j = j.select(owner, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return j.withColumn("summary", summary_text(*[F.col(c) for c in cols]))


# -- Markdown threads -------------------------------------------------------------------

DISPLAY_TIME_FORMAT = "M/d/yyyy, h:mm:ss a"


def body_markdown(body: Column) -> Column:
    """`` \\n`` then `` ##### *line*\\n`` per trimmed, non-empty line of the body."""
    lines = F.split(F.regexp_replace(body, r"(\r\n|\r|\n)+", "\n"), "\n")
    kept = F.filter(F.transform(lines, strip_ws), lambda l: l != "")
    return F.concat(F.lit(" \n"), F.array_join(F.transform(kept, lambda l: F.concat(F.lit(" ##### *"), l, F.lit("*\n"))), ""))


def thread_item(ts: Column, who: Column, body: Column, since_ms: int | None) -> Column:
    """One thread item; its header is highlighted with ``==`` when ``ts >= since``."""
    flag = F.lit("") if since_ms is None else F.when(ts >= since_ms, F.lit("==")).otherwise(F.lit(""))
    when = F.date_format(F.timestamp_millis(ts), DISPLAY_TIME_FORMAT)
    return F.concat(F.lit("#### "), flag, when, F.lit("-"), who, flag, body_markdown(body), F.lit("  \n  \n"))


def _thread(rows: DataFrame, keys, who: str, since_ms, newest_first: bool) -> DataFrame:
    order = F.struct(-F.col("ts_ms"), F.col("pos")) if newest_first else F.struct(F.col("pos"))
    item = thread_item(F.col("ts_ms"), F.col(who), F.col("body"), since_ms)
    return rows.groupBy(*keys).agg(F.array_join(ordered_texts(order, item), "").alias("markdown"))


def comment_threads(comments: DataFrame, since_ms: int | None, newest_first: bool = False,
                    owner: str = "dossier_id") -> DataFrame:
    """One Markdown thread per case and code (mentions already resolved in ``comments``)."""
    return _thread(comments, [owner, "code"], "author", since_ms, newest_first)


def linked_threads(linked: DataFrame, since_ms: int | None, newest_first: bool = False,
                   owner: str = "dossier_id") -> DataFrame:
    """One Markdown thread per case of the comments that came from other cases."""
    return _thread(foreign_linked(linked, owner), [owner], "source_dossier_id", since_ms, newest_first)


def linked_comments_by_source(pairs: DataFrame, logs: DataFrame, owner: str = "dossier_id",
                              log: str = "linked_comments") -> DataFrame:
    """For each (case, sibling) pair, the sibling's items in the case's linked log.

    Each item is the text after its source id, followed by ``---`` and a
    newline; ``""`` when none. The source id is matched exactly, by an
    equi-join on (case, source).
    """
    items = logs.select(F.col(owner), F.posexplode(F.col(log)).alias("pos", "_item")).where(
        F.instr("_item", ".") > 0
    )
    items = items.select(
        owner, "pos",
        F.substring_index("_item", ".", 1).alias("linked_dossier_id"),
        F.expr("substring(_item, instr(_item, '.') + 1)").alias("_rest"),
    )
    texts = items.groupBy(owner, "linked_dossier_id").agg(
        F.array_join(ordered_texts(F.col("pos"), F.concat(F.col("_rest"), F.lit("---\n"))), "").alias("text")
    )
    return pairs.join(texts, [owner, "linked_dossier_id"], "left").select(
        owner, "linked_dossier_id", F.coalesce("text", F.lit("")).alias("text")
    )


# -- appending posts ---------------------------------------------------------------------------


def comment_posts(actions: DataFrame) -> DataFrame:
    """Posted comments: kind ``comment``, a case, a body that is not blank."""
    return actions.where(
        (F.col("kind") == "comment") & F.col("dossier_id").isNotNull() & F.col("body").isNotNull()
        & (strip_ws(F.col("body")) != "")
    ).withColumn("ts_ms", F.unix_millis("action_time"))


def _append(old: Column, new: Column) -> Column:
    return F.concat(F.coalesce(old, F.array().cast("array<string>")), F.coalesce(new, F.array().cast("array<string>")))


def _own_item() -> Column:
    """A post as an item of its case's log."""
    return F.concat_ws(".", F.col("ts_ms").cast("string"), F.col("user_id"), F.col("code"), F.col("body"))


def append_comments(logs: DataFrame, posts: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Append posts (mentions resolved) to their cases' logs, in ``seq`` order.

    Returns the whole logs and the latest post time of each code. Posts to unknown cases
    are dropped; the log of a case without posts is unchanged.
    """
    per_case = posts.groupBy(owner).agg(
        ordered_texts(F.col("seq"), _own_item()).alias("_new"),
        *[F.max(F.when(F.col("code") == code, F.col("action_time"))).alias(f"last_{col}")
          for code, col in CODE_COLUMNS.items()],
    )
    j = logs.join(per_case, owner, "left")
    return j.withColumn("comments", _append(F.col("comments"), F.col("_new"))).drop("_new")


def _linked_items(posts: DataFrame, owner: str) -> DataFrame:
    """One row per case that a linked post goes to: ``owner``, ``seq``, place in the list, item."""
    linked = posts.where(F.coalesce(F.col("is_linked"), F.lit(False)))
    targets = linked.select(
        "seq", F.col(owner).alias("_source"), "ts_ms", "body", F.posexplode("targets").alias("_tpos", "_target")
    ).withColumn("_target", F.trim("_target")).where(F.col("_target").isNotNull() & (F.col("_target") != ""))
    item = F.concat_ws(".", F.col("_source"), F.col("ts_ms").cast("string"), F.col("body"))
    return targets.select(F.col("_target").alias(owner), "seq", "_tpos", item.alias("_item"))


def fan_out_linked_comments(logs: DataFrame, posts: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Append each linked post to the linked log of every target case it lists."""
    received = _linked_items(posts, owner).groupBy(owner).agg(
        ordered_texts(F.struct("seq", "_tpos"), F.col("_item")).alias("_new")
    )
    j = logs.join(received, owner, "left")
    return j.withColumn("linked_comments", _append(F.col("linked_comments"), F.col("_new"))).drop("_new")


def logs_with_new_posts(logs: DataFrame, posts: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """The logs that ``posts`` add something to, with it appended; posts that a log already has are left out.

    ``posted_seq`` of a log is the ``seq`` of the last action in it (-1: none) and moves on with the
    posts. Actions are queued in the order of ``seq``, so what comes later is larger.
    """
    own = posts.select(owner, "seq", F.lit(-1).alias("_tpos"), _own_item().alias("_item"))
    due = own.unionByName(_linked_items(posts, owner)).join(logs.select(owner, "posted_seq"), owner)
    due = due.where(F.col("seq") > F.col("posted_seq"))

    def items(chosen: Column) -> Column:
        return F.filter(ordered_texts(F.struct("seq", "_tpos"), F.when(chosen, F.col("_item"))), lambda x: x.isNotNull())

    new = due.groupBy(owner).agg(
        items(F.col("_tpos") < 0).alias("_own"), items(F.col("_tpos") >= 0).alias("_linked"), F.max("seq").alias("_last")
    )
    changed = logs.join(new, owner).withColumns({
        "comments": _append(F.col("comments"), F.col("_own")),
        "linked_comments": _append(F.col("linked_comments"), F.col("_linked")),
        "posted_seq": F.col("_last"),
    })
    return changed.select(*logs.columns)


def posts_by_team(posts: DataFrame, teams: DataFrame, case_airlines: DataFrame, owner: str = "dossier_id") -> DataFrame:
    """Each post with the first team (by id) serving its case's airline."""
    first_team = teams.where(F.col("operator_code").isNotNull()).groupBy("operator_code").agg(
        F.min("team_id").alias("team_id")
    )
    return (
        posts.join(case_airlines.select(owner, F.col("operator_code_icao").alias("operator_code")), owner)
        .join(first_team, "operator_code")
    )


def append_team_feed(teams: DataFrame, posts: DataFrame, case_airlines: DataFrame,
                     owner: str = "dossier_id") -> DataFrame:
    """Copy each post to the feed of the first team (by id) serving its case's airline.

    ``case_airlines`` maps ``dossier_id`` to ``operator_code_icao``. The
    old feed loses its empty items; posts follow in ``seq`` order.
    """
    routed = posts_by_team(posts, teams, case_airlines, owner)
    item = F.concat_ws("%*", F.col("ts_ms").cast("string"), F.col(owner), F.col("user_id"), F.col("code"), F.col("body"))
    per_team = routed.groupBy("team_id").agg(ordered_texts(F.col("seq"), item).alias("_new"))
    kept = F.filter(F.coalesce(F.col("comments"), F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != ""))
    return teams.join(per_team, "team_id", "left").withColumn("comments", _append(kept, F.col("_new"))).drop("_new")
