"""Near-copy groups against all pairs of full shingle sets."""

import random
import re

import pytest

from aerocase.llm.near_copies import group_near_copies


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def groups(rows, width):
    sets = [shingle_set(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    low = {}
    for i, (d, _) in enumerate(rows):
        low[find(i)] = min(low.get(find(i), d), d)
    return {d: (len(sets[i]), low[find(i)]) for i, (d, _) in enumerate(rows)}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, width):
    r = random.Random(width)
    vocabulary = [f"w{i}" for i in range(300)] + ["The", "É", "of"]
    rows = []
    for _ in range(12):  # families of edited copies; later ones are edits of edits
        family = [[r.choice(vocabulary) for _ in range(r.randint(1, 90))]]
        for _ in range(12):
            copy = list(r.choice(family))
            for _ in range(r.randint(0, 3)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            family.append(copy)
        rows += [" ".join(f) for f in family]
    shared = " ".join(r.choice(vocabulary) for _ in range(60))
    rows += [shared + " " + " ".join(r.choice(vocabulary) for _ in range(r.randint(5, 30))) for _ in range(25)]
    rows += [None, "", " \n ", "one", "ONE", "one two", rows[0].upper(), rows[5] + "\n"]
    r.shuffle(rows)
    rows = [(i * 3 + 1, t) for i, t in enumerate(rows)]
    got = group_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), width).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == groups(rows, width)
    assert all(x.kept == (x.doc_id == x.component_id) for x in got)


def test_copies_without_id(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (7, text), (4, text.upper()), (None, text + " more"), (9, text + " more"), (None, "alone"), (None, None)]
    got = group_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.n_shingles, x.component_id or 0, x.kept) for x in got) == [
        (0, 0, 0, True), (0, 1, 0, True), (0, 36, 4, False), (0, 37, 4, False), (4, 36, 4, True), (7, 36, 4, False), (9, 37, 4, False)
    ]


def test_empty_table(spark):
    assert group_near_copies(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
