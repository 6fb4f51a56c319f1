"""Connected groups against a plain union-find."""

import random

from aerocase.operators.components import connected_groups


def test_groups_match_union_find(spark):
    r = random.Random(3)
    links = [(r.randint(0, 400), r.randint(0, 400)) for _ in range(260)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(50)] + [(7, 7), (900, 900)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    r.shuffle(links)
    got = connected_groups(spark, spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    assert {x.id: x.root for x in got.collect()} == {x: find(x) for x in root}


def test_no_links(spark):
    assert connected_groups(spark, spark.createDataFrame([], "a string, b string")).count() == 0
