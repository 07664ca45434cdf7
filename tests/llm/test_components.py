"""Components of random graphs, chains and stars."""

import numpy as np

from tokenledger.llm.components import connected_components


def test_components(spark):
    rng = np.random.default_rng(8)
    edges = [(int(a), int(b)) for a, b in rng.integers(0, 200, (90, 2))] + [(i, i + 1) for i in range(300, 340)] + [(900, i) for i in range(500, 600)] + [(7000, 7000)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {x: find(x) for x in list(root)} and len(got) == len(root)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
