"""Mixes reach their targets, repeat nothing more than allowed, and are the same on every run."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger.llm import mixing


def targets_by_hand(sizes, share=1.5, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        for s in over or open_:
            target[s] = 2 * sizes[s] if over else unit * weight[s]
            left -= target[s] if over else 0
        open_ -= over or open_
    return target


def test_mix(spark):
    rng = np.random.default_rng(4)
    sources = ["b", "é", "a", "Z", None, "hot"]
    rows = [(i, " w\n" * int(n), "hot" if i % 2 else sources[i % 6]) for i, n in enumerate(rng.integers(0, 900, 400))]
    rows += [(400, None, "a"), (401, "one two", "tiny"), (402, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mixed_documents(docs).collect()
    assert len(out) == len(rows) and sorted(map(tuple, out)) == sorted(map(tuple, mixing.mixed_documents(docs.repartition(5)).collect()))
    source = {i: s for i, _, s in rows}
    sizes, taken = {}, {}
    for r in out:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    want = targets_by_hand(sizes)
    for r in out:
        assert r.source_size == sizes[source[r.doc_id]] and np.isclose(r.target, want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_permutation(spark):
    for n in (1, 2, 7, 100):
        here = mixing._permuted(F.col("id"), F.lit(n), F.lit(3))
        rows = spark.range(n).select("id", here.alias("p")).withColumn("back", mixing._permuted(F.col("p"), F.lit(n), F.lit(3), inverse=True)).collect()
        assert sorted(r.p for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "a b", "s")] * 3])
def test_small_tables(spark, rows):
    out = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(out) == len(rows)
