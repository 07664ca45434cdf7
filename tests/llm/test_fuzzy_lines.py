"""Repeated lines against a comparison of all pairs."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tokenledger.llm import fuzzy_lines as fuzzy


def runs(line):
    b = line.encode()
    return {b[i:i + 7] for i in range(max(len(b) - 6, 1))}


def test_sets():
    texts = ["abcdefgh", "abcdefg", "bcdefgh", "abc", "", "abc", "é" * 20, "abcabcabcabc"]
    values, begin = fuzzy.run_sets(pa.array(texts))
    sets = [set(values[a:b].tolist()) for a, b in zip(begin, begin[1:])]
    assert [len(s) for s in sets] == [len(runs(t)) if t else 0 for t in texts]
    assert sets[0] == sets[1] | sets[2] and sets[3] == sets[5]


def test_repeats(spark):
    rng = np.random.default_rng(3)
    lines = ["".join(rng.choice(list("abcdefghij klmnop"), int(n))) for n in rng.integers(1, 200, 150)]
    for line in lines[:60]:
        at = int(rng.integers(0, len(line)))
        lines.append(line[:at] + "#" + line[at + 1:])
    lines += lines[:20] + ["hot line"] * 80 + [""] * 5
    order = rng.permutation(len(lines))
    docs = ["\n".join(lines[i] for i in order[a:a + 7]) for a in range(0, len(lines), 7)] + [None, ""]
    every = [(d, n, line) for d, t in enumerate(docs) for n, line in enumerate((t or "").split("\n")) if line]
    root = list(range(len(every)))
    sets = [runs(x[2]) for x in every]
    for i, j in itertools.combinations(range(len(every)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    want = {every[i][:2]: every[r][:2] for i, r in enumerate(root) if i != r}
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, line_no int")
    got = {(r.id, r.line_no): tuple(r.keep) for r in fuzzy.repeated_lines(frame).collect()}
    assert got == want
    report = fuzzy.line_report(frame)
    kept = report.join(frame, "doc_id").select("doc_id", fuzzy.without_lines("text", "removed").alias("t")).collect()
    assert {r.doc_id: r.t for r in kept if r.t is not None} == {
        d: "\n".join(line for n, line in enumerate((t or "").split("\n")) if (d, n) not in want) for d, t in enumerate(docs) if t is not None}


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a line\nanother")] * 2 + [(None, "a line")]])
def test_small_tables(spark, rows):
    assert fuzzy.line_report(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
