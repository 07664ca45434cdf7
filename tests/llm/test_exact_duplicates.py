"""Fingerprint exchange and the groups of equal texts that it leads to."""

import hashlib

import numpy as np
import pytest

from tokenledger.llm import exact_duplicates as exact


@pytest.mark.parametrize("values", [[], [0], [2**64 - 1], [0, 1, 2, 3], [5, 2**63, 2**64 - 1], None])
def test_code_round_trip(values):
    values = np.unique(np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)) if values is None else np.array(values, np.uint64)
    code = exact.rice_encode(values)
    assert exact.rice_decode(code, len(values)).tolist() == values.tolist()
    if len(values) > 100:
        assert len(code) < 7 * len(values)


def test_suspects(spark):
    rng = np.random.default_rng(2)
    fp = [int(x) for x in rng.integers(-2**63, 2**63, 3000)]
    rows = [(i % 7, x) for i, x in enumerate(fp + fp[:100] + [fp[5]] * 500 + [-1, 0])]
    got = exact.suspects(spark.createDataFrame(rows, "part int, fp long"), 5).collect()
    assert sorted(r.fp for r in got) == sorted(set(fp[:100]))


def test_groups(spark):
    texts = ["a", "A", "a ", None, "", "long " * 9000, "long " * 9000] + ["hot"] * 300 + [f"t{i}" for i in range(200)] + ["a"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    assert len(got) == len(rows)
    for i, t in enumerate(texts):
        group = [j for j, u in enumerate(texts) if (u or "") == (t or "")]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (group[-1], len(group), i == group[-1])
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a")] * 3 + [(None, "a")]])
def test_small_tables(spark, rows):
    out = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows) and sum(r.kept for r in out) == len([r for r in rows if r[0] or len(rows) == 1])
