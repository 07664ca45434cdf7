"""Language-model scores against counts kept in dictionaries."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger.llm import interpolated_lm as lm


def test_codes():
    rng = np.random.default_rng(1)
    for values in (np.zeros(0, np.uint64), np.unique(rng.integers(0, 2**64, 1000, dtype=np.uint64)), np.array([0, 2**64 - 1], np.uint64)):
        assert lm.unpack_sorted(lm.pack_sorted(values)).tolist() == values.tolist()
    counts = np.array([0, 1, 254, 255, 256, 10**12, 3])
    assert lm.unpack_counts(lm.pack_counts(counts), 7).tolist() == counts.tolist()


def test_weights_recover_a_mixture():
    rng = np.random.default_rng(2)
    cells = np.array([(5, a, b, 0.0) for a in (0, 0.1, 0.5) for b in (0.001, 0.01, 0.2)])
    true = np.array([0.6, 0.3, 0.1])
    cells[:, 3] = 1e6 * (true[0] * cells[:, 1] + true[1] * cells[:, 2] + true[2] * 1e-3)
    got = lm.learn_weights(cells, 1e-3)
    best = lambda w: (cells[:, 3] * np.log(w[0] * cells[:, 1] + w[1] * cells[:, 2] + w[2] * 1e-3)).sum()
    assert all(best(got[5]) >= best(w) - 1 for w in rng.dirichlet([1, 1, 1], 500)) and np.allclose(got.sum(axis=1), 1)


@pytest.mark.parametrize("block_bytes", [3000, 10**8])
def test_scores(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(lm.score_texts, "__defaults__", (block_bytes,))
    rng = np.random.default_rng(3)
    texts, word = [], 0
    for _ in range(300):
        words = []
        for _ in range(rng.integers(0, 60)):
            word = (word * 7 + int(rng.integers(0, 3))) % 50
            words.append(f"W{word}" if rng.random() < 0.3 else f"w{word}")
        texts.append(" ".join(words))
    texts += [None, "", "unseen-1 unseen-2", texts[3]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    count = Counter(w for i, t in enumerate(texts) if not held[i] for w in split(t))
    n, v = sum(count.values()), len(count)
    for i, t in enumerate(texts):
        r, words = got[i], split(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(count[w] > 0 for w in words), n)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words), rel_tol=1e-9)
    pair = sum(r.score for r in got.values() if r.held_out)
    assert 0 > pair > 0.7 * sum(r.base_score for r in got.values() if r.held_out)


def test_unseen_pairs_never_get_the_count_of_others(spark):
    """Every text walks once through all 997 words, each by steps of its own length, so no two share a pair of words."""
    texts = [(step, " ".join(f"w{i * step % 997}" for i in range(997))) for step in range(1, 401)]
    docs = spark.createDataFrame(texts, "step int, text string")
    role = F.when(F.col("step") <= 200, 2).otherwise(0)
    unseen = lm.score_texts(docs, "text", role).where("step > 200").collect()
    assert len(unseen) == 200 and np.ptp([r.score for r in unseen]) < 1e-6


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a b")] * 3])
def test_small_tables(spark, rows):
    out = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows) and all(math.isfinite(r.score) for r in out)
