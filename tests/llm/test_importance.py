"""Importance resampling against a plain count of every feature."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tokenledger.llm.importance import bit_planes, features, resample, weighted_sums

SCHEMA = "doc_id long, text string, weight string, rank string"


def runs(text, width):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, [b" ".join(words[i:i + k]) for k in range(1, width + 1) for i in range(len(words) - k + 1)]


def plain(docs, target, percent, width, min_words, buckets=10_000):
    count = lambda texts: Counter(zlib.crc32(f) % buckets for t in texts for f in runs(t, width)[1])
    s, t = count([d[1] for d in docs]), count(target)
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n_s + buckets) / ((s[b] + 1) * (n_t + buckets)))) for b in range(buckets)]
    out, pool = {}, []
    for doc_id, text in docs:
        words, found = runs(text, width)
        weight = sum(gain[zlib.crc32(f) % buckets] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if len(words) >= min_words:
            pool.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(pool)[:percent * len(pool) // 100], 1):
        out[doc_id][3] = rank
    return out


def corpus():
    rng = np.random.default_rng(5)
    vocabulary = ["The", "the", "naïve", "größe", "7", "日本語", "x" * 70, "y" * 200, *[f"w{i}" for i in range(200)]]
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 60)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "... !"), (None, "the the the"), (1003, "the " * 70_000), (1004, docs[7][1]), (1005, "one-two_three four")]
    return docs, [" ".join(rng.choice(vocabulary[:40], 30)) for _ in range(20)] + [None, ""]


@pytest.mark.parametrize("width", [1, 3])
def test_equals_a_plain_count(spark, width):
    docs, target = corpus()
    frame = spark.createDataFrame([(*d, "kept", "out") for d in docs], SCHEMA).repartition(5)
    found = resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 25, width, 20).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain(docs, target, 25, width, 20)
    assert len(found) == len(docs)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none.select("text")).collect() == []
    twice = spark.createDataFrame([(1, "a " * 30, "", "")] * 2, SCHEMA)
    found = resample(twice, none.select("text"), percent=50).collect()
    assert [r.n_features for r in found] == [30, 30] and sorted(r["rank"] or 0 for r in found) == [0, 1]


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    for values in (rng.integers(-20_000, 20_000, 100), np.zeros(64, np.int64), np.array([-1]), np.array([5, -8])):
        text, bucket = rng.integers(0, 2000, 50_000), rng.integers(0, len(values), 50_000)
        expected = np.bincount(text, values[bucket], 2001).astype(np.int64)
        assert (weighted_sums(text, bucket, 2001, *bit_planes(values)) == expected).all()


def test_features_of_a_long_word():
    word = "ab" * 500
    _, bucket, words = features(pa.array([f"{word} c", None]), 2, 1 << 31)
    assert bucket.tolist() == [zlib.crc32(x.encode()) % (1 << 31) for x in (word, "c", f"{word} c")] and words.tolist() == [2, 0]
