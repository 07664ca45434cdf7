"""Collocations against a plain count of every word run."""

import re
from collections import Counter

import numpy as np

from tokenledger.llm import phrases


def plain(docs, longest, least, top, covered):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    hidden = {(p[0], *p[i:j]) for p, q in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if (i, j) != (1, len(p)) and 100 * q >= covered * f[(p[0], *p[i:j])]}
    out = []
    for p, a in candidates.items():
        if p not in hidden:
            score, cut = min((1_000_000 * a * a // (f[p[:k + 1]] * f[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1))
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), f[p[:cut + 1]], f[(p[0], *p[cut + 1:])]))
    rows, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


def corpus():
    rng = np.random.default_rng(8)
    pool = ["New", "york", "City", "the", "THE", "é", "œuvre", "a\tb", "of", "x.", ",", "\n", " ", "state", "日本", "w" * 300, *[f"v{i}" for i in range(30)]]
    weight = rng.random(len(pool)) ** 3
    texts = [" ".join(rng.choice(pool, rng.integers(0, 80), p=weight / weight.sum())) for _ in range(400)]
    texts = [t.replace("york", "york  City") for t in texts] + [None, "", "?", "one two three " * 5000] + ["only these words here"] * 300
    return list(zip(rng.choice(["en", "fr", None], len(texts)).tolist(), texts))


def test_equals_a_plain_count(spark, monkeypatch):
    docs = corpus()
    frame = spark.createDataFrame([(i, *d, "x") for i, d in enumerate(docs)], "doc_id long, lang string, text string, phrase string")
    for longest, least, top, covered in ((3, 10, 2000, 50), (4, 3, 25, 80), (2, 10, 2000, 50)):
        # Small blocks and owners, so that summaries are merged and lowered.
        monkeypatch.setattr(phrases, "BLOCK_BYTES", 20_000)
        monkeypatch.setattr(phrases, "OWNER_BYTES", 50_000)
        found = phrases.collocations(frame, longest, least, top, covered).collect()
        assert sorted(map(tuple, found)) == sorted(plain(docs, longest, least, top, covered))
        assert len(found) > 40


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).collect() == []
    assert phrases.collocations(spark.createDataFrame([("en", None), (None, " . ")], "lang string, text string")).collect() == []


def test_no_frequent_key_is_lost():
    rng = np.random.default_rng(9)
    for least in (5, 10):
        parts = [np.unique(np.minimum(rng.zipf(1.2, 2000), 50_000).astype(np.uint64), return_counts=True) for _ in range(40)]
        total = Counter()
        for keys, counts in parts:
            total.update(dict(zip(keys.tolist(), counts.tolist())))
        capacity = sum(total.values()) // least + 1
        keys, counts, lowered = phrases.merge_summaries(parts, capacity)
        assert len(keys) <= capacity and lowered < least
        left = dict(zip(keys.tolist(), counts.tolist()))
        assert all(total[k] - lowered <= left.get(k, 0) <= total[k] for k in total)
