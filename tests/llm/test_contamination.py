"""Verbatim benchmark passages against a search by plain loops."""

import re

import numpy as np
import pytest

from tokenledger.llm import contamination as c

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return WORD.findall(folded)


def expected(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        other = words(item)
        size = min(window, len(other))
        for q in range(len(other) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == other[q:q + size]:
                    hit |= set(range(at, at + size))
                    found.add(item_id)
    return len(own), len(hit), found


@pytest.mark.parametrize("block_chars", [c.BLOCK_CHARS, 100])
def test_report_equals_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr(c, "BLOCK_CHARS", block_chars)
    rng = np.random.default_rng(5)
    draw = lambda n: " ".join(rng.choice(["a", "b", "É", "7"], n))
    items = [(i, draw(n)) for i, n in enumerate([1, 5, 13, 14, 30, 40, 40])] + [(7, None), (8, ""), (9, " ,"), (10, draw(60))]
    items.append((11, items[5][1]))
    texts = [draw(n) for n in (0, 1, 12, 40, 300)] + [None, "", "?!", items[4][1].upper(), "x " + items[10][1] + ". y", items[5][1]]
    texts += ["q " * 50 + items[3][1] + " Z" * 400, texts[3], items[10][1][:40]]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    got = {r.doc_id: r for r in c.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        n, hit, found = expected(text, items)
        assert (got[i].n_words, got[i].n_hit, {m.item_id for m in got[i].matches}) == (n, hit, found)
        assert got[i].contaminated == (hit > 0 and 20 * hit >= n)


def test_small_shards_and_blocks_change_nothing(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words_ = rng.integers(1, 5, 3000).astype(np.uint64) << np.uint64(40)
    test = c.prepare([1], ["w"], 4)._replace(words=np.concatenate([words_[700:760], [c._END]]), item=np.zeros(61, int), start=np.zeros(1, int),
                                             window=np.array([4] * 57 + [0] * 4))
    whole = sorted(zip(*c.find_matches(words_, test, 4)))
    monkeypatch.setattr(c, "SHARD_WORDS", 500)
    assert sorted(zip(*c.find_matches(words_, test, 4))) == whole
    assert (700, 0, 60) in whole


def test_suffixes_are_sorted():
    words_ = np.random.default_rng(7).integers(0, 3, 500).astype(np.uint64) << np.uint64(30)
    order = c.suffix_array(words_, 600)
    suffixes = [words_[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes) and len(set(order.tolist())) == 500


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    out = c.contamination_report(docs, none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in out] == [(0, 0, False)] * len(rows)
