"""The chosen-path join against a comparison of all pairs."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from tokenledger.llm import near_duplicates as near, similarity


def expected(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    links, root = {i: set() for i in range(len(texts))}, list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        same, both = len(sets[i] & sets[j]), len(sets[i] | sets[j])
        if (texts[i] or "") == (texts[j] or "") or both and same >= 0.8 * both:
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
            if (texts[i] or "") != (texts[j] or ""):
                links[i].add(texts[j])
                links[j].add(texts[i])
    return root, [len(x) for x in links.values()]


def corpus():
    rng = np.random.default_rng(9)
    word = lambda n: [f"w{x}" for x in rng.integers(0, 5000, n)]
    passage, texts = word(60), []
    for _ in range(60):
        base = word(int(rng.integers(6, 300)))
        texts.append(" ".join(base))
        for _ in range(rng.integers(0, 4)):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(0, len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [" ".join(word(50) + passage + word(50)) for _ in range(100)]
    base = word(200)
    for i in range(90):
        base[i % 3] = f"e{i}"
        texts.append(" ".join(base))
    return texts + [texts[0]] * 50 + ["a b c", "a b c", "a b", "", "", None, "x " * 3000, "X " * 2900]


@pytest.mark.parametrize("tile", [512, 20])
def test_join_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(similarity, "TILE_ROWS", tile)
    texts = corpus()
    root, links = expected(texts)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, id long")
    got = {r.doc_id: r for r in near.near_duplicates(docs).collect()}
    assert [got[i].class_id for i in range(len(texts))] == root
    assert [got[i].links for i in range(len(texts))] == links
    assert got[0].copies == texts.count(texts[0])


def test_texts_meet_copies_with_a_quarter_appended():
    """Similarity 0.8, the shorter text inside the longer one, followed to full depth."""
    rng, pairs = np.random.default_rng(5), 10_000
    words = rng.integers(0, 10**9, (pairs, 99)).astype(str)
    texts = [" ".join(w[:n]) for w in words for n in (80, 99)]
    nodes = near.paths(pa.array(texts), near.runs_needed()).field(f"d{near.DEPTH - 1}")
    of_text = [set(nodes[i].values.field("node").to_pylist()) for i in range(len(texts))]
    met = sum(not a.isdisjoint(b) for a, b in zip(of_text[::2], of_text[1::2]))
    assert met >= near.TARGET_RECALL * pairs


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a b c d e f")] * 3 + [(None, "a b c d e f")]])
def test_small_tables(spark, rows):
    out = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(out) == len(rows) and all(r.class_id == r.doc_id and r.links == 0 for r in out)
