"""The automaton against a search that builds every piece."""

import numpy as np
from hypothesis import given, settings, strategies as st

from tokenledger.llm import piece_counts as pieces

MARK = pieces.WORD_START


def greedy(vocabulary, word):
    known, count = set(vocabulary), 0
    while word:
        n = next((n for n in range(len(word), 0, -1) if word[:n] in known), 0)
        count += 1 if n else len(word[0].encode())
        word = word[n or 1:]
    return count


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abcé", min_size=1, max_size=5), max_size=12), st.text("abcéz", max_size=30))
def test_counts_equal_greedy_search(vocabulary, word):
    assert pieces.count_pieces(pieces.build_automaton(vocabulary), word) == greedy(vocabulary, word)


def test_texts(spark):
    vocabulary = pieces.load_pieces()
    assert len(vocabulary) > 30_000
    texts = ["The house on the hill.", " The  the\nTHE\t", "", None, "   ", "été 日本 🎈", "x" * 3000, "the " * 5000, "The house on the hill."]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_pieces string")
    got = {r.doc_id: r.n_pieces for r in pieces.piece_counts(docs, vocabulary).collect()}
    assert got == {i: sum(greedy(vocabulary, MARK + w) for w in (t or "").split()) for i, t in enumerate(texts)}
    assert pieces.piece_counts(docs.limit(0), []).count() == 0


def test_invalid_bytes_and_small_slices(spark, monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 10)
    rows = spark.sql("select explode(array(cast(X'61ff6220fe' as string), 'a b', null, 'abc abc abc abc', '')) as text").coalesce(1)
    assert [r.n_pieces for r in pieces.piece_counts(rows, [pieces.WORD_START, "a", "b"]).collect()] == [6, 4, 0, 16, 0]
