"""Vectorised word splitting against regular expressions."""

import re

import numpy as np
import pyarrow as pa

from tokenledger.llm import wordhash as w

TEXTS = ["", None, "one", " one  two\tthree\n", "Été à la ÉTÉ", "x" * 5000 + " y", "a b " * 900, "\x00 null \x0b", "don't stop 3,4", "　 日本"]


def test_words_match_patterns(monkeypatch):
    column = pa.array(["cut", *TEXTS])[1:]
    for size in (16, 100, 1 << 16):
        monkeypatch.setattr(w, "CHUNK", size)
        for kind, pattern in ((w.SPACED, r"[^\x20\x09-\x0D]+"), (w.ALNUM, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")):
            data, offsets = w.flat(column)
            got = w.split_words(data, offsets, kind)
            words = [data[a:b].tobytes().decode() for a, b in zip(got.starts, got.ends)]
            assert words == [x for t in TEXTS for x in re.findall(pattern, t or "")]
            assert np.diff(got.first).tolist() == [len(re.findall(pattern, t or "")) for t in TEXTS]
            fold = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words]
            assert len(set(got.hashes.tolist())) == len(set(fold)) == len(set(zip(fold, got.hashes.tolist())))


def test_shingles_cover_each_text():
    texts = ["a b c d e f", "a b c d e", "x a b c d e", "a b", "a b c", "", "a b"]
    hashes, begin = w.shingles(w.split_words(*w.flat(pa.array(texts)), w.SPACED), 5)
    runs = [hashes[a:b].tolist() for a, b in zip(begin, begin[1:])]
    assert [len(r) for r in runs] == [2, 1, 2, 1, 1, 0, 1]
    assert runs[0][0] == runs[1][0] == runs[2][1] and runs[3] == runs[6] != runs[4]
