"""Licence notices and names against plain searches."""

import re

import numpy as np
import pytest

from tokenledger.llm.licenses import NAMES, NOTICES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def named(text):
    own = words(text)
    at = [(i, label) for name, label in NAMES.items() for i in range(len(own)) if own[i:i + len(name.split())] == name.split()]
    places = [i for i, _ in at]
    return len(own), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "kept", "gone") for i, t in enumerate(texts)], "doc_id long, text string, hits string, labels string")
    found = sorted(scan_licenses(docs).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == list(range(len(texts))) and all(r.hits == "kept" for r in found)
    return found


def test_names_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    pool = ["MIT", "license", "License,", "apache", "CC-BY", "cc", "by", "gnu", "general", "public", "é", "submit", "licenses", "\n", "--"]
    texts = [" ".join(rng.choice(pool, n)) for n in rng.integers(0, 40, 150)]
    texts += [None, "", " ", "mit license", "MIT  license.", "cc by cc by", "GNU General Public License", "x " * 40_000 + "mit\tlicense", "Kmit license", "mitK license"]
    for row, text in zip(scan(spark, texts), texts):
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == named(text), text
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("before, after", [("", ""), ("The tests are in this folder. " * 30, " Of the work, more is to follow. " * 30)])
def test_finds_every_notice_and_little_else(spark, before, after):
    texts = [before + notice.upper().replace(" ", " \n* ") + after for _, notice, _ in NOTICES]
    for row, (label, _, _) in zip(scan(spark, texts), NOTICES):
        own = set(row.labels.split(",")) - set(NAMES.values()) | ({label} & set(NAMES.values()) & set(row.labels.split(",")))
        assert own == {label} and row.score == 1


def test_changed_words(spark):
    notice = NOTICES[2][1]
    shuffled = notice.split()
    np.random.default_rng(1).shuffle(shuffled)
    rows = scan(spark, [notice.replace("conditions", "terms"), notice.replace("binary", "other"), " ".join(shuffled), notice[:60], (notice + ". ") * 500])
    assert [r.labels for r in rows] == ["bsd", "", "", "", "bsd"]
    assert 0.9 < rows[0].score < 1


def test_empty_table_and_clashing_names(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(spark.createDataFrame([], "text string"), names={"cc by": "a", "cc by sa": "b"})
