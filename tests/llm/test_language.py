"""Language spans: decoding against brute force, and predictions on text made up for the test."""

import itertools

import numpy as np
import pyarrow as pa

from tokenledger.llm import language as g

LINES = {
    "en": "the house on the hill was quiet and the children were sleeping when the storm came over the fields",
    "de": "das haus auf dem berg war still und die kinder schliefen schon als der sturm über die felder zog",
    "ru": "дом на холме был тихим и дети уже спали когда буря пришла с полей",
}


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_decode_finds_the_best_path():
    rng = np.random.default_rng(3)
    count = [0, 1, 5, 3, 5, 0]
    first = np.concatenate([[0], np.cumsum(count)])
    scores = rng.normal(0, 2, (first[-1], 3))
    labels = g.decode(scores, first, 1.5)

    def value(path, part):
        return sum(part[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))

    for a, b in zip(first, first[1:]):
        part = scores[a:b]
        best = max(value(p, part) for p in itertools.product(range(3), repeat=b - a))
        assert np.isclose(value(labels[a:b].tolist(), part), best)


def test_scripts():
    words = ["abc", "éa", "дом", "日本", "——", "aд"]
    data, offsets = g.flat(pa.array([" ".join(words)]))
    split = g.split_words(data, offsets, g.LETTERS)
    assert [g.SCRIPTS[s] for s in g.word_scripts(data, split.starts, split.ends)] == ["latin", "latin", "cyrillic", "han", "common", "cyrillic"]


def test_mixed_text_and_odd_rows(spark):
    train = frame(spark, [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang, "x")
                          for i in range(30) for lang, t in LINES.items()] + [(90, None, "en", ""), (91, "text", None, "")])
    model = g.fit_languages(train)
    assert model.languages == ["de", "en", "ru"]
    texts = [LINES["en"], LINES["de"].upper(), LINES["en"] + ". " + LINES["de"], LINES["ru"] + " " + LINES["en"] * 2, "", None, "123 —?", "日本", "the " * 30_000]
    out = g.label_spans(frame(spark, [(i, t, "zz", None) for i, t in enumerate(texts)]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in out[:2]] == ["en", "de"]
    assert [s.lang for s in out[2].spans] == ["en", "de"] and [s.lang for s in out[3].spans] == ["ru", "en"]
    assert abs(out[2].spans[0].end - len(LINES["en"])) < 12
    assert [(r.lang_pred, r.score) for r in out[4:7]] == [("und", 0.0)] * 3
    assert out[7].lang_pred in model.languages and out[8].lang_pred == "en"


def test_rare_languages_are_learned_beside_frequent_ones(spark):
    rows = [(i, f"{LINES['en']} {i}", "en", "") for i in range(3000)] + [(i, f"{LINES['ru']} {i}", "ru", "") for i in range(3)]
    assert g.fit_languages(frame(spark, rows), max_documents=20).languages == ["en", "ru"]


def test_no_labels(spark):
    docs = frame(spark, [(1, "some text", None, ""), (2, None, None, "")])
    assert [(r.lang_pred, r.score) for r in g.language_predictions(docs).collect()] == [("und", 0.0)] * 2
    assert g.language_predictions(docs.limit(0)).count() == 0


def test_a_filter_on_labels_decodes_texts_once(spark, capsys):
    docs = spark.createDataFrame([(1, "the house is old", "en"), (2, "das haus ist alt", "de"), (3, None, None)], "doc_id long, text string, lang string")
    found = g.label_spans(docs, g.fit_languages(docs)).where("lang_pred <> 'und'").select("doc_id")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r.doc_id for r in found.collect()} == {1, 2}
