"""Stages of the corpus pipeline on small tables made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus
from tokenledger.llm import mixing


@pytest.mark.parametrize("doc_id", ["id", "cast(null as bigint)"])
def test_long_documents_are_mixed_in_proportion(spark, doc_id):
    """The mix takes a third of a large source and all of 20 small ones twice."""
    docs = spark.range(1340).select(
        F.expr(doc_id).alias("doc_id"),
        F.concat(F.repeat(F.lit("w "), 2500), F.col("id").cast("string")).alias("text"),
        F.when(F.col("id") < 400, "s01-large").otherwise(F.format_string("s%02d", F.col("id") % 20)).alias("source"))
    words = F.sum(mixing.word_count("text"))
    targets = mixing.source_targets(docs.groupBy("source").agg(words.alias("source_size")), 1.5, [5, 2, 1], 2.0).collect()
    mixed = dict(corpus.mix_to_weights(spark, docs, "").groupBy("source").agg(words).collect())
    assert {round(r.target / r.source_size, 1) for r in targets} == {0.3, 2.0}
    assert all(abs(mixed.get(r.source, 0) - r.target) < 0.15 * r.target for r in targets)


@pytest.mark.parametrize("lang, filled", [(None, "und"), ("en", "en")])
def test_only_documents_without_a_letter_are_dropped(spark, lang, filled):
    rows = [(1, "the house is old", None), (2, "дом", None), (3, "12 — 3", None), (4, "", None), (5, None, None), (6, "the old house", lang)]
    kept = corpus.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert {r.doc_id: r.lang for r in kept} == {1: filled, 2: filled, 6: filled}


def test_whole_run_keeps_foreign_columns(spark, tmp_path):
    """Copies, a benchmark passage and columns named like the stages' own results, all made up for the test."""
    rng = np.random.default_rng(2)
    prose = lambda n: " ".join(f"word{x}" for x in rng.integers(0, 3000, n))
    item, base = prose(40), prose(200)
    texts = {i: prose(150) for i in range(60)} | {100: base, 101: base, 102: base + " end", 103: item, 104: prose(30) + " " + item, 105: "12 + 3", 106: None}
    names = ["copies", "shard", "place", "key", "time", "n_words", "own_lang", "lang_pred", "score", "spans", "matches", "row", "words"]
    docs = [(i, t, "en" if i % 2 else None, f"s{i % 3}", *[f"{n}{i}" for n in names]) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = [{105, 106}, {101, 102}, {103, 104}]
    left = set(texts)
    for (name, stage), dropped in zip(corpus.STAGES, gone):
        docs, left = stage(spark, docs, str(tmp_path)).checkpoint(), left - dropped
        assert sorted(r.doc_id for r in docs.collect()) == sorted(left), name
    found = corpus.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} <= left and len(found) > 40
    for row in found:
        assert row.text == texts[row.doc_id] and row.lang == "en" and row.source == f"s{row.doc_id % 3}" and 0 <= row["shard"] < 40
        assert all(row[n] == f"{n}{row.doc_id}" for n in names if n != "shard")
