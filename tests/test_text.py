"""Keyword category rules, prompt features, complexity buckets and the placeholder response."""

import pytest

from tokenledger.functions import text as tx

CASES = [
    ("Write a poem about rain", "code_generation", 5, 0),
    ("Classify these rows", "code_generation", 3, 0),
    ("What is a prefix tree?", "code_debugging", 5, 1),
    ("HOW DOES paging work", "explanation", 4, 1),
    ("Translate this letter", "translation", 3, 0),
    ("A short summary, please", "summarization", 4, 0),
    ("Draft an email", "writing", 3, 0),
    ("Sentiment of these posts", "analysis", 4, 0),
    ("Tips for devs", "comparison", 3, 0),
    ("Show the whole list", "general_qa", 4, 2),
    ("why why why", "general_qa", 3, 1),
    ("", "general_qa", 0, 0),
    ("   \t\n", "general_qa", 0, 0),
    ("two words", "general_qa", 2, 0),
]


def features(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.f for r in df.select(tx.prompt_features("t").alias("f")).collect()]


def test_category_rules_and_counts(spark):
    got = features(spark, [c[0] for c in CASES])
    for (text, category, tokens, questions), f in zip(CASES, got):
        assert (f.category, f.token_count, f.question_words) == (category, tokens, questions), text


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    row = df.select(tx.prompt_features("t").alias("f"), tx.classify_category("t").alias("c"),
                    tx.response_placeholder("t").alias("r")).first()
    assert (row.c, row.r) == (None, None)
    assert all(v is None for v in row.f)


def test_links_and_code_fences(spark):
    got = features(spark, ["see https://x.test", "see HTTPS://X.TEST", "see http://x", "```py\nx\n```", "``not"])
    assert [f.has_url for f in got] == [True, False, True, False, False]
    assert [f.has_code_block for f in got] == [False, False, False, True, False]


def test_character_count_is_code_points(spark):
    got = features(spark, ["héllo", "😀😀", "日本語"])
    assert [f.char_count for f in got] == [5, 2, 3]


@pytest.mark.parametrize("n", [49, 50, 51])
def test_placeholder_keeps_fifty_code_points(spark, n):
    text = "é" * n
    row = spark.createDataFrame([(text,)], "t string").select(tx.response_placeholder("t").alias("r")).first()
    assert row.r == "[Response to: " + text[:50] + "...]"


def test_placeholder_of_empty_text(spark):
    row = spark.createDataFrame([("",)], "t string").select(tx.response_placeholder("t").alias("r")).first()
    assert row.r == "[Response to: ...]"


def test_complexity_boundaries(spark):
    df = spark.createDataFrame([(199,), (200,), (799,), (800,), (None,)], "t int")
    assert [r.c for r in df.select(tx.token_complexity("t").alias("c")).collect()] == [
        "low", "medium", "medium", "high", None]


def test_category_complexity_is_exact(spark):
    df = spark.createDataFrame([("translation",), ("analysis",), ("writing",), ("SUMMARIZATION",),
                                (" Writing ",), ("general_qa",), (None,)], "c string")
    assert [r.x for r in df.select(tx.category_complexity("c").alias("x")).collect()] == [
        "low", "high", "medium", None, None, None, None]
