"""Prompts of the real traffic: the pool of all texts, and the words that costly requests share."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.values import clean_double
from tokenledger.operators.dedupe import latest_per_request
from tokenledger.operators.lookup import join_checked

SUBMITTED = "user_submitted"


def prompt_pool(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every text that was catalogued or sent, once, with category, complexity, source and its number of requests.

    A text that is catalogued several times takes the values of its earliest entry, then of the smallest id. Missing
    categories come from the keyword rules, missing complexities from the category. Texts compare exactly; blank ones are left out.

    Entries and requests are stacked and grouped once, so a text that many requests send is summed before the shuffle.
    """
    entry = F.struct("created_at", "prompt_id", "query_category", "complexity", "source")
    listed = catalog.select("query_text", entry.alias("entry"), F.lit(0).cast("long").alias("requests"))
    sent = latest_per_request(raw.select("data_request_id", "ingested_at", "data_query_text")).select(
        F.col("data_query_text").alias("query_text"), F.lit(1).cast("long").alias("requests"))
    texts = listed.unionByName(sent, allowMissingColumns=True).filter(F.col("query_text").isNotNull() & ~tx.is_blank("query_text"))
    pool = texts.groupBy("query_text").agg(F.min("entry").alias("entry"), F.sum("requests").alias("request_count"))
    label = F.lower(tx.strip_space("entry.query_category"))
    pool = pool.withColumn("query_category", F.when(label != "", label).otherwise(tx.classify_category("query_text")))
    return pool.select(
        "query_text", "query_category", F.coalesce("entry.complexity", tx.category_complexity("query_category")).alias("complexity"),
        F.when(F.col("entry").isNull(), SUBMITTED).otherwise(F.col("entry.source")).alias("source"), "request_count")


def pool_profile(pool: DataFrame) -> DataFrame:
    """Prompts and requests per category, and the size of the whole pool in the row without a category."""
    return pool.rollup("query_category").agg(F.count(F.lit(1)).alias("prompt_count"), F.sum("request_count").alias("request_count"))


def phrase_sets(raw: DataFrame, min_cost: float = 0.01, one_in: int = 50, max_words: int = 3) -> DataFrame:
    """Sets of two to ``max_words`` words that at least one in ``one_in`` costly requests contains, with their numbers of requests.

    A request is costly above ``min_cost`` dollars. Words are runs of letters and digits of the lower-cased text, wherever they stand.

    Requests are first summed per text, and texts per set of their frequent words. Sets then grow by one word at a
    time, and only frequent sets grow, as no set is more frequent than its parts. There are at most ``one_in`` times
    as many frequent words as a costly prompt has on average.
    """
    costly = F.coalesce(clean_double("data_cost") > min_cost, F.lit(False))
    sent = latest_per_request(raw.select("data_request_id", "ingested_at", "data_query_text", "data_cost")).filter(F.col("data_query_text").isNotNull())
    texts = sent.groupBy("data_query_text").agg(F.count_if(costly).alias("costly_count"), F.count(F.lit(1)).alias("request_count"))
    found = F.array_distinct(F.regexp_extract_all(F.lower("data_query_text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    texts = texts.withColumn("found", found).checkpoint()
    total = texts.agg(F.sum("costly_count")).first()[0] or 0
    enough = (F.col("costly_count") > 0) & (F.col("costly_count") * one_in >= total)
    counts = [F.sum(c).alias(c) for c in ("costly_count", "request_count")]

    words = texts.withColumn("word", F.explode("found")).drop("found")
    frequent = words.filter("costly_count > 0").groupBy("word").agg(counts[0]).filter(enough).select("word").checkpoint()
    kept = join_checked(words, frequent, "word").groupBy("data_query_text").agg(
        F.sort_array(F.collect_list("word")).alias("rest"), *[F.first(c).alias(c) for c in ("costly_count", "request_count")])
    # A row stands for all requests with these frequent words: a set, and the words after its last that may join it.
    rows = kept.groupBy("rest").agg(*counts).withColumn("words", F.array().cast("array<string>")).checkpoint()
    result = None
    for size in range(1, max_words + 1):
        grown = rows.select("*", F.posexplode("rest").alias("at", "word"))
        rows = grown.select(F.concat("words", F.array("word")).alias("words"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"),
                            "costly_count", "request_count")
        if size > 1:
            sets = rows.groupBy("words").agg(*counts).filter(enough).checkpoint()
            result = sets if result is None else result.unionByName(sets)
            rows = join_checked(rows, sets.select("words"), "words", "left_semi") if size < max_words else rows
    return result
