"""Bounded-memory estimates: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
distinct counts its HyperLogLog++ (``approx_count_distinct``), heavy hitters its
frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tokenledger.functions.values import clean_double

# percentile_approx accuracy: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.01


def approx_cost_quantiles(raw: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = raw.filter(F.col("data_model").isNotNull() & clean_double("data_cost").isNotNull())
    sketch = F.percentile_approx("data_cost", list(qs), accuracy)
    agg = rows.groupBy(F.col("data_model").alias("model")).agg(
        F.count(F.lit(1)).alias("row_count"), sketch.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select("model", "row_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_median_cost(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    c = clean_double("data_cost")
    return raw.agg(F.count(c).alias("value_count"), F.percentile_approx(c, 0.5, accuracy).alias("median_cost"))


def approx_distinct_users_by_model(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = raw.filter(F.col("data_model").isNotNull() & F.col("data_user_id").isNotNull())
    return rows.groupBy(F.col("data_model").alias("model")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("data_user_id", rsd).cast("long").alias("users_estimate"))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Keys on more than ``share`` of non-null rows, with estimated counts.

    The sketch keeps ``tracked`` counters. Its estimates are never below the true count and exceed it by a few
    rows in ``tracked`` at most, so every key above the share is reported.
    """
    keys = df.select(F.col(key).cast("string").alias("key")).filter(F.col("key").isNotNull())
    top = min(tracked, 2 * math.ceil(1 / share))
    found = keys.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(key, {top}, {tracked})").alias("_top"))
    return (found.select("_n", F.explode("_top").alias("_t")).filter(F.col("_t.count") >= F.col("_n") * F.lit(float(share)))
            .select(F.col("_t.item").alias(key), F.col("_t.count").cast("long").alias("row_estimate")))
