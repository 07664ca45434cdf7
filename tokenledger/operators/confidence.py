"""How sure the savings of advised model swaps are."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.functions.values import clean_double
from tokenledger.operators.advisor import scored_successes
from tokenledger.operators.lookup import catalog_labels

#: Redraws per category and model. Percentiles of 2,001 redraws vary by about a fortieth of the range between them.
REDRAWS = 2001
#: Costs within this share of each other are redrawn together, at their mean.
BIN_WIDTH = 0.02
# Keeps the bins of tiny costs above 0, so that a bin's sign is the cost's.
_OFFSET = 1_000_000


def cost_bins(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per category and model, how many scored successes cost about the same: ``bin``, ``n`` and their exact ``total``.

    The number of bins depends on the range of costs and not on the number of requests.
    """
    cost = clean_double("data_cost")
    rows = scored_successes(raw).filter(F.col("data_prompt_id").isNotNull() & F.col("data_model").isNotNull() & cost.isNotNull())
    size = F.floor(F.log(F.abs("data_cost")) / F.lit(math.log1p(BIN_WIDTH))) + _OFFSET
    rows = rows.select(F.col("data_prompt_id").alias("_prompt_id"), F.col("data_model").alias("model"), F.col("data_cost").cast("decimal(28,12)").alias("_cost"),
                       F.when(F.col("data_cost") == 0, 0).otherwise(size * F.signum("data_cost")).cast("long").alias("bin"))
    partial = rows.groupBy("_prompt_id", "model", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("_cost").alias("total"))
    labelled = partial.join(catalog_labels(catalog), "_prompt_id").filter(F.col("_label").isNotNull())
    return labelled.groupBy(F.col("_label").alias("category"), "model", "bin").agg(F.sum("n").alias("n"), F.sum("total").cast("double").alias("total"))


def redrawn_means(bins: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Mean costs of each category and model had its requests been drawn anew, with replacement, ``redraws`` times.

    Random numbers depend on the category's and the model's name alone, and bins are taken in order, so equal
    input gives equal means. A group has as many rows as bins, whatever its number of requests.
    """

    def draw(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("bin")
        n, total = (group.column(c).to_numpy() for c in ("n", "total"))
        names = "\0".join(k.as_py() for k in key)
        times = np.random.default_rng(zlib.crc32(names.encode())).multinomial(n.sum(), n / n.sum(), redraws)
        means = times @ (total / n) / n.sum()
        return pa.table([[key[0].as_py()], [key[1].as_py()], [means]], ["category", "model", "means"])

    return bins.groupBy("category", "model").applyInArrow(draw, "category string, model string, means array<double>")


def swap_advice_confidence(opportunities: DataFrame, stats: DataFrame, means: DataFrame) -> DataFrame:
    """Advised swaps with the 5th and 95th percentile of their savings over all redraws of both models' requests.

    ``stats`` are the category and model statistics behind ``opportunities``, ``means`` the redrawn means.
    """
    counts = stats.select("category", F.col("model").alias("recommended_model"), F.col("cost_count").alias("recommended_requests"))
    side = lambda name: means.select("category", F.col("model").alias(f"{name}_model"), F.col("means").alias(f"_{name}"))
    pairs = (opportunities.join(counts, ["category", "recommended_model"])
             .join(side("current"), ["category", "current_model"]).join(side("recommended"), ["category", "recommended_model"]))
    savings = F.sort_array(F.zip_with("_current", "_recommended", lambda a, b: F.col("affected_requests") * (a - b)))
    pairs = pairs.withColumn("_savings", savings)
    at = lambda share: F.get("_savings", F.floor((F.size("_savings") - 1) * F.lit(share)).cast("int"))
    return pairs.select("category", "current_model", "recommended_model", "affected_requests", "recommended_requests", "potential_savings",
                        at(0.05).alias("savings_low"), at(0.95).alias("savings_high"))
