"""Model substitution advice: which cheaper model of similar quality could serve a category.

The population is the scored successes: status exactly ``success`` and a
quality rating that is neither NULL nor NaN. Statistics are built from
mergeable partial sums, so raw rows can be reduced per prompt id before the
catalog join and rolled up per category afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tokenledger import schemas
from tokenledger.functions.timestamps import parse_request_time
from tokenledger.functions.values import clean_double, safe_div, total_tokens
from tokenledger.operators.lookup import catalog_labels, join_checked

# Substitution thresholds: the current model must cost more than this many
# dollars per request above the recommended one, and their mean quality must
# differ by less than the quality tolerance (both strict, on unrounded doubles).
MIN_COST_GAP = 0.005
QUALITY_TOLERANCE = 0.3

# First instant of the requests that advice is tested on.
BACKTEST_CUTOFF = "2026-03-07T00:00:00Z"

# Column names of a log view; raw gateway rows use the data_ names.
RAW_NAMES = {"status": "data_status", "quality": "data_quality_score", "cost": "data_cost",
             "latency": "data_latency_ms", "model": "data_model"}
LOG_NAMES = {"status": "status", "quality": "quality_score", "cost": "cost",
             "latency": "latency_ms", "model": "model"}


def scored_successes(df: DataFrame, status: str = "data_status", quality: str = "data_quality_score") -> DataFrame:
    """Rows whose status is exactly 'success' with a rating that is neither NULL nor NaN."""
    q = F.col(quality)
    return df.filter((F.col(status) == "success") & q.isNotNull() & ~F.isnan(q))


def _partials(df: DataFrame, keys: list, names: dict) -> DataFrame:
    cost, lat = clean_double(names["cost"]), F.col(names["latency"])
    return df.groupBy(*keys).agg(
        F.sum(cost).alias("_cost_sum"), F.count(cost).alias("_cost_n"),
        F.sum(names["quality"]).alias("_q_sum"), F.count(names["quality"]).alias("_q_n"),
        F.sum(lat).alias("_lat_sum"), F.count(lat).alias("_lat_n"))


def finish_stats(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Roll partial sums up to ``keys`` and derive cost, quality and latency means."""
    rolled = partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in
                                           ["_cost_sum", "_cost_n", "_q_sum", "_q_n", "_lat_sum", "_lat_n"]])
    return rolled.select(
        *keys,
        safe_div("_cost_sum", "_cost_n").alias("cost_mean"),
        F.coalesce(F.col("_cost_sum"), F.lit(0.0)).alias("cost_sum"),
        F.col("_cost_n").cast("long").alias("cost_count"),
        safe_div("_q_sum", "_q_n").alias("quality_score_mean"),
        safe_div(F.col("_lat_sum").cast("double"), "_lat_n").alias("latency_ms_mean"))


def category_model_partials(raw: DataFrame, catalog: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Partial sums for :func:`finish_stats` with their ``category`` and ``model``, possibly several rows for each.

    Scored successes are reduced to partial sums per (prompt id, model) before
    the join with the catalog, so the join's input grows with the number of
    prompts in use, not with the number of requests.
    """
    rows = scored_successes(raw).filter(F.col("data_prompt_id").isNotNull() & F.col("data_model").isNotNull())
    partials = _partials(rows, [*by, F.col("data_prompt_id").alias("_prompt_id"),
                                F.col("data_model").alias("model")], RAW_NAMES)
    return (partials.join(catalog_labels(catalog), "_prompt_id")
            .filter(F.col("_label").isNotNull()).withColumnRenamed("_label", "category").drop("_prompt_id"))


def category_model_stats(raw: DataFrame, catalog: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per catalog category and model: cost mean/sum/count, quality mean and latency mean.

    Requests without a model belong to no group, so no advice rests on them. ``by`` names further columns of
    ``raw`` to group by, which come first in the result.
    """
    return finish_stats(category_model_partials(raw, catalog, by), [*by, "category", "model"])


def category_model_stats_of_log(log: DataFrame) -> DataFrame:
    """The same statistics from a request log that carries ``query_category``."""
    rows = scored_successes(log, "status", "quality_score").filter(F.col("query_category").isNotNull() & F.col("model").isNotNull())
    partials = _partials(rows, [F.col("query_category").alias("category"), F.col("model")], LOG_NAMES)
    return finish_stats(partials, ["category", "model"])


def model_stats(df: DataFrame, names: dict | None = None, tokens=None) -> DataFrame:
    """Per model over scored successes: cost, quality (mean, sample sd), latency (mean, sd), tokens."""
    names = names or RAW_NAMES
    tokens = tokens if tokens is not None else total_tokens("data_input_tokens", "data_output_tokens")
    rows = scored_successes(df, names["status"], names["quality"]).filter(F.col(names["model"]).isNotNull())
    cost, lat = clean_double(names["cost"]), F.col(names["latency"])
    return rows.groupBy(F.col(names["model"]).alias("model")).agg(
        F.avg(cost).alias("cost_mean"), F.coalesce(F.sum(cost), F.lit(0.0)).alias("cost_sum"),
        F.count(cost).alias("cost_count"),
        F.avg(names["quality"]).alias("quality_score_mean"), F.stddev_samp(names["quality"]).alias("quality_score_std"),
        F.avg(lat).cast("double").alias("latency_ms_mean"), F.stddev_samp(lat).alias("latency_ms_std"),
        F.avg(tokens).alias("total_tokens_mean"))


def _scores(df: DataFrame, baseline: str) -> DataFrame:
    speed = safe_div(baseline, "latency_ms_mean")
    return (df.withColumn("quality_per_dollar", safe_div("quality_score_mean", "cost_mean"))
            .withColumn("speed_factor", speed)
            .withColumn("value_score", safe_div(F.col("quality_score_mean") * F.col("speed_factor"), "cost_mean")))


def model_efficiency(stats: DataFrame) -> DataFrame:
    """Quality per dollar, speed factor and value score per model, ranked by value score.

    The speed baseline is the plain mean of the per-model latency means. The
    input has one row per model, so both the baseline and the rank are windows
    over that small table, computed in one pass over it.
    """
    with_base = stats.withColumn("_baseline", F.avg("latency_ms_mean").over(Window.partitionBy()))
    scored = _scores(with_base, "_baseline")
    w = Window.orderBy(F.col("value_score").desc_nulls_last(), F.col("model").asc())
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "rank", "model", "cost_mean", "cost_sum", "cost_count", "quality_score_mean", "quality_score_std",
        "latency_ms_mean", "latency_ms_std", "total_tokens_mean", "quality_per_dollar", "speed_factor",
        "value_score")


def model_efficiency_by_category(cat_stats: DataFrame) -> DataFrame:
    """The efficiency scores computed within each category, ranked within it."""
    per_cat = Window.partitionBy("category")
    with_base = cat_stats.withColumn("_baseline", F.avg("latency_ms_mean").over(per_cat))
    scored = _scores(with_base, "_baseline")
    w = Window.partitionBy("category").orderBy(F.col("value_score").desc_nulls_last(), F.col("model").asc())
    return scored.withColumn("rank", F.row_number().over(w)).select(
        "category", "model", "cost_mean", "quality_score_mean", "latency_ms_mean", "quality_per_dollar",
        "speed_factor", "value_score", "rank")


def swap_opportunities(cat_stats: DataFrame, min_cost_gap: float = MIN_COST_GAP,
                       quality_tolerance: float = QUALITY_TOLERANCE) -> DataFrame:
    """Every ordered (current, recommended) pair in a category with a cheaper, similar model.

    An equi-join on category with two residual conditions; a pair is formed
    only when both means are present. Sorted by potential savings, descending.
    """
    cur = cat_stats.alias("cur")
    rec = cat_stats.alias("rec")
    cond = ((F.col("cur.category") == F.col("rec.category"))
            & ((F.col("cur.cost_mean") - F.col("rec.cost_mean")) > F.lit(float(min_cost_gap)))
            & (F.abs(F.col("cur.quality_score_mean") - F.col("rec.quality_score_mean"))
               < F.lit(float(quality_tolerance))))
    pairs = cur.join(rec, cond, "inner").select(
        F.col("cur.category").alias("category"),
        F.col("cur.model").alias("current_model"),
        F.col("rec.model").alias("recommended_model"),
        F.col("cur.cost_mean").alias("current_cost"),
        F.col("rec.cost_mean").alias("recommended_cost"),
        ((F.col("cur.cost_mean") - F.col("rec.cost_mean")) / F.col("cur.cost_mean") * F.lit(100.0))
        .alias("cost_reduction_pct"),
        F.col("cur.quality_score_mean").alias("current_quality"),
        F.col("rec.quality_score_mean").alias("recommended_quality"),
        (F.col("rec.quality_score_mean") - F.col("cur.quality_score_mean")).alias("quality_impact"),
        F.col("cur.cost_count").cast("long").alias("affected_requests"),
        (F.col("cur.cost_sum") - F.col("rec.cost_mean") * F.col("cur.cost_count")).alias("potential_savings"),
    )
    return pairs.select(*[F.col(f.name).cast(f.dataType) for f in schemas.OPPORTUNITY.fields])


def best_swap_per_model(opps: DataFrame) -> DataFrame:
    """The largest-savings substitution per (category, current model), ties by recommended model."""
    w = Window.partitionBy("category", "current_model").orderBy(
        F.col("potential_savings").desc(), F.col("recommended_model").asc())
    return opps.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def _best_per_current(opps: DataFrame) -> DataFrame:
    return opps.groupBy("category", "current_model").agg(
        F.max("potential_savings").alias("_best"), F.count(F.lit(1)).alias("_n"),
        F.sum("potential_savings").alias("_sum"), F.max("cost_reduction_pct").alias("_max_pct"))


def savings_summary(opps: DataFrame, total_cost: DataFrame) -> DataFrame:
    """One row: opportunity count, summed savings, savings as a percent of spend, best-swap savings.

    ``total_cost`` is a one-row frame with column ``total_cost``. Summed
    savings count a model with two substitutes twice, so the rate may exceed 100.
    """
    per_current = _best_per_current(opps)
    figures = per_current.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("opportunity_count"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("total_savings"),
        F.coalesce(F.sum("_best"), F.lit(0.0)).alias("best_swap_savings"))
    return figures.crossJoin(total_cost).select(
        "opportunity_count", "total_savings",
        (safe_div("total_savings", "total_cost") * F.lit(100.0)).alias("savings_rate_pct"),
        "best_swap_savings")


def category_savings_summary(opps: DataFrame) -> DataFrame:
    per_current = _best_per_current(opps)
    return per_current.groupBy("category").agg(
        F.sum("_n").cast("long").alias("opportunity_count"),
        F.sum("_sum").alias("total_savings"),
        F.sum("_best").alias("best_swap_savings"),
        F.max("_max_pct").alias("max_cost_reduction_pct"))


def top_opportunities(opps: DataFrame, k: int = 5) -> DataFrame:
    """The k largest savings, ties by category, current and recommended model, numbered from 1."""
    w = Window.orderBy(F.col("potential_savings").desc(), "category", "current_model", "recommended_model")
    return (opps.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", *schemas.OPPORTUNITY_COLUMNS))


def swap_target_closure(cat_stats: DataFrame, best: DataFrame) -> DataFrame:
    """Follow best substitutions until none remains: final model and hop count per start.

    Each hop lowers the cost mean by more than the minimum gap, so chains end.
    The frontier (rows still moving) shrinks every round and is checkpointed,
    which keeps each round's plan short; the loop runs one small job per hop.
    """
    costs = cat_stats.select("category", "model", "cost_mean")
    edges = best.select("category", F.col("current_model").alias("model"),
                        F.col("recommended_model").alias("_next"))
    frontier = costs.select("category", F.col("model").alias("start_model"), "model",
                            F.lit(0).alias("hops"))
    finished = []
    while True:
        joined = frontier.join(edges, (frontier["category"] == edges["category"])
                               & frontier["model"].eqNullSafe(edges["model"]), "left")
        step = joined.select(frontier["category"], "start_model", frontier["model"], "hops", "_next").checkpoint()
        finished.append(step.filter(F.col("_next").isNull()).drop("_next"))
        frontier = step.filter(F.col("_next").isNotNull()).select(
            "category", "start_model", F.col("_next").alias("model"), (F.col("hops") + 1).alias("hops"))
        if frontier.isEmpty():
            break
    done = finished[0]
    for part in finished[1:]:
        done = done.unionByName(part)
    done = done.withColumnRenamed("model", "final_model")
    start = costs.select(F.col("category").alias("_c1"), F.col("model").alias("_m1"),
                         F.col("cost_mean").alias("start_cost_mean"))
    final = costs.select(F.col("category").alias("_c2"), F.col("model").alias("_m2"),
                         F.col("cost_mean").alias("final_cost_mean"))
    out = (done.join(start, (done["category"] == start["_c1"]) & done["start_model"].eqNullSafe(start["_m1"]), "left")
           .join(final, (done["category"] == final["_c2"]) & done["final_model"].eqNullSafe(final["_m2"]), "left"))
    return out.select("category", "start_model", "final_model", F.col("hops").cast("int"),
                      "start_cost_mean", "final_cost_mean")


def user_savings_potential(raw: DataFrame, catalog: DataFrame, best: DataFrame) -> DataFrame:
    """Per user, what moving each request to its (category, model)'s best substitute would save.

    Rows are reduced to (user, prompt id, model) partial sums first, labelled
    through the catalog on prompt id, then matched to the best-swap table on
    (category, model). That table has at most one row per category and model;
    it is broadcast once its row count is checked.
    """
    c = clean_double("data_cost")
    rows = raw.filter(F.col("data_user_id").isNotNull() & c.isNotNull() & F.col("data_prompt_id").isNotNull())
    partial = rows.groupBy(F.col("data_user_id").alias("user_id"), F.col("data_prompt_id").alias("_prompt_id"),
                           F.col("data_model").alias("current_model")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("data_cost").alias("_cost"))
    labelled = partial.join(catalog_labels(catalog), "_prompt_id").withColumnRenamed("_label", "category")
    targets = best.select("category", "current_model", "recommended_cost")
    affected = join_checked(labelled, targets, ["category", "current_model"])
    return affected.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("affected_requests"),
        F.sum("_cost").alias("affected_cost"),
        F.sum(F.col("_cost") - F.col("_n") * F.col("recommended_cost")).alias("potential_savings"))


def swap_backtest(raw: DataFrame, catalog: DataFrame, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """What the swaps advised from requests before ``cutoff`` would have saved on the requests after it.

    ``outcome`` is ``held`` when the later requests alone give the same advice, ``broken`` when they do not,
    and ``unseen`` when either model has no later cost in the category. Requests without a readable time or
    a model take no part. Both periods are summed in one scan; only the statistics are compared.
    """
    ts = parse_request_time("data_timestamp")
    rows = raw.filter(ts.isNotNull() & F.col("data_model").isNotNull())
    later = ts >= F.lit(cutoff).cast("timestamp")
    stats = category_model_stats(rows.withColumn("_later", later), catalog, ("_later",)).checkpoint()
    train, test = stats.filter(~F.col("_later")).drop("_later"), stats.filter("_later").drop("_later")
    pair = ["category", "current_model", "recommended_model"]
    current = test.select("category", F.col("model").alias("current_model"), F.col("cost_count").alias("_n"),
                          F.col("cost_sum").alias("_sum"), F.col("cost_mean").alias("_mean"))
    recommended = test.select("category", F.col("model").alias("recommended_model"), F.col("cost_mean").alias("_other"))
    again = swap_opportunities(test).select(*pair, F.lit(True).alias("_again"))
    joined = (swap_opportunities(train).join(current, ["category", "current_model"], "left")
              .join(recommended, ["category", "recommended_model"], "left").join(again, pair, "left"))
    savings = F.when(F.col("_mean").isNotNull(), F.col("_sum") - F.col("_other") * F.col("_n"))
    return joined.select(
        *pair, F.col("potential_savings").alias("expected_savings"), F.coalesce("_n", F.lit(0)).alias("later_requests"),
        savings.alias("later_savings"),
        F.when(savings.isNull(), "unseen").when(F.col("_again"), "held").otherwise("broken").alias("outcome"))
