"""Spend breakdowns: totals, means and counts of cost by model, category, user, hour and more.

Every breakdown is one grouped aggregate over the raw log. Sums, counts and
means combine map-side (partial aggregation), so a key holding a third of all
rows, such as a busy service account, costs one shuffled row per task.
Cost is taken with NaN as NULL, so both are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import parse_request_time, utc_date, utc_hour
from tokenledger.functions.values import clean_double, safe_div, sum_or_zero, total_tokens
from tokenledger.operators.lookup import catalog_labels, with_catalog_label
from tokenledger.operators.percentiles import exact_percentiles

COST = "data_cost"


def spend_columns(cost: str = COST) -> list:
    """total_cost (0 if none), avg_cost (NULL if none) and request_count (costed values)."""
    c = clean_double(cost)
    return [F.coalesce(F.sum(c), F.lit(0.0)).alias("total_cost"), F.avg(c).alias("avg_cost"),
            F.count(c).alias("request_count")]


def cost_by_model(raw: DataFrame, model: str = "data_model", cost: str = COST) -> DataFrame:
    return (raw.filter(F.col(model).isNotNull()).groupBy(F.col(model).alias("model"))
            .agg(*spend_columns(cost)))


def cost_by_user(raw: DataFrame, user: str = "data_user_id", cost: str = COST) -> DataFrame:
    return (raw.filter(F.col(user).isNotNull()).groupBy(F.col(user).alias("user_id"))
            .agg(*spend_columns(cost)))


def category_sums(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum and count of cost per catalog label (``category``), without the means that cannot be added up.

    Rows are first reduced to one partial sum per prompt id, so the join with
    the catalog handles one row per used prompt rather than one per request.
    """
    c = clean_double(COST)
    per_prompt = (raw.filter(F.col("data_prompt_id").isNotNull())
                  .groupBy(F.col("data_prompt_id").alias("_prompt_id"))
                  .agg(F.sum(c).alias("_sum"), F.count(c).alias("_count")))
    labelled = per_prompt.join(catalog_labels(catalog), "_prompt_id").filter(F.col("_label").isNotNull())
    return labelled.groupBy(F.col("_label").alias("category")).agg(F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count"))


def finish_category_sums(sums: DataFrame) -> DataFrame:
    """Total, mean and count of cost from :func:`category_sums`."""
    return sums.select("category", F.coalesce("_sum", F.lit(0.0)).alias("total_cost"),
                       safe_div("_sum", "_count").alias("avg_cost"), F.col("_count").alias("request_count"))


def cost_by_category(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Spend per catalog label of the row's prompt."""
    return finish_category_sums(category_sums(raw, catalog))


def cost_by_category_column(log: DataFrame, category: str = "query_category", cost: str = "cost") -> DataFrame:
    """Spend per category of a request log that already carries its category."""
    return (log.filter(F.col(category).isNotNull()).groupBy(F.col(category).alias("category"))
            .agg(*spend_columns(cost)))


def cost_metrics(raw: DataFrame, cost: str = COST, input_tokens: str = "data_input_tokens",
                 output_tokens: str = "data_output_tokens") -> DataFrame:
    """Headline figures over every row: total, mean, exact median and sample deviation of cost; tokens."""
    c = clean_double(cost)
    tokens = total_tokens(input_tokens, output_tokens)
    headline = raw.agg(
        F.coalesce(F.sum(c), F.lit(0.0)).alias("total_cost"),
        F.avg(c).alias("avg_cost_per_request"),
        F.stddev_samp(c).alias("cost_std"),
        F.coalesce(F.sum(tokens.cast("long")), F.lit(0)).cast("long").alias("total_tokens"),
        F.avg(tokens).alias("avg_tokens_per_request"))
    median = exact_percentiles(raw.select(c.alias("_cost")), "_cost", {"median_cost_per_request": 0.5})
    return headline.crossJoin(median.select("median_cost_per_request")).select(
        "total_cost", "avg_cost_per_request", "median_cost_per_request", "cost_std",
        "total_tokens", "avg_tokens_per_request")


def cost_share_by_model(raw: DataFrame) -> DataFrame:
    """Each model's percentage of total spend; NULL shares when the total is 0."""
    per_model = (raw.filter(F.col("data_model").isNotNull() & clean_double(COST).isNotNull())
                 .groupBy(F.col("data_model").alias("model")).agg(F.sum(COST).alias("total_cost")))
    # One row per model: the grand total is a window over that small table.
    grand = F.sum("total_cost").over(Window.partitionBy())
    return per_model.select("model", "total_cost", (safe_div("total_cost", grand) * F.lit(100.0)).alias("share_pct"))


def user_model_spend(raw: DataFrame) -> DataFrame:
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    return (raw.filter(F.col("data_user_id").isNotNull() & F.col("data_model").isNotNull())
            .groupBy(F.col("data_user_id").alias("user_id"), F.col("data_model").alias("model"))
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero(clean_double(COST)).alias("total_cost"),
                 F.coalesce(F.sum(tokens.cast("long")), F.lit(0)).cast("long").alias("total_tokens")))


def top_users_by_cost(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest spenders, ties by user id; the group limit runs before the final sort."""
    per_user = (raw.filter(F.col("data_user_id").isNotNull())
                .groupBy(F.col("data_user_id").alias("user_id"))
                .agg(sum_or_zero(clean_double(COST)).alias("total_cost"), F.count(F.lit(1)).alias("row_count")))
    w = Window.orderBy(F.col("total_cost").desc(), F.col("user_id").asc())
    return (per_user.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("rank", "user_id", "total_cost", "row_count"))


def hourly_spend_by_model(raw: DataFrame) -> DataFrame:
    ts = parse_request_time("data_timestamp")
    return (raw.select(utc_hour(ts).alias("hour_start"), F.col("data_model").alias("model"),
                       clean_double(COST).alias("_cost"))
            .filter(F.col("hour_start").isNotNull() & F.col("model").isNotNull())
            .groupBy("hour_start", "model")
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("_cost").alias("total_cost")))


def complexity_cost_by_model(raw: DataFrame) -> DataFrame:
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    return (raw.filter(F.col("data_model").isNotNull() & tokens.isNotNull())
            .groupBy(F.col("data_model").alias("model"), tx.token_complexity(tokens).alias("complexity"))
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero(clean_double(COST)).alias("total_cost"),
                 F.avg(clean_double(COST)).alias("avg_cost")))


def classified_cost_by_category(raw: DataFrame) -> DataFrame:
    """Spend per keyword-rule category of the prompt text each request sent.

    Classification runs in place inside the scan's codegen stage; only nine
    partial aggregates per task are shuffled.
    """
    return (raw.filter(F.col("data_query_text").isNotNull())
            .groupBy(tx.classify_category("data_query_text").alias("category"))
            .agg(*spend_columns(), F.count(F.lit(1)).alias("row_count")))


def code_prompt_cost_share(raw: DataFrame) -> DataFrame:
    per_flag = (raw.filter(F.col("data_query_text").isNotNull())
                .groupBy(tx.has_code_block("data_query_text").alias("has_code_block"))
                .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero(clean_double(COST)).alias("total_cost"),
                     F.avg(clean_double(COST)).alias("avg_cost")))
    grand = F.sum("total_cost").over(Window.partitionBy())
    return per_flag.select("has_code_block", "row_count", "total_cost", "avg_cost",
                           (safe_div("total_cost", grand) * F.lit(100.0)).alias("cost_share_pct"))


def daily_spend_by_user(raw: DataFrame) -> DataFrame:
    """Per user and UTC day of request time: requests, spend and tokens, the input to budget alerts."""
    ts = parse_request_time("data_timestamp")
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    rows = raw.select(F.col("data_user_id").alias("user_id"), utc_date(ts).alias("event_date"),
                      clean_double(COST).alias("_cost"), tokens.cast("long").alias("_tokens"))
    return (rows.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
            .groupBy("user_id", "event_date")
            .agg(F.count(F.lit(1)).alias("row_count"), sum_or_zero("_cost").alias("total_cost"),
                 F.coalesce(F.sum("_tokens"), F.lit(0)).cast("long").alias("total_tokens")))


def model_alias_rollup(raw: DataFrame) -> DataFrame:
    """Spend, volume, success rate and mean rating per model name with spellings merged.

    Names are lower-cased and stripped of surrounding white space, so
    'GPT-4O-MINI' and 'gpt-4o-mini ' roll up together.
    """
    q = F.col("data_quality_score")
    rated = (F.col("data_status") == "success") & q.isNotNull() & ~F.isnan(q)
    rows = raw.filter(F.col("data_model").isNotNull())
    return rows.groupBy(F.lower(tx.strip_space("data_model")).alias("normalized_model")).agg(
        F.countDistinct("data_model").cast("int").alias("spelling_count"),
        F.count(F.lit(1)).alias("row_count"),
        sum_or_zero(clean_double(COST)).alias("total_cost"),
        F.avg(clean_double(COST)).alias("avg_cost"),
        safe_div(F.count_if(F.col("data_status") == "success").cast("double"),
                 F.count("data_status")).alias("success_rate"),
        F.avg(F.when(rated, q)).alias("quality_score_mean"))


# Optional dimensions of a cost breakdown and the log columns that hold them.
BREAKDOWNS = {"model": "model", "category": "query_category", "user": "user_id"}


def cost_breakdowns(log: DataFrame) -> DataFrame:
    """Spend per value of every dimension whose column ``log`` has; the other dimensions are left out.

    All dimensions are summed in one pass. A log with none of the columns gives no rows.
    """
    present = [F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("value"))
               for name, column in BREAKDOWNS.items() if column in log.columns]
    keys = F.array(*present).cast("array<struct<dimension:string,value:string>>")
    return (log.select(F.explode(keys).alias("_key"), "cost").select("_key.*", "cost")
            .filter(F.col("value").isNotNull()).groupBy("dimension", "value").agg(*spend_columns("cost")))


def token_totals(log: DataFrame) -> DataFrame:
    """One row: total tokens and mean tokens per request, both 0 when ``log`` has no ``total_tokens`` column."""
    tokens = F.col("total_tokens").cast("long") if "total_tokens" in log.columns else F.lit(0).cast("long")
    return log.agg(F.coalesce(F.sum(tokens), F.lit(0)).alias("total_tokens"),
                   F.coalesce(F.avg(tokens), F.lit(0.0)).alias("avg_tokens_per_request"))


def spend_cube(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Spend by model, category and user, with all subtotals and the grand total.

    ``by_model``, ``by_category`` and ``by_user`` tell which columns a row is broken down by, so a missing value stays
    apart from a subtotal. Requests are summed per prompt, model and user before they meet the catalog and are cubed.
    """
    c, keys = clean_double(COST), ["model", "category", "user_id"]
    partial = raw.groupBy(F.col("data_prompt_id").alias("prompt_id"), F.col("data_model").alias("model"), F.col("data_user_id").alias("user_id")).agg(
        F.sum(c).alias("_sum"), F.count(c).alias("_n"))
    labelled = with_catalog_label(partial, catalog, "prompt_id", "category")
    cube = labelled.cube(*keys).agg(*[(F.grouping(k) == 0).alias(f"by_{k.removesuffix('_id')}") for k in keys], F.sum("_sum").alias("_sum"), F.sum("_n").alias("request_count"))
    return cube.select("by_model", "by_category", "by_user", *keys, F.coalesce("_sum", F.lit(0.0)).alias("total_cost"),
                       safe_div("_sum", "request_count").alias("avg_cost"), "request_count")
