"""Validation and profiling of logs and the prompt pool.

Each profile is one pass with partial aggregation. Distributions over
several dimensions unpivot first, so one scan feeds one grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import parse_request_time, seconds_between, time_form, utc_date
from tokenledger.functions.values import clean_double, is_missing, safe_div, sum_or_zero
from tokenledger.operators.lookup import catalog_labels, with_catalog_label
from tokenledger.operators.percentiles import exact_percentiles

LATE_AFTER_SECONDS = 3600


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Row count, first and last readable request time, total cost and the sorted distinct models."""
    ts = parse_request_time("data_timestamp")
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        sum_or_zero(clean_double("data_cost")).alias("total_cost"),
        F.sort_array(F.collect_set("data_model")).alias("models"))


def dataset_summary(raw: DataFrame, user: str = "data_user_id", model: str = "data_model",
                    cost: str = "data_cost", ts=None) -> DataFrame:
    """Record count, distinct users and models, time range, total and mean cost; rejects nothing."""
    ts = ts if ts is not None else parse_request_time("data_timestamp")
    c = clean_double(cost)
    return raw.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct(user).alias("unique_users"), F.countDistinct(model).alias("unique_models"),
        F.min(ts).alias("date_min"), F.max(ts).alias("date_max"),
        sum_or_zero(c).alias("total_cost"), F.avg(c).alias("avg_cost_per_request"))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN in a floating column) per column, zeros included.

    One aggregate counts every column, then a stack turns the row into one row per column.
    """
    floating = (T.DoubleType, T.FloatType)
    counts = df.agg(*[
        F.count_if(is_missing(F.col(f"`{f.name}`"), isinstance(f.dataType, floating))).alias(f"c{i}")
        for i, f in enumerate(df.schema.fields)])
    pairs = ", ".join(f"'{f.name}', c{i}" for i, f in enumerate(df.schema.fields))
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, missing_count)").select(
        "column_name", F.col("missing_count").cast("long"))


def _ranked(counts: DataFrame, count_col: str) -> DataFrame:
    w = Window.partitionBy("dimension").orderBy(F.col(count_col).desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def value_distributions(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Frequencies of model, status and catalog category values, most frequent first, ranked."""
    stacked = (raw.select(F.stack(F.lit(2), F.lit("model"), F.col("data_model"),
                                  F.lit("status"), F.col("data_status")).alias("dimension", "value"))
               .filter(F.col("value").isNotNull())
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("request_count")))
    per_prompt = (raw.filter(F.col("data_prompt_id").isNotNull())
                  .groupBy(F.col("data_prompt_id").alias("_prompt_id")).agg(F.count(F.lit(1)).alias("_n")))
    categories = (per_prompt.join(catalog_labels(catalog), "_prompt_id").filter(F.col("_label").isNotNull())
                  .groupBy(F.lit("category").alias("dimension"), F.col("_label").alias("value"))
                  .agg(F.sum("_n").cast("long").alias("request_count")))
    return _ranked(stacked.unionByName(categories), "request_count")


def prompt_pool_profile(catalog: DataFrame) -> DataFrame:
    """Frequencies of category, complexity and source values in the prompt pool, ranked."""
    stacked = (catalog.select(F.stack(F.lit(3), F.lit("category"), F.col("query_category"),
                                      F.lit("complexity"), F.col("complexity"),
                                      F.lit("source"), F.col("source")).alias("dimension", "value"))
               .filter(F.col("value").isNotNull())
               .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("prompt_count")))
    return _ranked(stacked, "prompt_count")


def timestamp_format_profile(raw: DataFrame) -> DataFrame:
    return raw.groupBy(time_form("data_timestamp").alias("form")).agg(F.count(F.lit(1)).alias("row_count"))


def late_arrival_profile(raw: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC event date: rows, rows arriving more than an hour late, the worst lag, early rows."""
    ts = parse_request_time("data_timestamp")
    rows = raw.select(ts.alias("ts"), "ingested_at").filter(F.col("ts").isNotNull())
    lag = seconds_between("ingested_at", "ts")
    return (rows.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(lag > F.lit(float(late_after))).alias("late_count"),
        F.max(lag).alias("max_lag_seconds"), F.count_if(lag < 0).alias("early_count")))


def model_name_variants(raw: DataFrame) -> DataFrame:
    """Raw model spellings grouped by their lower-cased, stripped form."""
    rows = raw.filter(F.col("data_model").isNotNull())
    return rows.groupBy(F.lower(tx.strip_space("data_model")).alias("normalized_model")).agg(
        F.sort_array(F.collect_set("data_model")).alias("spellings"),
        F.count(F.lit(1)).alias("row_count")).select(
        "normalized_model", "spellings", F.size("spellings").cast("int").alias("spelling_count"), "row_count")


def error_rate_by_model(raw: DataFrame) -> DataFrame:
    status = F.col("data_status")
    counts = raw.filter(F.col("data_model").isNotNull()).groupBy(F.col("data_model").alias("model")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(status == "success").alias("successes"),
        F.count_if(status.isNotNull() & (status != "success")).alias("failures"),
        F.count_if(status.isNull()).alias("unknown"))
    return counts.withColumn("failure_rate", safe_div(F.col("failures").cast("double"),
                                                      F.col("successes") + F.col("failures")))


def latency_percentiles_by_model(raw: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 latency of successful requests per model, interpolated."""
    rows = raw.filter((F.col("data_status") == "success") & F.col("data_latency_ms").isNotNull()
                      & F.col("data_model").isNotNull()).select(
        F.col("data_model").alias("model"), F.col("data_latency_ms").alias("latency"))
    return exact_percentiles(rows, "latency", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, ["model"])


def prompt_reuse_cost(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued prompt in use: requests, distinct users and total cost.

    Reducing to (prompt, user) first makes the distinct-user count a plain
    count and keeps a hot prompt to one row per user before the join.
    """
    per_user = (raw.filter(F.col("data_prompt_id").isNotNull())
                .groupBy(F.col("data_prompt_id").alias("_prompt_id"), F.col("data_user_id").alias("_user"))
                .agg(F.count(F.lit(1)).alias("_n"), F.sum(clean_double("data_cost")).alias("_cost")))
    per_prompt = per_user.groupBy("_prompt_id").agg(
        F.sum("_n").cast("long").alias("request_count"), F.count("_user").alias("distinct_users"),
        F.coalesce(F.sum("_cost"), F.lit(0.0)).alias("total_cost"))
    return per_prompt.join(catalog_labels(catalog), "_prompt_id").select(
        F.col("_prompt_id").alias("prompt_id"), F.col("_label").alias("query_category"),
        "request_count", "distinct_users", "total_cost")


def prompt_features(catalog: DataFrame) -> DataFrame:
    return catalog.select("prompt_id", tx.prompt_features("query_text").alias("f")).select("prompt_id", "f.*")


def classify_prompts(catalog: DataFrame) -> DataFrame:
    return catalog.select("prompt_id", tx.classify_category("query_text").alias("category"))


def category_complexity(catalog: DataFrame) -> DataFrame:
    return catalog.select("prompt_id", "query_category",
                          tx.category_complexity("query_category").alias("category_complexity"))


def prompt_feature_profile(catalog: DataFrame) -> DataFrame:
    feats = (catalog.filter(F.col("query_text").isNotNull())
             .select(tx.prompt_features("query_text").alias("f")).select("f.*"))
    return feats.groupBy("category").agg(
        F.count(F.lit(1)).alias("prompt_count"), F.avg("token_count").alias("avg_token_count"),
        F.avg("char_count").alias("avg_char_count"), F.avg(F.col("has_code_block").cast("double")).alias("code_share"),
        F.avg(F.col("has_url").cast("double")).alias("url_share"),
        F.avg("question_words").alias("avg_question_words"))


def category_label_agreement(catalog: DataFrame) -> DataFrame:
    rows = catalog.filter(F.col("query_text").isNotNull() & F.col("query_category").isNotNull())
    return (rows.groupBy(F.col("query_category").alias("label"),
                         tx.classify_category("query_text").alias("rule_category"))
            .agg(F.count(F.lit(1)).alias("prompt_count"))
            .withColumn("agrees", F.col("label") == F.col("rule_category")))


def catalog_duplicate_texts(catalog: DataFrame) -> DataFrame:
    """Texts catalogued under two or more prompt ids, compared exactly."""
    rows = catalog.filter(F.col("query_text").isNotNull() & ~tx.is_blank("query_text"))
    return (rows.groupBy("query_text").agg(
        F.count(F.lit(1)).alias("prompt_count"), F.sort_array(F.collect_list("prompt_id")).alias("prompt_ids"),
        F.sort_array(F.collect_set("query_category")).alias("labels"))
        .filter(F.col("prompt_count") >= 2))


def preview_logs(raw: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """The n earliest readable requests by (time, request id, arrival), with their catalog label.

    The top-n is taken before the catalog lookup, so only n rows are joined.
    """
    rows = raw.select(parse_request_time("data_timestamp").alias("ts"), "data_request_id", "ingested_at",
                      F.col("data_user_id").alias("user_id"), F.col("data_model").alias("model"),
                      "data_prompt_id", F.col("data_cost").alias("cost"),
                      F.col("data_quality_score").alias("quality_score")).filter(F.col("ts").isNotNull())
    w = Window.orderBy("ts", "data_request_id", "ingested_at")
    first = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    labelled = with_catalog_label(first, catalog, spread_by=["rank"])
    return labelled.select("rank", "ts", "user_id", "model", "query_category", "cost", "quality_score")


def preview_prompts(catalog: DataFrame, n: int = 5) -> DataFrame:
    """The n prompts with the smallest ids, as stored, numbered from 1."""
    ranked = catalog.withColumn("rank", F.row_number().over(Window.orderBy("prompt_id")))
    return ranked.filter(F.col("rank") <= n).select("rank", "prompt_id", "query_category", "query_text")
