"""Reports and rows that depend on how the log changed over time: versions, corrections and repeated prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import MICROS_PER_DAY, parse_request_time, utc_date
from tokenledger.functions.values import clean_double, sum_or_zero, total_tokens
from tokenledger.operators.dedupe import latest_per_request, merge_latest
from tokenledger.operators.ingest import with_contract_check
from tokenledger.operators.lookup import with_catalog_label


def spend_restatement(raw: DataFrame) -> DataFrame:
    """Per UTC date of request time: requests and cost as known when the date ended, and as known now.

    A version of a request counts from its arrival until the next version arrives, whatever date
    that one bears. Copies of a version count once. A version with an unreadable time belongs to no
    date, but ends the one before it. One window over the versions of each request serves both views.
    """
    rows = raw.select("data_request_id", "ingested_at", parse_request_time("data_timestamp").alias("_ts"),
                      clean_double("data_cost").alias("_cost"))
    following = F.lead("ingested_at").over(Window.partitionBy("data_request_id").orderBy("ingested_at"))
    versions = (rows.withColumn("_next", following)
                .filter(F.col("_ts").isNotNull() & (F.col("_next").isNull() | (F.col("_next") > F.col("ingested_at"))))
                .withColumn("request_date", utc_date("_ts")))
    current = F.col("_next").isNull()
    reported = (utc_date("ingested_at") <= F.col("request_date")) & (current | (utc_date("_next") > F.col("request_date")))
    days = versions.groupBy("request_date").agg(
        F.count_if(reported).alias("reported_requests"), sum_or_zero(F.when(reported, F.col("_cost"))).alias("reported_cost"),
        F.count_if(current).alias("current_requests"), sum_or_zero(F.when(current, F.col("_cost"))).alias("current_cost"))
    return days.filter((F.col("reported_requests") > 0) | (F.col("current_requests") > 0))


def response_cache_savings(raw: DataFrame) -> DataFrame:
    """Per model, the requests and cost that answers kept for 24 hours after each use would save.

    Only current versions of successful requests with a readable time and a prompt count. Within a
    UTC day every request but the first with its model and prompt finds an answer, so a prompt is
    reduced to one row per day before days are compared; a prompt sent by a third of all requests
    costs one row per task.
    """
    prompt = F.col("data_query_text")
    rows = latest_per_request(raw.select(
        "data_request_id", "ingested_at", parse_request_time("data_timestamp").alias("_ts"), "data_status",
        F.col("data_model").alias("model"), clean_double("data_cost").alias("_cost"),
        F.when(~tx.is_blank(prompt), F.sha2(prompt, 256)).alias("_prompt")))
    rows = rows.filter((F.col("data_status") == "success") & F.col("_ts").isNotNull() & F.col("model").isNotNull()
                       & F.col("_prompt").isNotNull())
    at = F.unix_micros("_ts")
    days = rows.groupBy("model", "_prompt", F.floor(at / F.lit(MICROS_PER_DAY)).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), sum_or_zero("_cost").alias("_sum"), F.max(at).alias("_last"),
        F.min(F.struct(at.alias("at"), F.col("data_request_id"), F.col("_cost").alias("cost"))).alias("_first"))
    before = F.lag("_last").over(Window.partitionBy("model", "_prompt").orderBy("_day"))
    days = days.withColumn("_kept", F.coalesce(F.col("_first.at") - before <= F.lit(MICROS_PER_DAY), F.lit(False)))
    paid = F.when(F.col("_kept"), F.lit(0.0)).otherwise(F.coalesce("_first.cost", F.lit(0.0)))
    return days.groupBy("model").agg(
        F.sum("_n").alias("request_count"), F.sum(F.col("_n") - F.when(F.col("_kept"), 0).otherwise(1)).alias("hit_count"),
        F.sum("_sum").alias("total_cost"), F.sum(F.col("_sum") - paid).alias("saved_cost"))


def current_versions(log: DataFrame, landed: DataFrame) -> DataFrame:
    """The latest version of every request of both feeds, checked: with ``ts`` and ``reason``, the first broken rule.

    An invalid latest version is not replaced by an older valid one.
    """
    return with_contract_check(merge_latest(log, landed))


def usage_history(checked: DataFrame, catalog: DataFrame) -> DataFrame:
    """The valid rows of ``current_versions`` with one spelling per model and a category for each prompt.

    The category is the catalog's label; without one, the keyword rules' verdict on the prompt text.
    """
    valid = with_catalog_label(checked.filter(F.col("reason").isNull()), catalog, label="_label",
                               spread_by=["data_request_id"])
    label = F.lower(tx.strip_space("_label"))
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    measured = [F.col(f"data_{c}").alias(c) for c in ("user_agent", "input_tokens", "output_tokens", "query_text", "response_text")]
    return valid.select(
        F.col("data_request_id").alias("request_id"), utc_date("ts").alias("request_date"), F.col("ts").alias("timestamp"),
        F.col("data_user_id").alias("user_id"), F.col("data_cost").alias("cost"),
        F.lower(tx.strip_space("data_model")).alias("model"), *measured,
        F.when(label != "", label).otherwise(tx.classify_category("data_query_text")).alias("query_category"),
        F.col("data_latency_ms").alias("latency_ms"), F.col("data_status").alias("status"),
        F.col("data_quality_score").alias("quality_score"), tokens.alias("total_tokens"),
        (F.try_divide(F.col("data_cost"), tokens) * F.lit(1000.0)).alias("cost_per_1k_tokens"))
