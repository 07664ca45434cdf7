"""From the raw gateway log to the request-log contract.

Raw rows keep their ``data_`` names until they pass the contract check;
conformed rows carry the 15 request-log columns, bound by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tokenledger import schemas
from tokenledger.functions.timestamps import parse_request_time
from tokenledger.functions.values import safe_div, total_tokens
from tokenledger.operators.lookup import with_catalog_label
from tokenledger.sources.tables import conform_to

# Contract rules in the order they are tested; a row's reason is the first it breaks.
CONTRACT_RULES = ["timestamp_unreadable", "user_missing", "cost_missing", "model_missing",
                  "input_tokens_missing", "output_tokens_missing"]


def normalize_raw_logs(raw: DataFrame) -> DataFrame:
    """The seven raw business columns without their ``data_`` prefix; nothing parsed or filtered."""
    return raw.select(*[F.col(f"data_{c}").alias(c) for c in schemas.RAW_BUSINESS_COLUMNS])


def parse_timestamps(raw: DataFrame) -> DataFrame:
    """Row key, raw time text and its parsed instant ``ts`` (NULL when unreadable)."""
    return raw.select("data_request_id", "ingested_at", "data_timestamp",
                      parse_request_time("data_timestamp").alias("ts"))


def contract_violation(ts: Column | str = "ts") -> Column:
    """The first request-log rule a raw row breaks, or NULL; needs the parsed ``ts`` column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    cost = F.col("data_cost")
    return (F.when(ts.isNull(), CONTRACT_RULES[0])
            .when(F.col("data_user_id").isNull(), CONTRACT_RULES[1])
            .when(cost.isNull() | F.isnan(cost), CONTRACT_RULES[2])
            .when(F.col("data_model").isNull(), CONTRACT_RULES[3])
            .when(F.col("data_input_tokens").isNull(), CONTRACT_RULES[4])
            .when(F.col("data_output_tokens").isNull(), CONTRACT_RULES[5]))


def with_contract_check(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``ts`` (parsed time) and ``reason`` (first broken rule or NULL)."""
    return raw.withColumn("ts", parse_request_time("data_timestamp")).withColumn("reason", contract_violation())


def contract_violations(raw: DataFrame) -> DataFrame:
    """Raw rows that break the contract, counted by the first rule broken."""
    return (with_contract_check(raw).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Failing raw rows, unchanged, with the first broken rule as ``reason``."""
    return with_contract_check(raw).filter(F.col("reason").isNotNull()).drop("ts")


def ingested_rows(raw: DataFrame) -> DataFrame:
    """Passing raw rows with their ``data_`` columns and the parsed ``ts``."""
    return with_contract_check(raw).filter(F.col("reason").isNull()).drop("reason")


def raw_log_ingest(raw: DataFrame) -> DataFrame:
    """Request id, parsed time and the six other business columns of every passing row."""
    return ingested_rows(raw).select(
        F.col("data_request_id").alias("request_id"),
        F.col("ts").alias("timestamp"),
        *[F.col(f"data_{c}").alias(c) for c in schemas.RAW_BUSINESS_COLUMNS[1:]])


def token_metrics(df: DataFrame, input_tokens: str = "data_input_tokens",
                  output_tokens: str = "data_output_tokens", cost: str = "data_cost") -> DataFrame:
    """Add ``total_tokens`` and ``cost_per_1k_tokens`` (NULL for 0 tokens or a NULL/NaN cost)."""
    tokens = total_tokens(input_tokens, output_tokens)
    clean_cost = F.when(~F.isnan(F.col(cost)), F.col(cost))
    return (df.withColumn("total_tokens", tokens)
            .withColumn("cost_per_1k_tokens", safe_div(clean_cost, F.col("total_tokens")) * F.lit(1000.0)))


def conform_log_schema(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Passing raw rows in the 15-column request-log layout, measured columns carried over.

    ``query_category`` is the catalog label of the row's prompt id (NULL without
    a match); token metrics are derived. Columns are bound by name.
    """
    rows = ingested_rows(raw)
    labelled = with_catalog_label(rows, catalog, spread_by=["data_request_id", "ingested_at"])
    renamed = labelled.select(
        F.col("ts").alias("timestamp"),
        *[F.col(f"data_{c}").alias(c) for c in schemas.RAW_BUSINESS_COLUMNS[1:]],
        F.col("data_query_text").alias("query_text"),
        F.col("data_response_text").alias("response_text"),
        "query_category",
        F.col("data_latency_ms").alias("latency_ms"),
        F.col("data_status").alias("status"),
        F.col("data_quality_score").alias("quality_score"),
    )
    return conform_to(token_metrics(renamed, "input_tokens", "output_tokens", "cost"), schemas.REQUEST_LOG)
