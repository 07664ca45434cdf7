"""Streaming jobs over a data folder, run as catch-up streams that stop when caught up.

Each call takes a fresh run folder under the shared root for its checkpoints
and outputs, streams ``gateway_log.parquet`` (or ``gateway_log_json.parquet``)
from the folder, and returns what its result table holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenledger.plans.storage import current_requests
from tokenledger.session import run_folder, run_namespace
from tokenledger.sources.tables import read_prompt_catalog
from tokenledger.streaming import log_streams as ls


def _options(spark: SparkSession, name: str) -> tuple[ls.StreamOptions, str]:
    folder = run_folder(spark, f"streams/{name}")
    return ls.StreamOptions(checkpoint=f"{folder}/checkpoints"), folder


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.gateway_log_stream(spark, f"{data_dir}/gateway_log.parquet", pattern=None)


def stream_cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    options, _ = _options(spark, "cost_by_model")
    table = f"{run_namespace(spark, 'stream')}.cost_by_model"
    ls.stream_cost_by_model(_log(spark, data_dir), options, table)
    return spark.table(table)


def stream_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    options, _ = _options(spark, "cost_by_category")
    table = f"{run_namespace(spark, 'stream')}.cost_by_category"
    ls.stream_cost_by_category(_log(spark, data_dir), read_prompt_catalog(spark, data_dir), options, table)
    return spark.table(table)


def stream_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    options, _ = _options(spark, "dataset_summary")
    table = f"{run_namespace(spark, 'stream')}.dataset_summary"
    ls.stream_dataset_summary(_log(spark, data_dir), options, table)
    return spark.table(table)


def stream_swap_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    options, _ = _options(spark, "swap_opportunities")
    table = f"{run_namespace(spark, 'stream')}.llm_optimization_insights"
    ls.stream_swap_opportunities(_log(spark, data_dir), read_prompt_catalog(spark, data_dir), options, table)
    return spark.table(table)


def stream_request_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    options, _ = _options(spark, "request_dedupe")
    table = f"{run_namespace(spark, 'stream')}.requests"
    ls.stream_request_dedupe(_log(spark, data_dir), options, table)
    return current_requests(spark, table)


def stream_late_row_split(spark: SparkSession, data_dir: str) -> DataFrame:
    options, folder = _options(spark, "late_row_split")
    ls.stream_late_row_split(_log(spark, data_dir), options, f"{folder}/late", f"{folder}/on_time")
    return spark.read.parquet(f"{folder}/late")


def json_log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    options, folder = _options(spark, "landing_ingest")
    lines = ls.landing_line_stream(spark, f"{data_dir}/gateway_log_json.parquet", pattern=None)
    ls.stream_landing_ingest(lines, options, f"{folder}/records", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/records")


def stream_hourly_spend_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    options, folder = _options(spark, "hourly_spend")
    ls.stream_hourly_spend(_log(spark, data_dir), options, f"{folder}/hourly")
    return spark.read.parquet(f"{folder}/hourly")


def stream_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    options, folder = _options(spark, "feed_reconciliation")
    lines = ls.landing_line_stream(spark, f"{data_dir}/gateway_log_json.parquet", pattern=None)
    ls.stream_feed_arrivals(_log(spark, data_dir), lines, options, folder)
    return ls.feed_differences(spark, folder)


def stream_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    options, folder = _options(spark, "budget_alerts")
    ls.stream_budget_alerts(_log(spark, data_dir), options, folder)
    return ls.budget_alerts(spark, folder)
