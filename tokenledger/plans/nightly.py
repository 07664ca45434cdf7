"""The nightly usage job: load, quarantine, enrich, save, analyse the saved table, save advice, verify.

The log is written once; every report is computed from the written table,
so the scan, enrichment and write form one plan and the reports read
compact Parquet instead of recomputing the enrichment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tokenledger.functions.values import clean_double, sum_or_zero
from tokenledger.operators import advisor, ingest, spend, synth
from tokenledger.plans.storage import INSIGHTS_TABLE, REQUEST_LOG_TABLE, save_insights, save_request_log
from tokenledger.session import run_namespace
from tokenledger.sources.tables import read_gateway_log, read_prompt_catalog, replace_table, verify_saved_table


@dataclass
class NightlyResult:
    request_log: DataFrame
    quarantine: DataFrame
    cost_metrics: DataFrame
    model_efficiency: DataFrame
    opportunities: DataFrame
    savings: DataFrame
    verification: DataFrame


def run_nightly_usage_job(raw: DataFrame, catalog: DataFrame, namespace: str, seed: int = synth.DEFAULT_SEED,
                          enrich: bool = True, fmt: str = "parquet",
                          log_table: str = REQUEST_LOG_TABLE, insights_table: str = INSIGHTS_TABLE) -> NightlyResult:
    """Run the whole job into ``namespace`` (created if absent); tables are replaced, never appended.

    With ``enrich`` (the default) prompts are sampled from ``catalog`` and
    latency, status and rating are invented; without it the measured columns
    and the catalog label are carried over.
    """
    spark = raw.sparkSession
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    quarantine = replace_table(ingest.quarantined_rows(raw), f"{namespace}.request_log_quarantine", fmt)
    if enrich:
        log = synth.enrich_logs(ingest.raw_log_ingest(raw), catalog, seed)
    else:
        log = ingest.conform_log_schema(raw, catalog)
    saved = save_request_log(log, f"{namespace}.{log_table}", fmt)

    metrics = replace_table(spend.cost_metrics(saved, "cost", "input_tokens", "output_tokens"),
                            f"{namespace}.llm_cost_metrics", fmt)
    stats = advisor.model_stats(saved, advisor.LOG_NAMES, tokens=F.col("total_tokens"))
    efficiency = replace_table(advisor.model_efficiency(stats), f"{namespace}.llm_model_efficiency", fmt)
    stats = advisor.category_model_stats_of_log(saved).checkpoint()
    opportunities = save_insights(advisor.swap_opportunities(stats), f"{namespace}.{insights_table}", fmt)
    total = saved.agg(sum_or_zero(clean_double("cost")).alias("total_cost"))
    savings = replace_table(advisor.savings_summary(opportunities, total), f"{namespace}.llm_savings_summary", fmt)
    verification = replace_table(verify_saved_table(spark, f"{namespace}.{log_table}"), f"{namespace}.request_log_verification", fmt)
    return NightlyResult(saved, quarantine, metrics, efficiency, opportunities, savings, verification)


def nightly_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job over a data folder, into a new namespace; returns the saved request log."""
    result = run_nightly_usage_job(read_gateway_log(spark, data_dir), read_prompt_catalog(spark, data_dir),
                                   run_namespace(spark, "nightly"))
    return result.request_log
