"""The curated usage job: one trusted history from both feeds, and the reports computed from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tokenledger.operators import advisor, history, spend
from tokenledger.plans.storage import INSIGHTS_TABLE, save_insights
from tokenledger.session import run_namespace
from tokenledger.sources import landing
from tokenledger.sources.tables import (read_gateway_log, read_landing_lines, read_prompt_catalog, replace_table,
                                        verify_saved_table)


@dataclass
class CuratedUsage:
    history: DataFrame
    quarantine: DataFrame
    cost_by_model: DataFrame
    cost_by_category: DataFrame
    cost_by_user: DataFrame
    model_efficiency: DataFrame
    opportunities: DataFrame
    verification: DataFrame


def build_curated_usage(raw: DataFrame, lines: DataFrame, catalog: DataFrame, namespace: str,
                        fmt: str = "parquet") -> CuratedUsage:
    """Write the history, the quarantined requests and all reports into ``namespace``; tables are replaced.

    The merged versions are checkpointed, so both feeds are read once. Every report reads the written history.
    """
    spark = raw.sparkSession
    landed, _ = landing.parse_landing_lines(lines)
    checked = history.current_versions(raw, landed).checkpoint()

    def save(df: DataFrame, name: str) -> DataFrame:
        return replace_table(df, f"{namespace}.{name}", fmt)

    quarantine = save(checked.filter(F.col("reason").isNotNull()).drop("ts"), "usage_quarantine")
    usage = save(history.usage_history(checked, catalog), "usage_history")
    by_model = save(spend.cost_by_model(usage, "model", "cost"), "usage_cost_by_model")
    by_category = save(spend.cost_by_category_column(usage), "usage_cost_by_category")
    by_user = save(spend.cost_by_user(usage, "user_id", "cost"), "usage_cost_by_user")
    stats = advisor.model_stats(usage, advisor.LOG_NAMES, tokens=F.col("total_tokens"))
    efficiency = save(advisor.model_efficiency(stats), "usage_model_efficiency")
    opportunities = save_insights(advisor.swap_opportunities(advisor.category_model_stats_of_log(usage).checkpoint()),
                                  f"{namespace}.{INSIGHTS_TABLE}", fmt)
    verification = save(verify_saved_table(spark, f"{namespace}.usage_history"), "usage_verification")
    return CuratedUsage(usage, quarantine, by_model, by_category, by_user, efficiency, opportunities, verification)


def curated_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job over a data folder, into a new namespace; returns the written history."""
    return build_curated_usage(read_gateway_log(spark, data_dir), read_landing_lines(spark, data_dir),
                               read_prompt_catalog(spark, data_dir), run_namespace(spark, "curated")).history
