"""Jobs that keep stored tables current: the bills' audit, the prompt pool, and the usage history with its daily report."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.timestamps import parse_request_time, utc_date
from tokenledger.functions.values import clean_double, sum_or_zero
from tokenledger.operators import pricing, prompts
from tokenledger.operators.dedupe import latest_per_request, merge_in_place
from tokenledger.session import run_namespace
from tokenledger.sources.tables import (create_bucketed_table, ensure_namespace, overwrite_partitions, read_gateway_log,
                                        read_model_prices, read_prompt_catalog, replace_table)


# Bills ---------------------------------------------------------------------------

@dataclass
class BillingAudit:
    audit: DataFrame
    audited: DataFrame
    set_aside: DataFrame


def audit_bills(raw: DataFrame, prices: DataFrame, namespace: str, fmt: str = "parquet") -> BillingAudit:
    """Write every audited request, those set aside with a reason, and the audit per model and date into ``namespace``."""
    rows = pricing.billing_differences(raw, prices).checkpoint()
    audited = replace_table(rows.filter("reason IS NULL").drop("reason"), f"{namespace}.audited_requests", fmt)
    set_aside = replace_table(rows.filter("reason IS NOT NULL").drop("difference"), f"{namespace}.requests_set_aside", fmt)
    return BillingAudit(replace_table(pricing.billing_audit(audited), f"{namespace}.billing_audit", fmt), audited, set_aside)


def billing_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all bills with the price list; returns the audit."""
    return audit_bills(read_gateway_log(spark, data_dir), read_model_prices(spark, data_dir), run_namespace(spark, "billing")).audit


# Prompt pool -----------------------------------------------------------------------

def refresh_prompt_pool(raw: DataFrame, catalog: DataFrame, namespace: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Replace the table ``prompt_pool`` in ``namespace`` and its profile; returns both."""
    pool = replace_table(prompts.prompt_pool(raw, catalog), f"{namespace}.prompt_pool", fmt)
    return pool, replace_table(prompts.pool_profile(pool), f"{namespace}.prompt_pool_profile", fmt)


def prompt_pool_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pool from the catalog and all requests; returns it."""
    return refresh_prompt_pool(read_gateway_log(spark, data_dir), read_prompt_catalog(spark, data_dir), run_namespace(spark, "pool"))[0]


# Daily usage -----------------------------------------------------------------------

#: Partition of the stored requests without a readable time.
UNDATED = "undated"


#: Buckets of the stored requests by request id.
USAGE_BUCKETS = 16


def _clear_partitions(spark: SparkSession, table: str, partition: str, values: set[str]) -> None:
    """Empty the partitions ``values`` of a table."""
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name != partition)
    for value in sorted(values):
        spark.sql(f"INSERT OVERWRITE {table} PARTITION ({partition} = '{value}') SELECT {nothing} WHERE false")


def _usage_rows(raw: DataFrame) -> DataFrame:
    """The current version of every request in ``raw``, with what the daily report needs."""
    names = ["data_request_id", "ingested_at", "data_timestamp", "data_model", "data_cost", "data_input_tokens", "data_output_tokens"]
    date = utc_date(parse_request_time("data_timestamp"))
    return latest_per_request(raw.select(*names)).select(
        F.col("data_request_id").alias("request_id"), "ingested_at", F.lower(tx.strip_space("data_model")).alias("model"),
        clean_double("data_cost").alias("cost"), (F.col("data_input_tokens").cast("long") + F.col("data_output_tokens")).alias("tokens"),
        F.coalesce(date.cast("string"), F.lit(UNDATED)).alias("day"))


def _usage_totals(requests: DataFrame) -> DataFrame:
    """Requests, cost and tokens per stored day and model, also of requests that lack either."""
    return requests.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("request_count"), sum_or_zero("cost").alias("total_cost"),
        F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("total_tokens"))


def _report(totals: DataFrame) -> DataFrame:
    return totals.filter((F.col("day") != UNDATED) & F.col("model").isNotNull()).select(
        F.col("day").cast("date").alias("request_date"), "model", "request_count", "total_cost", "total_tokens")


def daily_usage(requests: DataFrame) -> DataFrame:
    """Requests, cost and tokens per UTC date of request time and model, of stored requests that have both."""
    return _report(_usage_totals(requests))


def refresh_daily_usage(batch: DataFrame, requests_table: str, report_table: str, fmt: str = "parquet",
                        buckets: int = USAGE_BUCKETS) -> DataFrame:
    """Take newly arrived log rows into the stored requests and redo the report of the dates that they change; returns the report.

    Both tables are partitioned by date, and only changed dates are read whole and rewritten; of the others, only request
    ids and versions are read, to find what the batch corrects. Of two versions the later arrival stays. The stored requests
    are bucketed by id, so that only the batch is shuffled, however long the history; a new table gets ``buckets`` buckets.
    The report is written first, so a refresh that broke off is mended by running its batch again.
    """
    spark, new = batch.sparkSession, _usage_rows(batch).checkpoint()
    if not spark.catalog.tableExists(requests_table):
        create_bucketed_table(new.limit(0), requests_table, "day", "request_id", buckets, fmt)
    if not spark.catalog.tableExists(report_table):
        ensure_namespace(spark, report_table)
        daily_usage(new.limit(0)).write.format(fmt).partitionBy("request_date").saveAsTable(report_table)
    stored = spark.table(requests_table)
    earlier = new.select("request_id", F.col("ingested_at").alias("arrived")).join(
        stored.select("request_id", "ingested_at", F.col("day").alias("old_day")), "request_id").checkpoint()
    outdated = earlier.filter("ingested_at > arrived").select("request_id").distinct()
    new = new.join(outdated, "request_id", "left_anti").checkpoint()
    # One value per calendar date, however many requests there are.
    days = {r[0] for r in new.select("day").union(earlier.join(outdated, "request_id", "left_anti").select("old_day")).distinct().collect()}
    current = merge_in_place(stored.filter(F.col("day").isin(*days)), new, "request_id", "ingested_at")
    totals = _usage_totals(current).checkpoint()
    report = _report(totals)
    overwrite_partitions(report.hint("rebalance", "request_date"), report_table)
    # Overwriting leaves partitions alone that get no rows.
    _clear_partitions(spark, report_table, "request_date", days - {UNDATED} - {str(r[0]) for r in report.select("request_date").distinct().collect()})
    overwrite_partitions(current, requests_table)
    _clear_partitions(spark, requests_table, "day", days - {r[0] for r in totals.select("day").distinct().collect()})
    return spark.table(report_table).select("request_date", "model", "request_count", "total_cost", "total_tokens")


def arrived_on(date: dt.date) -> Column:
    """Whether a row arrived on a UTC date, as a range that is pushed down to the scan."""
    start = F.lit(f"{date}T00:00:00Z").cast("timestamp")
    return (F.col("ingested_at") >= start) & (F.col("ingested_at") < start + F.expr("INTERVAL 24 HOURS"))


def daily_usage_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the log one arrival date after the other, as the nightly runs would; returns the report."""
    raw, namespace = read_gateway_log(spark, data_dir), run_namespace(spark, "daily")
    report = None
    for row in raw.select(utc_date("ingested_at").alias("date")).distinct().orderBy("date").collect():
        report = refresh_daily_usage(raw.filter(arrived_on(row.date)), f"{namespace}.current_requests", f"{namespace}.daily_usage")
    return report if report is not None else refresh_daily_usage(raw, f"{namespace}.current_requests", f"{namespace}.daily_usage")
