"""Jobs that read stored tables by path or name, write tables and read them back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from tokenledger import schemas
from tokenledger.operators import activity, advisor, ingest, spend
from tokenledger.operators.dedupe import (BUCKET, DEFAULT_BUCKETS, KEY, latest_per_request, merge_in_place, merge_latest,
                                          request_bucket)
from tokenledger.session import run_folder, run_namespace
from tokenledger.sources import landing
from tokenledger.sources.tables import (conform_to, create_bucketed_table, ensure_namespace, overwrite_partitions,
                                        read_gateway_log, read_landing_lines, read_prompt_catalog, register_external_table, replace_table,
                                        scan_catalog_table as scan_named, scan_log_path as scan_path, table_path,
                                        verify_saved_table)

REQUEST_LOG_TABLE = "llm_request_logs"
INSIGHTS_TABLE = "llm_optimization_insights"


# Library entry points ------------------------------------------------------------

def save_request_log(log: DataFrame, table_name: str, fmt: str = "parquet") -> DataFrame:
    """Replace the request-log table with ``log`` (columns bound by name) and return the table."""
    return replace_table(conform_to(log, schemas.REQUEST_LOG), table_name, fmt)


def save_insights(opportunities: DataFrame, table_name: str, fmt: str = "parquet") -> DataFrame:
    """Replace the insights table with the opportunities, even when there are none."""
    return replace_table(conform_to(opportunities, schemas.OPPORTUNITY), table_name, fmt)


@dataclass
class IngestTables:
    log: DataFrame
    quarantine: DataFrame


def ingest_raw_log(raw: DataFrame, log_table: str, quarantine_table: str, fmt: str = "parquet") -> IngestTables:
    """Write passing rows (request id and business columns) and failing rows with their reason."""
    log = replace_table(ingest.raw_log_ingest(raw), log_table, fmt)
    quarantine = replace_table(ingest.quarantined_rows(raw), quarantine_table, fmt)
    return IngestTables(log, quarantine)


def append_landing_lines(lines: DataFrame, log_table: str, quarantine_table: str,
                         fmt: str = "parquet") -> IngestTables:
    """Parse landed lines and append valid records and quarantined lines to their tables."""
    spark = lines.sparkSession
    valid, quarantine = landing.parse_landing_lines(lines)
    for df, name in ((valid, log_table), (quarantine, quarantine_table)):
        ensure_namespace(spark, name)
        df.write.format(fmt).mode("append").saveAsTable(name)
    return IngestTables(spark.table(log_table), spark.table(quarantine_table))


#: Table property with the number of buckets that a request table was made with; tables with other buckets lack it.
BUCKETS_PROPERTY = "request.id_buckets"


def create_request_table(rows: DataFrame, table_name: str, buckets: int = DEFAULT_BUCKETS,
                         fmt: str = "parquet") -> DataFrame:
    """Replace ``table_name`` with one current row per request, partitioned by request bucket.

    Size ``buckets`` so that one bucket of the table is a comfortable file (up to about 1 GB);
    a task reads, merges and rewrites a whole bucket.
    """
    # Rows are dealt to their buckets first: that one shuffle serves the choice of versions and the files.
    latest = latest_per_request(rows.repartition(buckets, KEY)).withColumn(BUCKET, request_bucket(buckets=buckets))
    create_bucketed_table(latest, table_name, BUCKET, KEY, buckets, fmt)
    spark = rows.sparkSession
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
    return current_requests(spark, table_name)


def current_requests(spark: SparkSession, table_name: str) -> DataFrame:
    """The request table's rows without the bucket column."""
    return spark.table(table_name).drop(BUCKET)


def upsert_requests(batch: DataFrame, table_name: str, buckets: int = DEFAULT_BUCKETS,
                    fmt: str = "parquet") -> DataFrame:
    """Update a request table in place by request id; the latest version wins, the batch wins ties.

    Only the buckets holding the batch's ids are read, merged and rewritten
    (dynamic partition overwrite), so an upsert costs the touched buckets, not
    the whole table, and only the batch is shuffled. Rerunning the same batch
    leaves the table unchanged. A missing table is created with ``buckets``
    buckets; an existing one keeps the number it was made with. A table that
    is not laid out by :func:`create_request_table` is laid out anew, once.
    """
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table_name):
        return create_request_table(batch, table_name, buckets, fmt)
    stored = spark.sql(f"SHOW TBLPROPERTIES {table_name}").where(F.col("key") == BUCKETS_PROPERTY).first()
    target = spark.table(table_name)
    data_cols = [c for c in target.columns if c != BUCKET]
    if not stored:
        # The checkpoint cuts the rows' lineage from the files being replaced.
        return create_request_table(merge_latest(target.select(*data_cols), batch).checkpoint(), table_name, buckets, fmt)
    latest = (latest_per_request(batch.select(*data_cols))
              .withColumn(BUCKET, request_bucket(buckets=int(stored.value))).checkpoint())
    # At most ``buckets`` values, so the list is bounded whatever the data size.
    touched = [r[0] for r in latest.select(BUCKET).distinct().collect()]
    if touched:
        overwrite_partitions(merge_in_place(target.filter(F.col(BUCKET).isin(touched)), latest), table_name)
    return current_requests(spark, table_name)


# Jobs over a data folder -------------------------------------------------------

def scan_log_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_path(spark, table_path(data_dir, "gateway_log"))


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "raw")
    name = register_external_table(spark, f"{namespace}.gateway_log", table_path(data_dir, "gateway_log"))
    return scan_named(spark, name)


def raw_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "ingest")
    tables = ingest_raw_log(read_gateway_log(spark, data_dir), f"{namespace}.request_log",
                            f"{namespace}.request_log_quarantine")
    return tables.log


def json_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "landing")
    tables = append_landing_lines(read_landing_lines(spark, data_dir), f"{namespace}.gateway_log",
                                  f"{namespace}.landing_quarantine")
    return tables.log


def request_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "upsert")
    table = f"{namespace}.requests"
    create_request_table(read_gateway_log(spark, data_dir), table)
    batch, _ = landing.parse_landing_lines(read_landing_lines(spark, data_dir))
    return upsert_requests(batch, table)


def _save_conformed_log(spark: SparkSession, data_dir: str) -> str:
    namespace = run_namespace(spark, "save")
    table = f"{namespace}.{REQUEST_LOG_TABLE}"
    log = ingest.conform_log_schema(read_gateway_log(spark, data_dir), read_prompt_catalog(spark, data_dir))
    save_request_log(log, table)
    return table


def request_log_save(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(_save_conformed_log(spark, data_dir))


def insights_save(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = run_namespace(spark, "insights")
    stats = advisor.category_model_stats(read_gateway_log(spark, data_dir), read_prompt_catalog(spark, data_dir))
    return save_insights(advisor.swap_opportunities(stats.checkpoint()), f"{namespace}.{INSIGHTS_TABLE}")


def saved_table_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_saved_table(spark, _save_conformed_log(spark, data_dir))


def partial_log_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token totals and the cost breakdowns that the log's columns allow; returns the breakdowns."""
    raw, namespace = read_gateway_log(spark, data_dir), run_namespace(spark, "partial")
    log = raw.withColumnsRenamed({c: c.removeprefix("data_") for c in raw.columns})
    replace_table(spend.token_totals(log), f"{namespace}.token_totals")
    return replace_table(spend.cost_breakdowns(log), f"{namespace}.cost_breakdowns")


def store_day_summaries(raw: DataFrame, folder: str) -> DataFrame:
    """Add the user summaries of the dates that ``raw`` covers to those in ``folder``; returns all that are stored.

    ``raw`` needs only the rows of those dates, all of them: a date that is there already is replaced.
    """
    activity.day_summaries(raw).write.partitionBy("request_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)
    return raw.sparkSession.read.schema("row_count long, users binary, request_date date").parquet(folder)


def distinct_users_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of every span of days, from stored day summaries."""
    return activity.users_of_every_span(store_day_summaries(read_gateway_log(spark, data_dir), run_folder(spark, "user_days")))
