"""Streaming jobs over arriving gateway-log and landing-line files.

Aggregations replace a small result table after each micro-batch, from state in
the query checkpoint or from totals carried from batch to batch. Row-routing jobs append through Spark's
file sink, whose commit log makes each row land exactly once across restarts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tokenledger import schemas
from tokenledger.functions.timestamps import parse_request_time, seconds_between, utc_date
from tokenledger.functions.values import clean_double
from tokenledger.operators import advisor, spend
from tokenledger.operators.dedupe import DEFAULT_BUCKETS
from tokenledger.sources import landing

LATE_AFTER_SECONDS = 3600


@dataclass
class StreamOptions:
    """Where a streaming job keeps progress, and how it is triggered.

    ``available_now`` processes what has arrived and stops (a scheduled
    catch-up run); otherwise the query runs every ``interval``.
    """
    checkpoint: str
    available_now: bool = True
    interval: str = "1 minute"
    wait: bool = True


def _start(writer, options: StreamOptions, name: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", f"{options.checkpoint}/{name}")
    writer = writer.trigger(availableNow=True) if options.available_now else writer.trigger(
        processingTime=options.interval)
    query = writer.start()
    if options.wait and options.available_now:
        query.awaitTermination()
    return query


def file_stream(spark: SparkSession, folder: str, schema, pattern: str | None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` whose names match ``pattern``, oldest first.

    Without a pattern ``folder`` is a table: a single file, or a folder of files.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        # A stream's path must be a folder or a glob; this glob matches just the table.
        folder = f"{folder[:-1]}[{folder[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def gateway_log_stream(spark: SparkSession, folder: str, pattern: str | None = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, schemas.GATEWAY_LOG, pattern, max_files_per_trigger)


def landing_line_stream(spark: SparkSession, folder: str, pattern: str | None = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, schemas.GATEWAY_LOG_JSON, pattern, max_files_per_trigger)


def _replace(table: str, rows: DataFrame) -> None:
    rows.sparkSession.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(table.split('.')[:-1])}")
    rows.write.mode("overwrite").saveAsTable(table)


def _carry_totals(folder: str, table: str, reduce, merge, finish):
    """Keep ``table`` current from small totals that pass from batch to batch.

    ``reduce`` turns a batch into partial totals, ``merge`` combines these with the totals after the batch before, and
    ``finish`` makes the table from the result. A batch writes its totals to a folder of its own and reads
    only the one before, so a batch that runs again after a failure counts once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, totals = batch.sparkSession, reduce(batch)
        if batch_id > 0:
            totals = totals.unionByName(spark.read.schema(totals.schema).parquet(f"{folder}/batch={batch_id - 1}"))
        merge(totals).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        _replace(table, finish(spark.read.parquet(f"{folder}/batch={batch_id}")))

    return write


def _sums(*keys: str):
    """A merge that adds up every column but the keys."""
    return lambda totals: totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in totals.columns if c not in keys])


# Aggregations --------------------------------------------------------------------

def stream_cost_by_model(stream: DataFrame, options: StreamOptions, table: str) -> StreamingQuery:
    """Per-model spend kept current in ``table`` (replaced after every batch)."""
    c = clean_double("data_cost")
    totals = (stream.filter(F.col("data_model").isNotNull()).groupBy(F.col("data_model").alias("model"))
              .agg(F.coalesce(F.sum(c), F.lit(0.0)).alias("total_cost"), F.avg(c).alias("avg_cost"),
                   F.count(c).alias("request_count")))
    writer = totals.writeStream.outputMode("complete").foreachBatch(lambda batch, _: _replace(table, batch))
    return _start(writer, options, "cost_by_model")


def stream_cost_by_category(stream: DataFrame, catalog: DataFrame, options: StreamOptions, table: str) -> StreamingQuery:
    """Spend per catalog category kept current in ``table``; requests without a label are left out.

    Each batch is summed per prompt before it meets the catalog, so a prompt that many requests use is one row.
    """
    write = _carry_totals(f"{options.checkpoint}/cost_by_category_totals", table,
                          lambda batch: spend.category_sums(batch, catalog), _sums("category"), spend.finish_category_sums)
    return _start(stream.writeStream.foreachBatch(write), options, "cost_by_category_sums")


def _summary_totals(changed: DataFrame) -> DataFrame:
    """Totals so far and newly seen users and models, from the state entries that a batch changed."""
    new = F.col("_since") == F.col("_seen")
    return changed.agg(
        F.count_if((F.col("dimension") == "user") & new).alias("users"), F.count_if((F.col("dimension") == "model") & new).alias("models"),
        *[F.max(F.when(F.col("dimension") == "all", F.col(c))).alias(c) for c in ("_rows", "_min_ts", "_max_ts", "_cost_sum", "_cost_n")])


def _merged_summary(totals: DataFrame) -> DataFrame:
    latest = [F.max_by(c, "_rows").alias(c) for c in ("_min_ts", "_max_ts", "_cost_sum", "_cost_n")]
    return totals.agg(F.sum("users").alias("users"), F.sum("models").alias("models"), F.max("_rows").alias("_rows"), *latest)


def _finished_summary(totals: DataFrame) -> DataFrame:
    return totals.select(
        F.col("_rows").alias("total_records"), F.col("users").alias("unique_users"), F.col("models").alias("unique_models"),
        F.col("_min_ts").alias("date_min"), F.col("_max_ts").alias("date_max"),
        F.coalesce("_cost_sum", F.lit(0.0)).alias("total_cost"), F.try_divide("_cost_sum", "_cost_n").alias("avg_cost_per_request"))


def stream_dataset_summary(stream: DataFrame, options: StreamOptions, table: str) -> StreamingQuery:
    """The validation summary kept current; distinct users and models are exact state keys.

    Each row contributes one 'all' entry plus one key entry for its user and
    one for its model, so the state holds each distinct value exactly once. A batch
    hands on only the entries that it changed, and those it saw first add to the counts.
    """
    ts = parse_request_time("data_timestamp")
    rows = stream.select(ts.alias("_ts"), clean_double("data_cost").alias("_cost"), "data_user_id", "data_model")
    stacked = rows.select(
        F.stack(F.lit(3), F.lit("all"), F.lit(""), F.lit("user"), F.col("data_user_id"),
                F.lit("model"), F.col("data_model")).alias("dimension", "value"), "_ts", "_cost", F.current_timestamp().alias("_now")
    ).filter(F.col("value").isNotNull())
    is_all = F.col("dimension") == "all"
    # Within a batch the current time stands still, so a key is new if it has been seen at one time only.
    state = stacked.groupBy("dimension", "value").agg(
        F.min("_now").alias("_since"), F.max("_now").alias("_seen"),
        F.count(F.lit(1)).alias("_rows"), F.min(F.when(is_all, F.col("_ts"))).alias("_min_ts"),
        F.max(F.when(is_all, F.col("_ts"))).alias("_max_ts"),
        F.sum(F.when(is_all, F.col("_cost"))).alias("_cost_sum"),
        F.count(F.when(is_all, F.col("_cost"))).alias("_cost_n"))
    write = _carry_totals(f"{options.checkpoint}/dataset_summary_totals", table, _summary_totals, _merged_summary, _finished_summary)
    return _start(state.writeStream.outputMode("update").foreachBatch(write), options, "dataset_summary_changes")


def stream_swap_opportunities(stream: DataFrame, catalog: DataFrame, options: StreamOptions,
                              insights_table: str) -> StreamingQuery:
    """Substitution advice kept current from partial sums per (category, model).

    Each batch sums its scored successes per prompt and model and joins these sums with the fixed
    catalog; after every batch the insights table is replaced with the pairs that the totals give.
    """
    keys = ["category", "model"]
    write = _carry_totals(f"{options.checkpoint}/swap_opportunities_totals", insights_table,
                          lambda batch: advisor.category_model_partials(batch, catalog), _sums(*keys),
                          lambda totals: advisor.swap_opportunities(advisor.finish_stats(totals, keys)))
    return _start(stream.writeStream.foreachBatch(write), options, "swap_opportunities_sums")


# Upserts and row routing ------------------------------------------------------------

def stream_request_dedupe(stream: DataFrame, options: StreamOptions, table: str,
                          buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep one current record per request in ``table``, upserting each batch by request id.

    The table is the state: each batch is reduced to its latest version per
    id and merged into the buckets it touches (latest ``ingested_at`` wins, so
    a correction days later still replaces). Replaying a batch after a failure
    gives the same table.
    """
    from tokenledger.plans.storage import upsert_requests

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {'.'.join(table.split('.')[:-1])}")
        upsert_requests(batch, table, buckets)

    return _start(stream.writeStream.foreachBatch(upsert), options, "request_dedupe")


def late_rows(df: DataFrame, late_after: float = LATE_AFTER_SECONDS) -> tuple[DataFrame, DataFrame]:
    """(late, on-time): late rows have a readable time and arrived more than ``late_after`` s after it."""
    with_ts = df.withColumn("ts", parse_request_time("data_timestamp"))
    lag = seconds_between("ingested_at", "ts")
    is_late = F.coalesce(lag > F.lit(float(late_after)), F.lit(False))
    late = with_ts.filter(is_late).select("data_request_id", "ts", "ingested_at", lag.alias("lag_seconds"))
    on_time = with_ts.filter(~is_late)
    return late, on_time


def stream_late_row_split(stream: DataFrame, options: StreamOptions, late_path: str,
                          on_time_path: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Route late rows and on-time rows to two Parquet tables, each row exactly once."""
    late, on_time = late_rows(stream)
    q1 = _start(late.writeStream.format("parquet").option("path", late_path), options, "late_rows")
    q2 = _start(on_time.writeStream.format("parquet").option("path", on_time_path), options, "on_time_rows")
    return q1, q2


def stream_landing_ingest(lines: DataFrame, options: StreamOptions, log_path: str,
                          quarantine_path: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse arriving landing lines: valid records and quarantined lines go to two Parquet tables."""
    valid, quarantine = landing.parse_landing_lines(lines)
    q1 = _start(valid.writeStream.format("parquet").option("path", log_path), options, "records")
    q2 = _start(quarantine.writeStream.format("parquet").option("path", quarantine_path), options, "quarantine")
    return q1, q2


def stream_hourly_spend(stream: DataFrame, options: StreamOptions, path: str,
                        lateness: str = "1 hour") -> StreamingQuery:
    """Hourly spend per model by request time, each hour emitted once the watermark passes it.

    Rows arriving after their hour has closed (later than ``lateness`` behind
    the latest request time seen) are dropped, so the state stays bounded.
    """
    rows = (stream.withColumn("ts", parse_request_time("data_timestamp"))
            .filter(F.col("ts").isNotNull() & F.col("data_model").isNotNull())
            .withWatermark("ts", lateness))
    hourly = rows.groupBy(F.window("ts", "1 hour"), F.col("data_model").alias("model")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(clean_double("data_cost")), F.lit(0.0)).alias("total_cost"))
    out = hourly.select(F.col("window.start").alias("hour_start"), "model", "row_count", "total_cost")
    return _start(out.writeStream.format("parquet").option("path", path).outputMode("append"),
                  options, "hourly_spend")


# Two feeds side by side --------------------------------------------------------------

_ARRIVAL = "request_id long, arrival timestamp"


def stream_feed_arrivals(log: DataFrame, lines: DataFrame, options: StreamOptions, folder: str) -> tuple[StreamingQuery, StreamingQuery]:
    """Note which requests each feed delivers, and when, in two Parquet tables under ``folder``.

    The feeds may deliver a request many days apart, so no stream waits for the other: a join of the two would need to
    keep every request in memory or to give up on it after a while.
    """
    arrival = [F.col("data_request_id").alias("request_id"), F.col("ingested_at").alias("arrival")]
    valid, _ = landing.parse_landing_lines(lines)
    q1 = _start(log.select(*arrival).writeStream.format("parquet").option("path", f"{folder}/log"), options, "log_arrivals")
    q2 = _start(valid.select(*arrival).writeStream.format("parquet").option("path", f"{folder}/landing"), options, "landing_arrivals")
    return q1, q2


def feed_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that only one feed has delivered so far, with the earliest arrival there."""
    read = lambda feed: spark.read.schema(_ARRIVAL).parquet(f"{folder}/{feed}").select("request_id", F.lit(feed).alias("feed"), "arrival")
    ids = read("log").union(read("landing")).groupBy("request_id").agg(
        F.min("feed").alias("found_in"), F.max("feed").alias("_other"), F.min("arrival").alias("first_arrival"))
    return ids.filter(F.col("request_id").isNotNull() & (F.col("found_in") == F.col("_other"))).drop("_other")


# Alerts ----------------------------------------------------------------------------------

DAILY_BUDGET = 0.10
_SPENT = "user_id string, request_date date, micros long"
_ALERT = "user_id string, request_date date, request_id long, alerted_at timestamp, spend double"


def _earlier(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What the batches before ``batch_id`` wrote; a batch that runs again does not see its own first try."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/batch=-1")
    return spark.read.schema(f"{schema}, batch long").parquet(folder).filter(F.col("batch") < batch_id).drop("batch")


def budget_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far, one per user and UTC date."""
    return _earlier(spark, f"{folder}/alerts", _ALERT, (1 << 63) - 1)


def stream_budget_alerts(stream: DataFrame, options: StreamOptions, folder: str, budget: float = DAILY_BUDGET) -> StreamingQuery:
    """Alert once when a user's requests of a UTC date have cost more than ``budget`` dollars; alerts go to ``folder``.

    The log must arrive in ``ingested_at`` order. A request counts once, as it arrived first, even if copies or
    corrections follow days later: the stream's state holds every request id with the batch that brought it. Each
    batch adds up its new requests in order of arrival, on top of what earlier batches spent, for users without an alert on
    that date. A batch writes to folders of its own, so one that runs again after a failure changes nothing.
    """
    ts = parse_request_time("data_timestamp")
    arrival = F.struct("ingested_at", F.col("data_user_id").alias("user_id"), utc_date(ts).alias("request_date"),
                       F.round(clean_double("data_cost") * 1_000_000).cast("long").alias("micros"))
    # Within a batch the current time stands still, so a request is new if it has been seen at one time only.
    requests = stream.select(F.col("data_request_id").alias("request_id"), arrival.alias("arrival"), F.current_timestamp().alias("seen"))
    requests = requests.groupBy("request_id").agg(F.min("arrival").alias("arrival"), F.min("seen").alias("since"), F.max("seen").alias("seen"))
    day = ["user_id", "request_date"]

    def alert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.filter("since = seen").select("request_id", "arrival.*").dropna(subset=[*day, "micros"])
        new = new.join(_earlier(spark, f"{folder}/alerts", _ALERT, batch_id), day, "left_anti").checkpoint()
        spent = _earlier(spark, f"{folder}/spent", _SPENT, batch_id).groupBy(*day).agg(F.sum("micros").alias("before"))
        so_far = Window.partitionBy(*day).orderBy("ingested_at", "request_id")
        total = F.coalesce("before", F.lit(0)) + F.sum("micros").over(so_far.rowsBetween(Window.unboundedPreceding, 0))
        over = new.join(spent, day, "left").withColumn("total", total).filter(F.col("total") > round(budget * 1_000_000))
        first = over.withColumn("place", F.row_number().over(so_far)).filter("place = 1").select(
            *day, "request_id", F.col("ingested_at").alias("alerted_at"), (F.col("total") / 1_000_000).alias("spend"))
        new.groupBy(*day).agg(F.sum("micros").alias("micros")).write.mode("overwrite").parquet(f"{folder}/spent/batch={batch_id}")
        first.write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")

    return _start(requests.writeStream.outputMode("update").foreachBatch(alert), options, "budget_alerts")
