"""Streaming jobs: landing files arrive in ingested_at order, with a stop and restart midway.

The test writes the table as several landing files, starts each job on the
first half, stops, lands the rest and restarts from the same checkpoint; the
final result must equal the batch report over the whole table.
"""

import os
import uuid

import pytest
from pyspark.sql import Window, functions as F

from support import assert_same_rows, spark_result
from tokenledger.functions.timestamps import parse_request_time, utc_date
from tokenledger.functions.values import clean_double
from tokenledger.operators import advisor, spend
from tokenledger.operators.dedupe import latest_per_request
from tokenledger.operators import profile
from tokenledger.sources import landing
from tokenledger.sources.tables import read_gateway_log, read_landing_lines, read_prompt_catalog
from tokenledger.streaming import jobs as stream_jobs, log_streams as ls

CHUNKS = 4


def land(df, order_col, folder, chunks):
    """Write chunks of ``df``, in ``order_col`` order, as numbered files in ``folder``/landing."""
    bounded = df.withColumn("_chunk", F.ntile(CHUNKS).over(Window.orderBy(order_col)))
    for i in chunks:
        bounded.filter(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.parquet(f"{folder}/part-{i}")
        files = [f for f in os.listdir(f"{folder}/part-{i}") if f.endswith(".parquet")]
        os.replace(f"{folder}/part-{i}/{files[0]}", f"{folder}/landing/chunk-{i:05d}.parquet")


@pytest.fixture()
def run(tmp_path, spark):
    os.makedirs(tmp_path / "landing")
    return str(tmp_path)


def two_runs(spark, df, order_col, folder, start):
    """Land half, run to completion, stop; land the rest and run again from the same checkpoint."""
    options = ls.StreamOptions(checkpoint=f"{folder}/checkpoints")
    land(df, order_col, folder, range(CHUNKS // 2))
    start(options)
    land(df, order_col, folder, range(CHUNKS // 2, CHUNKS))
    start(options)


def stream_of(spark, folder):
    return ls.gateway_log_stream(spark, f"{folder}/landing", max_files_per_trigger=1)


def table_name():
    return f"spark_catalog.stream_test_{uuid.uuid4().hex[:8]}.result"


def test_cost_by_model_after_restart(spark, sf001, run):
    raw = read_gateway_log(spark, sf001)
    table = table_name()
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_cost_by_model(stream_of(spark, run), o, table))
    assert_same_rows(spark_result(spark.table(table)), spark_result(spend.cost_by_model(raw)))


def test_dataset_summary_after_restart(spark, sf001, run):
    raw = read_gateway_log(spark, sf001)
    table = table_name()
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_dataset_summary(stream_of(spark, run), o, table))
    assert_same_rows(spark_result(spark.table(table)), spark_result(profile.dataset_summary(raw)))


def test_swap_opportunities_after_restart(spark, sf001, run):
    raw, cat = read_gateway_log(spark, sf001), read_prompt_catalog(spark, sf001)
    table = table_name()
    two_runs(spark, raw, "ingested_at", run,
             lambda o: ls.stream_swap_opportunities(stream_of(spark, run), cat, o, table))
    expected = advisor.swap_opportunities(advisor.category_model_stats(raw, cat))
    assert_same_rows(spark_result(spark.table(table)), spark_result(expected))


def test_request_dedupe_after_restart(spark, sf001, run):
    raw = read_gateway_log(spark, sf001)
    table = table_name()
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_request_dedupe(stream_of(spark, run), o, table))
    assert_same_rows(spark_result(spark.table(table)), spark_result(latest_per_request(raw)))


def test_late_row_split_after_restart(spark, sf001, run):
    raw = read_gateway_log(spark, sf001)
    late, on_time = f"{run}/late", f"{run}/on_time"
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_late_row_split(stream_of(spark, run), o, late, on_time))
    expected_late, expected_on_time = ls.late_rows(raw)
    assert_same_rows(spark_result(spark.read.parquet(late)), spark_result(expected_late))
    assert spark.read.parquet(on_time).count() == expected_on_time.count()


def test_landing_ingest_after_restart(spark, sf001, run):
    lines = read_landing_lines(spark, sf001)
    records, quarantine = f"{run}/records", f"{run}/quarantine"

    def start(options):
        stream = ls.landing_line_stream(spark, f"{run}/landing", max_files_per_trigger=1)
        ls.stream_landing_ingest(stream, options, records, quarantine)

    two_runs(spark, lines, "landed_at", run, start)
    valid, bad = landing.parse_landing_lines(lines)
    assert_same_rows(spark_result(spark.read.parquet(records)), spark_result(valid))
    assert spark.read.parquet(quarantine).count() == bad.count()


def test_hourly_spend_closes_hours_behind_the_watermark(spark, sf001, run):
    raw = read_gateway_log(spark, sf001)
    path = f"{run}/hourly"
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_hourly_spend(stream_of(spark, run), o, path))
    out = spark.read.parquet(path)
    keys = out.groupBy("hour_start", "model").count().filter("count > 1").count()
    assert keys == 0
    batch = spend.hourly_spend_by_model(raw)
    # Every emitted hour holds at most the rows the batch report counts for it.
    joined = out.join(batch.withColumnsRenamed({"row_count": "all_rows", "total_cost": "all_cost"}), ["hour_start", "model"])
    assert joined.count() == out.count() > 0
    assert joined.filter("row_count > all_rows").count() == 0
    # Hours that lost no late row hold the same cost as in the batch report.
    complete = joined.filter("row_count = all_rows")
    assert complete.count() > 0
    assert complete.filter("abs(total_cost - all_cost) > 1e-9").count() == 0


def test_streams_read_a_table_of_several_files(spark, tmp_path):
    from support import data_dir

    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/gateway_log.parquet").repartition(3).write.parquet(f"{tmp_path}/gateway_log.parquet")
    rows = lambda folder: sorted(map(str, stream_jobs.stream_cost_by_model(spark, str(folder)).selectExpr("model", "round(total_cost, 6)").collect()))
    assert rows(tmp_path) == rows(source) != []


def test_feed_differences_after_restart(spark, sf001, run):
    raw, lines = read_gateway_log(spark, sf001), read_landing_lines(spark, sf001)
    options = ls.StreamOptions(checkpoint=f"{run}/checkpoints")
    for name in ("log", "lines"):
        os.makedirs(f"{run}/{name}/landing")
    for chunks in (range(CHUNKS // 2), range(CHUNKS // 2, CHUNKS), []):
        land(raw, "ingested_at", f"{run}/log", chunks)
        land(lines, "landed_at", f"{run}/lines", chunks)
        ls.stream_feed_arrivals(stream_of(spark, f"{run}/log"), ls.landing_line_stream(spark, f"{run}/lines/landing", max_files_per_trigger=1), options, f"{run}/arrivals")
    first = lambda rows: {r.data_request_id: r.t for r in rows.groupBy("data_request_id").agg(F.min("ingested_at").alias("t")).collect()}
    log, landed = first(raw), first(landing.parse_landing_lines(lines)[0])
    expected = {(i, "log", t) for i, t in log.items() if i not in landed} | {(i, "landing", t) for i, t in landed.items() if i not in log}
    found = ls.feed_differences(spark, f"{run}/arrivals").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert len(log.keys() & landed.keys()) > 0


def plain_alerts(rows, budget):
    """The same alerts from one loop over all records in order of arrival."""
    seen, spent, alerts = set(), {}, {}
    for r in sorted(rows, key=lambda r: (r.ingested_at, r.data_request_id)):
        if r.data_request_id in seen:
            continue
        seen.add(r.data_request_id)
        if r.day is None or r.data_user_id is None or r.micros is None:
            continue
        key = (r.data_user_id, r.day)
        spent[key] = spent.get(key, 0) + r.micros
        if spent[key] > budget * 1e6 and key not in alerts:
            alerts[key] = (*key, r.data_request_id, r.ingested_at, spent[key] / 1e6)
    return set(alerts.values())


@pytest.mark.parametrize("budget", [0.1, 0.03])
def test_budget_alerts_after_restart(spark, odd, run, budget):
    raw = read_gateway_log(spark, odd)
    two_runs(spark, raw, "ingested_at", run, lambda o: ls.stream_budget_alerts(stream_of(spark, run), o, f"{run}/out", budget))
    rows = raw.select("data_request_id", "ingested_at", "data_user_id", utc_date(parse_request_time("data_timestamp")).alias("day"),
                      F.round(clean_double("data_cost") * 1_000_000).cast("long").alias("micros")).collect()
    expected, found = plain_alerts(rows, budget), ls.budget_alerts(spark, f"{run}/out").collect()
    assert len(found) == len(expected) > 10 and {tuple(r) for r in found} == expected
