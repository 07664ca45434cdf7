"""Saving, reading back, verifying and upserting tables."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from frames import T0, gateway_rows
from support import assert_same_rows, spark_result
from tokenledger import schemas
from tokenledger.operators import advisor, ingest
from tokenledger.operators.dedupe import latest_per_request, merge_in_place, request_bucket
from tokenledger.plans import storage
from tokenledger.plans.nightly import run_nightly_usage_job
from tokenledger.sources import landing
from tokenledger.sources.tables import (logs_from_records, read_gateway_log, read_landing_lines, read_prompt_catalog,
                                        register_external_table, replace_table, scan_catalog_table,
                                        scan_log_path, table_path, verify_saved_table)


def ns():
    return f"spark_catalog.storage_test_{uuid.uuid4().hex[:8]}"


def test_request_log_save_replaces_and_binds_by_name(spark, sf001):
    log = ingest.conform_log_schema(read_gateway_log(spark, sf001), read_prompt_catalog(spark, sf001))
    table = f"{ns()}.llm_request_logs"
    storage.save_request_log(log, table)
    again = storage.save_request_log(log.select(*reversed(log.columns)), table)
    assert again.columns == schemas.REQUEST_LOG.fieldNames()
    assert_same_rows(spark_result(again), spark_result(log))


def test_insights_save_replaces_even_when_empty(spark, sf001):
    stats = advisor.category_model_stats(read_gateway_log(spark, sf001), read_prompt_catalog(spark, sf001))
    table = f"{ns()}.llm_optimization_insights"
    assert storage.save_insights(advisor.swap_opportunities(stats), table).count() > 0
    emptied = storage.save_insights(advisor.swap_opportunities(stats).limit(0), table)
    assert emptied.count() == 0 and emptied.columns == schemas.OPPORTUNITY_COLUMNS


def test_verify_reports_schema_and_count(spark, sf001):
    log = ingest.conform_log_schema(read_gateway_log(spark, sf001), read_prompt_catalog(spark, sf001))
    table = f"{ns()}.llm_request_logs"
    storage.save_request_log(log, table)
    rows = verify_saved_table(spark, table).orderBy("position").collect()
    assert [r.column_name for r in rows] == schemas.REQUEST_LOG.fieldNames()
    assert {r.row_count for r in rows} == {log.count()}
    assert rows[0].data_type == "timestamp" and rows[5].data_type == "int"


def test_scans_fail_on_unknown_targets(spark, sf001, tmp_path):
    with pytest.raises(Exception):
        scan_log_path(spark, str(tmp_path / "nothing-here")).collect()
    with pytest.raises(Exception):
        scan_catalog_table(spark, "spark_catalog.no_such_schema.no_such_table").collect()
    name = register_external_table(spark, f"{ns()}.gateway_log", table_path(sf001, "gateway_log"))
    assert scan_catalog_table(spark, name).count() == read_gateway_log(spark, sf001).count()


def test_upsert_is_idempotent_and_keeps_latest(spark, sf001):
    table = f"{ns()}.requests"
    storage.create_request_table(read_gateway_log(spark, sf001), table)
    batch, _ = landing.parse_landing_lines(read_landing_lines(spark, sf001))
    once = spark_result(storage.upsert_requests(batch, table))
    twice = spark_result(storage.upsert_requests(batch, table))
    assert_same_rows(twice, once)
    ids = spark.table(table).groupBy("data_request_id").count().filter("count > 1").count()
    assert ids == 0


def test_upsert_batch_wins_ties_and_older_batch_rows_lose(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 4, 12, 0)
    target = gateway_rows(spark, [dict(request_id=1, status="success", ingested_at=t),
                                  dict(request_id=2, status="success", ingested_at=t)])
    table = f"{ns()}.requests"
    storage.create_request_table(target, table)
    batch = gateway_rows(spark, [dict(request_id=1, status="error", ingested_at=t),
                                 dict(request_id=2, status="error", ingested_at=t - dt.timedelta(hours=1)),
                                 dict(request_id=3, status="timeout", ingested_at=t)])
    got = {r.data_request_id: r.data_status for r in storage.upsert_requests(batch, table).collect()}
    assert got == {1: "error", 2: "success", 3: "timeout"}


def test_upsert_shuffles_only_the_batch(spark, capsys):
    rows = [dict(request_id=i, status="success") for i in range(200)]
    table = f"{ns()}.requests"
    storage.create_request_table(gateway_rows(spark, rows), table, buckets=4)
    batch = gateway_rows(spark, [dict(request_id=i, status="error", ingested_at=T0 + dt.timedelta(days=1)) for i in (None, 5, 500)])
    merge_in_place(spark.table(table), batch.withColumn("_bucket", request_bucket(buckets=4))).explain()
    plan = capsys.readouterr().out
    stored = plan[plan.index("SortMergeJoin"):plan.index("FileScan")]
    assert "Exchange" not in stored and "Bucketed: true" in plan
    for _ in range(2):
        got = storage.upsert_requests(batch, table)
        assert got.count() == 202
        assert {r.data_request_id for r in got.filter("data_status = 'error'").collect()} == {None, 5, 500}
    # One file a bucket, and one for the row without an id.
    assert len(spark.table(table).inputFiles()) <= 5


def test_upsert_lays_out_a_plain_table_anew(spark):
    table = f"{ns()}.requests"
    replace_table(gateway_rows(spark, [dict(request_id=i, status="success") for i in range(20)]), table)
    for _ in range(2):
        got = storage.upsert_requests(gateway_rows(spark, [dict(request_id=5, status="error", ingested_at=T0 + dt.timedelta(days=1))]), table, buckets=4)
        assert got.count() == 20 and [r.data_request_id for r in got.filter("data_status = 'error'").collect()] == [5]
    assert "_bucket" in spark.table(table).columns


def test_nightly_job_writes_everything(spark, sf001):
    raw, cat = read_gateway_log(spark, sf001), read_prompt_catalog(spark, sf001)
    namespace = ns()
    result = run_nightly_usage_job(raw, cat, namespace)
    passing = ingest.raw_log_ingest(raw).count()
    assert result.request_log.count() == passing
    assert result.quarantine.count() == raw.count() - passing
    assert result.request_log.columns == schemas.REQUEST_LOG.fieldNames()
    assert result.verification.count() == 15
    assert spark.table(f"{namespace}.llm_optimization_insights").columns == schemas.OPPORTUNITY_COLUMNS
    err = result.request_log.agg(F.avg((F.col("status") == "error").cast("double"))).first()[0]
    assert abs(err - 0.05) < 0.02
    rerun = run_nightly_usage_job(raw, cat, namespace)
    assert rerun.request_log.count() == passing


def test_logs_from_records_binds_by_name(spark):
    import datetime as dt

    records = [dict(model="m", user_id="u", cost=0.1, input_tokens=1, output_tokens=2,
                    timestamp=dt.datetime(2026, 3, 4), status="success")]
    df = logs_from_records(spark, records)
    assert df.columns == schemas.REQUEST_LOG.fieldNames()
    row = df.first()
    assert (row.model, row.status, row.query_text) == ("m", "success", None)
    with pytest.raises(ValueError):
        logs_from_records(spark, [])
    with pytest.raises(ValueError):
        logs_from_records(spark, None)
    with pytest.raises(Exception, match="required column user_id"):
        logs_from_records(spark, [dict(records[0], user_id=None)]).collect()


def test_registering_a_taken_name_never_drops_it(spark, sf001):
    namespace = ns()
    name = register_external_table(spark, f"{namespace}.gateway_log", table_path(sf001, "gateway_log"))
    assert register_external_table(spark, name, table_path(sf001, "gateway_log")) == name
    other = f"{namespace}.saved"
    replace_table(read_prompt_catalog(spark, sf001), other)
    with pytest.raises(ValueError):
        register_external_table(spark, other, table_path(sf001, "gateway_log"))
    assert spark.table(other).count() == read_prompt_catalog(spark, sf001).count()


def test_upsert_rewrites_only_touched_buckets(spark, sf001):
    import os

    from tokenledger.session import local_path

    table = f"{ns()}.requests"
    storage.create_request_table(read_gateway_log(spark, sf001), table, buckets=16)
    location = local_path(spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first().data_type)

    def files():
        return {d: sorted(os.listdir(os.path.join(location, d))) for d in os.listdir(location) if d.startswith("_bucket=")}

    before = files()
    one = read_gateway_log(spark, sf001).limit(1).withColumn("data_status", F.lit("corrected")).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 1 DAY"))
    after_rows = storage.upsert_requests(one, table, buckets=16)
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) == 1
    rid = one.first().data_request_id
    assert after_rows.filter(F.col("data_request_id") == rid).first().data_status == "corrected"
    assert after_rows.count() == read_gateway_log(spark, sf001).select("data_request_id").distinct().count()
