"""Request-time parsing, the contract check and conformance to the request-log layout."""

import datetime as dt

from pyspark.sql import functions as F

from frames import catalog, gateway_rows
from tokenledger.functions.timestamps import parse_request_time, time_form
from tokenledger.operators import ingest

TIMES = [
    ("2026-03-04T10:15:02.123456Z", dt.datetime(2026, 3, 4, 10, 15, 2, 123456), "utc_z"),
    ("2026-03-04 10:15:02", dt.datetime(2026, 3, 4, 10, 15, 2), "no_zone"),
    ("2026-03-04T11:15:02+01:00", dt.datetime(2026, 3, 4, 10, 15, 2), "offset"),
    ("2026-03-04T05:15:02-05:00", dt.datetime(2026, 3, 4, 10, 15, 2), "offset"),
    ("2026-03-04T10:15:02.123Z", dt.datetime(2026, 3, 4, 10, 15, 2, 123000), "utc_z"),
    ("", None, "unreadable"),
    ("not-a-timestamp", None, "unreadable"),
    ("2026-13-45T99:00:00Z", None, "unreadable"),
    ("03/04/2026 10:15", None, "unreadable"),
    ("NaT", None, "unreadable"),
    ("yesterday", None, "unreadable"),
    ("2026-02-30T10:00:00Z", None, "unreadable"),
    (" 2026-03-04T10:15:02Z", None, "unreadable"),
    ("2026-03-04T10:15:02Z\n", None, "unreadable"),
    ("2026-03-04T10:15:02.1234567Z", None, "unreadable"),
    (None, None, "null"),
]


def test_parse_request_time(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "t string")
    rows = df.select(parse_request_time("t").alias("ts"), time_form("t").alias("form")).collect()
    for (text, expected, form), r in zip(TIMES, rows):
        assert (r.ts, r.form) == (expected, form), text


def test_parsing_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-04 10:15:02",)], "t string").select(parse_request_time("t").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = df.select(F.unix_micros("ts").alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2026, 3, 4, 10, 15, 2, tzinfo=dt.timezone.utc).timestamp() * 1e6)


def test_contract_reasons_follow_rule_order(spark):
    raw = gateway_rows(spark, [
        dict(timestamp="bad", user_id=None),
        dict(user_id=None, cost=None),
        dict(user_id="u", cost=float("nan"), model=None),
        dict(user_id="u", cost=0.1, model=None),
        dict(user_id="u", cost=0.1, model="m", input_tokens=None),
        dict(user_id="u", cost=0.1, model="m", input_tokens=1, output_tokens=None),
        dict(user_id="", cost=-0.1, model="", input_tokens=0, output_tokens=0),
    ])
    reasons = [r.reason for r in ingest.with_contract_check(raw).orderBy("data_request_id").collect()]
    assert reasons == ["timestamp_unreadable", "user_missing", "cost_missing", "model_missing",
                       "input_tokens_missing", "output_tokens_missing", None]
    assert ingest.raw_log_ingest(raw).count() + ingest.quarantined_rows(raw).count() == raw.count()


def test_conform_binds_by_name_and_derives_metrics(spark):
    raw = gateway_rows(spark, [
        dict(user_id="u", cost=0.2, model="m", input_tokens=60, output_tokens=40, prompt_id=7, status="success",
             query_text="q", response_text="r", latency_ms=5, quality_score=4.5),
        dict(user_id="u", cost=0.2, model="m", input_tokens=0, output_tokens=0, prompt_id=None),
    ])
    shuffled = raw.select(*reversed(raw.columns))
    log = ingest.conform_log_schema(shuffled, catalog(spark, [(7, "analysis")])).orderBy("total_tokens").collect()
    assert [(r.query_category, r.total_tokens, r.cost_per_1k_tokens) for r in log] == [
        (None, 0, None), ("analysis", 100, 2.0)]
    assert (log[1].query_text, log[1].response_text, log[1].status, log[1].latency_ms) == ("q", "r", "success", 5)


def test_hour_and_date_are_utc_in_any_session_zone(spark):
    from tokenledger.functions.timestamps import utc_date, utc_hour

    df = spark.createDataFrame([("2026-03-04T23:45:00Z",)], "t string").select(parse_request_time("t").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = df.select(F.unix_micros(utc_hour("ts")).alias("h"), utc_date("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.h == int(dt.datetime(2026, 3, 4, 23, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert row.d == dt.date(2026, 3, 4)
