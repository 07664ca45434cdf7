"""The bills' audit, the prompt pool, shared words, and the daily usage refresh, against plain loops."""

import datetime as dt
import itertools
import re
import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import T0, gateway_rows
from support import assert_same_rows, data_dir, spark_result
from tokenledger import schemas
from tokenledger.operators import prompts
from tokenledger.plans import refresh
from tokenledger.sources.tables import read_gateway_log, read_model_prices, read_prompt_catalog


def ns():
    return f"spark_catalog.refresh_test_{uuid.uuid4().hex[:8]}"


def current(folder, columns):
    return duckdb.sql(f"""SELECT {columns} FROM '{folder}/gateway_log.parquet'
                          QUALIFY row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) = 1""").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audited_and_set_aside_requests_are_all_requests(spark, scale):
    raw = read_gateway_log(spark, data_dir(scale))
    made = refresh.audit_bills(raw, read_model_prices(spark, data_dir(scale)), ns())
    ids = [r[0] for part in (made.audited, made.set_aside) for r in part.select("request_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in current(data_dir(scale), "data_request_id"))
    assert made.set_aside.filter("reason IS NULL").isEmpty()
    gap = made.audit.select(F.max(F.abs(F.expr("billed_cost - list_cost - overcharge + undercharge")))).first()[0]
    assert gap < 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrase_sets_equal_a_plain_count(spark, scale):
    requests = [(set(re.findall(r"[^\W_]+", text.lower())), cost is not None and cost > 0.01)
                for text, cost in current(data_dir(scale), "data_query_text, data_cost") if text is not None]
    total = sum(costly for _, costly in requests)
    single = Counter(w for words, costly in requests if costly for w in words)
    kept = {w for w, n in single.items() if n * 50 >= total}
    costly_count, request_count = Counter(), Counter()
    for words, costly in requests:
        for size in (2, 3):
            for combined in itertools.combinations(sorted(words & kept), size):
                request_count[combined] += 1
                costly_count[combined] += costly
    expected = {(c, n, request_count[c]) for c, n in costly_count.items() if n and n * 50 >= total}
    got = [(tuple(r.words), r.costly_count, r.request_count) for r in prompts.phrase_sets(read_gateway_log(spark, data_dir(scale))).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_phrase_sets_of_nothing(spark):
    assert prompts.phrase_sets(gateway_rows(spark, [])).count() == 0
    cheap = gateway_rows(spark, [dict(query_text="two words", cost=c) for c in (0.01, None, float("nan"))])
    assert prompts.phrase_sets(cheap).count() == 0


def test_pool_takes_the_earliest_entry_and_fills_gaps(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [(3, "Fix it", " Writing ", "high", "curated", T0), (2, "Fix it", "analysis", None, "import", later), (4, "fix it", None, None, "import", T0),
            (5, "  ", "writing", None, "import", T0), (6, None, "writing", None, "import", T0), (7, "who?", " ", None, "import", T0)]
    log = gateway_rows(spark, [dict(query_text=t) for t in ("Fix it", "Fix it", "translate this", "", None)])
    pool = prompts.prompt_pool(log, spark.createDataFrame(rows, schemas.PROMPT_CATALOG))
    assert sorted(map(tuple, pool.collect())) == [
        ("Fix it", "writing", "high", "curated", 2), ("fix it", "code_debugging", "medium", "import", 0),
        ("translate this", "translation", "low", "user_submitted", 1), ("who?", "general_qa", None, "import", 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pool_holds_every_text_once(spark, scale):
    folder = data_dir(scale)
    pool, profile = refresh.refresh_prompt_pool(read_gateway_log(spark, folder), read_prompt_catalog(spark, folder), ns())
    sent = Counter(t for t, in current(folder, "data_query_text") if t and t.strip())
    listed = {t for t, in duckdb.sql(f"SELECT query_text FROM '{folder}/prompt_catalog.parquet'").fetchall() if t and t.strip()}
    assert sorted((r.query_text, r.request_count) for r in pool.collect()) == sorted((t, sent[t]) for t in listed | set(sent))
    assert profile.filter("query_category IS NULL").first().prompt_count == len(listed | set(sent))


def test_refresh_moves_corrected_requests_and_can_be_repeated(spark):
    def row(i, day, hour, model="m", cost=1.0):
        return dict(request_id=i, timestamp=f"2026-03-0{day}T10:00:00Z" if day else "soon", model=model, cost=cost, input_tokens=1, output_tokens=2,
                    ingested_at=T0 + dt.timedelta(hours=hour))
    tables = [f"{ns()}.{name}" for name in ("requests", "report")]
    batches = [[row(1, 1, 0), row(2, 2, 0), row(3, None, 0)],
               [row(1, 2, 24, " M "), row(3, 4, 24), row(4, 3, 24, cost=float("nan"))],
               [row(1, 1, 12), row(2, 2, 48, None)]]  # an outdated version, and one that loses its model
    for done in range(1, 4):
        for _ in range(2):
            report = refresh.refresh_daily_usage(gateway_rows(spark, batches[done - 1]), *tables)
            whole = refresh.daily_usage(refresh._usage_rows(gateway_rows(spark, sum(batches[:done], []))))
            assert_same_rows(spark_result(report), spark_result(whole))
    assert sorted((r.request_date.day, r.request_count, r.total_cost, r.total_tokens) for r in report.collect()) == [(2, 1, 1.0, 3), (3, 1, 0.0, 3), (4, 1, 1.0, 3)]
    assert spark.table(tables[0]).count() == 4


def test_refresh_of_an_empty_log(spark):
    assert refresh.refresh_daily_usage(gateway_rows(spark, []), *[f"{ns()}.{name}" for name in ("requests", "report")]).count() == 0


def test_refresh_reads_stored_requests_by_their_buckets(spark):
    tables = [f"{ns()}.{name}" for name in ("requests", "report")]
    rows = [dict(request_id=i, timestamp="2026-03-01T10:00:00Z", model="m", cost=1.0, ingested_at=T0) for i in range(100)]
    for _ in range(3):
        refresh.refresh_daily_usage(gateway_rows(spark, rows), *tables, buckets=4)
        assert len(spark.table(tables[0]).inputFiles()) == 4  # each bucket is rewritten by one task, so files do not pile up
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {tables[0]}").collect()}
    assert details["Num Buckets"] == "4" and details["Bucket Columns"] == "[`request_id`]"


def test_refresh_mends_requests_left_on_two_dates(spark):
    tables = [f"{ns()}.{name}" for name in ("requests", "report")]
    batch = gateway_rows(spark, [dict(request_id=i, timestamp="2026-03-02T10:00:00Z", model="m", cost=1.0, ingested_at=T0) for i in range(3)])
    refresh.refresh_daily_usage(batch, *tables, buckets=4)
    # As if a refresh had ended after writing the new date, but before taking the old version from the old one.
    stale = spark.table(tables[0]).filter("request_id = 1").withColumn("day", F.lit("2026-03-01")).withColumn("ingested_at", F.expr("ingested_at - INTERVAL 1 DAY"))
    stale.checkpoint().write.insertInto(tables[0])
    report = refresh.refresh_daily_usage(batch, *tables, buckets=4)
    assert [(r.request_date.day, r.request_count) for r in report.collect()] == [(2, 3)] and spark.table(tables[0]).count() == 3
