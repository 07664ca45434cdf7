"""The curated history, restated spend, cached answers, advice tested on later traffic, and logs that lack columns."""

import datetime as dt

import pytest

from frames import catalog, gateway_rows
from tokenledger.operators import advisor, history, spend
from tokenledger.plans.curated import build_curated_usage
from tokenledger.session import run_namespace
from tokenledger.sources.tables import read_gateway_log, read_landing_lines, read_prompt_catalog


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_spend_restatement_follows_versions(spark):
    rows = [dict(request_id=1, timestamp="2026-03-02T10:00:00Z", cost=1.0, ingested_at=at(2, 11)),
            dict(request_id=1, timestamp="2026-03-02T10:00:00Z", cost=1.0, ingested_at=at(2, 11)),
            dict(request_id=1, timestamp="2026-03-02T10:00:00Z", cost=3.0, ingested_at=at(4)),
            dict(request_id=2, timestamp="2026-03-02T23:00:00Z", cost=5.0, ingested_at=at(3)),
            dict(request_id=3, timestamp="2026-03-03T01:00:00Z", cost=7.0, ingested_at=at(3, 2)),
            dict(request_id=3, timestamp="yesterday", cost=7.0, ingested_at=at(5))]
    out = {r.request_date.day: tuple(r)[1:] for r in history.spend_restatement(gateway_rows(spark, rows)).collect()}
    assert out == {2: (1, 1.0, 2, 8.0), 3: (1, 7.0, 0, 0.0)}


def test_each_use_keeps_an_answer_for_a_day(spark):
    base = dict(status="success", model="m", query_text="hello", cost=1.0)
    times = ["2026-03-02T10:00:00Z", "2026-03-02T12:00:00Z", "2026-03-03T12:00:00Z", "2026-03-04T12:00:01Z"]
    rows = [base | dict(timestamp=t) for t in times] + [base | dict(query_text="Hello"), base | dict(query_text=" \n")]
    (row,) = history.response_cache_savings(gateway_rows(spark, rows)).collect()
    assert tuple(row) == ("m", 5, 2, 5.0, 2.0)


def test_backtest_outcomes(spark):
    def row(model, cost, day):
        return dict(timestamp=f"2026-03-0{day}T10:00:00Z", status="success", quality_score=4.0, model=model, cost=cost,
                    prompt_id={"gone": 2}.get(model, 1))
    rows = [row("dear", 1.0, 2), row("cheap", 0.5, 2), row("mid", 0.8, 2), row("dear", 1.0, 7), row("dear", 1.0, 8),
            row("cheap", 0.25, 7), row("new", 0.1, 7)]
    out = {(r.current_model, r.recommended_model): tuple(r)[3:] for r in
           advisor.swap_backtest(gateway_rows(spark, rows), catalog(spark, [(1, "writing"), (2, "analysis")])).collect()}
    assert out == {("dear", "cheap"): (0.5, 2, 1.5, "held"), ("dear", "mid"): (pytest.approx(0.2), 2, None, "unseen"),
                   ("mid", "cheap"): (pytest.approx(0.3), 0, None, "unseen")}


@pytest.mark.parametrize("lacking", [[], ["model"], ["query_category"], ["user_id"], ["model", "query_category", "user_id"]])
def test_breakdowns_leave_out_what_the_log_lacks(spark, lacking):
    log = spark.createDataFrame([("m", "c", "u", 1.5), ("m", None, "v", float("nan"))],
                                "model string, query_category string, user_id string, cost double").drop(*lacking)
    found = {(r.dimension, r.value): r.total_cost for r in spend.cost_breakdowns(log).collect()}
    full = {("model", "m"): 1.5, ("category", "c"): 1.5, ("user", "u"): 1.5, ("user", "v"): 0.0}
    assert found == {k: v for k, v in full.items() if spend.BREAKDOWNS[k[0]] not in lacking}
    assert tuple(spend.token_totals(log).first()) == (0, 0.0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_curated_history_accounts_for_every_request(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw, lines = read_gateway_log(spark, data_dir), read_landing_lines(spark, data_dir)
    result = build_curated_usage(raw, lines, read_prompt_catalog(spark, data_dir), run_namespace(spark, "test"))
    rows, quarantined = result.history.count(), result.quarantine.count()
    assert rows == result.history.select("request_id").distinct().count() and quarantined > 0
    assert rows + quarantined >= raw.select("data_request_id").distinct().count()
    assert result.verification.first()["row_count"] == rows
    assert result.history.filter("model <> lower(trim(model)) or query_category = ''").isEmpty()
    assert result.cost_by_user.agg({"request_count": "sum"}).first()[0] == rows
