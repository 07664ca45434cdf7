"""Sessions, users of any span of days, prices in force and the confidence of swap advice."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import catalog, gateway_rows
from tokenledger.functions.timestamps import parse_request_time, utc_date
from tokenledger.operators import activity, advisor, confidence, pricing
from tokenledger.operators.dedupe import latest_per_request
from tokenledger.plans import reports, storage
from tokenledger.session import run_folder
from tokenledger.sources.tables import read_gateway_log


def test_sessions_end_after_more_than_the_gap(spark):
    times = ["10:00:00", "10:30:00", "11:00:00.000001", "23:50:00", "23:59:59"]
    rows = [dict(user_id="u", timestamp=f"2026-03-02T{t}Z", cost=1.0) for t in times]
    rows += [dict(user_id="u", timestamp="2026-03-03T00:20:00Z", cost=float("nan")), dict(user_id=None), dict(user_id="u", timestamp="soon"),
             dict(user_id="v", timestamp="2026-03-02T10:00:00Z")]
    found = activity.user_session_spend(gateway_rows(spark, rows)).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.session_end.strftime("%d %H:%M:%S"), r.request_count, r.total_cost) for r in found] == [
        ("u", "02 10:30:00", 2, 2.0), ("u", "02 11:00:00", 1, 1.0), ("u", "03 00:20:00", 3, 2.0), ("v", "02 10:00:00", 1, 0.0)]


def test_users_of_spans_are_close(spark, sf001):
    rows = (read_gateway_log(spark, sf001).select(utc_date(parse_request_time("data_timestamp")).alias("day"), "data_user_id")
            .dropna().groupBy("day", "data_user_id").count().collect())
    found = storage.distinct_users_any_range(spark, sf001).collect()
    days = sorted({r.day for r in rows})
    assert len(found) == len(days) * (len(days) + 1) // 2
    for span in found:
        inside = [r for r in rows if span.first_date <= r.day <= span.last_date]
        users = len({r.data_user_id for r in inside})
        assert span.row_count == sum(r["count"] for r in inside) and abs(span.users_estimate - users) <= 0.05 * users


def test_a_new_day_joins_the_stored_ones(spark):
    day = lambda d, users: gateway_rows(spark, [dict(user_id=u, timestamp=f"2026-03-0{d}T01:00:00Z") for u in users])
    folder = run_folder(spark, "days")
    storage.store_day_summaries(day(2, "ab"), folder)
    storage.store_day_summaries(day(3, "bcc"), folder)
    stored = storage.store_day_summaries(day(3, "bcd"), folder)
    spans = {(r.first_date.day, r.last_date.day): (r.row_count, r.users_estimate) for r in activity.users_of_every_span(stored).collect()}
    assert spans == {(2, 2): (2, 2), (2, 3): (5, 4), (3, 3): (3, 3)}


def test_price_ties_and_gaps(spark):
    at = lambda hour, minute=0: dt.datetime(2026, 3, 2, hour, minute)
    prices = spark.createDataFrame([
        (1, "M ", at(10), at(9), 1.0, 2.0), (2, "m", at(10), at(11), 3.0, 4.0), (3, "m", at(10), at(11), 5.0, 6.0), (4, "m", at(12, 30), at(1), None, 1.0),
        (5, "other", at(0), at(0), 9.0, 9.0)], "price_id long, model string, effective_from timestamp, published_at timestamp, input_usd_per_mtok double, output_usd_per_mtok double")
    times = ["09:59:59", "10:00:00", "12:29:59", "12:30:00", "23:00:00"]
    log = gateway_rows(spark, [dict(model="M", timestamp=f"2026-03-02T{t}Z", input_tokens=1_000_000, output_tokens=0) for t in times] + [dict(model=None), dict(model="none")])
    found = {r.request_id: (r.price_id, r.list_cost) for r in pricing.price_in_force(log, prices).collect()}
    assert found == {1: (None, None), 2: (3, 5.0), 3: (3, 5.0), 4: (4, None), 5: (4, None), 7: (None, None)}


def test_confidence_bounds_match_plain_redraws(spark):
    """Costs here are made up: many small ones and a few that are a hundred times larger."""
    rng = np.random.default_rng(4)
    costs = {"big": np.round(np.where(rng.random(400) < 0.03, 2.0, 0.03) * rng.lognormal(0, 0.5, 400), 6), "small": np.round(rng.lognormal(-6, 1, 25), 6), "one": [0.001]}
    rows = [dict(model=m, cost=float(c), status="success", quality_score=4.0, prompt_id=1) for m, cs in costs.items() for c in cs]
    raw, labels = gateway_rows(spark, rows + [dict(model=None, cost=0.5, status="success", quality_score=4.0, prompt_id=1)]), catalog(spark, [(1, "writing")])

    def bounds(log):
        stats = advisor.category_model_stats(log, labels).checkpoint()
        means = confidence.redrawn_means(confidence.cost_bins(log, labels))
        return {(r.current_model, r.recommended_model): r for r in confidence.swap_advice_confidence(advisor.swap_opportunities(stats), stats, means).collect()}

    found, again = bounds(raw), bounds(raw.repartition(7, "data_cost"))
    redraw = lambda cs: rng.choice(cs, (20_000, len(cs))).mean(axis=1)
    for (current, recommended), row in found.items():
        low, high = np.percentile(len(costs[current]) * (redraw(costs[current]) - redraw(costs[recommended])), [5, 95])
        assert abs(row.savings_low - low) < 0.1 * (high - low) and abs(row.savings_high - high) < 0.1 * (high - low)
        assert row.recommended_requests == len(costs[recommended])
        other = again[current, recommended]
        assert (other.savings_low, other.savings_high) == (row.savings_low, row.savings_high)
    assert ("big", "small") in found and ("big", "one") in found


def test_every_advised_swap_has_bounds(spark, odd):
    found = reports.swap_advice_confidence(spark, odd).collect()
    assert len(found) == reports.model_swap_opportunities(spark, odd).count() > 0
    assert all(r.savings_low <= r.savings_high for r in found)


def test_requests_without_a_model_support_no_advice(spark):
    rows = [dict(model=m, cost=c, status="success", quality_score=4.0, prompt_id=1) for m, c in ((None, 0.9), (None, 0.001), ("a", 0.5), ("b", 0.1))]
    stats = advisor.category_model_stats(gateway_rows(spark, rows), catalog(spark, [(1, "writing")]))
    assert {r.model for r in stats.collect()} == {"a", "b"}
    assert [(r.current_model, r.recommended_model) for r in advisor.swap_opportunities(stats).collect()] == [("a", "b")]


def test_ranks_solve_the_equations(spark, sf001):
    """Against one pass over each user's requests and a dense matrix."""
    log = read_gateway_log(spark, sf001)
    rows = latest_per_request(log).select("data_user_id", parse_request_time("data_timestamp").alias("t"), "data_request_id", "data_model").dropna().collect()
    rows = sorted((r.data_user_id, r.t, r.data_request_id, r.data_model.strip().lower()) for r in rows)
    models = sorted({r[3] for r in rows}) + ["alone"]
    m = np.zeros((len(models), len(models)))
    for a, b in zip(rows, rows[1:]):
        if a[0] == b[0] and a[3] != b[3]:
            m[models.index(a[3]), models.index(b[3])] += 1
    out, n = m.sum(axis=1), len(models)
    share = np.where(out[:, None] > 0, m / np.maximum(out, 1)[:, None], 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15 / n))
    found, moves = activity.model_moves(log)
    found = activity.migration_rank(found.union(spark.createDataFrame([("alone",)], "model string")), moves.checkpoint()).collect()
    assert len(found) == n
    for row in found:
        i = models.index(row.model)
        assert (row.moves_in, row.moves_out) == (m[:, i].sum(), out[i]) and row["rank"] == pytest.approx(rank[i], rel=1e-9)


def test_classifier_writes_its_own_accuracy(spark, monkeypatch, sf001):
    saved = []
    monkeypatch.setattr(reports, "replace_table", lambda df, name: saved.append((name, df.collect())))
    assert reports.prompt_category_classifier(spark, sf001).columns[-1] == "predicted_category"
    (name, rows), = saved
    assert name.endswith(".prompt_classifier_accuracy") and rows
