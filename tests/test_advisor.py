"""Worked answers on the golden log for stats, substitutions, efficiency and savings."""

import pytest

from frames import gateway_rows, catalog, golden
from tokenledger.functions.values import clean_double, sum_or_zero
from tokenledger.operators import advisor, spend


def by(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_swap_opportunities_on_golden_log(spark):
    raw, cat = golden(spark)
    opps = by(advisor.swap_opportunities(advisor.category_model_stats(raw, cat)), "current_model", "recommended_model")
    assert set(opps) == {("gpt-4", "gpt-3.5-turbo"), ("gpt-4", "llama-3-70b"), ("llama-3-70b", "gpt-3.5-turbo")}
    assert all(r["category"] == "translation" for r in opps.values())
    expected = {("gpt-4", "gpt-3.5-turbo"): (95, -0.125, 2, 0.076), ("gpt-4", "llama-3-70b"): (75, 0.125, 2, 0.060),
                ("llama-3-70b", "gpt-3.5-turbo"): (80, -0.25, 1, 0.008)}
    for key, (pct, impact, affected, savings) in expected.items():
        r = opps[key]
        assert r["cost_reduction_pct"] == pytest.approx(pct)
        assert r["quality_impact"] == pytest.approx(impact)
        assert r["affected_requests"] == affected
        assert r["potential_savings"] == pytest.approx(savings)


def test_no_pair_is_returned_both_ways_round(spark):
    raw, cat = golden(spark)
    pairs = {(r.current_model, r.recommended_model) for r in
             advisor.swap_opportunities(advisor.category_model_stats(raw, cat)).collect()}
    assert not {(b, a) for a, b in pairs} & pairs


def test_model_efficiency_on_golden_log(spark):
    raw, _ = golden(spark)
    eff = advisor.model_efficiency(advisor.model_stats(raw)).orderBy("rank").collect()
    assert [r.model for r in eff] == ["gpt-3.5-turbo", "llama-3-70b", "gpt-4"]
    expected = {"gpt-3.5-turbo": (2, 0.003, 4.125, 300, 1375, 1.611111, 2215.277778),
                "llama-3-70b": (2, 0.008, 4.25, 350, 531.25, 1.380952, 733.630952),
                "gpt-4": (3, 0.046667, 4.583333, 800, 98.214286, 0.604167, 59.337798)}
    for r in eff:
        n, cost, q, lat, qpd, speed, value = expected[r.model]
        assert r.cost_count == n
        assert (r.cost_mean, r.quality_score_mean, r.latency_ms_mean) == pytest.approx((cost, q, lat), rel=1e-5)
        assert (r.quality_per_dollar, r.speed_factor, r.value_score) == pytest.approx((qpd, speed, value), rel=1e-6)


def test_cost_metrics_on_golden_log(spark):
    raw, _ = golden(spark)
    m = spend.cost_metrics(raw).first()
    assert m.total_cost == pytest.approx(0.182)
    assert m.avg_cost_per_request == pytest.approx(0.020222, rel=1e-4)
    assert m.median_cost_per_request == pytest.approx(0.01)
    assert m.cost_std == pytest.approx(0.022010, rel=1e-4)
    assert m.total_tokens == 2998
    assert m.avg_tokens_per_request == pytest.approx(333.111111)


def test_cost_by_user_on_golden_log(spark):
    raw, _ = golden(spark)
    users = by(spend.cost_by_user(raw), "user_id")
    assert {u: (round(r["total_cost"], 6), r["request_count"]) for (u,), r in users.items()} == {
        "u1": (0.052, 3), "u2": (0.11, 3), "u3": (0.02, 3)}


def test_savings_summary_on_golden_log(spark):
    raw, cat = golden(spark)
    opps = advisor.swap_opportunities(advisor.category_model_stats(raw, cat))
    total = raw.agg(sum_or_zero(clean_double("data_cost")).alias("total_cost"))
    s = advisor.savings_summary(opps, total).first()
    assert s.opportunity_count == 3
    assert s.total_savings == pytest.approx(0.144)
    assert s.savings_rate_pct == pytest.approx(79.120879, rel=1e-6)
    assert s.best_swap_savings == pytest.approx(0.084)


def test_empty_log_gives_typed_empty_results(spark):
    raw, cat = golden(spark)
    empty = raw.limit(0)
    assert advisor.swap_opportunities(advisor.category_model_stats(empty, cat)).count() == 0
    assert advisor.model_efficiency(advisor.model_stats(empty)).count() == 0
    s = advisor.savings_summary(advisor.swap_opportunities(advisor.category_model_stats(empty, cat)),
                                empty.agg(sum_or_zero(clean_double("data_cost")).alias("total_cost"))).first()
    assert (s.opportunity_count, s.total_savings, s.savings_rate_pct, s.best_swap_savings) == (0, 0.0, None, 0.0)
    m = spend.cost_metrics(empty).first()
    assert (m.total_cost, m.median_cost_per_request, m.total_tokens) == (0.0, None, 0)


def test_cheaper_and_much_better_model_is_not_recommended(spark):
    raw = gateway_rows(spark, [
        dict(model="big", cost=0.05, status="success", quality_score=3.0, prompt_id=1, user_id="u"),
        dict(model="small", cost=0.01, status="success", quality_score=3.5, prompt_id=1, user_id="u"),
        dict(model="tiny", cost=0.001, status="success", quality_score=3.45, prompt_id=1, user_id="u")])
    cat = catalog(spark, [(1, "analysis")])
    pairs = {(r.current_model, r.recommended_model)
             for r in advisor.swap_opportunities(advisor.category_model_stats(raw, cat)).collect()}
    assert pairs == {("small", "tiny")}


def test_nan_quality_and_free_model(spark):
    raw = gateway_rows(spark, [
        dict(model="free", cost=0.0, status="success", quality_score=4.0, latency_ms=10, user_id="u"),
        dict(model="paid", cost=0.01, status="success", quality_score=float("nan"), latency_ms=10, user_id="u"),
        dict(model="paid", cost=0.02, status="success", quality_score=4.0, latency_ms=20, user_id="u"),
        dict(model="solo", cost=0.03, status="Success", quality_score=4.0, latency_ms=20, user_id="u")])
    eff = by(advisor.model_efficiency(advisor.model_stats(raw)), "model")
    assert set(eff) == {("free",), ("paid",)}
    assert eff[("free",)]["quality_per_dollar"] is None and eff[("free",)]["rank"] == 2
    assert eff[("paid",)]["cost_count"] == 1 and eff[("paid",)]["quality_score_std"] is None


def test_swap_target_closure_follows_chains(spark):
    raw = gateway_rows(spark, [
        dict(model=m, cost=c, status="success", quality_score=4.0, prompt_id=1, user_id="u")
        for m, c in [("a", 0.05), ("b", 0.03), ("c", 0.01)]])
    cat = catalog(spark, [(1, "writing")])
    stats = advisor.category_model_stats(raw, cat)
    best = advisor.best_swap_per_model(advisor.swap_opportunities(stats))
    closure = by(advisor.swap_target_closure(stats, best), "start_model")
    assert {k[0]: (v["final_model"], v["hops"]) for k, v in closure.items()} == {
        "a": ("c", 1), "b": ("c", 1), "c": ("c", 0)}


def test_stats_survive_repartitioning(spark):
    raw, cat = golden(spark)
    a = sorted(advisor.category_model_stats(raw, cat).collect())
    b = sorted(advisor.category_model_stats(raw.repartition(7), cat.repartition(3)).collect())
    assert a == b
