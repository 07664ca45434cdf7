"""Sketches and learned estimates against brute force or held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import gateway_rows
from tokenledger.operators import learn, sketches
from support import data_dir
from tokenledger.sources.tables import read_gateway_log, read_prompt_catalog


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    """The mid-size tables, and the copy with extra NULLs, repeats and repeated keys."""
    return data_dir(request.param)


def test_approx_quantiles_have_small_rank_error(spark, folder):
    log = read_gateway_log(spark, folder)
    got = sketches.approx_cost_quantiles(log).collect()
    pdf = log.select("data_model", "data_cost").toPandas()
    pdf = pdf[pdf.data_model.notna() & pdf.data_cost.notna()]
    for r in got:
        values = np.sort(pdf[pdf.data_model == r.model].data_cost.to_numpy())
        assert r.row_count == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert (values < v).mean() <= q + 0.01 and (values <= v).mean() >= q - 0.01


def test_approx_distinct_users_within_five_percent(spark, folder):
    log = read_gateway_log(spark, folder)
    exact = {r.model: r.n for r in log.filter("data_model is not null and data_user_id is not null")
             .groupBy(F.col("data_model").alias("model")).agg(F.countDistinct("data_user_id").alias("n")).collect()}
    for r in sketches.approx_distinct_users_by_model(log).collect():
        assert abs(r.users_estimate - exact[r.model]) <= 0.05 * exact[r.model]


def test_heavy_hitters_against_exact_counts(spark, folder):
    log = read_gateway_log(spark, folder).repartition(6)
    exact = {r.data_user_id: r["count"] for r in log.filter("data_user_id is not null").groupBy("data_user_id").count().collect()}
    n = sum(exact.values())
    got = {r.data_user_id: r.row_estimate for r in sketches.heavy_hitters(log, "data_user_id", 0.01).collect()}
    for user, count in exact.items():
        if count > 0.01 * n:
            assert user in got
        if count < 0.005 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - exact[user]) <= 0.005 * n


def test_heavy_hitters_find_a_dominant_key(spark):
    # Made-up log: one account sends a third of the requests.
    rows = [dict(user_id="hot" if i % 3 == 0 else f"user{i}") for i in range(3000)]
    log = gateway_rows(spark, rows).repartition(4)
    got = {r.data_user_id: r.row_estimate for r in sketches.heavy_hitters(log, "data_user_id", 0.01, tracked=1000).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 1000) <= 15


def test_token_price_fit_matches_least_squares(spark, folder):
    log = read_gateway_log(spark, folder)
    fit = {r.model: r for r in learn.token_price_fit(log).collect()}
    pdf = log.select("data_model", "data_cost", "data_input_tokens", "data_output_tokens").toPandas().dropna()
    pdf = pdf[pdf.data_cost >= 0]
    for model, g in pdf.groupby("data_model"):
        x = g[["data_input_tokens", "data_output_tokens"]].to_numpy(float)
        (a, b), *_ = np.linalg.lstsq(x, g.data_cost.to_numpy(), rcond=None)
        rmse = np.sqrt(np.mean((g.data_cost.to_numpy() - x @ [a, b]) ** 2))
        r = fit[model]
        assert r.row_count == len(g)
        assert r.input_usd_per_mtok == pytest.approx(a * 1e6, rel=1e-6, abs=1e-9)
        assert r.output_usd_per_mtok == pytest.approx(b * 1e6, rel=1e-6, abs=1e-9)
        assert r.rmse == pytest.approx(rmse, rel=1e-6, abs=1e-12)


def test_token_price_fit_is_null_when_tokens_are_proportional(spark):
    rows = [dict(model="p", cost=0.001 * k, input_tokens=10 * k, output_tokens=20 * k) for k in range(1, 5)]
    r = learn.token_price_fit(gateway_rows(spark, rows)).first()
    assert (r.row_count, r.input_usd_per_mtok, r.output_usd_per_mtok, r.rmse) == (4, None, None, None)


def test_classifier_beats_keyword_rules_on_holdout(spark, folder):
    cat = read_prompt_catalog(spark, folder)
    report = learn.classifier_accuracy(learn.fit_category_classifier(cat), cat).first()
    assert report.model_accuracy >= 0.80
    assert report.model_accuracy > report.rules_accuracy


def test_classifier_never_trains_on_holdout(spark, folder):
    cat = read_prompt_catalog(spark, folder)
    train = learn.labelled_prompts(cat).filter(~F.col("holdout"))
    assert train.filter(F.pmod("prompt_id", F.lit(5)) == 0).count() == 0


def test_quality_regressor_beats_per_model_mean(spark, folder):
    log, cat = read_gateway_log(spark, folder), read_prompt_catalog(spark, folder)
    pred = learn.quality_predictions(log, cat)
    rows = log.filter("data_status = 'success' and data_quality_score is not null and not isnan(data_quality_score)")
    train = rows.filter(F.pmod("data_request_id", F.lit(5)) != 0)
    hold = rows.filter(F.pmod("data_request_id", F.lit(5)) == 0)
    overall = train.agg(F.avg("data_quality_score")).first()[0]
    means = train.groupBy("data_model").agg(F.avg("data_quality_score").alias("mu"))
    base = hold.join(means, "data_model", "left").select(
        F.sqrt(F.avg(F.pow(F.col("data_quality_score") - F.coalesce("mu", F.lit(overall)), 2)))).first()[0]
    assert pred.count() == hold.count()
    scored = hold.join(pred.dropDuplicates(["data_request_id", "ingested_at"]), ["data_request_id", "ingested_at"])
    assert scored.count() == hold.count()
    rmse = scored.select(F.sqrt(F.avg(F.pow(F.col("data_quality_score") - F.col("predicted_quality"), 2)))).first()[0]
    assert pred.filter("predicted_quality < 1 or predicted_quality > 5").count() == 0
    assert rmse < base
