"""Properties: breakdowns add up to totals, and exact percentiles agree with numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger.functions.values import clean_double
from tokenledger.operators import spend
from tokenledger.operators.percentiles import exact_percentiles
from tokenledger.sources.tables import read_gateway_log


def test_breakdowns_add_up_to_the_total(spark, sf001):
    log = read_gateway_log(spark, sf001)
    total = spend.cost_metrics(log).first().total_cost
    by_model = spend.cost_by_model(log).agg(F.sum("total_cost")).first()[0]
    null_model = log.filter("data_model is null").agg(F.coalesce(F.sum(clean_double("data_cost")), F.lit(0.0))).first()[0]
    assert by_model + null_model == pytest.approx(total)
    costed = log.filter("data_user_id is not null").agg(F.count(clean_double("data_cost"))).first()[0]
    assert spend.cost_by_user(log).agg(F.sum("request_count")).first()[0] == costed


def test_shares_add_up_to_one_hundred(spark, sf001):
    log = read_gateway_log(spark, sf001)
    assert spend.cost_share_by_model(log).agg(F.sum("share_pct")).first()[0] == pytest.approx(100.0)
    assert spend.code_prompt_cost_share(log).agg(F.sum("cost_share_pct")).first()[0] == pytest.approx(100.0)


QS = {"p0": 0.0, "p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_percentiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    groups = rng.integers(0, 4, 3000)
    values = rng.integers(0, 60, 3000).astype(float)  # many repeated values
    values[rng.random(3000) < 0.05] = np.nan  # NULLs are skipped
    rows = [(int(g), None if np.isnan(v) else float(v)) for g, v in zip(groups, values)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    grouped = {r.g: r for r in exact_percentiles(df, "v", QS, ["g"]).collect()}
    for g in range(4):
        vals = values[(groups == g) & ~np.isnan(values)]
        assert grouped[g].row_count == len(vals)
        for name, q in QS.items():
            assert grouped[g][name] == pytest.approx(np.quantile(vals, q, method="linear"))
    whole = exact_percentiles(df, "v", QS, partitions=16).first()
    vals = values[~np.isnan(values)]
    assert whole.row_count == len(vals)
    for name, q in QS.items():
        assert whole[name] == pytest.approx(np.quantile(vals, q, method="linear"))


def test_exact_percentiles_of_one_value_and_of_none(spark):
    one = spark.createDataFrame([(7.5,)], "v double")
    row = exact_percentiles(one, "v", QS).first()
    assert row.row_count == 1 and all(row[n] == 7.5 for n in QS)
    none = exact_percentiles(one.filter("v < 0"), "v", QS).first()
    assert none.row_count == 0 and all(none[n] is None for n in QS)
