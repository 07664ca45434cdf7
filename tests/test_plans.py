"""Physical plans: JVM-only expressions, no Cartesian products, pruned scans, map-side limits."""

import pytest

from jobs import job

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JVM_ONLY = ["cost_by_model", "cost_metrics", "category_model_stats", "model_swap_opportunities", "model_efficiency",
            "value_distributions", "classified_cost_by_category", "prompt_features", "latency_percentiles_by_model",
            "conform_log_schema", "json_quarantine_profile", "request_version_dedupe", "attach_prompts",
            "synthetic_prompts", "token_metrics", "model_token_price_fit", "quality_score_regressor"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(job(name)(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_swap_join_is_an_equi_join(spark, sf001):
    plan = plan_of(job("model_swap_opportunities")(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(job("cost_by_model")(spark, sf001))
    assert "ReadSchema: struct<data_cost:double,data_model:string>" in plan
    assert "PushedFilters: [IsNotNull(data_model)]" in plan


def test_dedupe_limits_before_the_shuffle(spark, sf001):
    plan = plan_of(job("request_version_dedupe")(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["top_users_by_cost", "top_opportunities", "preview_logs"])
def test_top_k_keeps_k_rows_per_task(spark, sf001, name):
    plan = plan_of(job(name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_catalog_join_sees_partial_aggregates(spark, sf001):
    plan = plan_of(job("cost_by_category")(spark, sf001))
    join_at = min(plan.find("SortMergeJoin") if "SortMergeJoin" in plan else len(plan),
                  plan.find("BroadcastHashJoin") if "BroadcastHashJoin" in plan else len(plan))
    assert "partial_sum" in plan[join_at:]
