"""Read-only reports over the raw gateway log and the prompt catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tokenledger.functions import text as tx
from tokenledger.functions.draws import keyed_uniform
from tokenledger.functions.values import clean_double, sum_or_zero, total_tokens
from tokenledger.operators import activity, advisor, confidence, history, ingest, learn, pricing, profile, prompts, sketches, spend, synth
from tokenledger.operators.dedupe import duplicate_report, latest_per_request
from tokenledger.session import run_namespace
from tokenledger.sources import landing
from tokenledger.sources.tables import read_gateway_log, read_landing_lines, read_model_prices, read_prompt_catalog, replace_table

KEYS = ["data_request_id", "ingested_at"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gateway_log(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prompt_catalog(spark, data_dir)


# Spend -----------------------------------------------------------------------

def cost_by_model(spark, data_dir):
    return spend.cost_by_model(_log(spark, data_dir))


def cost_by_user(spark, data_dir):
    return spend.cost_by_user(_log(spark, data_dir))


def cost_by_category(spark, data_dir):
    return spend.cost_by_category(_log(spark, data_dir), _catalog(spark, data_dir))


def cost_metrics(spark, data_dir):
    return spend.cost_metrics(_log(spark, data_dir))


def cost_share_by_model(spark, data_dir):
    return spend.cost_share_by_model(_log(spark, data_dir))


def user_model_spend(spark, data_dir):
    return spend.user_model_spend(_log(spark, data_dir))


def top_users_by_cost(spark, data_dir):
    return spend.top_users_by_cost(_log(spark, data_dir))


def hourly_spend_by_model(spark, data_dir):
    return spend.hourly_spend_by_model(_log(spark, data_dir))


def complexity_cost_by_model(spark, data_dir):
    return spend.complexity_cost_by_model(_log(spark, data_dir))


def classified_cost_by_category(spark, data_dir):
    return spend.classified_cost_by_category(_log(spark, data_dir))


def code_prompt_cost_share(spark, data_dir):
    return spend.code_prompt_cost_share(_log(spark, data_dir))


def daily_spend_by_user(spark, data_dir):
    return spend.daily_spend_by_user(_log(spark, data_dir))


def spend_cube(spark, data_dir):
    return spend.spend_cube(_log(spark, data_dir), _catalog(spark, data_dir))


def price_in_force(spark, data_dir):
    return pricing.price_in_force(_log(spark, data_dir), read_model_prices(spark, data_dir))


def user_session_spend(spark, data_dir):
    return activity.user_session_spend(_log(spark, data_dir))


def model_migration_rank(spark, data_dir):
    models, moves = activity.model_moves(_log(spark, data_dir))
    return activity.migration_rank(models, moves.checkpoint())


def model_alias_rollup(spark, data_dir):
    return spend.model_alias_rollup(_log(spark, data_dir))


def spend_restatement(spark, data_dir):
    return history.spend_restatement(_log(spark, data_dir))


def response_cache_savings(spark, data_dir):
    return history.response_cache_savings(_log(spark, data_dir))


# Substitution advice ----------------------------------------------------------

def scored_successes(spark, data_dir):
    return advisor.scored_successes(_log(spark, data_dir))


def category_model_stats(spark, data_dir):
    return advisor.category_model_stats(_log(spark, data_dir), _catalog(spark, data_dir))


def model_stats(spark, data_dir):
    return advisor.model_stats(_log(spark, data_dir))


def model_efficiency(spark, data_dir):
    return advisor.model_efficiency(model_stats(spark, data_dir))


def model_efficiency_by_category(spark, data_dir):
    return advisor.model_efficiency_by_category(category_model_stats(spark, data_dir))


def advice_stats(spark, data_dir):
    """Category and model statistics, checkpointed to the shared folder.

    The substitution reports self-join these statistics; checkpointing the
    small table first means the log is scanned once, not once per join side.
    """
    return category_model_stats(spark, data_dir).checkpoint()


def model_swap_opportunities(spark, data_dir):
    return advisor.swap_opportunities(advice_stats(spark, data_dir))


def swap_advice_confidence(spark, data_dir):
    """Both costs and statistics are checkpointed, as each side of a swap reads them again."""
    stats = advice_stats(spark, data_dir)
    means = confidence.redrawn_means(confidence.cost_bins(_log(spark, data_dir), _catalog(spark, data_dir))).checkpoint()
    return confidence.swap_advice_confidence(advisor.swap_opportunities(stats), stats, means)


def best_swap_per_model(spark, data_dir):
    return advisor.best_swap_per_model(model_swap_opportunities(spark, data_dir))


def savings_summary(spark, data_dir):
    total = _log(spark, data_dir).agg(sum_or_zero(clean_double("data_cost")).alias("total_cost"))
    return advisor.savings_summary(model_swap_opportunities(spark, data_dir), total)


def category_savings_summary(spark, data_dir):
    return advisor.category_savings_summary(model_swap_opportunities(spark, data_dir))


def top_opportunities(spark, data_dir):
    return advisor.top_opportunities(model_swap_opportunities(spark, data_dir))


def swap_target_closure(spark, data_dir):
    stats = advice_stats(spark, data_dir)
    best = advisor.best_swap_per_model(advisor.swap_opportunities(stats))
    return advisor.swap_target_closure(stats, best)


def user_savings_potential(spark, data_dir):
    best = advisor.best_swap_per_model(advisor.swap_opportunities(advice_stats(spark, data_dir)))
    return advisor.user_savings_potential(_log(spark, data_dir), _catalog(spark, data_dir), best)


def swap_advice_backtest(spark, data_dir):
    return advisor.swap_backtest(_log(spark, data_dir), _catalog(spark, data_dir))


# Validation and profiles --------------------------------------------------------

def ingest_summary(spark, data_dir):
    return profile.ingest_summary(_log(spark, data_dir))


def dataset_summary(spark, data_dir):
    return profile.dataset_summary(_log(spark, data_dir))


def missing_values(spark, data_dir):
    return profile.missing_values(_log(spark, data_dir))


def value_distributions(spark, data_dir):
    return profile.value_distributions(_log(spark, data_dir), _catalog(spark, data_dir))


def prompt_pool_profile(spark, data_dir):
    return profile.prompt_pool_profile(_catalog(spark, data_dir))


def timestamp_format_profile(spark, data_dir):
    return profile.timestamp_format_profile(_log(spark, data_dir))


def late_arrival_profile(spark, data_dir):
    return profile.late_arrival_profile(_log(spark, data_dir))


def model_name_variants(spark, data_dir):
    return profile.model_name_variants(_log(spark, data_dir))


def duplicate_request_report(spark, data_dir):
    return duplicate_report(_log(spark, data_dir))


def error_rate_by_model(spark, data_dir):
    return profile.error_rate_by_model(_log(spark, data_dir))


def latency_percentiles_by_model(spark, data_dir):
    return profile.latency_percentiles_by_model(_log(spark, data_dir))


def prompt_reuse_cost(spark, data_dir):
    return profile.prompt_reuse_cost(_log(spark, data_dir), _catalog(spark, data_dir))


def log_contract_violations(spark, data_dir):
    return ingest.contract_violations(_log(spark, data_dir))


def quarantine_sample_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line that cannot be ingested, with its reason and content."""
    return landing.quarantined_lines(spark.read.parquet(f"{data_dir}/gateway_log_json.parquet"))


def json_quarantine_profile(spark, data_dir):
    return landing.quarantine_profile(read_landing_lines(spark, data_dir))


def catalog_duplicate_texts(spark, data_dir):
    return profile.catalog_duplicate_texts(_catalog(spark, data_dir))


def preview_logs(spark, data_dir):
    return profile.preview_logs(_log(spark, data_dir), _catalog(spark, data_dir))


def preview_prompts(spark, data_dir):
    return profile.preview_prompts(_catalog(spark, data_dir))


# Text rules ----------------------------------------------------------------------

def classify_category(spark, data_dir):
    return profile.classify_prompts(_catalog(spark, data_dir))


def prompt_features(spark, data_dir):
    return profile.prompt_features(_catalog(spark, data_dir))


def prompt_feature_profile(spark, data_dir):
    return profile.prompt_feature_profile(_catalog(spark, data_dir))


def category_label_agreement(spark, data_dir):
    return profile.category_label_agreement(_catalog(spark, data_dir))


def category_complexity(spark, data_dir):
    return profile.category_complexity(_catalog(spark, data_dir))


def token_complexity(spark, data_dir):
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    return _log(spark, data_dir).select(*KEYS, tokens.alias("total_tokens"),
                                        tx.token_complexity(tokens).alias("complexity"))


def response_placeholder(spark, data_dir):
    return _log(spark, data_dir).select(*KEYS, tx.response_placeholder("data_query_text").alias("response_text"))


# Raw-row views -----------------------------------------------------------------

def normalize_raw_logs(spark, data_dir):
    return ingest.normalize_raw_logs(_log(spark, data_dir))


def parse_timestamps(spark, data_dir):
    return ingest.parse_timestamps(_log(spark, data_dir))


def token_metrics(spark, data_dir):
    return ingest.token_metrics(_log(spark, data_dir)).select(*KEYS, "total_tokens", "cost_per_1k_tokens")


def conform_log_schema(spark, data_dir):
    return ingest.conform_log_schema(_log(spark, data_dir), _catalog(spark, data_dir))


def request_version_dedupe(spark, data_dir):
    return latest_per_request(_log(spark, data_dir))


# Estimates -----------------------------------------------------------------------

def approx_cost_quantiles(spark, data_dir):
    return sketches.approx_cost_quantiles(_log(spark, data_dir))


def approx_median_cost(spark, data_dir):
    return sketches.approx_median_cost(_log(spark, data_dir))


def approx_distinct_users_by_model(spark, data_dir):
    return sketches.approx_distinct_users_by_model(_log(spark, data_dir))


def approx_heavy_users(spark, data_dir):
    hitters = sketches.heavy_hitters(_log(spark, data_dir), "data_user_id", share=0.01)
    return hitters.withColumnRenamed("data_user_id", "user_id")


def model_token_price_fit(spark, data_dir):
    return learn.token_price_fit(_log(spark, data_dir))


def prompt_category_classifier(spark, data_dir):
    """Predictions for every logged prompt; the same model's holdout accuracy goes to table ``prompt_classifier_accuracy``."""
    catalog = _catalog(spark, data_dir)
    model = learn.fit_category_classifier(catalog)
    replace_table(learn.classifier_accuracy(model, catalog), f"{run_namespace(spark, 'classifier')}.prompt_classifier_accuracy")
    rows = _log(spark, data_dir).filter(F.col("data_query_text").isNotNull()).select(
        *KEYS, F.col("data_query_text").alias("query_text"))
    return learn.predict_category(model, rows).select(*KEYS, "predicted_category")


def prompt_classifier_accuracy(spark, data_dir):
    catalog = _catalog(spark, data_dir)
    return learn.classifier_accuracy(learn.fit_category_classifier(catalog), catalog)


def quality_score_regressor(spark, data_dir):
    return learn.quality_predictions(_log(spark, data_dir), _catalog(spark, data_dir))


def prompt_phrase_sets(spark, data_dir):
    return prompts.phrase_sets(_log(spark, data_dir))


# Synthetic data ------------------------------------------------------------------

def synthetic_prompts(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    n = _log(spark, data_dir).count()
    return synth.synthetic_prompts(spark, n, seed)


def synthetic_latency(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    tokens = total_tokens("data_input_tokens", "data_output_tokens")
    return _log(spark, data_dir).select(*KEYS, synth.synthetic_latency(
        tokens, F.col("data_model"), keyed_uniform(seed, "latency", *KEYS)).alias("latency_ms"))


def synthetic_status(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    return _log(spark, data_dir).select(*KEYS, synth.synthetic_status(keyed_uniform(seed, "status", *KEYS))
                                        .alias("status"))


def synthetic_quality(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    return synth.raw_synthetic_quality(_log(spark, data_dir), _catalog(spark, data_dir), seed)


def attach_prompts(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    rows = _log(spark, data_dir).select(*KEYS)
    return synth.attach_prompts(rows, _catalog(spark, data_dir), KEYS, seed).select(
        *KEYS, "prompt_id", "query_text", "query_category")


def attach_unlabelled_prompts(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    """Prompts from a pool that nobody has labelled yet."""
    pool = _catalog(spark, data_dir).drop("query_category")
    return synth.attach_prompts(_log(spark, data_dir).select(*KEYS), pool, KEYS, seed)


def enrich_logs(spark, data_dir, seed: int = synth.DEFAULT_SEED):
    rows = ingest.raw_log_ingest(_log(spark, data_dir))
    return synth.enrich_logs(rows, _catalog(spark, data_dir), seed)
