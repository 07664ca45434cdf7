-- model_efficiency: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH s AS (SELECT data_model AS model, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_mean, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS cost_sum, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_count, avg(data_quality_score) AS quality_score_mean, stddev_samp(data_quality_score) AS quality_score_std, avg(data_latency_ms) AS latency_ms_mean, stddev_samp(data_latency_ms) AS latency_ms_std, avg(data_input_tokens + data_output_tokens) AS total_tokens_mean FROM gateway_log WHERE data_status = 'success' AND data_quality_score IS NOT NULL AND NOT isnan(data_quality_score) AND data_model IS NOT NULL GROUP BY 1), b AS (SELECT avg(latency_ms_mean) AS base FROM s), e AS (SELECT s.*, quality_score_mean / nullif(cost_mean, 0) AS quality_per_dollar, base / nullif(latency_ms_mean, 0) AS speed_factor FROM s, b), v AS (SELECT *, quality_score_mean * speed_factor / nullif(cost_mean, 0) AS value_score FROM e) SELECT row_number() OVER (ORDER BY value_score DESC NULLS LAST, model ASC)::INTEGER AS rank, model, cost_mean, cost_sum, cost_count, quality_score_mean, quality_score_std, latency_ms_mean, latency_ms_std, total_tokens_mean, quality_per_dollar, speed_factor, value_score FROM v
