-- model_stats: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_model AS model, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_mean, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS cost_sum, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_count, avg(data_quality_score) AS quality_score_mean, stddev_samp(data_quality_score) AS quality_score_std, avg(data_latency_ms) AS latency_ms_mean, stddev_samp(data_latency_ms) AS latency_ms_std, avg(data_input_tokens + data_output_tokens) AS total_tokens_mean FROM gateway_log WHERE data_status = 'success' AND data_quality_score IS NOT NULL AND NOT isnan(data_quality_score) AND data_model IS NOT NULL GROUP BY 1
