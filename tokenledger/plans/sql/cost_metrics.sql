-- cost_metrics: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost_per_request, quantile_cont(CASE WHEN NOT isnan(data_cost) THEN data_cost END, 0.5) AS median_cost_per_request, stddev_samp(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_std, coalesce(sum(data_input_tokens + data_output_tokens), 0)::BIGINT AS total_tokens, avg(data_input_tokens + data_output_tokens) AS avg_tokens_per_request FROM gateway_log
