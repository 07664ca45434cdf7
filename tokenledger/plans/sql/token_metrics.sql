-- token_metrics: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id, ingested_at, data_input_tokens + data_output_tokens AS total_tokens, CASE WHEN NOT isnan(data_cost) THEN data_cost END / nullif(data_input_tokens + data_output_tokens, 0) * 1000 AS cost_per_1k_tokens FROM gateway_log
