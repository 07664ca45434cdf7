-- token_complexity: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id, ingested_at, data_input_tokens + data_output_tokens AS total_tokens, CASE WHEN data_input_tokens + data_output_tokens < 200 THEN 'low' WHEN data_input_tokens + data_output_tokens < 800 THEN 'medium' WHEN data_input_tokens + data_output_tokens >= 800 THEN 'high' END AS complexity FROM gateway_log
