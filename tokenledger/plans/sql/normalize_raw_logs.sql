-- normalize_raw_logs: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_timestamp AS timestamp, data_user_id AS user_id, data_cost AS cost, data_model AS model, data_user_agent AS user_agent, data_input_tokens AS input_tokens, data_output_tokens AS output_tokens FROM gateway_log
