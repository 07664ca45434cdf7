-- scan_catalog_table: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_timestamp, data_user_id, data_cost, data_model, data_user_agent, data_input_tokens, data_output_tokens FROM gateway_log
