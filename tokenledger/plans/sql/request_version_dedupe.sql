-- request_version_dedupe: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id, data_timestamp, data_user_id, data_cost, data_model, data_user_agent, data_input_tokens, data_output_tokens, data_latency_ms, data_status, data_quality_score, data_prompt_id, data_query_text, data_response_text, source_file, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) AS rn FROM gateway_log)
WHERE rn = 1
