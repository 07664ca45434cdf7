-- missing_values: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT 'data_request_id' AS column_name, count(*) FILTER (WHERE data_request_id IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_timestamp' AS column_name, count(*) FILTER (WHERE data_timestamp IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_user_id' AS column_name, count(*) FILTER (WHERE data_user_id IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_cost' AS column_name, count(*) FILTER (WHERE data_cost IS NULL OR isnan(data_cost)) AS missing_count FROM gateway_log UNION ALL SELECT 'data_model' AS column_name, count(*) FILTER (WHERE data_model IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_user_agent' AS column_name, count(*) FILTER (WHERE data_user_agent IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_input_tokens' AS column_name, count(*) FILTER (WHERE data_input_tokens IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_output_tokens' AS column_name, count(*) FILTER (WHERE data_output_tokens IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_latency_ms' AS column_name, count(*) FILTER (WHERE data_latency_ms IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_status' AS column_name, count(*) FILTER (WHERE data_status IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_quality_score' AS column_name, count(*) FILTER (WHERE data_quality_score IS NULL OR isnan(data_quality_score)) AS missing_count FROM gateway_log UNION ALL SELECT 'data_prompt_id' AS column_name, count(*) FILTER (WHERE data_prompt_id IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_query_text' AS column_name, count(*) FILTER (WHERE data_query_text IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'data_response_text' AS column_name, count(*) FILTER (WHERE data_response_text IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS missing_count FROM gateway_log UNION ALL SELECT 'ingested_at' AS column_name, count(*) FILTER (WHERE ingested_at IS NULL) AS missing_count FROM gateway_log
