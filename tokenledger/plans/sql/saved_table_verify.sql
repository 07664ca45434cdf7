-- saved_table_verify: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT c.position::INTEGER AS position, c.column_name, c.data_type, (SELECT count(*) FROM gateway_log WHERE (CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL AND data_user_id IS NOT NULL AND data_cost IS NOT NULL AND NOT isnan(data_cost) AND data_model IS NOT NULL AND data_input_tokens IS NOT NULL AND data_output_tokens IS NOT NULL) AS row_count FROM (VALUES (1, 'timestamp', 'timestamp'), (2, 'user_id', 'string'), (3, 'cost', 'double'), (4, 'model', 'string'), (5, 'user_agent', 'string'), (6, 'input_tokens', 'int'), (7, 'output_tokens', 'int'), (8, 'query_text', 'string'), (9, 'response_text', 'string'), (10, 'query_category', 'string'), (11, 'latency_ms', 'int'), (12, 'status', 'string'), (13, 'quality_score', 'double'), (14, 'total_tokens', 'int'), (15, 'cost_per_1k_tokens', 'double')) AS c(position, column_name, data_type)
