-- raw_log_ingest: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id AS request_id, CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS timestamp, data_user_id AS user_id, data_cost AS cost, data_model AS model, data_user_agent AS user_agent, data_input_tokens AS input_tokens, data_output_tokens AS output_tokens FROM gateway_log WHERE (CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL AND data_user_id IS NOT NULL AND data_cost IS NOT NULL AND NOT isnan(data_cost) AND data_model IS NOT NULL AND data_input_tokens IS NOT NULL AND data_output_tokens IS NOT NULL
