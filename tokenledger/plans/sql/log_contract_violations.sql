-- log_contract_violations: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT reason, count(*) AS row_count FROM (SELECT CASE WHEN (CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NULL THEN 'timestamp_unreadable' WHEN data_user_id IS NULL THEN 'user_missing' WHEN data_cost IS NULL OR isnan(data_cost) THEN 'cost_missing' WHEN data_model IS NULL THEN 'model_missing' WHEN data_input_tokens IS NULL THEN 'input_tokens_missing' WHEN data_output_tokens IS NULL THEN 'output_tokens_missing' END AS reason FROM gateway_log) WHERE reason IS NOT NULL GROUP BY 1
