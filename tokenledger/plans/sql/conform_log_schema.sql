-- conform_log_schema: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT CASE WHEN regexp_full_match(g.data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(g.data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN g.data_timestamp ELSE g.data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS timestamp, g.data_user_id AS user_id, g.data_cost AS cost,
       g.data_model AS model, g.data_user_agent AS user_agent, g.data_input_tokens AS input_tokens,
       g.data_output_tokens AS output_tokens, g.data_query_text AS query_text, g.data_response_text AS response_text,
       c.query_category AS query_category, g.data_latency_ms AS latency_ms, g.data_status AS status,
       g.data_quality_score AS quality_score, g.data_input_tokens + g.data_output_tokens AS total_tokens,
       g.data_cost / nullif(g.data_input_tokens + g.data_output_tokens, 0) * 1000 AS cost_per_1k_tokens
FROM gateway_log g LEFT JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id
WHERE (CASE WHEN regexp_full_match(g.data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(g.data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN g.data_timestamp ELSE g.data_timestamp || 'Z' END AS TIMESTAMPTZ) END) IS NOT NULL AND g.data_user_id IS NOT NULL AND g.data_cost IS NOT NULL AND NOT isnan(g.data_cost) AND g.data_model IS NOT NULL AND g.data_input_tokens IS NOT NULL AND g.data_output_tokens IS NOT NULL
