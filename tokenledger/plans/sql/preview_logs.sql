-- preview_logs: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH r AS (SELECT CASE WHEN regexp_full_match(g.data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(g.data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN g.data_timestamp ELSE g.data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, g.data_request_id, g.ingested_at, g.data_user_id AS user_id, g.data_model AS model, c.query_category, g.data_cost AS cost, g.data_quality_score AS quality_score FROM gateway_log g LEFT JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id) SELECT rank, ts, user_id, model, query_category, cost, quality_score FROM (SELECT row_number() OVER (ORDER BY ts, data_request_id, ingested_at)::INTEGER AS rank, * FROM r WHERE ts IS NOT NULL) WHERE rank <= 5
