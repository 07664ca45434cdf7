-- daily_spend_by_user: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT user_id, event_date, count(*) AS row_count, coalesce(sum(cost), 0) AS total_cost, coalesce(sum(tokens), 0)::BIGINT AS total_tokens FROM (SELECT data_user_id AS user_id, CAST((CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS DATE) AS event_date, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost, data_input_tokens + data_output_tokens AS tokens FROM gateway_log) WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2
