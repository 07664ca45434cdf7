-- hourly_spend_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, model, count(*) AS row_count, coalesce(sum(cost), 0) AS total_cost FROM (SELECT CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, data_model AS model, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost FROM gateway_log) WHERE ts IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2
