-- dataset_summary: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT count(*) AS total_records, count(DISTINCT data_user_id) AS unique_users, count(DISTINCT data_model) AS unique_models, min(CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS date_min, max(CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS date_max, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost_per_request FROM gateway_log
