-- timestamp_format_profile: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT CASE WHEN data_timestamp IS NULL THEN 'null' WHEN ts IS NOT NULL AND ends_with(data_timestamp, 'Z') THEN 'utc_z' WHEN ts IS NOT NULL AND regexp_matches(data_timestamp, '[+-]\d{2}:\d{2}$') THEN 'offset' WHEN ts IS NOT NULL THEN 'no_zone' ELSE 'unreadable' END AS form, count(*) AS row_count FROM (SELECT data_timestamp, CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts FROM gateway_log) GROUP BY 1
