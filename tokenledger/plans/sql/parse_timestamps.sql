-- parse_timestamps: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id, ingested_at, data_timestamp, CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts FROM gateway_log
