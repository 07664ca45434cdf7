-- late_arrival_profile: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS row_count, count(*) FILTER (WHERE lag > 3600) AS late_count, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag < 0) AS early_count FROM (SELECT ts, (epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS lag FROM (SELECT CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, ingested_at FROM gateway_log)) WHERE ts IS NOT NULL GROUP BY 1
