-- error_rate_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_model AS model, count(*) AS row_count, count(*) FILTER (WHERE data_status = 'success') AS successes, count(*) FILTER (WHERE data_status IS NOT NULL AND data_status <> 'success') AS failures, count(*) FILTER (WHERE data_status IS NULL) AS unknown, count(*) FILTER (WHERE data_status IS NOT NULL AND data_status <> 'success') / nullif(count(data_status), 0)::DOUBLE AS failure_rate FROM gateway_log WHERE data_model IS NOT NULL GROUP BY 1
