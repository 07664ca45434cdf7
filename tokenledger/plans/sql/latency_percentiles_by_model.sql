-- latency_percentiles_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_model AS model, count(*) AS row_count, quantile_cont(data_latency_ms, 0.5) AS p50, quantile_cont(data_latency_ms, 0.9) AS p90, quantile_cont(data_latency_ms, 0.99) AS p99 FROM gateway_log WHERE data_status = 'success' AND data_latency_ms IS NOT NULL AND data_model IS NOT NULL GROUP BY 1
