-- cost_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_model AS model, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS request_count FROM gateway_log WHERE data_model IS NOT NULL GROUP BY 1
