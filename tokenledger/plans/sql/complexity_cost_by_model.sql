-- complexity_cost_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_model AS model, CASE WHEN t < 200 THEN 'low' WHEN t < 800 THEN 'medium' ELSE 'high' END AS complexity, count(*) AS row_count, coalesce(sum(cost), 0) AS total_cost, avg(cost) AS avg_cost FROM (SELECT *, data_input_tokens + data_output_tokens AS t, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost FROM gateway_log) WHERE data_model IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
