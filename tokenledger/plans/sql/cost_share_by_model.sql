-- cost_share_by_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH m AS (SELECT data_model AS model, sum(data_cost) AS total_cost FROM gateway_log WHERE data_model IS NOT NULL AND data_cost IS NOT NULL AND NOT isnan(data_cost) GROUP BY 1) SELECT model, total_cost, total_cost / nullif((SELECT sum(total_cost) FROM m), 0) * 100 AS share_pct FROM m
