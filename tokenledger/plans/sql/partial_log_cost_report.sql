-- partial_log_cost_report: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT dimension, value, coalesce(sum(cost), 0) AS total_cost, avg(cost) AS avg_cost, count(cost) AS request_count FROM (
  SELECT 'model' AS dimension, data_model AS value, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost FROM gateway_log
  UNION ALL SELECT 'user', data_user_id, CASE WHEN NOT isnan(data_cost) THEN data_cost END FROM gateway_log)
WHERE value IS NOT NULL GROUP BY ALL
