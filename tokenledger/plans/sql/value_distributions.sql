-- value_distributions: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH v AS (SELECT 'model' AS dimension, data_model AS value, count(*) AS request_count FROM gateway_log WHERE data_model IS NOT NULL GROUP BY 2 UNION ALL SELECT 'status', data_status, count(*) FROM gateway_log WHERE data_status IS NOT NULL GROUP BY 2 UNION ALL SELECT 'category', c.query_category, count(*) FROM gateway_log g JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id WHERE c.query_category IS NOT NULL GROUP BY 2) SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY request_count DESC, value ASC)::INTEGER AS rank FROM v
