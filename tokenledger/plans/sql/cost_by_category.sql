-- cost_by_category: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT c.query_category AS category, coalesce(sum(CASE WHEN NOT isnan(g.data_cost) THEN g.data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(g.data_cost) THEN g.data_cost END) AS avg_cost, count(CASE WHEN NOT isnan(g.data_cost) THEN g.data_cost END) AS request_count FROM gateway_log g JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id WHERE c.query_category IS NOT NULL GROUP BY 1
