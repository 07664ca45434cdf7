-- prompt_reuse_cost: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT c.prompt_id, c.query_category, count(*) AS request_count, count(DISTINCT g.data_user_id) AS distinct_users, coalesce(sum(CASE WHEN NOT isnan(g.data_cost) THEN g.data_cost END), 0) AS total_cost FROM gateway_log g JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id GROUP BY 1, 2
