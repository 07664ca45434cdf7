-- top_users_by_cost: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT * FROM (SELECT row_number() OVER (ORDER BY total_cost DESC, user_id ASC)::INTEGER AS rank, user_id, total_cost, row_count FROM (SELECT data_user_id AS user_id, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, count(*) AS row_count FROM gateway_log WHERE data_user_id IS NOT NULL GROUP BY 1)) WHERE rank <= 10
