-- spend_cube: reference result over views gateway_log and prompt_catalog.
SELECT grouping(data_model) = 0 AS by_model, grouping(query_category) = 0 AS by_category, grouping(data_user_id) = 0 AS by_user,
       data_model AS model, query_category AS category, data_user_id AS user_id,
       coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost,
       count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS request_count
FROM gateway_log LEFT JOIN prompt_catalog ON data_prompt_id = prompt_id
GROUP BY CUBE (data_model, query_category, data_user_id)
