-- code_prompt_cost_share: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH f AS (SELECT contains(data_query_text, '```') AS has_code_block, count(*) AS row_count, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost FROM gateway_log WHERE data_query_text IS NOT NULL GROUP BY 1) SELECT *, total_cost / nullif((SELECT sum(total_cost) FROM f), 0) * 100 AS cost_share_pct FROM f
