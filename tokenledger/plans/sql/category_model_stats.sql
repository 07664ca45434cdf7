-- category_model_stats: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH category_model_stats AS (
  SELECT c.query_category AS category, g.data_model AS model,
         avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_mean, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS cost_sum, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_count,
         avg(g.data_quality_score) AS quality_score_mean, avg(g.data_latency_ms) AS latency_ms_mean
  FROM gateway_log g JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id
  WHERE g.data_status = 'success' AND g.data_quality_score IS NOT NULL AND NOT isnan(g.data_quality_score)
    AND c.query_category IS NOT NULL AND g.data_model IS NOT NULL
  GROUP BY 1, 2) SELECT * FROM category_model_stats
