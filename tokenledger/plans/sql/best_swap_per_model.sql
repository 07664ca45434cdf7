-- best_swap_per_model: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH category_model_stats AS (
  SELECT c.query_category AS category, g.data_model AS model,
         avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_mean, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS cost_sum, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS cost_count,
         avg(g.data_quality_score) AS quality_score_mean, avg(g.data_latency_ms) AS latency_ms_mean
  FROM gateway_log g JOIN prompt_catalog c ON g.data_prompt_id = c.prompt_id
  WHERE g.data_status = 'success' AND g.data_quality_score IS NOT NULL AND NOT isnan(g.data_quality_score)
    AND c.query_category IS NOT NULL AND g.data_model IS NOT NULL
  GROUP BY 1, 2),
opps AS (
  SELECT cur.category, cur.model AS current_model, rec.model AS recommended_model,
         cur.cost_mean AS current_cost, rec.cost_mean AS recommended_cost,
         (cur.cost_mean - rec.cost_mean) / cur.cost_mean * 100 AS cost_reduction_pct,
         cur.quality_score_mean AS current_quality, rec.quality_score_mean AS recommended_quality,
         rec.quality_score_mean - cur.quality_score_mean AS quality_impact,
         cur.cost_count AS affected_requests,
         cur.cost_sum - rec.cost_mean * cur.cost_count AS potential_savings
  FROM category_model_stats cur JOIN category_model_stats rec
    ON cur.category = rec.category
   AND cur.cost_mean - rec.cost_mean > 0.005e0
   AND abs(cur.quality_score_mean - rec.quality_score_mean) < 0.3e0),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category, current_model
                                 ORDER BY potential_savings DESC, recommended_model ASC) AS rn FROM opps)
  WHERE rn = 1) SELECT * FROM best
