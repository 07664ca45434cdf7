-- model_alias_rollup: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT lower(trim(data_model)) AS normalized_model, count(DISTINCT data_model)::INTEGER AS spelling_count, count(*) AS row_count, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost, count(*) FILTER (WHERE data_status = 'success') / nullif(count(data_status), 0)::DOUBLE AS success_rate, avg(CASE WHEN data_status = 'success' AND data_quality_score IS NOT NULL AND NOT isnan(data_quality_score) THEN data_quality_score END) AS quality_score_mean FROM gateway_log WHERE data_model IS NOT NULL GROUP BY 1
