-- user_model_spend: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_user_id AS user_id, data_model AS model, count(*) AS row_count, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, coalesce(sum(data_input_tokens + data_output_tokens), 0)::BIGINT AS total_tokens FROM gateway_log WHERE data_user_id IS NOT NULL AND data_model IS NOT NULL GROUP BY 1, 2
