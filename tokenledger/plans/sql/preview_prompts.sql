-- preview_prompts: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT row_number() OVER (ORDER BY prompt_id)::INTEGER AS rank, prompt_id, query_category, query_text FROM prompt_catalog ORDER BY prompt_id LIMIT 5
