-- category_complexity: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT prompt_id, query_category, CASE WHEN query_category = 'translation' THEN 'low' WHEN query_category IN ('explanation', 'analysis') THEN 'high' WHEN query_category IN ('code_generation', 'code_debugging', 'summarization', 'writing', 'comparison') THEN 'medium' END AS category_complexity FROM prompt_catalog
