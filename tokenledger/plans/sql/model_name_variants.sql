-- model_name_variants: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT lower(trim(data_model)) AS normalized_model, list_sort(list(DISTINCT data_model)) AS spellings, count(DISTINCT data_model)::INTEGER AS spelling_count, count(*) AS row_count FROM gateway_log WHERE data_model IS NOT NULL GROUP BY 1
