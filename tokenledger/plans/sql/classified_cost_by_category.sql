-- classified_cost_by_category: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT CASE WHEN data_query_text IS NULL THEN NULL WHEN contains(lower(data_query_text), 'write') OR contains(lower(data_query_text), 'create') OR contains(lower(data_query_text), 'generate') OR contains(lower(data_query_text), 'function') OR contains(lower(data_query_text), 'class') THEN 'code_generation' WHEN contains(lower(data_query_text), 'fix') OR contains(lower(data_query_text), 'debug') OR contains(lower(data_query_text), 'error') OR contains(lower(data_query_text), 'bug') THEN 'code_debugging' WHEN contains(lower(data_query_text), 'explain') OR contains(lower(data_query_text), 'what is') OR contains(lower(data_query_text), 'how does') THEN 'explanation' WHEN contains(lower(data_query_text), 'translate') OR contains(lower(data_query_text), 'translation') THEN 'translation' WHEN contains(lower(data_query_text), 'summarize') OR contains(lower(data_query_text), 'summary') THEN 'summarization' WHEN contains(lower(data_query_text), 'draft') OR contains(lower(data_query_text), 'compose') OR contains(lower(data_query_text), 'email') OR contains(lower(data_query_text), 'letter') THEN 'writing' WHEN contains(lower(data_query_text), 'analyze') OR contains(lower(data_query_text), 'analysis') OR contains(lower(data_query_text), 'sentiment') THEN 'analysis' WHEN contains(lower(data_query_text), 'compare') OR contains(lower(data_query_text), 'difference') OR contains(lower(data_query_text), 'vs') OR contains(lower(data_query_text), 'versus') THEN 'comparison' ELSE 'general_qa' END AS category, coalesce(sum(CASE WHEN NOT isnan(data_cost) THEN data_cost END), 0) AS total_cost, avg(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS avg_cost, count(CASE WHEN NOT isnan(data_cost) THEN data_cost END) AS request_count, count(*) AS row_count FROM gateway_log WHERE data_query_text IS NOT NULL GROUP BY 1
