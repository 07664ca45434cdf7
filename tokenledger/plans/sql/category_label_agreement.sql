-- category_label_agreement: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT query_category AS label, CASE WHEN query_text IS NULL THEN NULL WHEN contains(lower(query_text), 'write') OR contains(lower(query_text), 'create') OR contains(lower(query_text), 'generate') OR contains(lower(query_text), 'function') OR contains(lower(query_text), 'class') THEN 'code_generation' WHEN contains(lower(query_text), 'fix') OR contains(lower(query_text), 'debug') OR contains(lower(query_text), 'error') OR contains(lower(query_text), 'bug') THEN 'code_debugging' WHEN contains(lower(query_text), 'explain') OR contains(lower(query_text), 'what is') OR contains(lower(query_text), 'how does') THEN 'explanation' WHEN contains(lower(query_text), 'translate') OR contains(lower(query_text), 'translation') THEN 'translation' WHEN contains(lower(query_text), 'summarize') OR contains(lower(query_text), 'summary') THEN 'summarization' WHEN contains(lower(query_text), 'draft') OR contains(lower(query_text), 'compose') OR contains(lower(query_text), 'email') OR contains(lower(query_text), 'letter') THEN 'writing' WHEN contains(lower(query_text), 'analyze') OR contains(lower(query_text), 'analysis') OR contains(lower(query_text), 'sentiment') THEN 'analysis' WHEN contains(lower(query_text), 'compare') OR contains(lower(query_text), 'difference') OR contains(lower(query_text), 'vs') OR contains(lower(query_text), 'versus') THEN 'comparison' ELSE 'general_qa' END AS rule_category, count(*) AS prompt_count, query_category = CASE WHEN query_text IS NULL THEN NULL WHEN contains(lower(query_text), 'write') OR contains(lower(query_text), 'create') OR contains(lower(query_text), 'generate') OR contains(lower(query_text), 'function') OR contains(lower(query_text), 'class') THEN 'code_generation' WHEN contains(lower(query_text), 'fix') OR contains(lower(query_text), 'debug') OR contains(lower(query_text), 'error') OR contains(lower(query_text), 'bug') THEN 'code_debugging' WHEN contains(lower(query_text), 'explain') OR contains(lower(query_text), 'what is') OR contains(lower(query_text), 'how does') THEN 'explanation' WHEN contains(lower(query_text), 'translate') OR contains(lower(query_text), 'translation') THEN 'translation' WHEN contains(lower(query_text), 'summarize') OR contains(lower(query_text), 'summary') THEN 'summarization' WHEN contains(lower(query_text), 'draft') OR contains(lower(query_text), 'compose') OR contains(lower(query_text), 'email') OR contains(lower(query_text), 'letter') THEN 'writing' WHEN contains(lower(query_text), 'analyze') OR contains(lower(query_text), 'analysis') OR contains(lower(query_text), 'sentiment') THEN 'analysis' WHEN contains(lower(query_text), 'compare') OR contains(lower(query_text), 'difference') OR contains(lower(query_text), 'vs') OR contains(lower(query_text), 'versus') THEN 'comparison' ELSE 'general_qa' END AS agrees FROM prompt_catalog WHERE query_text IS NOT NULL AND query_category IS NOT NULL GROUP BY 1, 2
