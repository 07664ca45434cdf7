-- prompt_feature_profile: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT category, count(*) AS prompt_count, avg(token_count) AS avg_token_count, avg(char_count) AS avg_char_count, avg(has_code_block::DOUBLE) AS code_share, avg(has_url::DOUBLE) AS url_share, avg(question_words) AS avg_question_words FROM (SELECT prompt_id, CASE WHEN query_text IS NOT NULL THEN len(regexp_extract_all(query_text, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) END::INTEGER AS token_count, length(query_text)::INTEGER AS char_count, contains(query_text, '```') AS has_code_block, contains(query_text, 'http://') OR contains(query_text, 'https://') AS has_url, (contains(lower(query_text), 'what')::INTEGER + contains(lower(query_text), 'why')::INTEGER + contains(lower(query_text), 'how')::INTEGER + contains(lower(query_text), 'when')::INTEGER + contains(lower(query_text), 'where')::INTEGER + contains(lower(query_text), 'who')::INTEGER + contains(lower(query_text), 'which')::INTEGER)::INTEGER AS question_words, CASE WHEN query_text IS NULL THEN NULL WHEN contains(lower(query_text), 'write') OR contains(lower(query_text), 'create') OR contains(lower(query_text), 'generate') OR contains(lower(query_text), 'function') OR contains(lower(query_text), 'class') THEN 'code_generation' WHEN contains(lower(query_text), 'fix') OR contains(lower(query_text), 'debug') OR contains(lower(query_text), 'error') OR contains(lower(query_text), 'bug') THEN 'code_debugging' WHEN contains(lower(query_text), 'explain') OR contains(lower(query_text), 'what is') OR contains(lower(query_text), 'how does') THEN 'explanation' WHEN contains(lower(query_text), 'translate') OR contains(lower(query_text), 'translation') THEN 'translation' WHEN contains(lower(query_text), 'summarize') OR contains(lower(query_text), 'summary') THEN 'summarization' WHEN contains(lower(query_text), 'draft') OR contains(lower(query_text), 'compose') OR contains(lower(query_text), 'email') OR contains(lower(query_text), 'letter') THEN 'writing' WHEN contains(lower(query_text), 'analyze') OR contains(lower(query_text), 'analysis') OR contains(lower(query_text), 'sentiment') THEN 'analysis' WHEN contains(lower(query_text), 'compare') OR contains(lower(query_text), 'difference') OR contains(lower(query_text), 'vs') OR contains(lower(query_text), 'versus') THEN 'comparison' ELSE 'general_qa' END AS category FROM prompt_catalog) WHERE token_count IS NOT NULL GROUP BY 1
