-- catalog_duplicate_texts: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT query_text, count(*) AS prompt_count, list_sort(list(prompt_id)) AS prompt_ids, coalesce(list_sort(list(DISTINCT query_category) FILTER (WHERE query_category IS NOT NULL)), []) AS labels FROM prompt_catalog WHERE query_text IS NOT NULL AND NOT regexp_full_match(query_text, '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') GROUP BY 1 HAVING count(*) >= 2
