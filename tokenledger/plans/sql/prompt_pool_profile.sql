-- prompt_pool_profile: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH v AS (SELECT 'category' AS dimension, query_category AS value, count(*) AS prompt_count FROM prompt_catalog WHERE query_category IS NOT NULL GROUP BY 2 UNION ALL SELECT 'complexity', complexity, count(*) FROM prompt_catalog WHERE complexity IS NOT NULL GROUP BY 2 UNION ALL SELECT 'source', source, count(*) FROM prompt_catalog WHERE source IS NOT NULL GROUP BY 2) SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY prompt_count DESC, value ASC)::INTEGER AS rank FROM v
