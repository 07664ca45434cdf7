-- response_cache_savings: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) AS rn FROM gateway_log) WHERE rn = 1),
s AS (SELECT data_model AS model, data_query_text AS prompt, data_request_id AS id, epoch_us(CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS ts, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost FROM r
  WHERE data_status = 'success' AND data_model IS NOT NULL AND data_query_text IS NOT NULL AND NOT regexp_full_match(data_query_text, '[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')),
h AS (SELECT model, cost, coalesce(ts - lag(ts) OVER (PARTITION BY model, prompt ORDER BY ts, id) <= 86400000000, FALSE) AS hit FROM s WHERE ts IS NOT NULL)
SELECT model, count(*) AS request_count, count(*) FILTER (WHERE hit) AS hit_count, coalesce(sum(cost), 0) AS total_cost, coalesce(sum(cost) FILTER (WHERE hit), 0) AS saved_cost FROM h GROUP BY model
