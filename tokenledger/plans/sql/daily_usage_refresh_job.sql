-- daily_usage_refresh_job: reference result over view gateway_log.
WITH requests AS (
  SELECT CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS request_time,
         lower(trim(data_model)) AS model, data_cost, data_input_tokens + data_output_tokens AS tokens
  FROM gateway_log QUALIFY row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) = 1)
SELECT CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS request_date, model, count(*) AS request_count,
       coalesce(sum(data_cost) FILTER (NOT isnan(data_cost)), 0) AS total_cost, coalesce(sum(tokens), 0) AS total_tokens
FROM requests WHERE request_time IS NOT NULL AND model IS NOT NULL GROUP BY ALL
