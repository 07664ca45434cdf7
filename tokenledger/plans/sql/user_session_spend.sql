-- user_session_spend: reference result over view gateway_log.
WITH requests AS (
  SELECT data_user_id AS user_id, CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS ts, data_cost AS cost
  FROM gateway_log QUALIFY row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) = 1),
gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true)::INTEGER AS starts
  FROM requests WHERE user_id IS NOT NULL AND ts IS NOT NULL),
sessions AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS request_count,
       coalesce(sum(CASE WHEN NOT isnan(cost) THEN cost END), 0) AS total_cost
FROM sessions GROUP BY user_id, session
