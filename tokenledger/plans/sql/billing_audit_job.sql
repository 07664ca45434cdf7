-- billing_audit_job: reference result over views gateway_log and model_prices.
WITH priced AS (
WITH requests AS (
  SELECT data_request_id AS request_id, CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END AS request_time,
         lower(trim(data_model)) AS model, data_cost, data_input_tokens AS i, data_output_tokens AS o
  FROM gateway_log QUALIFY row_number() OVER (PARTITION BY data_request_id ORDER BY ingested_at DESC) = 1),
prices AS (
  SELECT lower(trim(model)) AS model, effective_from, price_id, input_usd_per_mtok, output_usd_per_mtok FROM model_prices WHERE model IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(trim(model)), effective_from ORDER BY published_at DESC, price_id DESC) = 1)
SELECT request_id, request_time, r.model, price_id, input_usd_per_mtok, output_usd_per_mtok,
       (i * input_usd_per_mtok + o * output_usd_per_mtok) / 1e6 AS list_cost, data_cost AS billed_cost
FROM requests r ASOF LEFT JOIN prices p ON r.model = p.model AND r.request_time >= p.effective_from
WHERE request_time IS NOT NULL AND r.model IS NOT NULL),
audited AS (SELECT *, round(billed_cost - list_cost, 10) AS difference FROM priced WHERE NOT isnan(billed_cost) AND NOT isnan(list_cost))
SELECT model, CAST(request_time AT TIME ZONE 'UTC' AS DATE) AS request_date, count(*) AS request_count, sum(billed_cost) AS billed_cost, sum(list_cost) AS list_cost,
       coalesce(sum(difference) FILTER (difference > 0), 0) AS overcharge, coalesce(-sum(difference) FILTER (difference < 0), 0) AS undercharge
FROM audited GROUP BY ALL
