-- spend_restatement: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH v AS (SELECT DISTINCT data_request_id AS id, epoch_us(ingested_at) AS arrived, epoch_us(CASE WHEN regexp_full_match(data_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(CASE WHEN regexp_matches(data_timestamp, '(Z|[+-]\d{2}:\d{2})$') THEN data_timestamp ELSE data_timestamp || 'Z' END AS TIMESTAMPTZ) END) AS ts, CASE WHEN NOT isnan(data_cost) THEN data_cost END AS cost FROM gateway_log),
days AS (SELECT DISTINCT ts // 86400000000 AS d FROM v WHERE ts IS NOT NULL),
views AS (SELECT d, FALSE AS now, (d + 1) * 86400000000 AS ends FROM days UNION ALL SELECT d, TRUE, 9000000000000000000 FROM days),
known AS (SELECT d, now, max(arrived) AS newest, id FROM views JOIN v ON v.arrived < views.ends GROUP BY d, now, id),
counted AS (SELECT k.d, k.now, v.cost FROM known k JOIN v ON v.id = k.id AND v.arrived = k.newest WHERE v.ts // 86400000000 = k.d)
SELECT DATE '1970-01-01' + d::INTEGER AS request_date, count(*) FILTER (WHERE NOT now) AS reported_requests, coalesce(sum(cost) FILTER (WHERE NOT now), 0) AS reported_cost,
  count(*) FILTER (WHERE now) AS current_requests, coalesce(sum(cost) FILTER (WHERE now), 0) AS current_cost FROM counted GROUP BY d
