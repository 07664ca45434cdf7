-- duplicate_request_report: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT (SELECT count(*) FROM gateway_log) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM gateway_log)) AS distinct_rows, (SELECT count(DISTINCT data_request_id) FROM gateway_log) AS distinct_request_ids, (SELECT count(*) FROM (SELECT data_request_id FROM gateway_log GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids, (SELECT count(*) FROM (SELECT data_request_id FROM gateway_log GROUP BY 1 HAVING count(DISTINCT ingested_at) > 1)) AS versioned_ids
