-- response_placeholder: reference result over views gateway_log, gateway_log_json and prompt_catalog.
SELECT data_request_id, ingested_at, '[Response to: ' || substring(data_query_text, 1, 50) || '...]' AS response_text FROM gateway_log
