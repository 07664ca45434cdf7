-- json_log_ingest: reference result over views gateway_log, gateway_log_json and prompt_catalog.
WITH valid_json AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS p FROM gateway_log_json),
landed AS (SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
            WHEN p IS NULL OR json_type(p) <> 'OBJECT' THEN 'not_json'
            WHEN coalesce(json_type(p, '$.data'), '') <> 'OBJECT' THEN 'no_data'
            WHEN json_type(p, '$.data.request_id') IS NULL OR json_type(p, '$.data.request_id') = 'NULL' OR json_type(p, '$.data.timestamp') IS NULL OR json_type(p, '$.data.timestamp') = 'NULL' OR json_type(p, '$.data.user_id') IS NULL OR json_type(p, '$.data.user_id') = 'NULL' OR json_type(p, '$.data.cost') IS NULL OR json_type(p, '$.data.cost') = 'NULL' OR json_type(p, '$.data.model') IS NULL OR json_type(p, '$.data.model') = 'NULL' OR json_type(p, '$.data.input_tokens') IS NULL OR json_type(p, '$.data.input_tokens') = 'NULL' OR json_type(p, '$.data.output_tokens') IS NULL OR json_type(p, '$.data.output_tokens') = 'NULL' THEN 'missing_field'
            WHEN json_type(p, '$.data.request_id') NOT IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT') OR json_type(p, '$.data.timestamp') NOT IN ('VARCHAR') OR json_type(p, '$.data.user_id') NOT IN ('VARCHAR') OR json_type(p, '$.data.cost') NOT IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT', 'DOUBLE', 'FLOAT') OR json_type(p, '$.data.model') NOT IN ('VARCHAR') OR json_type(p, '$.data.input_tokens') NOT IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT') OR json_type(p, '$.data.output_tokens') NOT IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT') THEN 'wrong_type' END AS reason FROM valid_json),
records AS (
  SELECT json_extract(p, '$.data.request_id')::BIGINT AS data_request_id,
         json_extract_string(p, '$.data.timestamp') AS data_timestamp,
         json_extract_string(p, '$.data.user_id') AS data_user_id,
         json_extract(p, '$.data.cost')::DOUBLE AS data_cost,
         json_extract_string(p, '$.data.model') AS data_model,
         CASE WHEN json_type(p, '$.data.user_agent') IN ('VARCHAR') THEN json_extract_string(p, '$.data.user_agent') END AS data_user_agent,
         json_extract(p, '$.data.input_tokens')::INTEGER AS data_input_tokens,
         json_extract(p, '$.data.output_tokens')::INTEGER AS data_output_tokens,
         CASE WHEN json_type(p, '$.data.latency_ms') IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT') THEN json_extract(p, '$.data.latency_ms')::INTEGER END AS data_latency_ms,
         CASE WHEN json_type(p, '$.data.status') IN ('VARCHAR') THEN json_extract_string(p, '$.data.status') END AS data_status,
         CASE WHEN json_type(p, '$.data.quality_score') IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT', 'DOUBLE', 'FLOAT') THEN json_extract(p, '$.data.quality_score')::DOUBLE END AS data_quality_score,
         CASE WHEN json_type(p, '$.data.prompt_id') IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER', 'SMALLINT', 'USMALLINT', 'TINYINT', 'UTINYINT') THEN json_extract(p, '$.data.prompt_id')::BIGINT END AS data_prompt_id,
         CASE WHEN json_type(p, '$.data.query_text') IN ('VARCHAR') THEN json_extract_string(p, '$.data.query_text') END AS data_query_text,
         CAST(NULL AS VARCHAR) AS data_response_text, file_path AS source_file, landed_at AS ingested_at
  FROM landed WHERE reason IS NULL) SELECT * FROM records
