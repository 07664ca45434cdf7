"""Table layouts: the raw gateway log, the landed JSON record, the request log and reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The flat gateway log: every field of a record's ``data`` object as a ``data_`` column.
GATEWAY_LOG = T.StructType([
    T.StructField("data_request_id", T.LongType()),
    T.StructField("data_timestamp", T.StringType()),
    T.StructField("data_user_id", T.StringType()),
    T.StructField("data_cost", T.DoubleType()),
    T.StructField("data_model", T.StringType()),
    T.StructField("data_user_agent", T.StringType()),
    T.StructField("data_input_tokens", T.IntegerType()),
    T.StructField("data_output_tokens", T.IntegerType()),
    T.StructField("data_latency_ms", T.IntegerType()),
    T.StructField("data_status", T.StringType()),
    T.StructField("data_quality_score", T.DoubleType()),
    T.StructField("data_prompt_id", T.LongType()),
    T.StructField("data_query_text", T.StringType()),
    T.StructField("data_response_text", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

GATEWAY_LOG_JSON = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PROMPT_CATALOG = T.StructType([
    T.StructField("prompt_id", T.LongType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("query_category", T.StringType()),
    T.StructField("complexity", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

# The seven business columns the usage job reads from the raw log, without prefix.
RAW_BUSINESS_COLUMNS = ["timestamp", "user_id", "cost", "model", "user_agent",
                        "input_tokens", "output_tokens"]

# The 15-column request-log contract. ``nullable=False`` marks the columns the
# contract declares required; values are checked, since Parquet reads back nullable.
REQUEST_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("cost", T.DoubleType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("user_agent", T.StringType()),
    T.StructField("input_tokens", T.IntegerType(), False),
    T.StructField("output_tokens", T.IntegerType(), False),
    T.StructField("query_text", T.StringType()),
    T.StructField("response_text", T.StringType()),
    T.StructField("query_category", T.StringType()),
    T.StructField("latency_ms", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("total_tokens", T.IntegerType()),
    T.StructField("cost_per_1k_tokens", T.DoubleType()),
])

OPPORTUNITY = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("current_model", T.StringType()),
    T.StructField("recommended_model", T.StringType()),
    T.StructField("current_cost", T.DoubleType()),
    T.StructField("recommended_cost", T.DoubleType()),
    T.StructField("cost_reduction_pct", T.DoubleType()),
    T.StructField("current_quality", T.DoubleType()),
    T.StructField("recommended_quality", T.DoubleType()),
    T.StructField("quality_impact", T.DoubleType()),
    T.StructField("affected_requests", T.LongType()),
    T.StructField("potential_savings", T.DoubleType()),
])

OPPORTUNITY_COLUMNS = [f.name for f in OPPORTUNITY.fields]

# The landed record's ``data`` object: field, Spark type, JSON kind, required.
# JSON kinds: "integer" (a JSON number without fraction), "number", "string".
RECORD_FIELDS = [
    ("request_id", T.LongType(), "integer", True),
    ("timestamp", T.StringType(), "string", True),
    ("user_id", T.StringType(), "string", True),
    ("cost", T.DoubleType(), "number", True),
    ("model", T.StringType(), "string", True),
    ("user_agent", T.StringType(), "string", False),
    ("input_tokens", T.IntegerType(), "integer", True),
    ("output_tokens", T.IntegerType(), "integer", True),
    ("latency_ms", T.IntegerType(), "integer", False),
    ("status", T.StringType(), "string", False),
    ("quality_score", T.DoubleType(), "number", False),
    ("prompt_id", T.LongType(), "integer", False),
    ("query_text", T.StringType(), "string", False),
]

RECORD_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype, _, _ in RECORD_FIELDS])
