"""Landed JSON log lines: validate against the record schema and flatten to the gateway layout.

Each payload is parsed into a VARIANT, which keeps every value's JSON
type. That lets the validator tell a number from a number written as a
string, which a plain cast would silently accept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tokenledger import schemas

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
QUARANTINE_REASONS = ["empty", "not_json", "no_data", "missing_field", "wrong_type"]


def _kind_matches(kind: str, type_name: Column) -> Column:
    if kind == "integer":
        return type_name.isin(INTEGER_KINDS)
    if kind == "number":
        return type_name.isin(INTEGER_KINDS + ["FLOAT", "DOUBLE"]) | type_name.startswith("DECIMAL")
    return type_name == "STRING"


def _fits(name: str, dtype, kind: str) -> Column:
    """The field has the right JSON type and a value that its column holds exactly; 3.0 is an integer."""
    value, type_name = _typed_value(name, dtype), F.col(f"_kind_{name}")
    if kind != "integer":
        return _kind_matches(kind, type_name) & value.isNotNull()
    whole = F.expr(f"try_variant_get(_record, '$.data.{name}', 'double')") == value.cast("double")
    return value.isNotNull() & (type_name.isin(INTEGER_KINDS) | (_kind_matches("number", type_name) & whole))


def _typed_value(name: str, dtype) -> Column:
    return F.expr(f"try_variant_get(_record, '$.data.{name}', '{dtype.simpleString()}')")


def with_record(lines: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_record`` (the parsed payload, NULL when not JSON), the JSON type of each field, and ``reason``.

    ``reason`` is the first failed check, in order: empty, not_json, no_data,
    missing_field, wrong_type; NULL for a valid record.
    """
    text = F.col(payload)
    # The parser stops after the first value, but only exactly one complete value is valid both in a list and in
    # an object. The fields are read from the list.
    listed = f"try_parse_json('[' || {payload} || ']')"
    # One projection parses the payload and reads every field's JSON type;
    # Spark evaluates the repeated parse once per row there. The projection
    # also holds a nondeterministic column: filters written with ``_where``
    # reference it, so they are neither pushed below the parse (where each
    # check would parse the payload again) nor able to let it be pruned.
    kinds = [F.expr(f"schema_of_variant(variant_get({listed}, '$[0].data.{name}'))").alias(f"_kind_{name}")
             for name, _, _, _ in schemas.RECORD_FIELDS]
    df = lines.select(
        "*", F.expr(f"variant_get({listed}, '$[0]')").alias("_record"),
        F.expr(f"schema_of_variant(variant_get({listed}, '$[0]'))").alias("_kind_record"),
        F.expr(f"schema_of_variant(variant_get({listed}, '$[0].data'))").alias("_kind_data"),
        F.expr(f"{listed} IS NOT NULL AND try_parse_json('{{\"v\":' || {payload} || '}}') IS NOT NULL").alias("_whole"),
        *kinds, F.rand(0).alias("_parse_barrier"))
    missing = F.lit(False)
    wrong = F.lit(False)
    for name, dtype, kind, required in schemas.RECORD_FIELDS:
        if not required:
            continue
        type_name = F.col(f"_kind_{name}")
        missing = missing | type_name.isNull() | (type_name == "VOID")
        # A value too large for its column is also wrong.
        wrong = wrong | ~F.coalesce(_fits(name, dtype, kind), F.lit(False))
    is_object = F.coalesce(F.col("_whole") & F.col("_kind_record").startswith("OBJECT"), F.lit(False))
    reason = (F.when(text.isNull() | text.rlike(r"^\s*\z"), "empty")
              .when(~is_object, "not_json")
              .when(~F.coalesce(F.col("_kind_data").startswith("OBJECT"), F.lit(False)), "no_data")
              .when(missing, "missing_field")
              .when(wrong, "wrong_type"))
    return df.withColumn("reason", reason)


def _where(checked: DataFrame, condition: Column) -> DataFrame:
    return checked.filter(condition & (F.col("_parse_barrier") >= 0))


def flatten_records(parsed: DataFrame, file_path: str = "file_path",
                    landed_at: str = "landed_at") -> DataFrame:
    """Valid records in the flat gateway-log layout; optional fields of the wrong type become NULL."""
    columns = []
    for name, dtype, kind, required in schemas.RECORD_FIELDS:
        value = _typed_value(name, dtype)
        if not required:
            value = F.when(_fits(name, dtype, kind), value)
        columns.append(value.cast(dtype).alias(f"data_{name}"))
    return parsed.select(
        *columns,
        F.lit(None).cast("string").alias("data_response_text"),
        F.col(file_path).alias("source_file"),
        F.col(landed_at).cast("timestamp").alias("ingested_at"),
    ).select(*schemas.GATEWAY_LOG.fieldNames())


def parse_landing_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into flat log rows and quarantined lines (line_id, file_path, reason)."""
    checked = with_record(lines)
    valid = flatten_records(_where(checked, F.col("reason").isNull()))
    quarantine = _where(checked, F.col("reason").isNotNull()).select(*lines.columns, "reason")
    return valid, quarantine


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be ingested, as landed, with the first reason it fails."""
    return _where(with_record(lines), F.col("reason").isNotNull()).select(
        "line_id", "reason", "file_path", "line_no", "landed_at", "payload")


def quarantine_profile(lines: DataFrame) -> DataFrame:
    """Lines that cannot be ingested, counted by the first reason they fail."""
    return (_where(with_record(lines), F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("line_count")))
