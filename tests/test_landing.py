"""Validation of landed JSON lines against the record schema."""

import datetime as dt

from tokenledger import schemas
from tokenledger.sources import landing

GOOD = ('{"schema_version":2,"data":{"request_id":5,"timestamp":"2026-03-04T10:00:00Z","user_id":"u",'
        '"cost":0.001,"model":"m","input_tokens":3,"output_tokens":4%s}}')

# Made-up landing lines, one per quarantine reason plus valid variants.
LINES = [
    ("", "empty"),
    ("   ", "empty"),
    ('{"data":{"request_id":5', "not_json"),
    ("2026-03-04T10:00:00 ERROR upstream closed connection", "not_json"),
    ("[1, 2]", "not_json"),
    ((GOOD % "") + " trailing text", "not_json"),
    ((GOOD % "") + (GOOD % ""), "not_json"),
    ((GOOD % "") + "," + (GOOD % ""), "not_json"),
    ((GOOD % "") + "}", "not_json"),
    ((GOOD % "").replace('"input_tokens":3', '"input_tokens":3.5'), "wrong_type"),
    ('{"schema_version":2}', "no_data"),
    ('{"data":"text"}', "no_data"),
    ((GOOD % "").replace('"model":"m",', ""), "missing_field"),
    ((GOOD % "").replace('"cost":0.001', '"cost":null'), "missing_field"),
    ((GOOD % "").replace('"cost":0.001', '"cost":"0.001"'), "wrong_type"),
    ((GOOD % "").replace('"input_tokens":3', '"input_tokens":"3"'), "wrong_type"),
    (GOOD % "", None),
    (GOOD % ',"status":200,"latency_ms":"9","unknown":1', None),
    (GOOD % ',"query_text":"caf\\u00e9","prompt_id":12', None),
    ("\n\t" + (GOOD % ',"latency_ms":81.0').replace('"input_tokens":3', '"input_tokens":3.0'), None),
]


def lines_frame(spark):
    rows = [(i, "landing/2026-03-04/gw/chunk-00001.jsonl", i, text, dt.datetime(2026, 3, 4, 11, 0, i))
            for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, schemas.GATEWAY_LOG_JSON)


def test_reasons(spark):
    got = [r.reason for r in landing.with_record(lines_frame(spark)).orderBy("line_id").collect()]
    assert got == [reason for _, reason in LINES]


def test_valid_records_are_flattened(spark):
    valid, quarantine = landing.parse_landing_lines(lines_frame(spark))
    rows = sorted(valid.collect(), key=lambda r: r.ingested_at)
    assert valid.columns == schemas.GATEWAY_LOG.fieldNames()
    assert len(rows) == 4 and quarantine.count() == len(LINES) - 4
    first, wrong_optional, escaped, decimals = rows
    assert (decimals.data_input_tokens, decimals.data_latency_ms) == (3, 81)
    assert (first.data_request_id, first.data_cost, first.data_input_tokens, first.data_response_text) == (5, 0.001, 3, None)
    assert (wrong_optional.data_status, wrong_optional.data_latency_ms) == (None, None)
    assert (escaped.data_query_text, escaped.data_prompt_id) == ("café", 12)
    assert first.source_file == "landing/2026-03-04/gw/chunk-00001.jsonl"
