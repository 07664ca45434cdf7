"""Small hand-made gateway logs and catalogs for unit tests."""

import datetime as dt

from tokenledger import schemas

T0 = dt.datetime(2026, 3, 4, 10, 0, 0)


def gateway_rows(spark, rows):
    """Rows given as dicts of data_ fields without the prefix; the rest default to NULL."""
    names = schemas.GATEWAY_LOG.fieldNames()
    out = []
    for i, r in enumerate(rows):
        full = {n: None for n in names}
        full["data_request_id"] = r.get("request_id", i + 1)
        full["data_timestamp"] = r.get("timestamp", "2026-03-04T10:00:00Z")
        full["ingested_at"] = r.get("ingested_at", T0 + dt.timedelta(seconds=i))
        full["source_file"] = r.get("source_file", "landing/test.jsonl")
        for k, v in r.items():
            if f"data_{k}" in full:
                full[f"data_{k}"] = v
        out.append(tuple(full[n] for n in names))
    return spark.createDataFrame(out, schemas.GATEWAY_LOG)


def catalog(spark, labels):
    """A catalog with one prompt per (prompt_id, label) pair."""
    rows = [(pid, f"prompt {pid}", label, None, "curated", T0) for pid, label in labels]
    return spark.createDataFrame(rows, schemas.PROMPT_CATALOG)


# The golden log: user, model, category, cost, input, output, latency, status, quality.
GOLDEN = [
    ("u1", "gpt-4", "translation", 0.030, 100, 100, 400, "success", 4.5),
    ("u2", "gpt-4", "translation", 0.050, 300, 100, 800, "success", 4.25),
    ("u1", "gpt-3.5-turbo", "translation", 0.002, 100, 99, 200, "success", 4.25),
    ("u3", "llama-3-70b", "translation", 0.010, 400, 400, 600, "success", 4.5),
    ("u2", "gpt-4", "analysis", 0.060, 500, 299, 1200, "success", 5.0),
    ("u3", "gpt-3.5-turbo", "analysis", 0.004, 200, 200, 400, "success", 4.0),
    ("u1", "gpt-4", "analysis", 0.020, 100, 0, 200, "error", None),
    ("u3", "llama-3-70b", None, 0.006, 50, 50, 100, "success", 4.0),
    ("u2", "gpt-3.5-turbo", "writing", 0.0, 0, 0, 0, "success", None),
]


def golden(spark):
    """(raw log, catalog) for the golden table; row i uses prompt i+1 carrying its category."""
    rows, labels = [], []
    for i, (user, model, cat, cost, tin, tout, lat, status, q) in enumerate(GOLDEN):
        rows.append(dict(user_id=user, model=model, cost=cost, input_tokens=tin, output_tokens=tout,
                         latency_ms=lat, status=status, quality_score=q,
                         prompt_id=(i + 1) if cat is not None else None, query_text=f"text {i}"))
        if cat is not None:
            labels.append((i + 1, cat))
    return gateway_rows(spark, rows), catalog(spark, labels)
