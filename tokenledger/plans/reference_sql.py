"""Reference SQL for DuckDB, one ``.sql`` file per report in ``plans/sql``.

Each file states what its report returns over views named ``gateway_log``,
``gateway_log_json`` and ``prompt_catalog``; the tests compare the Spark
report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tokenledger.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
