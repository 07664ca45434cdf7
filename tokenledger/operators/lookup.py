"""Attaching the prompt catalog's label to log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Rows whose prompt id is NULL can never match. Left joins would send all of
# them to the one reducer that NULL hashes to; instead they get a spread-out
# dummy key, the hash of the row, on a side of the join that never matches.


def catalog_labels(catalog: DataFrame) -> DataFrame:
    """(prompt_id, query_category) pairs of the catalog, as stored."""
    return catalog.select(F.col("prompt_id").alias("_prompt_id"), F.col("query_category").alias("_label"))


def with_catalog_label(df: DataFrame, catalog: DataFrame, prompt_id: str = "data_prompt_id",
                       label: str = "query_category", spread_by: list[str] | None = None) -> DataFrame:
    """Left-join the catalog label of ``prompt_id`` onto every row, NULL without a match.

    ``spread_by`` names the row columns hashed into the dummy key of NULL ids
    (default: the prompt id column alone is NULL, so a row hash is used).
    """
    labels = catalog_labels(catalog).withColumn("_known", F.lit(True))
    spread_cols = [F.col(c) for c in (spread_by or df.columns)]
    keyed = (df.withColumn("_known", F.col(prompt_id).isNotNull())
             .withColumn("_jk", F.coalesce(F.col(prompt_id), F.xxhash64(*spread_cols))))
    joined = keyed.join(labels, (keyed["_jk"] == labels["_prompt_id"]) & (keyed["_known"] == labels["_known"]),
                        "left")
    return joined.select(*[keyed[c] for c in df.columns], F.col("_label").alias(label))


# Largest row count a side may have to be broadcast by ``join_checked``.
BROADCAST_MAX_ROWS = 1_000_000


def join_checked(large: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when counting it shows at most ``max_rows`` rows.

    ``small`` should be cheap to count (checkpointed or built from a
    checkpointed table); beyond the limit the join is left to the planner.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return large.join(small, on, how)
