"""One current record per request: re-deliveries and corrected versions.

The latest ``ingested_at`` wins. The filter on ``row_number() == 1`` lets
Spark insert a partial group limit before the shuffle, so repeats are
dropped map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

KEY, VERSION = "data_request_id", "ingested_at"
# Request tables are partitioned by a hash bucket of the request id, so an
# upsert reads and rewrites only the buckets its batch touches. The hash is
# the one by which Spark deals rows out and buckets tables, so that a task
# holds whole buckets.
BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def request_bucket(key: str = KEY, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.hash(F.col(key)), F.lit(int(buckets))).cast("int")


def latest_per_request(df: DataFrame, key: str = KEY, version: str = VERSION,
                       tie_break: list | None = None) -> DataFrame:
    """The row with the latest ``version`` for every ``key``, all columns unchanged."""
    order = [F.col(version).desc()] + list(tie_break or [])
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def merge_latest(target: DataFrame, batch: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``: the latest version wins, a batch row wins ties.

    Ids only in the target keep their row; ids only in the batch are inserted.
    Applying the same batch twice gives the same result as applying it once.
    """
    columns = target.columns
    both = (target.select(*columns, F.lit(0).alias("_from_batch"))
            .unionByName(batch.select(*columns, F.lit(1).alias("_from_batch"))))
    return latest_per_request(both, key, version, [F.col("_from_batch").desc()]).drop("_from_batch")


def merge_in_place(target: DataFrame, batch: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """:func:`merge_latest` for a stored table bucketed by ``key``; ``batch`` holds one row per key.

    A full join is never broadcast, so it always reads the table by its buckets: only the batch is shuffled,
    and each task ends up with the rows of one bucket.
    """
    # A rewrite that broke off may have left an earlier version beside the current one.
    current = latest_per_request(target.filter(F.col(key).isNotNull()), key, version)
    stored = current.select(key, F.struct("*").alias("_old"))
    new = batch.filter(F.col(key).isNotNull()).select(key, F.struct(*target.columns).alias("_new"))
    old_version, new_version = F.col(f"_old.{version}"), F.col(f"_new.{version}")
    newer = F.col("_new").isNotNull() & F.coalesce(new_version >= old_version, old_version.isNull())
    merged = stored.join(new, key, "full").select(F.when(newer, F.col("_new")).otherwise(F.col("_old")).alias("_row")).select("_row.*")
    # A join matches no nulls.
    return merged.unionByName(merge_latest(target.filter(F.col(key).isNull()), batch.filter(F.col(key).isNull()), key, version))


def duplicate_report(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Row count, distinct rows, distinct ids, ids on several rows and ids with several versions.

    Rows with equal id and version are copies, so only these two columns are
    shuffled, never the texts.
    """
    distinct_rows = df.groupBy(key, version).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct(version).alias("_versions"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count(F.col(key)).cast("long").alias("distinct_request_ids"),
        F.count(F.when(F.col("_rows") > 1, True)).cast("long").alias("repeated_ids"),
        F.count(F.when(F.col("_versions") > 1, True)).cast("long").alias("versioned_ids"),
    )
