"""Positions and running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tokenledger.session import run_folder, shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there, so that lost executors cost nothing."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Like :func:`saved`, but as a Parquet table: smaller, and later steps read only the columns that they use."""
    folder = run_folder(df.sparkSession, "written")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Join condition: equal in all columns, null equal to null."""
    condition = F.lit(True)
    for c in columns:
        condition &= left[c].eqNullSafe(right[c])
    return condition


def number_rows(df: DataFrame, by: list[str], order: list[str], weight: str) -> DataFrame:
    """Add to each row its place in its group, and the weight of the rows before it and of the whole group.

    Adds ``row_key`` (unique), ``position`` (0, 1, 2 ... in ``order``), ``before``, ``group_rows`` and
    ``group_weight``. Rows are range-partitioned, numbered inside partitions, and shifted by the
    totals of earlier partitions, so a group may span any number of tasks. Null keys form a group.
    """
    parts = (df.repartitionByRange(*by, *order) if by or order else df).sortWithinPartitions(*by, *order)
    parts = saved(parts.withColumn("row_part", F.spark_partition_id()).withColumn("row_key", F.monotonically_increasing_id()))
    keys = ["row_part", *by]
    inside = Window.partitionBy(*keys).orderBy("row_key")
    rows = parts.withColumns({
        "position": F.row_number().over(inside).cast("bigint") - 1,
        "before": F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(weight)})
    totals = parts.groupBy(*keys).agg(F.count("*").alias("n"), F.sum(weight).alias("w"))
    earlier = Window.partitionBy(*by).orderBy("row_part").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*by)
    totals = totals.select(
        *keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("w_before"),
        F.sum("n").over(group).alias("group_rows"), F.sum("w").over(group).alias("group_weight"))
    joined = rows.join(totals, same(rows, totals, keys))
    return joined.select(
        *[rows[c] for c in df.columns], rows.row_key, (rows.position + totals.n_before).alias("position"),
        (rows.before + totals.w_before).alias("before"), totals.group_rows, totals.group_weight)
