"""Exact, interpolated percentiles that scale past one task's memory.

Values are first counted (``value -> count``), which a partial aggregation
does map-side, so a group with a third of all rows ships only its distinct
values. Ranks then come from running sums over sorted distinct values:

* per group, a window partitioned by the group (it spills to disk when large);
* with no group, a range partitioning of the distinct values, per-partition
  running sums and a small table of partition offsets, so no single task sees
  all values.

For q in [0, 1] and sorted values x_0..x_(n-1): h = (n-1)q and
p = x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _value_at(target: F.Column) -> F.Column:
    """The value whose rank range [_start, _end) contains ``target``."""
    return F.max(F.when((F.col("_start") <= target) & (target < F.col("_end")), F.col("_v")))


def _finish(ranked: DataFrame, group_cols: list[str], qs: dict[str, float]) -> DataFrame:
    aggs = [F.max("_n").alias("_n")]
    for name, q in qs.items():
        h = (F.col("_n") - 1) * F.lit(float(q))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [_value_at(lo).alias(f"_{name}_lo"), _value_at(hi).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_frac")]
    out = ranked.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols] + [F.col("_n").cast("long").alias("row_count")]
    for name in qs:
        lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
        cols.append((lo + frac * (hi - lo)).cast("double").alias(name))
    return out.select(*cols)


def exact_percentiles(df: DataFrame, value: str, qs: dict[str, float],
                      group_cols: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """One row per group (or one row) with ``row_count`` and a column per named fraction.

    NULL values are skipped; groups with no values are absent. With no group
    and no values the single row has ``row_count`` 0 and NULL percentiles.
    """
    group_cols = list(group_cols or [])
    counted = (df.filter(F.col(value).isNotNull())
               .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
               .agg(F.count(F.lit(1)).alias("_c")))
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ranked = (counted.withColumn("_end", F.sum("_c").over(w))
                  .withColumn("_n", F.sum("_c").over(Window.partitionBy(*group_cols))))
        return _finish(ranked.withColumn("_start", F.col("_end") - F.col("_c")), group_cols, qs)

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(n_parts, "_v").withColumn("_pid", F.spark_partition_id())
    # The ranges are read twice below and must be the same both times.
    ranged = ranged.checkpoint()
    # Offsets: one row per range partition, so this window is bounded by the partition count.
    part_totals = ranged.groupBy("_pid").agg(F.sum("_c").alias("_part_n"))
    offsets = part_totals.select(
        "_pid",
        (F.sum("_part_n").over(Window.orderBy("_pid")) - F.col("_part_n")).alias("_offset"),
        F.sum("_part_n").over(Window.partitionBy()).alias("_n"))
    w = Window.partitionBy("_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (ranged.withColumn("_local_end", F.sum("_c").over(w))
              .join(F.broadcast(offsets), "_pid")
              .withColumn("_end", F.col("_offset") + F.col("_local_end"))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    result = _finish(ranked, [], qs)
    # An empty input yields no ranked rows; the global aggregate still gives one row.
    return result.select(F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                         *[F.col(name) for name in qs])
