"""Cut a corpus into shards of nearly equal bytes whose documents resemble each other in metadata.

A k-d tree over metadata columns: every node is cut at the weighted median of its widest dimension,
or at the quantile that fits the number of shards on either side, until each leaf is one shard.
Medians come from histograms that Spark aggregates, each refining the bin in which the median lies.
What single large rows leave uneven is evened out by moving few rows between shards.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tokenledger.llm.numbering import number_rows, saved, written

#: A dimension's value takes 24 bits of a coordinate, the text's CRC-32 breaks ties below it.
VALUE_BITS, TIE_BITS = 24, 32
BIN_BITS = 14
#: A cut may miss its goal by this share of a shard.
TOLERANCE = 0.02
#: String dimensions with at most this many values send their ranks to all tasks.
BROADCAST_VALUES = 100_000


def _with_number(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a dimension as a number ``name``: strings by their rank among the distinct ones; null and NaN become null."""
    if dict(df.dtypes)[column] != "string":
        value = F.col(column).cast("double")
        return df.withColumn(name, F.when(~F.isnan(value), value))
    values = saved(df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct().withColumn("one", F.lit(1)))
    if values.count() <= BROADCAST_VALUES:
        ranks = F.broadcast(values.select("value", F.row_number().over(Window.orderBy("value")).cast("double").alias(name)))
    else:
        ranks = number_rows(values, [], ["value"], "one").select("value", F.col("position").cast("double").alias(name))
    return df.join(ranks, df[column] == ranks["value"], "left").drop("value")


def _coordinates(df: DataFrame, dimensions: list[str], tie: str) -> DataFrame:
    """One integer per dimension: the value scaled to the column's range, then the tie-breaker."""
    named = df
    for i, c in enumerate(dimensions):
        named = _with_number(named, c, f"v{i}")
    ends = named.agg(*[f(f"v{i}").alias(f"{f.__name__}{i}") for i in range(len(dimensions)) for f in (F.min, F.max)]).first()
    top = (1 << VALUE_BITS) - 1
    out = []
    for i in range(len(dimensions)):
        low, high = ends[f"min{i}"] or 0.0, ends[f"max{i}"] or 0.0
        scaled = (F.col(f"v{i}") - low) / ((high - low) or 1.0) * (top - 1) + 1
        out.append(F.shiftleft(F.coalesce(F.floor(scaled), F.lit(0)).cast("bigint"), TIE_BITS) + F.col(tie))
    return named.withColumn("at", F.array(*out)).drop(*[f"v{i}" for i in range(len(dimensions))])


def _cuts(rows: DataFrame, leaves: dict[int, int], n_dimensions: int, size: str) -> list[tuple]:
    """For each node of several leaves: dimension, coordinate of its cut, and the share of rows there that go left."""
    spark = rows.sparkSession
    todo = {node: {"dims": range(n_dimensions), "prefix": 0, "left": None} for node, n in leaves.items() if n > 1}
    found, shift = [], VALUE_BITS + TIE_BITS
    while todo:
        last, shift = shift, max(0, shift - BIN_BITS)
        active = spark.createDataFrame(
            [(node, d, t["prefix"], t["left"], (leaves[node] // 2) / leaves[node]) for node, t in todo.items() for d in t["dims"]],
            "node int, dim int, prefix long, left double, share double")
        here = rows.join(F.broadcast(active), "node").withColumn("c", F.element_at("at", F.col("dim") + 1))
        here = here.where(F.shiftright("c", last) == F.col("prefix"))
        bins = here.groupBy("node", "dim", "left", "share", F.shiftright("c", shift).alias("bin")).agg(
            F.sum(size).cast("double").alias("w"), F.count("*").alias("rows"))
        line = Window.partitionBy("node", "dim").orderBy("bin")
        whole = Window.partitionBy("node", "dim")
        bins = bins.withColumns({
            "below": F.sum("w").over(line) - F.col("w"), "width": F.max("bin").over(whole) - F.min("bin").over(whole), "total": F.sum("w").over(whole)})
        bins = bins.withColumn("goal", F.coalesce("left", F.col("total") * F.col("share")))
        reached = (F.col("below") <= F.col("goal")) & ((F.col("goal") < F.col("below") + F.col("w")) | (F.col("below") + F.col("w") >= F.col("total")))
        best: dict = {}
        for r in bins.where(reached).collect():  # about one row per node and dimension
            if r.node not in best or (r.width, -r.dim, -r.bin) > (best[r.node].width, -best[r.node].dim, -best[r.node].bin):
                best[r.node] = r
        for node, r in best.items():
            t = todo[node]
            t.setdefault("leaf", r.total / leaves[node])
            left = r.goal - r.below
            slack = TOLERANCE * t["leaf"]
            if shift == 0 or min(left, r.w - left) <= slack:
                share = left / r.w if r.w else 0.0
                share = float(left * 2 > r.w) if r.rows == 1 or min(left, r.w - left) <= slack else share
                found.append((node, r.dim, r.bin, shift, share))
                del todo[node]
            else:
                t |= {"dims": [r.dim], "prefix": r.bin, "left": left}
        for node in [n for n in todo if n not in best]:  # no rows
            found.append((node, 0, 0, 0, 1.0))
            del todo[node]
    return found


def tree_shards(docs: DataFrame, dimensions: list[str], size: str, tie: str, row_id: str,
                shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``shard``, a leaf of the tree, from 0.

    Give the number of ``shards``, or ``target_bytes`` for each. ``size`` is a row's weight in bytes and
    ``tie`` a 32-bit checksum that orders rows with equal values. Rows equal in all dimensions and ``tie`` are split by the hash
    of ``row_id`` where a cut falls between them. Null counts as a dimension's lowest value.
    Columns named ``node``, ``at``, ``value`` and ``v0``, ``v1`` ... must not exist.
    """
    if shards is None:
        shards = max(1, math.ceil((docs.agg(F.sum(size)).first()[0] or 0) / target_bytes))
    rows = saved(_coordinates(docs, dimensions, tie).withColumn("node", F.lit(0)))
    leaves, level = {0: shards}, 0
    while any(n > 1 for n in leaves.values()):
        cuts = _cuts(rows, leaves, len(dimensions), size)
        split = rows.sparkSession.createDataFrame(
            [(*c, c[0] + leaves[c[0]] // 2) for c in cuts], "node int, dim int, cut long, shift int, share double, right int")
        rows = rows.join(F.broadcast(split), "node", "left")
        bin_ = F.expr("shiftright(element_at(at, dim + 1), shift)")
        drawn = F.pmod(F.xxhash64(row_id, F.lit(level)), F.lit(1_000_000)) / 1_000_000
        right = (bin_ > F.col("cut")) | ((bin_ == F.col("cut")) & (drawn >= F.col("share")))
        rows = rows.withColumn("node", F.when(right, F.col("right")).otherwise(F.col("node"))).drop("dim", "cut", "shift", "share", "right")
        halves = {node: (n // 2, n - n // 2) for node, n in leaves.items() if n > 1}
        leaves = {k: v for node, n in leaves.items() for k, v in ([(node, halves[node][0]), (node + halves[node][0], halves[node][1])] if n > 1 else [(node, 1)])}
        level += 1
        if level % 3 == 0:
            rows = saved(rows)
    return rows.withColumnRenamed("node", "shard").drop("at")


def _settle(large: list, mean: float, shards: int) -> list[tuple[int, int]]:
    """(row, new shard) of the large rows that must move so that those of no shard outweigh the mean, as far as they fit."""
    load, waiting = [0] * shards, []
    for row, weight, shard in sorted(large, key=lambda r: (-r[1], r[0])):
        if load[shard] + weight <= mean:
            load[shard] += weight
        else:
            waiting.append((row, weight))
    free, moved = [(total, shard) for shard, total in enumerate(load)], []
    heapq.heapify(free)
    for row, weight in waiting:
        total, shard = free[0]
        heapq.heapreplace(free, (total + weight, shard))
        moved.append((row, shard))
    return moved


def even_out(placed: DataFrame, size: str, row_id: str, shards: int) -> DataFrame:
    """Move rows from shards above the mean size to those below it, as few and as small ones as will do.

    Rows above ``TOLERANCE`` of a shard, of which there are at most ``shards / TOLERANCE``, find their place first;
    the smallest of the others then fill what is left.
    """
    spark, mean = placed.sparkSession, (placed.agg(F.sum(size)).first()[0] or 0) / shards
    large = placed.where(F.col(size) > TOLERANCE * mean).select(row_id, size, "shard").collect()
    moved = _settle([tuple(r) for r in large], mean, shards)
    if moved:
        to = spark.createDataFrame(moved, "moved_row long, moved_to int")
        placed = placed.join(F.broadcast(to), placed[row_id] == to.moved_row, "left").withColumn("shard", F.coalesce("moved_to", "shard")).drop("moved_row", "moved_to")
    totals = dict.fromkeys(range(shards), 0) | {r[0]: r[1] for r in placed.groupBy("shard").agg(F.sum(size)).collect()}
    room = [[shard, mean - total] for shard, total in totals.items() if total < mean]
    givers = []
    for shard, total in totals.items():
        upto, targets = 0.0, []
        while room and total - mean - upto > 0.5:
            part = min(room[-1][1], total - mean - upto)
            upto += part
            targets.append((upto, room[-1][0]))
            room[-1][1] -= part
            if room[-1][1] <= 0.5:
                room.pop()
        if targets:
            givers.append((shard, targets))
    if not givers:
        return placed
    givers = spark.createDataFrame(givers, "shard int, targets array<struct<upto:double,to:int>>")
    ordered = number_rows(placed, ["shard"], [size, row_id], size).join(F.broadcast(givers), "shard", "left")
    target = F.get(F.filter("targets", lambda t: t.upto >= F.col("before") + F.col(size) / 2), F.lit(0)).to
    return ordered.withColumn("shard", F.coalesce(F.when(F.col(size) <= TOLERANCE * mean, target), "shard")).select(placed.columns)


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard and its slot there, by language and size; shards have nearly equal bytes.

    A document weighs its UTF-8 bytes plus 16; a null text has no bytes. Documents with equal texts share a shard, null
    being equal to the empty text; only if all copies weigh more than a shard are they spread over several.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select("doc_id", "lang", (F.octet_length(text) + 16).cast("bigint").alias("size"),
                               F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")))
    mean = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    large = rows.groupBy("same_text").agg(F.sum("size").alias("total")).where(F.col("total") > mean)  # fewer than there are shards
    large = large.select("same_text", F.ceil(F.col("total") / (TOLERANCE * mean or 1.0)).alias("parts"))
    rows = rows.join(F.broadcast(large), "same_text", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))).drop("parts")
    units = rows.groupBy("same_text", "part").agg(
        F.min("lang").alias("lang"), F.max("size").alias("size"), F.max("text_crc32").alias("text_crc32"), F.sum("size").alias("weight"))
    units = units.withColumn("unit", F.xxhash64("same_text", "part"))
    placed = even_out(saved(tree_shards(units, ["lang", "size"], "weight", "text_crc32", "unit", shards)), "weight", "unit", shards)
    placed = rows.join(placed.select("same_text", "part", "shard"), ["same_text", "part"])
    return number_rows(placed, ["shard"], ["doc_id"], "size").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
