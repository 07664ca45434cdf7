"""Compare two replicas of archive files and locate damage without reading both in one place.

Every record is hashed where it lies. Records of one offset range are hashed together, ranges form
wider ranges, and so on up to one root per file. Only ranges below nodes that differ are looked into. There
records are aligned by their hashes, so that one lost record, which moves all later ones, is one problem.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import number_rows, saved

#: Bytes of the narrowest range, and ranges per wider range.
RANGE_BYTES, FANOUT = 1 << 20, 16


def page_records(pages: DataFrame, written_at: str, per_file: int = 500) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as WARC resource records: ``file``, ``page_id`` and ``record`` (binary).

    ``written_at`` is the UTC time to note in every record, like 2026-03-02T00:00:00Z. Each row gives one record,
    repeated ones too; pages without an id go to a file of their own.
    """
    body, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    digest = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), url, body).cast("binary"))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
                    F.lit(f">\r\nWARC-Date: {written_at}\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    number = F.coalesce(F.floor(F.col("page_id") / per_file).cast("string"), F.lit("unnumbered"))
    return pages.select(F.concat(F.lit("archive-"), number, F.lit(".warc")).alias("file"), "page_id",
                        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))


def _leaf() -> list:
    return [F.coalesce(F.octet_length("record"), F.lit(0)).cast("bigint").alias("length"), F.coalesce(F.sha2("record", 256), F.lit("null")).alias("hash")]


def hash_records(records: DataFrame) -> DataFrame:
    """The leaves of the trees: ``file``, ``offset``, ``length`` and SHA-256 of each ``record`` (binary). Null hashes as itself."""
    return records.select("file", F.col("offset").cast("bigint").alias("offset"), *_leaf())


def hash_in_order(records: DataFrame, order: str) -> DataFrame:
    """The same leaves for records that follow each other without gaps, in each file by the column ``order``."""
    rows = number_rows(records.select("file", F.col(order).alias("place"), *_leaf()), ["file"], ["place", "hash"], "length")
    return rows.select("file", F.col("before").cast("bigint").alias("offset"), "length", "hash")


def _wider(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes of the next level: a hash over the hashes in each range of ``width`` bytes, in order of offset."""
    children = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    whole = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c.offset.cast("string"), c.hash)))
    start = (F.floor(F.col("offset") / width) * width).cast("bigint")
    return nodes.groupBy("file", start.alias("start")).agg(F.sha2(whole, 256).alias("hash")).withColumnRenamed("start", "offset")


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Ranges whose hashes differ or that one side lacks."""
    both = left.select("file", "offset", "hash", F.lit(1).alias("side")).union(right.select("file", "offset", "hash", F.lit(2).alias("side")))
    sides = both.groupBy("file", "offset").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.count_distinct("side").alias("sides"))
    return sides.where("low <> high or sides < 2").select("file", "offset")


def _aligned(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """What differs between two series of records (``file``, ``offset``, ``hash``), matched by hash within each file."""
    rows = primary.select(F.lit(1).alias("side"), "file", "offset", "hash", F.lit(1).alias("one")).union(
        replica.select(F.lit(2), "file", "offset", "hash", F.lit(1)))
    # Equal records of a file are matched in order: the first with the first, and so on.
    rows = number_rows(rows, ["side", "file", "hash"], ["offset"], "one").withColumnRenamed("position", "nth")
    sides = rows.groupBy("file", "hash", "nth").agg(F.collect_list(F.struct("side", "offset")).alias("found"))
    rows = sides.select("file", "hash", "nth", (F.size("found") - 1).alias("matched"), F.inline("found"))
    # ``before`` is the number of matched records before this one.
    rows = saved(number_rows(rows, ["side", "file"], ["offset", "hash"], "matched"))

    def of(side: int, column: str):
        return F.max(F.when(F.col("side") == side, F.col(column)))

    both = [of(1, "offset").alias("at"), of(2, "offset").alias("other_at"), of(1, "hash").alias("primary_hash"), of(2, "hash").alias("replica_hash")]
    moved = rows.where("matched = 1").groupBy("file", "hash", "nth").agg(*both, (of(1, "before") != of(2, "before")).alias("moved"))
    single = rows.where("matched = 0").select("side", "file", "offset", "hash", "before", (F.col("position") - F.col("before")).alias("place"))
    start = single.groupBy("side", "file", "before").agg(F.min("place").alias("start")).toDF("in_side", "in_file", "after", "start")
    gap = (F.col("side") == F.col("in_side")) & F.col("file").eqNullSafe(F.col("in_file")) & (F.col("before") == F.col("after"))
    single = single.join(start, gap).withColumn("place", F.col("place") - F.col("start"))
    changed = single.groupBy("file", "before", "place").agg(*both)
    problem = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("primary_hash").isNull(), "extra").otherwise("changed")
    columns = ["file", F.coalesce("at", "other_at").alias("offset")]
    return changed.select(*columns, problem.alias("problem"), "primary_hash", "replica_hash").union(
        moved.where("moved").select(*columns, F.lit("moved"), "primary_hash", "replica_hash"))


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """:func:`audit_hashes` of two replicas with ``file``, ``offset`` and ``record``."""
    return audit_hashes(hash_records(primary), hash_records(replica))


def audit_hashes(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas: ``file``, ``offset``, ``problem`` and both hashes.

    Both sides have the leaves of :func:`hash_records`. A problem is ``changed``, ``missing`` (from the replica), ``extra``
    or ``moved`` (in another order than the records around it). ``offset`` is the primary's, or the replica's for an
    extra record. Damaged records between two sound ones are compared in order. A null file is a file of its own, a
    null offset counts as -1. Equal or empty replicas give no rows.
    """
    sides = [saved(x.fillna(-1, ["offset"])) for x in (primary, replica)]
    last = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides)
    depth = max(1, math.ceil(math.log(max(last + 1, 2) / RANGE_BYTES, FANOUT)) + 1) if last >= RANGE_BYTES else 1
    levels = [[(s.select("file", "offset", "hash"))] for s in sides]
    for level in range(depth):
        for nodes in levels:
            nodes.append(saved(_wider(nodes[-1], RANGE_BYTES * FANOUT ** level)))
    suspect = saved(_differing(levels[0][depth], levels[1][depth]))
    for level in range(depth - 1, -1, -1):
        width = RANGE_BYTES * FANOUT ** level
        below = []
        for nodes in levels:
            parent = (F.floor(nodes[level]["offset"] / width) * width).cast("bigint")
            below.append(nodes[level].join(suspect, nodes[level]["file"].eqNullSafe(suspect["file"]) & (parent == suspect["offset"]), "left_semi"))
        if level:
            suspect = saved(_differing(*below))
    return _aligned(*below)
