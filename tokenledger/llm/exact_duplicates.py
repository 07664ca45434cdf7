"""Find equal texts by exchanging compressed fingerprints instead of texts.

Every partition sorts its distinct 64-bit fingerprints, cuts them into ranges that each have an
owner, and sends each owner the gaps between them in Golomb-Rice code. The owner merges what all
partitions sent and returns one bit per fingerprint: seen elsewhere or not. Only documents marked that
way, or repeated within their partition, are suspects; their texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import saved

#: Fingerprints that one owner merges, about.
OWNER_ROWS = 1_000_000


def rice_encode(values: np.ndarray) -> bytes:
    """Ascending distinct 64-bit numbers as Golomb-Rice coded gaps: remainders of fixed width, then quotients in unary."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    k = int(max(0, np.log2(max(float(values[-1]) / len(values), 1))))
    low = (gaps[:, None] >> np.arange(k, dtype=np.uint64) & np.uint64(1)).astype(np.uint8).ravel()
    ends = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1)
    high = np.zeros(ends[-1], np.uint8)
    high[ends - 1] = 1
    return bytes([k]) + np.packbits(np.concatenate([low, high])).tobytes()


def rice_decode(code: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint64)
    k, bits = code[0], np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    low = (bits[:n * k].reshape(n, k).astype(np.uint64) << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    high = np.diff(np.flatnonzero(bits[n * k:])[:n], prepend=-1) - 1
    return np.cumsum((high.astype(np.uint64) << np.uint64(k)) | low, dtype=np.uint64)


def _owners(values: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's range of sorted fingerprints begins."""
    return np.searchsorted(values, np.array([(i << 64) // owners for i in range(owners)], np.uint64), side="left")


def suspects(prints: DataFrame, owners: int) -> DataFrame:
    """Fingerprints (``fp``) that occur more than once in ``prints`` (``part``, ``fp``), by the exchange described above.

    ``part`` tells which rows were sent together. Hash partitions of a column serve as parts, so that
    a part that is computed again holds the same rows.
    """

    def send(group: pa.Table) -> pa.Table:
        values = np.unique(group.column("fp").to_numpy().view(np.uint64))
        begin = [*_owners(values, owners), len(values)]
        rows = [(i, group.column("part")[0].as_py(), b - a, rice_encode(values[a:b])) for i, (a, b) in enumerate(zip(begin, begin[1:])) if b > a]
        return pa.table([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.binary()))], ["owner", "part", "n", "code"])

    def answer(group: pa.Table) -> pa.Table:
        counts = group.column("n").to_pylist()
        sent = [rice_decode(c, n) for c, n in zip(group.column("code").to_pylist(), counts)]
        merged = np.sort(np.concatenate(sent))
        repeated = np.unique(merged[1:][merged[1:] == merged[:-1]])
        bits = [np.packbits(np.isin(s, repeated, assume_unique=True)).tobytes() for s in sent]
        return pa.table([group.column("owner"), group.column("part"), pa.array(bits, pa.binary())], ["owner", "part", "bits"])

    def mark(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        fp = rows["fp"].to_numpy().view(np.uint64)
        values, counts = np.unique(fp, return_counts=True)
        begin = [*_owners(values, owners), len(values)]
        marked = counts > 1
        for owner, bits in zip(answers["owner"], answers["bits"]):
            a, b = begin[owner], begin[owner + 1]
            marked[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return pd.DataFrame({"fp": values[marked].view(np.int64)})

    codes = prints.groupBy("part").applyInArrow(send, "owner int, part int, n long, code binary")
    answers = codes.groupBy("owner").applyInArrow(answer, "owner int, part int, bits binary")
    return prints.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(mark, "fp long").distinct()


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", parts: int | None = None) -> DataFrame:
    """One row per document: the group of documents with the same text, and which of them stays.

    Returns the id, ``keep_id`` (the group's largest id), ``group_size``, ``kept`` and the text's SHA-256. Null
    equals the empty text. Of rows that share the largest id all are ``kept``. A row without an id is kept only if
    no row of its group has one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("fp"), F.sha2(text.cast("binary"), 256).alias("text_sha256")))
    total = rows.count()
    parts = parts or max(8, total // OWNER_ROWS * 2)
    # The id deals the rows out, so copies of one text are spread over all parts.
    prints = rows.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "fp")
    doubtful = saved(suspects(prints, max(1, total // OWNER_ROWS)))
    whole = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("fp"))
    groups = whole.join(doubtful, "fp", "left_semi").groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select(F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size")
    out = rows.join(saved(groups), "text_sha256", "left").withColumn("keep_id", F.coalesce("keep_id", "id"))
    return out.select(F.col("id").alias(id_column), "keep_id", F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                      F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
