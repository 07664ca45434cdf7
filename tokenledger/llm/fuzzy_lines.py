"""Find lines that repeat, exactly or nearly, anywhere in a corpus, and keep one of each.

Every line gets a MinHash signature over its runs of seven bytes. Lines that agree in a band of the
signature are compared by the exact Jaccard similarity of their runs, and union-find over
the similar ones gives the components of which one line stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import saved, written
from tokenledger.llm.similarity import distinct_sets, shared_buckets, similar_texts
from tokenledger.llm.wordhash import flat, mix

THRESHOLD = 0.8
#: Two lines at the threshold share a band with probability 1 - (1 - 0.8 ** 4) ** 10 = 0.995.
BANDS, ROWS = 10, 4
CHUNK = 1 << 16
#: Text bytes whose sets of runs are made at a time.
SLICE_BYTES = 1_000_000
_ODD = np.random.default_rng(11).integers(0, 1 << 31, (2, BANDS * ROWS)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's runs of seven bytes as numbers; a shorter text, unless empty, is one run."""
    size = np.diff(offsets)
    x = np.zeros(len(data) + 6, np.uint64)
    x[:len(data)] = data
    x[:-1] |= x[1:] << np.uint64(8)
    x[:-2] |= (x[2:] & np.uint64(0xFFFF)) << np.uint64(16)
    x = x[:len(data)] | (x[3:len(data) + 3] & np.uint64(0xFFFFFFFF)) << np.uint64(24)
    runs = np.where(size >= 7, size - 6, np.minimum(size, 1))
    whole = np.ones(len(data), bool)
    for k in range(1, 7):
        whole[(offsets[1:] - k)[size >= k]] = False
    for i in np.flatnonzero((size > 0) & (size < 7)):
        whole[offsets[i]] = True
        x[offsets[i]] &= np.uint64((1 << 8 * int(size[i])) - 1)
    return mix(x[whole]), np.concatenate([[0], np.cumsum(runs)])


def run_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The set of runs of each text, made a slice of texts at a time, since a run takes eight times a byte's room."""
    data, offsets = flat(texts)
    values, sizes, lo = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, side="right")) - 1)
        found, begin = distinct_sets(*byte_runs(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]))
        values.append(found)
        sizes.append(np.diff(begin))
        lo = hi
    return np.concatenate(values), np.cumsum(np.concatenate(sizes))


def band_keys(texts: pa.Array) -> pa.Array:
    """For each text one key per band; empty texts have none."""
    data, offsets = flat(texts)
    keys = np.zeros((len(texts), BANDS), np.uint64)
    filled, lo = np.diff(offsets) > 0, 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK, side="right")) - 1)
        some = np.flatnonzero(filled[lo:hi]) + lo
        if len(some):
            runs, begin = byte_runs(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            runs = (runs >> np.uint64(32)).astype(np.uint32)
            for band in range(BANDS):
                key = np.full(len(some), np.uint64(band))
                for row in range(band * ROWS, band * ROWS + ROWS):
                    key = mix(key) ^ np.minimum.reduceat(runs * _ODD[0, row] + _ODD[1, row], begin[some - lo])
                keys[some, band] = mix(key)
        lo = hi
    edges = np.concatenate([[0], np.cumsum(filled)]) * BANDS
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys[filled].ravel().view(np.int64)))


def _keys(texts: pa.Array) -> pa.Array:
    return band_keys(texts)


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``line_no`` and ``keep`` of every line that repeats an earlier one.

    ``keep`` names the id and number of the line that stays for it, the first of its component by id and number. Lines end at a line
    feed; empty lines are never repeats. Lines count as equal when both their 64-bit hashes are. Rows that
    share an id count as one document; a null id orders first.
    """
    lines = docs.select(F.col(id_column).alias("doc"), F.posexplode(F.split(F.col(text_column), "\n", -1)).alias("line_no", "line")).where("line <> ''")
    # Two seeds make a hash of 128 bits.
    lines = lines.withColumns({"h1": F.xxhash64("line"), "h2": F.xxhash64(F.lit(1), "line")})
    keys = F.arrow_udf(_keys, "array<long>")
    signed = lines.select("doc", "line_no", "h1", "h2", F.octet_length("line").cast("bigint").alias("bytes"), keys("line").alias("keys"))
    distinct = signed.groupBy("h1", "h2").agg(F.min(F.struct("doc", "line_no")).alias("at"), F.count("*").alias("n"),
                                              F.first("bytes").alias("bytes"), F.first("keys").alias("keys"))
    distinct = written(distinct.withColumn("id", F.monotonically_increasing_id()))
    buckets = distinct.select("id", "bytes", F.explode("keys").alias("key"))
    # Most keys occur once; they leave before anything but the key itself is shuffled and grouped.
    common = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = shared_buckets(written(buckets.join(common, "key", "left_semi")))
    wanted = distinct.join(shared, "id", "left_semi").select("id", "at.*")
    texts = lines.join(wanted, lines.doc.eqNullSafe(wanted.doc) & (lines.line_no == wanted.line_no)).select("id", F.col("line").alias("text"))
    found = saved(similar_texts(texts, shared, run_sets, THRESHOLD))
    classes = distinct.join(found, "id", "left").where("n > 1 or root is not null").select("h1", "h2", "at", F.coalesce("root", "id").alias("root"))
    keep = classes.groupBy("root").agg(F.min("at").alias("keep"))
    repeats = lines.select("doc", "line_no", "h1", "h2").join(classes.join(keep, "root").select("h1", "h2", "keep"), ["h1", "h2"])
    other = ~(F.col("doc").eqNullSafe(F.col("keep.doc")) & (F.col("line_no") == F.col("keep.line_no")))
    return repeats.where(other).select(F.col("doc").alias("id"), "line_no", "keep")


def without_lines(text, removed):
    """A text's lines except those whose numbers are in the array ``removed``."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    return F.array_join(F.transform(F.filter(lines, lambda x: ~F.coalesce(F.array_contains(removed, x.i), F.lit(False))), lambda x: x.line), "\n")


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its number of lines and the numbers of those that repeat an earlier line, from 0."""
    repeats = repeated_lines(docs).groupBy("id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    rows = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n", -1)), F.lit(0)).alias("n_lines"))
    return rows.join(repeats, rows.doc_id.eqNullSafe(repeats.id), "left").select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
