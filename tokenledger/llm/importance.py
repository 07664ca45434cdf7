"""Draw documents by how much their words look like those of a target collection (importance resampling).

Words and word runs are hashed to buckets. A bucket's gain tells how much more common it is in the target than in
the corpus, and a document's weight is the mean gain of its features. The gains are kept as planes of bits: plane j
holds bit j of every bucket's gain, the highest one standing for a negative number. A document's bucket counts
become planes too, so that ANDing two planes, counting the ones and adding them up by powers of two gives the exact
sum without a multiplication per bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import number_rows
from tokenledger.llm.wordhash import ALNUM, flat, in_slices, split_words

BUCKETS = 10_000
#: Gains are whole thousandths.
SCALE = 1000
#: Text bytes whose words are hashed at a time, and documents whose planes are made at a time.
SLICE_BYTES, PLANE_ROWS = 1_000_000, 1024
#: Words up to this many bytes are hashed together, the rest of longer ones by itself.
_LONG = 64
_ALL = 0xFFFFFFFF


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table


_TABLE = _crc_table()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _feed(state: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 registers after reading one more word each, byte by byte over all words at once."""
    short = np.minimum(sizes, _LONG).astype(np.uint8)
    order = np.argsort(short, kind="stable")[::-1]
    now, at = state[order], starts[order]
    longer = len(sizes) - np.cumsum(np.bincount(short, minlength=_LONG + 1))
    for k in range(_LONG):
        n = longer[k]
        if not n:
            break
        now[:n] = _TABLE[(now[:n] ^ data[at[:n] + k]) & 0xFF] ^ (now[:n] >> np.uint32(8))
    out = np.empty_like(now)
    out[order] = now
    for i in np.flatnonzero(sizes > _LONG):
        out[i] = zlib.crc32(data[starts[i] + _LONG:starts[i] + sizes[i]], int(out[i]) ^ _ALL) ^ _ALL
    return out


def features(texts: pa.Array, width: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every run of 1 to ``width`` words, and each text's number of words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``. Only A-Z are lower-cased.
    """
    data, offsets = flat(texts)
    words = split_words(data, offsets, ALNUM)
    data, count = _LOWER[data], np.diff(words.first)
    owner, sizes = np.repeat(np.arange(len(count)), count), words.ends - words.starts
    state, begin = np.full(len(owner), _ALL, np.uint32), np.arange(len(owner))
    texts_of, found = [], []
    for k in range(width):
        if k:
            inside = begin + k < words.first[owner[begin] + 1]
            begin, state = begin[inside], state[inside]
            state = _TABLE[(state ^ 0x20) & 0xFF] ^ (state >> np.uint32(8))
        state = _feed(state, data, words.starts[begin + k], sizes[begin + k])
        texts_of.append(owner[begin])
        found.append((state ^ np.uint32(_ALL)) % np.uint32(buckets))
    return np.concatenate(texts_of), np.concatenate(found).astype(np.int64), count


def bucket_counts(texts: DataFrame, width: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of ``texts`` (one text column) fall into each bucket; every task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)

        def add(part: pa.Array) -> pa.Array:
            total[:] += np.bincount(features(part, width, buckets)[1], minlength=buckets)
            return pa.nulls(0)

        for batch in batches:
            in_slices(batch.column(0), SLICE_BYTES, add)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, one added to every count."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed numbers as planes of bits, 64 numbers to a machine word, and what a one in each plane is worth."""
    bits = max(int(values.max(initial=0)).bit_length(), int((-values - 1).max(initial=0)).bit_length()) + 1
    padded = np.zeros(-(-len(values) // 64) * 64, np.int64)
    padded[:len(values)] = values
    planes = np.stack([np.packbits((padded >> j & 1).astype(np.uint8), bitorder="little").view(np.uint64) for j in range(bits)])
    worth = 2 ** np.arange(bits, dtype=np.int64)
    worth[-1] *= -1
    return planes, worth


def weighted_sums(text: np.ndarray, bucket: np.ndarray, texts: int, planes: np.ndarray, worth: np.ndarray) -> np.ndarray:
    """Each text's sum of gains over its features, from bit planes of its bucket counts."""
    width = planes.shape[1]
    keys, counts = np.unique(text * (width * 64) + bucket, return_counts=True)
    out = np.zeros(texts, np.int64)
    edges = np.searchsorted(keys, np.arange(0, texts + PLANE_ROWS, PLANE_ROWS) * (width * 64))
    for first, lo, hi in zip(range(0, texts, PLANE_ROWS), edges, edges[1:]):
        rows = min(PLANE_ROWS, texts - first)
        for i in range(int(counts[lo:hi].max(initial=0)).bit_length()):
            part = keys[lo:hi][counts[lo:hi] >> i & 1 == 1] - first * width * 64
            if not len(part):
                continue
            word = part >> 6
            at = np.flatnonzero(np.diff(word, prepend=-1))
            plane = np.zeros(rows * width, np.uint64)
            plane[word[at]] = np.bitwise_or.reduceat(np.uint64(1) << (part & 63).astype(np.uint64), at)
            plane = plane.reshape(rows, width)
            some = np.flatnonzero(plane.any(axis=1))
            plane = plane[some]
            for gain, value in zip(planes, worth):
                out[first + some] += (value << i) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return out


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, width: int = 1, min_words: int = 20, buckets: int = BUCKETS,
             seed: int = 2024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_features``, ``weight``, ``score``, and ``rank`` if it is drawn.

    ``target`` has a text column of the same name. Of the documents with ``min_words`` words or more, ``percent`` in
    a hundred are drawn without replacement, with odds that follow their weights: a random term, fixed by
    ``seed`` and the document's id, is added to each weight, and the highest scores win, ties going to the smaller id.
    A null or empty text has no features and weight 0. A null id draws like an empty one and stays null; rows with the same id
    get the same random term. Empty tables are allowed on both sides.
    """
    text = F.col(text_column)
    planes, worth = bit_planes(gains(bucket_counts(docs.select(text), width, buckets), bucket_counts(target.select(text), width, buckets)))

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        def part(some: pa.Array) -> pa.Array:
            owner, bucket, words = features(some, width, buckets)
            n = np.bincount(owner, minlength=len(some))
            weight = weighted_sums(owner, bucket, len(some), planes, worth) // np.maximum(n, 1)
            return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (words, n, weight)], ["n_words", "n_features", "weight"])

        return in_slices(texts, SLICE_BYTES, part)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / F.lit(float(1 << 32)))))
    rows = docs.select(F.col(id_column).alias("id"), luck.alias("luck"), weigh(text).alias("w"))
    rows = rows.select("id", "w.*", (F.col("w.weight") + F.col("luck")).cast("bigint").alias("score"))
    rows = rows.withColumns({"short": F.col("n_words") < min_words, "order": -F.col("score"), "one": F.lit(1)})
    placed = number_rows(rows, ["short"], ["order", "id", "n_features"], "one")
    drawn = ~F.col("short") & (F.col("position") < F.floor(F.col("group_rows") * percent / 100))
    return placed.select(F.col("id").alias(id_column), "n_features", "weight", "score", F.when(drawn, F.col("position") + 1).alias("rank"))
