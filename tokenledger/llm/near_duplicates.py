"""Join a corpus with itself on the Jaccard similarity of five-word shingles, by chosen paths.

A run sends each text down a few paths. At every step a text draws about two of its shingles by a
hash of the path so far and branches on each, so that similar texts draw the same ones. Texts that arrive at the
same node are a bucket; only buckets that are still large are split by the next step. Buckets are
then compared exactly. Runs repeat until the target share of pairs at the threshold is expected to have met.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import saved
from tokenledger.llm.similarity import distinct_sets, shared_buckets, similar_texts
from tokenledger.llm.wordhash import ALNUM, flat, in_slices, mix, shingles, split_words

WORDS, THRESHOLD = 5, 0.8
TARGET_RECALL = 0.995
#: Shingles drawn per step, deepest step, and the bucket size from which the next step splits.
BRANCHES, DEPTH, BUCKET_ROWS = 2.0, 3, 64
#: Paths draw from a sample of about this many shingles per text, the same ones in similar texts.
POOL = 96
#: Text bytes whose paths are drawn at a time.
SLICE_BYTES = 1_000_000


def runs_needed(threshold: float = THRESHOLD, recall: float = TARGET_RECALL) -> int:
    """Runs after which two texts at the threshold have met with probability ``recall``, even at full depth.

    They share the fewest draws if one contains the other: ``threshold`` of those of the longer text.
    """
    shared, meet = threshold * BRANCHES, 1.0
    for _ in range(DEPTH):
        meet = 1 - math.exp(-shared * meet)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct_sets(*shingles(split_words(*flat(texts), ALNUM), WORDS))


def _drawn(seed: np.ndarray, token: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (seed, token), and which of them fall into the lower ``share`` of their range."""
    h = mix(seed ^ (token * np.uint64(0x9E3779B97F4A7C15)))
    return h, (h >> np.uint64(11)).astype(np.float64) < share * 2.0 ** 53


def paths(texts: pa.Array, runs: int, depth: int = DEPTH) -> pa.Array:
    """Each text's nodes down to ``depth``, one array per step; a node's number also tells its parent's."""
    values, begin = shingle_sets(texts)
    size = np.diff(begin)
    owner = np.repeat(np.arange(len(size)), size)
    _, keep = _drawn(np.uint64(1), values, POOL / size[owner] if len(owner) else np.zeros(0))
    values, owner = values[keep], owner[keep]
    size = np.bincount(owner, minlength=len(size))
    begin = np.concatenate([[0], np.cumsum(size)])
    text = np.repeat(np.arange(len(size)), runs)
    node = np.tile(mix(np.arange(2, runs + 2, dtype=np.uint64)), len(size))
    parent, levels = np.zeros(len(text), np.uint64), []
    for _ in range(depth):
        count = size[text]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[text], count)
        from_, seed = np.repeat(text, count), np.repeat(node, count)
        child, keep = _drawn(seed, values[at], BRANCHES / np.maximum(size[from_], 1))
        text, parent, node = from_[keep], seed[keep], child[keep]
        pairs = pa.StructArray.from_arrays([pa.array(x.view(np.int64)) for x in (parent, node)], ["parent", "node"])
        levels.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(size) + 1)), pa.int32()), pairs))
    return pa.StructArray.from_arrays(levels, [f"d{i}" for i in range(depth)])


def _first_nodes(runs: int):
    @F.arrow_udf("array<long>")
    def column(texts: pa.Array) -> pa.Array:
        def first(part: pa.Array) -> pa.Array:
            level = paths(part, runs, 1).field("d0")
            return pa.ListArray.from_arrays(level.offsets, level.values.field("node"))

        return in_slices(texts, SLICE_BYTES, first)

    return column


def _deeper_nodes(runs: int):
    nodes = "array<struct<parent:long,node:long>>"

    @F.arrow_udf("struct<" + ",".join(f"d{i}:{nodes}" for i in range(1, DEPTH)) + ">")
    def column(texts: pa.Array) -> pa.Array:
        def deeper(part: pa.Array) -> pa.Array:
            levels = paths(part, runs).flatten()[1:]
            return pa.StructArray.from_arrays(levels, [f"d{i}" for i in range(1, DEPTH)])

        return in_slices(texts, SLICE_BYTES, deeper)

    return column


def _buckets(rows: DataFrame, texts: DataFrame, runs: int) -> DataFrame:
    """Follow the paths down to buckets that are small or as deep as paths go.

    ``rows`` has ``id``, ``bytes`` and the nodes of the first step. Deeper ones are drawn from ``texts`` only now, and kept only
    for texts in large buckets; most texts have none.
    """
    level = rows.select("id", "bytes", F.explode("nodes").alias("key"))
    done, below = None, None
    for depth in range(DEPTH):
        counts = level.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        large = saved(counts.where(f"n > {BUCKET_ROWS}").select("key")) if depth < DEPTH - 1 else None
        last = large is None or large.isEmpty()
        small = level if last else level.join(counts.where(f"n <= {BUCKET_ROWS}").select("key"), "key", "left_semi")
        small = small.select("key", "id", "bytes")
        done = small if done is None else done.union(small)
        if last:
            break
        if below is None:
            split = level.join(large, "key", "left_semi").select("id", "bytes").distinct()
            below = saved(texts.select("id", _deeper_nodes(runs)("text").alias("paths")).join(split, "id"))
        nodes = below.select("id", "bytes", F.explode(f"paths.d{depth + 1}").alias("p"))
        level = saved(nodes.join(large, nodes.p.parent == large.key, "left_semi").select("id", "bytes", F.col("p.node").alias("key")))
    return saved(done.distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its class of near duplicates, its links, and its exact copies.

    ``class_id`` is the smallest id that the document reaches over pairs with similarity of at least 0.8,
    ``links`` the number of other texts at that similarity, and ``copies`` the number of documents with exactly
    this text, itself included. Texts without a word, null ones too, are similar to nothing, yet equal
    ones share a class. Rows without an id come back with their own nulls and no links.
    """
    text, runs = F.coalesce(F.col(text_column), F.lit("")), runs_needed()
    # The second hash starts from another seed. With the text first, it would follow from the first one.
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"),
                       F.octet_length(text).cast("bigint").alias("bytes"), _first_nodes(runs)(text).alias("nodes"))
    rows = saved(rows)
    copies = rows.groupBy("h1", "h2").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    copies = saved(copies)
    first = rows.join(copies.select("first_id"), rows.id == copies.first_id, "left_semi").dropDuplicates(["id"])
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    if _repeats(rows):
        texts = texts.dropDuplicates(["id"])
    found = similar_texts(texts, shared_buckets(_buckets(first, texts, runs)), shingle_sets, THRESHOLD)
    classes = copies.join(found, copies.first_id == found.id, "left").select(
        "h1", "h2", F.coalesce("root", "first_id").alias("class_id"), F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "copies")
    return rows.select("id", "h1", "h2").join(classes, ["h1", "h2"], "left").select(
        F.col("id").alias(id_column), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id"), "links", "copies")


def _repeats(rows: DataFrame) -> bool:
    return not rows.where("id is not null").groupBy("id").count().where("count > 1").isEmpty()
