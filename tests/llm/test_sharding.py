"""Shards of even size, slots without gaps, and row numbers within groups."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenledger.llm import numbering, sharding


def test_numbers_match_plain_loops(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [None, "a", "b"][min(rng.integers(0, 9), 2)], int(rng.integers(0, 5))) for i in rng.permutation(500)]
    got = numbering.number_rows(spark.createDataFrame(rows, "i long, k string, w long").repartition(7), ["k"], ["i"], "w").collect()
    seen = {}
    for i, k, w in sorted(rows):
        seen.setdefault(k, []).append((i, w))
    want = {(i, k): (n, sum(w for _, w in seen[k][:n]), len(seen[k]), sum(w for _, w in seen[k])) for k in seen for n, (i, _) in enumerate(seen[k])}
    assert {(r.i, r.k): (r.position, r.before, r.group_rows, r.group_weight) for r in got} == want
    assert len({r.row_key for r in got}) == 500


def test_shards_are_even_and_keep_copies(spark):
    rng = np.random.default_rng(2)
    texts = ["x" * int(n) for n in rng.lognormal(5, 1, 4000)] + ["copied " * 40] * 1500 + [None, "", "few copies " * 9, "few copies " * 9]
    docs = spark.createDataFrame([(i, t, ["en", "de", None][i % 3 if t and t[0] == "x" else 0], 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, size int")
    out = sharding.shard_documents(docs, 13).toPandas()
    assert sorted(out.doc_id) == list(range(len(texts))) and set(out["shard"]) == set(range(13))
    sizes = out.groupby("shard")["size"].sum()
    assert sizes.max() / sizes.min() < 1.03
    assert all(sorted(g) == list(range(len(g))) for _, g in out.groupby("shard").slot)
    assert out[out.doc_id >= len(texts) - 2]["shard"].nunique() == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copies_share_a_shard(spark, scale):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{scale}/documents.parquet")
    out = sharding.shard_documents(docs).toPandas()
    assert len(out) == docs.count()
    sizes, copies = out.groupby("shard")["size"].sum(), out.groupby(["text_crc32", "size"])
    whole = copies["size"].sum() <= sizes.mean()
    assert (copies["shard"].nunique()[whole] == 1).all() and (copies.size() > 1).any()
    assert len(sizes) == 40 and sizes.max() / sizes.min() < 1.05


def test_tree_equals_plain_medians(spark):
    """Rows of equal weight: each node is cut in halves along the dimension whose median bin lies in the widest range."""
    rng = np.random.default_rng(3)
    points = [(i, float(x), float(y), 1, int(t)) for i, (x, y, t) in enumerate(zip(rng.random(512) * 10, rng.random(512), rng.permutation(512)))]
    rows = spark.createDataFrame(points, "id long, x double, y double, size long, tie long")
    got = {r.id: r["shard"] for r in sharding.tree_shards(rows, ["x", "y"], "size", "tie", "id", 8).collect()}

    spread = [(min(p[d] for p in points), max(p[d] for p in points)) for d in (1, 2)]

    def cut(part, n):
        if n == 1:
            return [part]
        scaled = [[(p[d] - lo) / (hi - lo) for p in part] for d, (lo, hi) in zip((1, 2), spread)]
        widest = max((0, 1), key=lambda d: (round((max(scaled[d]) - min(scaled[d])) * (1 << 14)), -d))
        part = sorted(part, key=lambda p: p[widest + 1])
        return cut(part[:len(part) // 2], n // 2) + cut(part[len(part) // 2:], n // 2)
    want = {p[0]: n for n, part in enumerate(cut(points, 8)) for p in part}
    assert sum(got[i] != want[i] for i in got) <= 512 * 0.05  # cuts may miss by the tolerance
    assert set(got.values()) == set(range(8))


def test_strings_count_by_rank(spark):
    """Long common prefixes still tell values apart."""
    urls = spark.range(800).select("id", F.format_string("https://example.org/%04d", "id").alias("url"), F.lit(1).alias("size"), F.lit(0).cast("bigint").alias("tie"))
    out = sharding.tree_shards(urls, ["url"], "size", "tie", "id", 8).groupBy("shard").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).collect()
    assert len(out) == 8 and all(r.hi - r.lo < 110 for r in out)


@pytest.mark.parametrize("rows", [[], [(None, None, None)], [(1, "a", "en")] * 3])
def test_small_tables(spark, rows):
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 4).collect()
    assert len(out) == len(rows) and all(0 <= r["shard"] < 4 for r in out)


def test_target_bytes(spark):
    docs = spark.range(1000).select("id", F.lit(100).alias("size"), F.lit(0).cast("bigint").alias("crc"), (F.col("id") % 7).alias("m"))
    sizes = sharding.tree_shards(docs, ["m", "id"], "size", "crc", "id", target_bytes=10_000).groupBy("shard").count().collect()
    assert len(sizes) == 10 and all(90 <= r["count"] <= 110 for r in sizes)
