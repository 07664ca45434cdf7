"""Exact Jaccard comparison inside candidate buckets, and the classes of similar texts that follow."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.components import connected_components
from tokenledger.llm.numbering import saved

#: Most texts and bytes that are compared with each other at a time; larger buckets are cut into tiles.
TILE_ROWS, TILE_BYTES = 512, 8_000_000
#: Buckets are dealt to groups of about this many bytes.
GROUP_BYTES = 16_000_000


def distinct_sets(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of each text's run of ``hashes``, at 48 bits each."""
    values, counts = [], []
    for lo in range(0, len(begin) - 1, 1 << 16):
        part = begin[lo:lo + (1 << 16) + 1]
        owner = np.repeat(np.arange(len(part) - 1, dtype=np.uint64), np.diff(part))
        keys = np.sort((owner << np.uint64(48)) | (hashes[part[0]:part[-1]] >> np.uint64(16)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        counts.append(np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(part) - 1))
        values.append(keys & np.uint64((1 << 48) - 1))
    if not values:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(values), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of values that each two of the sets share."""
    m = len(sets)
    owner = np.repeat(np.arange(m), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    shared = ~(new[:-1] & new[1:])
    column, owner = np.cumsum(new[:-1] & shared)[shared] - 1, owner[shared]
    out = np.zeros((m, m), np.float32)
    width = 2048
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (lo, lo + width))
        table = np.zeros((m, width), np.float32)
        table[owner[a:b], column[a:b] - lo] = 1
        out += table @ table.T
    return out


def _compare(key: int, tiles: tuple[int, int], block: np.ndarray, sets: list, keys: list, threshold: float) -> np.ndarray:
    """Which pairs of a tile are similar and meet in no bucket with a smaller key."""
    size = np.array([len(s) for s in sets], np.float32)
    common = overlaps(sets)
    similar = (common > 0) & (common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3)
    if tiles[0] != tiles[1]:
        similar &= block[:, None] != block[None, :]
    np.fill_diagonal(similar, False)
    if similar.any():
        similar &= overlaps([k[k < key] for k in keys]) == 0
    return similar


def _hang(similar: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over similar pairs."""
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(similar, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def shared_buckets(buckets: DataFrame) -> DataFrame:
    """Per text (``id``) that shares a bucket with another one: its buckets (``keys``) and how each is cut.

    ``buckets`` has ``key``, ``id`` and the text's ``bytes``. Of buckets with equal members one is kept.
    """
    named = buckets.groupBy("key").agg(
        F.count("*").alias("n"), F.sum("bytes").alias("total"), F.bit_xor(F.xxhash64("id")).alias("members"))
    named = named.where("n > 1").groupBy("n", "members").agg(F.min("key").alias("key"), F.first("total").alias("total"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / TILE_ROWS), F.ceil(F.col("total") / TILE_BYTES)).cast("int")
    kept = buckets.join(named.select("key", blocks.alias("blocks")), "key")
    return saved(kept.groupBy("id").agg(
        F.first("bytes").alias("bytes"), F.sort_array(F.collect_list("key")).alias("keys"), F.collect_list(F.struct("key", "blocks")).alias("places")))


def similar_texts(texts: DataFrame, shared: DataFrame, sets_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                  threshold: float) -> DataFrame:
    """``id``, ``root`` and ``links`` of each text that is similar to another one in some bucket.

    ``texts`` has ``id`` and ``text``, ``shared`` comes from :func:`shared_buckets`, and ``sets_of`` gives the set
    of each text of a column. ``root`` is the smallest id of a component of similar texts, ``links`` the
    number of texts similar to this one. All pairs of a bucket are compared inside tasks and none is
    listed. A pair counts in the first bucket that it shares.
    """
    load = F.aggregate("places", F.lit(0).cast("bigint"), lambda a, p: a + p.blocks * F.col("bytes"))
    groups = max(1, int((shared.agg(F.sum(load)).first()[0] or 0) // GROUP_BYTES))
    rows = texts.join(shared.drop("bytes"), "id").withColumn("place", F.explode("places"))
    rows = rows.select("id", "text", "keys", "place.key", "place.blocks", F.pmod(F.xxhash64("id"), F.col("place.blocks")).cast("int").alias("block"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("id", "text", "keys", "key", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    rows = rows.withColumn("pack", F.pmod(F.xxhash64("key", "i", "j"), F.lit(groups)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).sort_by([("key", "ascending"), ("i", "ascending"), ("j", "ascending")]).combine_chunks()
        ids, key, i, j, block = (table.column(c).to_numpy() for c in ("id", "key", "i", "j", "block"))
        values, begin = sets_of(table.column("text").chunk(0))
        lists = table.column("keys").chunk(0)
        all_keys, at = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        edge = np.flatnonzero((key[1:] != key[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])) + 1
        out = []
        for lo, hi in zip([0, *edge], [*edge, len(ids)]):
            if hi - lo < 2:
                continue
            similar = _compare(key[lo], (i[lo], j[lo]), block[lo:hi], [values[begin[r]:begin[r + 1]] for r in range(lo, hi)],
                               [all_keys[at[r]:at[r + 1]] for r in range(lo, hi)], threshold)
            similar &= ids[lo:hi, None] != ids[None, lo:hi]
            links = similar.sum(axis=1)
            some = links > 0
            if some.any():
                out.append((ids[lo:hi][some], _hang(similar, ids[lo:hi])[some], links[some]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*out)], ["id", "near", "links"])

    found = saved(rows.groupBy("pack").applyInArrow(compare, "id long, near long, links long"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    return links.join(roots, links.id == roots.node).select("id", "root", "links")
