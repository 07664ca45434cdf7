"""Find word combinations that occur together far more often than their parts would (collocations).

Phrases that occur often enough are found in two passes, without a table of all word runs. In the first, blocks of
texts send hashes of their runs, with counts, to the owners of hash ranges. Each owner merges them into a Misra-Gries summary:
when it grows beyond its capacity, all its counters are lowered and those at zero go. As the capacity
exceeds the range's mass divided by the threshold, no frequent run can be lost. The second pass
counts what survived exactly, as text.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tokenledger.llm.interpolated_lm import pack_counts, pack_sorted, unpack_counts, unpack_sorted
from tokenledger.llm.numbering import written
from tokenledger.llm.wordhash import ByteClass, flat, mix, split_words

#: Text bytes per block, and per owner of a range of hashes.
BLOCK_BYTES, OWNER_BYTES = 8_000_000, 12_000_000
#: A summary's capacity, as a multiple of mass over threshold: the larger, the fewer rare runs survive.
CAPACITY = 2
#: The first pass tells runs apart by so many bits; runs that share them survive together and are told apart by the second.
KEY_BITS = 48
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORDS = ByteClass(~_BREAK & ~np.isin(np.arange(256), list(b" \t")))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


class Runs:
    """All runs of 1 to ``longest`` words of a block that no punctuation or line end interrupts, sorted by hash."""

    def __init__(self, block: pa.Table, longest: int):
        self.data, offsets = flat(pa.concat_arrays(block.column("text").chunks))
        self.words = words = split_words(self.data, offsets, _WORDS)
        self.langs, lang = np.unique(np.array(block.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        self.lang = lang[owner]
        piece = np.cumsum(_BREAK[self.data], dtype=np.int32)[words.starts]
        goes_on = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
        seeds = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in self.langs], np.uint64)
        begin, now = np.arange(len(owner)), mix(words.hashes ^ seeds[self.lang]) if len(owner) else words.hashes
        found = [(now, begin)]
        for k in range(1, longest):
            more = begin + k < len(owner)
            more[more] = goes_on[begin[more] + k - 1]
            begin, now = begin[more], now[more]
            now = mix(now * np.uint64(0x9E3779B97F4A7C15) + words.hashes[begin + k])
            found.append((now, begin))
        hashes = np.concatenate([x for x, _ in found])
        order = np.argsort(hashes)
        self.hashes, self.begin = hashes[order], np.concatenate([x for _, x in found])[order]
        self.length = np.repeat(np.arange(1, longest + 1, dtype=np.int8), [len(x) for x, _ in found])[order]
        self.keys = self.hashes >> np.uint64(64 - KEY_BITS)

    def texts(self, at: np.ndarray) -> pa.Array:
        """The lower-cased words of some runs, joined by one space."""
        length = self.length[at].astype(np.int64)
        last = np.cumsum(length) - 1
        word = np.arange(length.sum()) - np.repeat(last + 1 - length, length) + np.repeat(self.begin[at], length)
        size = self.words.ends[word] - self.words.starts[word] + 1
        size[last] -= 1
        edge = np.concatenate([[0], np.cumsum(size)])
        source = np.arange(edge[-1]) + np.repeat(self.words.starts[word] - edge[:-1], size)
        out = _LOWER[self.data[np.minimum(source, len(self.data) - 1)]]
        out[np.delete(edge[1:], last) - 1] = 0x20
        ends = np.concatenate([[0], edge[1:][last]]).astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(out)))


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    new = np.ones(len(sorted_values), bool)
    new[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(new)


def merge_summaries(summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary of many (keys and counts each), and the most by which any count is too low."""
    keys, counts, lowered = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    waiting, size = [], 0
    for i, (k, c) in enumerate(summaries):
        waiting.append((k, c))
        size += len(k)
        # Small summaries are collected first, so that the work stays in proportion to what arrives.
        if size < capacity and i < len(summaries) - 1:
            continue
        keys, counts = np.concatenate([keys, *[x for x, _ in waiting]]), np.concatenate([counts, *[x for _, x in waiting]])
        waiting, size = [], 0
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        at = _starts(keys)
        keys, counts = keys[at], np.add.reduceat(counts, at) if len(at) else counts
        if len(keys) > capacity:
            less = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, lowered = keys[counts > less], counts[counts > less] - less, lowered + less
    return keys, counts, lowered


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``f`` of every run of up to ``longest`` words that occurs ``least`` times or more in a language.

    ``docs`` has ``lang`` and ``text``, both not null, and any columns that tell its rows apart. A row with an
    empty phrase gives each language's number of words.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    blocks, owners = max(1, math.ceil(total / BLOCK_BYTES)), max(1, math.ceil(total / OWNER_BYTES))
    rows = docs.select("lang", "text", F.pmod(F.xxhash64(*docs.columns), F.lit(blocks)).cast("int").alias("block"))
    edges = np.array([(i << KEY_BITS) // owners for i in range(owners)], np.uint64)

    def send(block: pa.Table) -> pa.Table:
        keys = Runs(block, longest).keys
        at = _starts(keys)
        counts = np.diff(at, append=len(keys))
        keys = keys[at]
        cut = [*np.searchsorted(keys, edges).tolist(), len(keys)]
        out = [(o, b - a, pack_sorted(keys[a:b]), pack_counts(counts[a:b])) for o, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
        columns = [pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 4, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))]
        return pa.table([pa.array([block.column("block")[0].as_py()] * len(out), pa.int32()), *columns], ["block", "owner", "n", "keys", "counts"])

    def survivors(group: pa.Table) -> pa.Table:
        keys, counts = group.column("keys"), [unpack_counts(c.as_py(), n.as_py()) for c, n in zip(group.column("counts"), group.column("n"))]
        capacity = CAPACITY * (sum(int(c.sum()) for c in counts) // least + 1)
        kept, left, lowered = merge_summaries([(unpack_sorted(k.as_py()), c) for k, c in zip(keys, counts)], capacity)
        kept = np.append(kept[left >= least - lowered], np.uint64(1 << 63))
        bits = []
        for k in keys:
            k = unpack_sorted(k.as_py())
            bits.append(np.packbits(kept[np.searchsorted(kept, k)] == k).tobytes())
        return pa.table([group.column("block"), group.column("owner"), group.column("n"), pa.array(bits, pa.binary())], ["block", "owner", "n", "bits"])

    def count(key: tuple, block: pa.Table, answers: pa.Table) -> pa.Table:
        runs, answers = Runs(block, longest), answers.sort_by("owner")
        bits = [np.unpackbits(np.frombuffer(b.as_py(), np.uint8), count=n.as_py()) for b, n in zip(answers.column("bits"), answers.column("n"))]
        first = _starts(runs.keys)
        alive = np.repeat(np.concatenate(bits).astype(bool) if bits else np.zeros(0, bool), np.diff(first, append=len(runs.keys)))
        at = _starts(runs.hashes)
        n, some = np.diff(at, append=len(runs.hashes)), alive[at]
        at, n = at[some], n[some]
        words = np.bincount(runs.lang, minlength=len(runs.langs))
        lang = np.concatenate([runs.lang[runs.begin[at]], np.arange(len(runs.langs))])
        return pa.table([pa.array(runs.langs.tolist(), pa.string()).take(pa.array(lang)), pa.concat_arrays([runs.texts(at), pa.array([""] * len(words), pa.string())]),
                         pa.array(np.concatenate([runs.length[at], np.zeros(len(words), np.int8)]).astype(np.int32)),
                         pa.array(np.concatenate([n, words]).astype(np.int64))], ["lang", "phrase", "words", "f"])

    sent = rows.groupBy("block").applyInArrow(send, "block int, owner int, n long, keys binary, counts binary")
    answers = sent.groupBy("owner").applyInArrow(survivors, "block int, owner int, n long, bits binary")
    counted = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(count, "lang string, phrase string, words int, f long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("words") == 0))


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered: int = 50,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are cut at punctuation and line ends, A-Z are lower-cased, and words are what stands between spaces and tabs. ``a`` is how
    often the phrase occurs, at least ``least`` times; ``l`` and ``r`` are the counts of its two parts, cut where
    ``score`` = floor(1000000 * a * a / (l * r)) is lowest, at the first such place; ``n`` counts the language's words.
    A phrase within a longer one that occurs at least ``covered`` % as often is left out. Ties go to the more frequent phrase, then to
    the first in byte order. A null language is ``und``, a null text is empty, and an empty table gives no rows.
    Runs of a block of texts (8 MB) that agree in a 64-bit hash count as one.
    """
    named = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"),
                        F.xxhash64(*[F.col(c) for c in docs.columns if c != text_column]).alias("row"))
    found = written(frequent_phrases(named, longest, least))
    several = found.where("words > 1")
    cuts = several.select("lang", "phrase", "words", F.col("f").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumns({"left": _part(F.lit(1), F.col("cut")), "right": _part(F.col("cut") + 1, F.col("words"))})
    part = lambda side, count: found.select("lang", F.col("phrase").alias(side), F.col("f").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * 1000000) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> struct(i, k))))")
    inner = several.where("words > 2").select("lang", "phrase", "f", F.explode(spans).alias("s"))
    inner = inner.select("lang", _part(F.col("s.i"), F.col("s.k")).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {int(covered)} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    sizes = found.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", F.col("best.score").cast("bigint").alias("score"))
