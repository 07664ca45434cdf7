"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair occurred, how often the
word occurred, and a uniform share. The mixture depends on how often the preceding word was seen;
its weights are learned by expectation-maximisation on a part of the training texts whose own counts are
left out of the estimates.

Counts never gather in one place. Documents are dealt to blocks; each block sends its distinct
words and pairs, sorted and with counts, to the owners of their hash ranges, and gets the totals back in the same order.
"""

from __future__ import annotations

import math
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.numbering import saved
from tokenledger.llm.wordhash import SPACED, flat, mix, split_words

#: Text bytes per block, and per owner of a range of hashes.
BLOCK_BYTES = 20_000_000
#: Context frequencies share weights by their power of two, up to this one.
BUCKETS = 16
#: Steps per factor of ten in which held-out probabilities are counted for the learning of weights.
STEPS = 8
_END = np.uint64(0x5851F42D4C957F2D)
_SPAN = 12 * STEPS
_FACTS = ["known", "tokens", "ends", "tokens1", "ends1"]


class Grams(NamedTuple):
    """Tokens of a block of texts, each text closed by an end token, and the pairs that they form."""

    tokens: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def grams(texts: pa.ChunkedArray | pa.Array) -> Grams:
    parts = [split_words(*flat(c), SPACED) for c in (texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts])]
    count = np.concatenate([np.diff(p.first) for p in parts]) if parts else np.zeros(0, np.int64)
    tokens = np.full(int(count.sum()) + len(count), _END)
    words = np.concatenate([p.hashes for p in parts]) if parts else np.zeros(0, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(count)), count)] = words
    before = np.concatenate([[_END], tokens[:-1]])
    pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return Grams(tokens, pairs, np.concatenate([[0], np.cumsum(count + 1)]))


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending numbers as gaps of as few bytes as the largest gap needs."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(gaps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + gaps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_sorted(code: bytes) -> np.ndarray:
    width = code[0]
    rows = np.frombuffer(code, np.uint8, offset=1).reshape(-1, width)
    gaps = np.zeros((len(rows), 8), np.uint8)
    gaps[:, :width] = rows
    return np.cumsum(gaps.view(np.uint64).ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """One byte for a count below 255; the others follow in full. Most counts are small, so they compress well."""
    large = counts[counts >= 255].astype(np.int64)
    return zlib.compress(np.minimum(counts, 255).astype(np.uint8).tobytes() + large.tobytes(), 1)


def unpack_counts(code: bytes, n: int) -> np.ndarray:
    code = zlib.decompress(code)
    counts = np.frombuffer(code, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(code, np.int64, offset=n) if len(code) > n else 0
    return counts


def _ranges(values: np.ndarray, owners: int) -> list[tuple[int, int]]:
    edges = np.searchsorted(values, np.array([(i << 64) // owners for i in range(owners)], np.uint64)).tolist()
    return list(zip(edges, [*edges[1:], len(values)]))


def _count_grams(rows: DataFrame, owners: int) -> DataFrame:
    """Totals of each block's distinct tokens (``width`` 1) and pairs (2), per owner and in the block's order.

    One row of each owner also has its number of different training tokens (``known``), of tokens and of ends of
    training texts, the latter two apart for the texts on which weights are learned (``tokens1``, ``ends1``).
    """

    def send(group: pa.Table) -> pa.Table:
        found, part = grams(group.column("text")), group.column("part")[0].as_py()
        out = []
        for width, values in ((1, found.tokens), (2, found.pairs)):
            keys, counts = np.unique(values, return_counts=True)
            for owner, (a, b) in enumerate(_ranges(keys, owners)):
                if b > a:
                    out.append((owner * 2 + width - 1, *part.values(), b - a, pack_sorted(keys[a:b]), pack_counts(counts[a:b]) if part["role"] else b""))
        types = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out), types)], ["owner", "role", "block", "n", "keys", "counts"])

    def total(group: pa.Table) -> pa.Table:
        sizes, roles = group.column("n").to_pylist(), group.column("role").to_pylist()
        keys = np.concatenate([unpack_sorted(k.as_py()) for k in group.column("keys")])
        counts = np.concatenate([unpack_counts(c.as_py(), n) if role else np.zeros(n, np.int64) for c, n, role in zip(group.column("counts"), sizes, roles)])
        deleted = np.where(np.repeat(np.array(roles) == 1, sizes), counts, 0)
        order = np.argsort(keys)
        keys = keys[order]
        end = keys == _END
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        at, place = np.flatnonzero(new), np.empty(len(keys), np.int64)
        place[order] = np.cumsum(new) - 1
        del keys
        sums, gone = np.add.reduceat(counts[order], at), np.add.reduceat(deleted[order], at)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        totals = [pack_counts(sums[place[a:b]]) for a, b in zip(edges, edges[1:])]
        less = [pack_counts(gone[place[a:b]]) if role == 1 else b"" for a, b, role in zip(edges, edges[1:], roles)]
        facts = np.zeros((len(_FACTS), len(sizes)), np.int64)
        if group.column("owner")[0].as_py() % 2 == 0:
            facts[:, 0] = (sums > 0).sum(), sums.sum(), counts[order][end].sum(), gone.sum(), deleted[order][end].sum()
        return pa.table([group.column("owner"), group.column("role"), group.column("block"), group.column("n"), pa.array(totals, pa.binary()),
                         pa.array(less, pa.binary()), *map(pa.array, facts)], ["owner", "role", "block", "n", "totals", "deleted", *_FACTS])

    sent = rows.select(F.struct("role", "block").alias("part"), "text").groupBy("part").applyInArrow(
        send, "owner int, role int, block int, n long, keys binary, counts binary")
    return sent.groupBy("owner").applyInArrow(
        total, "owner int, role int, block int, n long, totals binary, deleted binary, " + ", ".join(f"{f} long" for f in _FACTS))


def _look_up(found: Grams, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The answered count of every token and every pair of a block."""
    answers = answers.sort_by("owner")
    owner, sizes, codes = (answers.column(c).to_pylist() for c in ("owner", "n", column))
    out = []
    for width, values in ((0, found.tokens), (1, found.pairs)):
        counts = np.concatenate([unpack_counts(c, n) for o, n, c in zip(owner, sizes, codes) if o % 2 == width])
        out.append(counts[np.searchsorted(np.unique(values), values)])
    return tuple(out)


def _estimates(word: np.ndarray, pair: np.ndarray, end: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the context's frequency and the pair's and the word's relative frequency."""
    context = np.concatenate([[end], word[:-1]])
    bucket = np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64) + 1, BUCKETS), 0)
    return bucket, pair / np.maximum(context, 1), word / max(total, 1)


def learn_weights(cells: np.ndarray, uniform: float, rounds: int = 200) -> np.ndarray:
    """Mixture weights per bucket from held-out counts, by expectation-maximisation.

    ``cells`` has a row for each bucket and combination of the two relative frequencies: bucket, pair, word, count.
    Buckets without held-out tokens keep equal weights; one token's worth of them is added to each bucket.
    """
    weights = np.full((BUCKETS + 1, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if not len(cells):
        return weights
    bucket, n = cells[:, 0].astype(int), cells[:, 3]
    parts = np.column_stack([cells[:, 1], cells[:, 2], np.full(len(cells), uniform)])
    prior = weights.copy()
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        new = np.column_stack([np.bincount(bucket, share[:, k], BUCKETS + 1) for k in range(3)]) + prior
        new /= new.sum(axis=1, keepdims=True)
        if np.abs(new - weights).max() < 1e-6:
            return new
        weights = new
    return weights


def _step(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(np.round(-np.log10(np.maximum(p, 1e-300)) * STEPS), 0, _SPAN - 2), _SPAN - 1).astype(np.int64)


def score_texts(docs: DataFrame, text_column: str, role, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without its text, but with token counts and log10 probabilities under a model of its training rows.

    ``role`` gives 0 for rows that are only scored, 1 for training rows on which weights are learned, 2 for the
    other training rows. Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words alone, half a count added to each) and ``score``. A null text is an empty one, which is
    an end token. Without training rows, words score as unseen. Existing columns of these names are replaced.
    """
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*names)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("row"), text.alias("text"), role.cast("int").alias("role"))
    total = docs.agg(F.sum(F.octet_length(text) + 8)).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("row", "text"), F.lit(blocks)).cast("int"))
    answers = saved(_count_grams(rows, blocks))
    known, n_train, ends, tokens1, ends1 = (x or 0 for x in answers.agg(*[F.sum(f) for f in _FACTS]).first())
    uniform = 1 / (known + 1)

    def held_out(key: tuple, group: pa.Table, counts: pa.Table) -> pa.Table:
        found = grams(group.column("text"))
        (word, pair), (less_word, less_pair) = _look_up(found, counts, "totals"), _look_up(found, counts, "deleted")
        bucket, p2, p1 = _estimates(word - less_word, pair - less_pair, ends - ends1, n_train - tokens1)
        cell, n = np.unique((bucket * _SPAN + _step(p2)) * _SPAN + _step(p1), return_counts=True)
        return pa.table([cell, n], ["cell", "n"])

    def scored(key: tuple, group: pa.Table, counts: pa.Table) -> pa.Table:
        found = grams(group.column("text"))
        word, pair = _look_up(found, counts, "totals")
        bucket, p2, p1 = _estimates(word, pair, ends, n_train)
        w = weights[bucket]
        at, n = found.first[:-1], np.diff(found.first)
        base = np.log10((word + 0.5) / (n_train + 0.5 * (known + 1)))
        columns = [n, np.add.reduceat((word > 0).astype(np.int64), at), np.full(len(n), n_train), np.add.reduceat(base, at),
                   np.add.reduceat(np.log10(w[:, 0] * p2 + w[:, 1] * p1 + w[:, 2] * uniform), at)]
        return pa.table([group.column("row"), *map(pa.array, columns)], ["row", *names])

    keys = ["role", "block"]
    cells = rows.where("role = 1").groupBy(*keys).cogroup(answers.where("role = 1").groupBy(*keys)).applyInArrow(held_out, "cell long, n long")
    table = np.array([(r.cell, r.n) for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect()], np.int64).reshape(-1, 2)
    value = lambda step: np.where(step == _SPAN - 1, 0.0, 10.0 ** (-step / STEPS))
    cell = table[:, 0]
    weights = learn_weights(np.column_stack([cell // _SPAN ** 2, value(cell // _SPAN % _SPAN), value(cell % _SPAN), table[:, 1]]), uniform)
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.select("role", "block", "row", "text").groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(
        scored, f"row {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.select("row.*", *names)


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: its scores by a model learned from the documents outside fold 1; weights come from one in 20 of them."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5))
    learn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(20)) == 0
    role = F.when(fold == 1, 0).when(learn, 1).otherwise(2)
    return score_texts(docs.select("doc_id", "text", (fold == 1).alias("held_out")), "text", role)
