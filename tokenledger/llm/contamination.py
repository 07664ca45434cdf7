"""Find passages of a benchmark in a corpus with suffix arrays over the corpus.

Each task sorts the suffixes of its documents' word sequences into arrays of bounded size (shards)
and binary-searches every suffix of the test texts in each of them. That yields all verbatim
matches of at least ``window`` words, each extended to its full length, with their places in
document and test text. Text never leaves its task; only the test texts are sent around, in
blocks of bounded size, one pass over the corpus per block.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tokenledger.llm.numbering import written
from tokenledger.llm.wordhash import ALNUM, flat, in_slices, split_words

#: Words of one suffix array: positions and ranks fit in 21 bits each, so that they sort as one integer.
SHARD_WORDS = (1 << 21) - 1
#: Characters of test text sent to the tasks at a time.
BLOCK_CHARS = 16_000_000
#: Corpus bytes searched at a time; about one suffix array.
SLICE_BYTES = 10_000_000

MATCHES = "array<struct<item_id:bigint,item_word:int,doc_word:int,n_words:int>>"
_INT = pa.int32()
_MATCH = pa.struct([("item_id", pa.int64()), ("item_word", _INT), ("doc_word", _INT), ("n_words", _INT)])
_END = np.uint64(0)


class TestText(NamedTuple):
    """Word hashes of test texts, each text closed by a word that occurs nowhere."""

    words: np.ndarray
    item: np.ndarray    # number of the text that a word belongs to
    start: np.ndarray   # first word of each text
    ids: list
    window: np.ndarray  # words that a match from here must have; 0: none can start here
    deepest: int


def prepare(ids: list, texts: list[str | None], window: int) -> TestText:
    parts = split_words(*flat(pa.array(texts, pa.large_string())), ALNUM)
    count = np.diff(parts.first)
    start = np.concatenate([[0], np.cumsum(count + 1)])[:-1].astype(np.int64)
    item = np.repeat(np.arange(len(count)), count + 1)
    words = np.full(len(item), _END)
    place = np.arange(len(parts.hashes)) + np.repeat(np.arange(len(count)), count)
    words[place] = parts.hashes
    left = (start + count)[item] - np.arange(len(item))
    need = np.minimum(window, np.maximum(count, 1))[item]
    return TestText(words, item, start, ids, np.where(left >= need, need, 0), int(count.max(initial=1)))


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``words`` sorted by the ``depth`` words that follow, by prefix doubling.

    Words compare by the upper 43 bits of their hash. Places still tied after a round are sorted
    again by twice the length; the others are final.
    """
    n = len(words)
    low = np.uint64((1 << 21) - 1)
    key = np.sort((words & ~low) | np.arange(n, dtype=np.uint64))
    order = (key & low).astype(np.int64)
    place, rank, length = np.arange(n), np.zeros(n + 1, np.uint64), 1
    while True:
        value = key >> np.uint64(21)
        new = np.ones(len(value) + 1, bool)
        new[1:-1] = value[1:] != value[:-1]
        rank[order[place]] = np.maximum.accumulate(np.where(new[:-1], place, 0)) + 1
        place = place[~(new[:-1] & new[1:])]
        if length >= depth or not len(place):
            return order
        at = order[place]
        after = rank[np.minimum(at + length, n)]
        key = np.sort((rank[at] << np.uint64(42)) | (after << np.uint64(21)) | at.astype(np.uint64))
        order[place] = (key & low).astype(np.int64)
        length *= 2


def _edge(order: np.ndarray, words: np.ndarray, test: TestText, queries: np.ndarray, upper: bool) -> np.ndarray:
    """Binary search, for all queries at once: the first suffix not below (``upper``: above) the query's window."""
    lo, hi = np.zeros(len(queries), np.int64), np.full(len(queries), len(order))
    shift = np.uint64(21)
    while len(open_ := np.flatnonzero(lo < hi)):
        mid = (lo[open_] + hi[open_]) >> 1
        at, query = order[mid], queries[open_]
        need = test.window[query]
        below = np.full(len(open_), upper)
        same, k = np.arange(len(open_)), 0
        while len(same):
            here = at[same] + k
            own = np.where(here < len(words), words[np.minimum(here, len(words) - 1)] >> shift, _END)
            other = test.words[query[same] + k] >> shift
            below[same[own < other]] = True
            below[same[own > other]] = False
            k += 1
            same = same[(own == other) & (need[same] > k)]
        lo[open_[below]] = mid[below] + 1
        hi[open_[~below]] = mid[~below]
    return lo


def find_matches(words: np.ndarray, test: TestText, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal common runs of ``words`` and the test texts: place, place in the test text, length."""
    queries = np.flatnonzero(test.window)
    found = [(np.zeros(0, np.int64),) * 3]
    step = SHARD_WORDS - window
    for lo in range(0, len(words) if len(queries) else 0, step):
        shard = words[lo:lo + step + window]
        order = suffix_array(shard, window)
        first = _edge(order, shard, test, queries, upper=False)
        count = _edge(order, shard, test, queries, upper=True) - first
        query = np.repeat(queries, count)
        at = order[np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
        at, query = at[at < step] + lo, query[at < step]
        longer = (at > 0) & (query > 0) & (words[at - 1] == test.words[query - 1]) & (words[at - 1] != _END)
        at, query = at[~longer], query[~longer]
        length, open_ = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(open_):
            a, q = at[open_] + length[open_], query[open_] + length[open_]
            open_ = open_[(a < len(words)) & (test.words[q] != _END) & (words[np.minimum(a, len(words) - 1)] == test.words[q])]
            length[open_] += 1
        whole = length >= test.window[query]
        found.append((at[whole], query[whole], length[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _match_column(texts: pa.Array, test: TestText, window: int) -> pa.Array:
    parts = split_words(*flat(texts), ALNUM)
    count = np.diff(parts.first)
    doc = np.repeat(np.arange(len(count)), count)
    words = np.full(len(doc) + len(count), _END)
    words[np.arange(len(doc)) + doc] = parts.hashes
    start = parts.first + np.arange(len(parts.first))
    at, query, length = find_matches(words, test, window)
    owner = np.searchsorted(start, at, side="right") - 1
    item = test.item[query]
    order = np.lexsort((query, at))
    at, query, length, owner, item = (x[order] for x in (at, query, length, owner, item))
    ids = pa.array(test.ids, pa.int64()).take(pa.array(item))
    fields = [ids, *(pa.array(x, _INT) for x in (query - test.start[item], at - start[owner], length))]
    offsets = pa.array(np.searchsorted(owner, np.arange(len(count) + 1)), _INT)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(_MATCH)))


def _matcher(sent, window: int):
    @F.arrow_udf(MATCHES)
    def matches(column: pa.Array) -> pa.Array:
        return in_slices(column, SLICE_BYTES, lambda part: _match_column(part, sent.value, window))

    return matches


def _blocks(benchmark: DataFrame, id_column: str, text_column: str):
    """The test texts in blocks of bounded size, fetched one after the other."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_column).cast("bigint"), text_column).toLocalIterator():
        if ids and size + len(row[1] or "") > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
    if ids:
        yield ids, texts


def verbatim_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_id: str = "item_id",
                     item_text: str = "text", window: int = 13, output: str = "matches") -> DataFrame:
    """``docs`` with one more column: the maximal runs of words that a document shares with a test text.

    Words are runs of ASCII letters and digits and non-ASCII characters, ASCII letters folded. A run
    counts from ``window`` words on; a shorter test text must occur whole. Null and wordless texts on
    either side match nothing. Repeated documents and repeated test texts each get their own matches.
    An existing column named ``output`` is replaced.

    If the test texts make several blocks, the matches of one are written before the next is sent, so that tasks hold one at a time.
    """
    context, sent = docs.sparkSession.sparkContext, None
    for ids, texts in _blocks(benchmark, item_id, item_text):
        if sent is not None:
            docs = written(docs)
            sent.unpersist()
        earlier, sent = sent, context.broadcast(prepare(ids, texts, window))
        matches = _matcher(sent, window)(F.col(text_column))
        docs = docs.withColumn(output, matches if earlier is None else F.concat(output, matches))
    return docs if sent is not None else docs.withColumn(output, F.array().cast(MATCHES))


def covered_words(matches: Column) -> Column:
    """Number of a document's words inside any of its matches."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("bigint").alias("words"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.doc_word.alias("lo"), (m.doc_word + m.n_words).alias("hi"))))

    def add(done: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span.hi - F.greatest(done.upto, span.lo))
        return F.struct(F.greatest(done.upto, span.hi).alias("upto"), (done.words + fresh).alias("words"))

    return F.aggregate(spans, start, add, lambda done: done.words)


def contamination(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", share: int = 20, **options) -> DataFrame:
    """``docs`` with matches, word counts and the verdict ``contaminated``.

    A document is contaminated if at least one in ``share`` of its words lies in a match.
    """
    out = verbatim_matches(docs, benchmark, text_column, **options)
    n_words = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    out = out.withColumns({"n_words": n_words.cast("bigint"), "n_hit": covered_words(F.col(options.get("output", "matches")))})
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those in benchmark passages, the items concerned as a digest, and the verdict."""
    found = contamination(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id.cast("string"))))
    return found.withColumn("items", items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
