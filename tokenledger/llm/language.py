"""Label the languages of a text, span by span.

A word's script narrows the languages it can belong to. Each word then gets one score per language
from the byte trigrams inside it, and Viterbi decoding with a penalty for every switch of language
turns the scores into spans. The model is a table of trigram log-probabilities per language,
counted on a bounded number of labelled documents of each language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.wordhash import LETTERS, chunks, flat, in_slices, split_words

#: About the most labelled documents of a language that the model is counted on; whole documents, drawn by the hash of their text.
TRAINING_DOCUMENTS = 20_000
#: Tasks that count the drawn documents. The draw itself keeps the scan's tasks; only what it keeps is dealt to these.
COUNTERS = 16
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
BUCKETS = 1 << 15
#: Text bytes decoded at a time.
SLICE_BYTES = 16_000_000

#: First code point of each range of a script, and the script; unlisted letters are "other".
SCRIPT_RANGES = [
    (0x0000, "common"), (0x00C0, "latin"), (0x0250, "other"), (0x0370, "greek"), (0x0400, "cyrillic"),
    (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1380, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "common"), (0x2C60, "latin"),
    (0x2C80, "other"), (0x3000, "common"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
    (0x1F000, "common"), (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_LATIN, _COMMON = SCRIPTS.index("latin"), SCRIPTS.index("common")
_RANGE_START = np.array([first for first, _ in SCRIPT_RANGES])
_RANGE_SCRIPT = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)

SPANS = "array<struct<start:int,end:int,lang:string,words:int>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string()), ("words", pa.int32())])


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray   # trigram bucket x language
    allowed: np.ndarray  # script x language


def trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte and the two before it; bytes outside the word count as none."""
    value = np.take(LETTERS.value, data, mode="clip")
    one, two = np.zeros_like(value), np.zeros_like(value)
    one[1:] = value[:-1]
    two[2:] = value[:-2]
    two[one == 0] = 0
    return ((value * np.uint64(0x9E3779B97F4A7C15) + one * np.uint64(0xC2B2AE3D27D4EB4F) + two * np.uint64(0x165667B19E3779F9))
            >> np.uint64(64 - 15)).astype(np.int64)


def word_scripts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The script of each word: that of its last non-ASCII letter, or Latin."""
    scripts = np.full(len(starts), _LATIN, np.uint8)
    at = np.flatnonzero(data >= 0xC0)
    if not len(at) or not len(starts):
        return scripts
    byte = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & (0x3F if k else 0xFF) for k in range(4)]
    point = np.select(
        [byte[0] < 0xE0, byte[0] < 0xF0],
        [(byte[0] & 0x1F) << 6 | byte[1], (byte[0] & 0x0F) << 12 | byte[1] << 6 | byte[2]],
        (byte[0] & 0x07) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3])
    script = _RANGE_SCRIPT[np.searchsorted(_RANGE_START, point, side="right") - 1]
    letter = script != _COMMON
    word = np.searchsorted(starts, at, side="right") - 1
    only_marks = np.bincount(word, ends[word] * 0 + 1, len(starts)) > 0
    ascii_letter = ends - starts > np.bincount(word, np.where(byte[0] < 0xE0, 2, np.where(byte[0] < 0xF0, 3, 4)), len(starts))
    scripts[only_marks & ~ascii_letter] = _COMMON
    scripts[word[letter]] = script[letter]
    return scripts


def _counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trigram and script counts of a column."""
    data, offsets = flat(column)
    grams, scripts = np.zeros(BUCKETS, np.int64), np.zeros(len(SCRIPTS), np.int64)
    for lo, hi in chunks(data, offsets, LETTERS.member):
        grams += np.bincount(trigrams(data[lo:hi])[LETTERS.member[data[lo:hi]]], minlength=BUCKETS)
    words = split_words(data, offsets, LETTERS)
    scripts += np.bincount(word_scripts(data, words.starts, words.ends), minlength=len(SCRIPTS))
    return grams, scripts


def fit_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count the model on about ``max_documents`` rows of each language that have a text, or all if there are fewer.

    Rows are drawn by the hash of their text, so reruns draw the same ones. Tables are summed per
    language on the driver, a fixed size for each. No labelled row at all gives a model without languages.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang")).dropna()
    frequent = rows.groupBy("lang").count().where(F.col("count") > max_documents).collect()
    drawn = rows
    if frequent:
        share = F.create_map(*[F.lit(x) for r in frequent for x in (r["lang"], max_documents / r["count"])])
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(1 << 40)
        drawn = rows.where(draw < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(1.0)))

    def count(batches):
        sums: dict = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for lang in set(langs):
                new = _counted(batch.column("text").filter(pa.array(langs == lang)))
                old = sums.get(lang, (0, 0))
                sums[lang] = (old[0] + new[0], old[1] + new[1])
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": pa.array(sums, pa.string()), "grams": [g.tobytes() for g, _ in sums.values()],
                                              "scripts": [s.tobytes() for _, s in sums.values()]})

    grams, scripts = {}, {}
    for row in drawn.repartition(COUNTERS).mapInArrow(count, "lang string, grams binary, scripts binary").collect():
        grams[row.lang] = grams.get(row.lang, 0) + np.frombuffer(row.grams, np.int64)
        scripts[row.lang] = scripts.get(row.lang, 0) + np.frombuffer(row.scripts, np.int64)
    languages = sorted(grams)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool))
    table = np.stack([grams[x] for x in languages], axis=1) + 0.5
    logs = np.log(table / table.sum(axis=0))
    seen = np.stack([scripts[x] / max(scripts[x].sum(), 1) for x in languages], axis=1)
    return LanguageModel(languages, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32), seen >= 0.01)


def word_scores(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One score per word and language; languages that a word's script excludes score far below the others."""
    scores = np.zeros((len(starts), len(model.languages)), np.float32)
    for lo, hi in chunks(data, offsets, LETTERS.member):
        a, b = np.searchsorted(starts, (lo, hi))
        if a == b:
            continue
        grams = trigrams(data[lo:hi])
        for k in range(len(model.languages)):
            total = np.cumsum(np.take(model.scores[:, k], grams, mode="clip"), dtype=np.float64)
            first = starts[a:b] - lo
            before = np.where(first > 0, total[first - 1], 0)
            scores[a:b, k] = total[ends[a:b] - lo - 1] - before
    allowed = model.allowed[word_scripts(data, starts, ends)]
    some = allowed.any(axis=1)
    scores[~some] = 0
    scores[some[:, None] & ~allowed] = -1000
    return scores


def decode(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi over the words of all texts at once: step t treats the t-th word of every text that has one."""
    n, k = scores.shape
    if not n:
        return np.zeros(0, np.uint8)
    labels = np.zeros(n, np.uint8 if k < 256 else np.int32)
    origin, moved = np.zeros_like(labels), np.zeros((n, k), bool)
    count = np.diff(first)
    texts = np.argsort(-count, kind="stable")
    at, count = first[:-1][texts], count[texts]
    active = np.searchsorted(-count, -np.arange(count.max(initial=0)), side="left")
    best = np.zeros((len(texts), k))
    for t, m in enumerate(active):
        here, now = at[:m] + t, best[:m]
        if t:
            top = now.argmax(axis=1)
            other = now[np.arange(m), top] - penalty
            moves = other[:, None] > now
            moved[here], origin[here] = moves, top
            np.maximum(now, other[:, None], out=now)
        now += scores[here]
    label = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        m = active[t]
        here = at[:m] + t
        own = label[:m]
        labels[here] = own
        label[:m] = np.where(moved[here, own], origin[here], own)
    return labels


def _span_column(column: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    data, offsets = flat(column)
    words = split_words(data, offsets, LETTERS)
    if not model.languages:
        words = words._replace(starts=words.starts[:0], ends=words.ends[:0], first=words.first * 0)
    labels = decode(word_scores(model, data, offsets, words.starts, words.ends), words.first, penalty)
    begins = np.ones(len(labels), bool)
    begins[1:] = labels[1:] != labels[:-1]
    begins[words.first[:-1][np.diff(words.first) > 0]] = True
    at = np.flatnonzero(begins)
    last = np.append(at, len(labels))[1:]
    text = np.searchsorted(words.first, at, side="right") - 1
    fields = [pa.array(words.starts[at] - offsets[text], pa.int32()), pa.array(words.ends[last - 1] - offsets[text], pa.int32()),
              pa.array(model.languages, pa.string()).take(pa.array(labels[at].astype(np.int64))), pa.array(last - at, pa.int32())]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_SPAN)))


def _labeller(sent, penalty: float):
    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        return in_slices(column, SLICE_BYTES, lambda part: _span_column(part, sent.value, penalty))

    # Otherwise a filter on the labels would decode every text a second time.
    return spans.asNondeterministic()


def label_spans(docs: DataFrame, model: LanguageModel, text_column: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with its language ``spans`` and, from them, ``lang_pred`` and ``score``.

    A span gives its byte range in the UTF-8 text, its language and its number of words.
    ``lang_pred`` is the language with most bytes (ties: the first by name) and ``score`` its share of
    them. Null texts and texts without a letter have no spans, language ``und`` and score 0. Existing
    columns of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    out = docs.withColumn("spans", _labeller(sent, penalty)(F.col(text_column)))
    out = out.withColumn("spans", F.when(F.col(text_column).rlike(r"\p{L}"), F.col("spans")).otherwise(F.array().cast(SPANS)))
    size = lambda s: (s.end - s.start).cast("bigint")
    total = F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + size(s))
    shares = F.transform(F.array_sort(F.array_distinct(F.transform("spans", lambda s: s.lang))), lambda lang: F.struct(
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda a, s: a + F.when(s.lang == lang, size(s)).otherwise(0)).alias("bytes"), lang.alias("lang")))
    none = F.struct(F.lit(0).cast("bigint").alias("bytes"), F.lit("und").alias("lang"))
    top = F.aggregate(shares, none, lambda a, s: F.when(s.bytes > a.bytes, s).otherwise(a))
    return (out.withColumn("_top", top).withColumn("lang_pred", F.col("_top.lang"))
            .withColumn("score", F.coalesce(F.try_divide(F.col("_top.bytes").cast("double"), total), F.lit(0.0))).drop("_top"))


def fold(doc_id: str = "doc_id"):
    """One of five folds of a document, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(5))


def language_predictions(docs: DataFrame) -> DataFrame:
    """Per document: predicted language and score, by a model that never saw fold 0."""
    model = fit_languages(docs.where(fold() != 0))
    held_out = (fold() == 0).alias("held_out")
    return label_spans(docs.select("doc_id", "text"), model).select("doc_id", held_out, "lang_pred", "score")
