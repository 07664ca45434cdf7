"""Mix sources to target weights, reading blocks of words in pseudorandom order.

The words of each source, document after document, are packed into blocks of fixed length. The mix
is a number of output shards; every slot of a source falls into a shard at random, so a shard's
counts of sources are multinomial draws around the targets. A permutation of the source's block
numbers tells which block a slot reads, and a join by block number brings slots and documents
together. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tokenledger.llm.numbering import number_rows, same, saved

BLOCK_WORDS = 256
SHARD_WORDS = 1_000_000
#: Rounds of the permutation; each decides for every number whether it trades places with its partner.
ROUNDS = 24
#: Slots that one row spreads out to at a time.
SPREAD = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _permuted(value: Column, n: Column, *key: Column, inverse: bool = False) -> Column:
    """Where a pseudorandom permutation of 0 to n - 1 takes ``value`` (swap-or-not shuffle)."""
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if inverse else F.sequence(F.lit(1), F.lit(ROUNDS))

    def step(x: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(r, *key), n) + n - x, n)
        trade = F.pmod(F.xxhash64(F.greatest(x, partner), r, *key), F.lit(2)) == 1
        return F.when(trade, partner).otherwise(x)

    return F.aggregate(rounds, value.cast("bigint"), step)


def source_targets(sizes: DataFrame, share: float, weights: list[float], most: float) -> DataFrame:
    """``target`` words per source: ``share`` of all words, dealt by weight, at most ``most`` times what a source has.

    ``sizes`` has ``source`` and ``source_size``. Weights repeat over the sources in code point order,
    null last. What a source cannot take goes to the others by weight.
    """
    ranked = number_rows(sizes.withColumn("last", F.col("source").isNull()), [], ["last", "source"], "source_size")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = saved(ranked.select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap")))
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = F.col("cap") <= level * F.col("weight")
        left = ranked.agg(F.sum(F.when(full, F.col("cap")).otherwise(0.0)).alias("cap"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        higher = (total - left.cap) / left.weight if left.weight else level
        if higher <= level * (1 + 1e-12):
            return ranked.withColumn("target", F.least("cap", level * F.col("weight"))).drop("weight", "cap")
        level = higher


def mix_sources(docs: DataFrame, share: float = 1.5, weights: tuple = (5, 2, 1), most: float = 2.0,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``size`` in words).

    Returns the documents, with ``row_key``, ``source_size`` and ``target``, and the spans of the mix:
    ``row_key``, output ``shard``, ``pass_no``, ``first_word`` and ``words``. A source is read from end to
    end before any part of it is read again. Documents without words have no spans; a null source is
    a source of its own. The same rows and seed give the same mix.
    """
    rows = number_rows(docs.select("doc_id", "source", "size"), ["source"], ["doc_id", "size"], "size")
    rows = rows.withColumnRenamed("group_weight", "source_size")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, share, list(weights), most))
    rows = saved(rows.join(F.broadcast(targets.select("source", "target")), rows.source.eqNullSafe(targets.source), "left").drop(targets.source)
                 if targets.count() <= 100_000 else rows.join(targets.select("source", "target"), rows.source.eqNullSafe(targets.source), "left").drop(targets.source))

    length, key = F.lit(block_words).cast("bigint"), F.xxhash64(F.lit(seed), "source", "pass_no")
    passes = targets.where("source_size > 0").withColumns({
        "blocks": F.ceil(F.col("source_size") / length), "words": F.round("target").cast("bigint")})
    passes = passes.withColumn("pass_no", F.explode(F.expr("sequence(0L, greatest(0L, (words - 1) div source_size))")))
    passes = passes.withColumn("quota", F.least(F.col("source_size"), F.col("words") - F.col("pass_no") * F.col("source_size")))
    passes = passes.where("quota > 0").withColumns({
        "short": F.col("blocks") * length - F.col("source_size"), "short_at": _permuted(F.col("blocks") - 1, F.col("blocks"), key, inverse=True)})
    slots = passes.withColumn("start", F.explode(F.expr(f"sequence(0L, least(blocks - 1, (quota + short) div {block_words}), {SPREAD}L)")))
    # As many partitions as asked for: a row here is small, but spreads out to thousands of slots.
    slots = slots.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "pass_no", "start")
    slots = slots.withColumn("slot", F.explode(F.expr(f"sequence(start, least(blocks - 1, (quota + short) div {block_words}, start + {SPREAD - 1}))")))
    before = F.col("slot") * length - F.when(F.col("short_at") < F.col("slot"), F.col("short")).otherwise(0)
    full = length - F.when(F.col("short_at") == F.col("slot"), F.col("short")).otherwise(0)
    slots = slots.select(
        "source", "pass_no", _permuted(F.col("slot"), F.col("blocks"), key).alias("block"),
        F.least(full, F.col("quota") - before).alias("take"),
        F.pmod(F.xxhash64(F.lit(seed + 1), "source", "pass_no", "slot"), F.greatest(F.lit(1).cast("bigint"), F.lit(_total(targets) // shard_words))).alias("shard"),
    ).where("take > 0")

    last = F.col("before") + F.col("size") - 1
    parts = rows.where("size > 0").select(
        "row_key", "source", "before", "size", F.explode(F.sequence(F.expr(f"before div {block_words}"), F.floor(last / length))).alias("block"))
    joined = parts.join(slots.hint("merge"), same(parts, slots, ["source", "block"]))
    first = F.greatest(F.col("before"), parts.block * length)
    end = F.least(F.col("before") + F.col("size"), parts.block * length + F.col("take"))
    spans = joined.select("row_key", "shard", "pass_no", (first - F.col("before")).alias("first_word"), (end - first).alias("words")).where("words > 0")
    return rows, spans


def _total(targets: DataFrame) -> int:
    return int(targets.agg(F.sum("target")).first()[0] or 0)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """Per document: its words, its source's size and target, and how many of its words the mix takes."""
    rows, spans = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken = spans.groupBy("row_key").agg(F.sum("words").alias("taken"))
    return rows.join(taken, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
