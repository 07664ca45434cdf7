"""From raw documents to mixed training shards, one written table after the other.

Each stage takes the session, the documents that the stage before it kept, and the data folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tokenledger.llm.contamination import contamination
from tokenledger.llm.language import fit_languages, label_spans
from tokenledger.llm.mixing import mix_sources, word_count
from tokenledger.llm.near_duplicates import near_duplicates
from tokenledger.llm.sharding import shard_documents
from tokenledger.session import run_folder


def _packed(docs: DataFrame, *names: str) -> DataFrame:
    """Columns ``names`` beside the others in a struct ``row``, so that results can't clash with whatever columns documents have."""
    return docs.select(*names, F.struct(*[docs[c] for c in docs.columns if c not in names], F.lit(0).alias("_")).alias("row"))


def _unpacked(packed: DataFrame, docs: DataFrame, *more: Column, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, in their order, and then ``more``; those in ``changed`` get new values."""
    inside = packed.schema["row"].dataType.names
    own = lambda c: F.col("row")[c] if c in inside else F.col(c)
    return packed.select(*[changed.get(c, own(c)).alias(c) for c in docs.columns], *more)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; a missing language is filled in, with ``und`` if no document has one to learn from."""
    lettered = _packed(docs.where(F.col("text").rlike(r"\p{L}")), "text")
    return _unpacked(label_spans(lettered, fit_languages(docs)), docs, lang=F.coalesce("row.lang", "lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates; of repeated rows one stays."""
    classes = near_duplicates(docs)
    dropped = classes.where("doc_id <> class_id").select("doc_id").distinct()
    repeated = classes.groupBy("doc_id").count().where("count > 1").isEmpty()
    return (docs if repeated else docs.dropDuplicates()).join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return _unpacked(contamination(_packed(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("not contaminated"), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents, as often as the mix takes their words.

    What remains after whole copies is the chance of one more, drawn by a hash, so that documents of every length keep their share.
    """
    rows, spans = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken = spans.groupBy("row_key").agg(F.sum("words").alias("taken"))
    copies = rows.where("size > 0").join(taken, "row_key", "left").groupBy(F.col("doc_id").alias("mixed_id"), F.col("source").alias("mixed_source")).agg(
        (F.coalesce(F.sum("taken"), F.lit(0)) / F.sum("size")).alias("copies"))
    copies, rows = copies.where("copies > 0"), _packed(docs, "doc_id", "source", "text")
    mixed = rows.join(copies, rows.doc_id.eqNullSafe(copies.mixed_id) & rows.source.eqNullSafe(copies.mixed_source))
    draw = F.pmod(F.xxhash64(F.lit("copies"), "doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    times = F.floor(F.col("copies") + draw).cast("int")
    return _unpacked(mixed.withColumn("time", F.explode(F.array_repeat(F.lit(1), times))), docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard, in place of any column ``shard`` that it has."""
    docs = docs.drop("shard")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    places = shard_documents(docs).groupBy(F.struct("doc_id", "text_crc32").alias("place")).agg(F.min("shard").alias("shard"))
    keyed = _packed(docs, "doc_id", "text").withColumn("key", F.struct("doc_id", crc.alias("text_crc32")))
    placed = keyed.join(places, keyed.key.eqNullSafe(places.place))
    return _unpacked(placed, docs, F.col("shard"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
