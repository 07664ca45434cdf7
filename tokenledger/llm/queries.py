"""Jobs over a data folder that holds ``documents.parquet`` and ``benchmark.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tokenledger.llm import (contamination, exact_duplicates, fuzzy_lines, importance, interpolated_lm, language, licenses, mixing,
                             near_duplicates, phrases, piece_counts, sharding)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 40 shards of nearly equal bytes."""
    return sharding.shard_documents(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a word-pair model that a fifth of them takes no part in."""
    return interpolated_lm.score_documents(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources to target weights takes."""
    return mixing.mixed_documents(_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every document that repeat an earlier line of the corpus, exactly or nearly."""
    return fuzzy_lines.line_report(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    return contamination.contamination_report(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.language_predictions(_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one with the same text that stays."""
    return exact_duplicates.exact_duplicates(_documents(spark, data_dir))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of vocabulary pieces of every document, with the tokenizer that TOKENIZER_DIR holds."""
    return piece_counts.piece_counts(_documents(spark, data_dir).select("doc_id", "text"), piece_counts.load_pieces()).drop("text")


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents with odds that follow their likeness to the benchmark texts."""
    return importance.resample(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or carries a notice of."""
    return licenses.scan_licenses(_documents(spark, data_dir).select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word combinations of each language that belong together most."""
    return phrases.collocations(_documents(spark, data_dir))
