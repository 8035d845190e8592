"""One entry point per job on the corpus: ``fn(spark, folder)`` reads whole tables from ``folder/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cultiva.llm import (
    exact_dedup,
    fingerprints,
    lexical_search,
    licences,
    line_dedup,
    mixing,
    packing,
    quality,
    shingle_join,
    span_dedup,
    token_alignment,
    token_counts,
    vector_dedup,
)
from cultiva.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources at 5 : 2 : 1 takes."""
    return mixing.mix_decisions(read_table(spark, folder, "documents"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return shingle_join.near_duplicates(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(read_table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all tokenized documents and their places in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or carries."""
    return licences.licence_labels(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when lines found in five or more documents stay in one."""
    return line_dedup.line_report(read_table(spark, folder, "documents"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled ones."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited text and to the next document."""
    return fingerprints.fingerprint_report(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that earlier documents already have."""
    return span_dedup.drop_repeated_spans(read_table(spark, folder, "documents"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_dedup.copies(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    return token_alignment.token_alignment(read_table(spark, folder, "documents"))
