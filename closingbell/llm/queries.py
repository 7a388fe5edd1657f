"""The corpus jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closingbell.llm.byte_bpe import token_digests
from closingbell.llm.collocations import collocations
from closingbell.llm.contamination import find_items
from closingbell.llm.language import document_languages
from closingbell.llm.licences import find_licences
from closingbell.llm.line_quality import quality_rules
from closingbell.llm.repeats import repeat_digests
from closingbell.llm.sharding import document_shards
from closingbell.llm.simhash import simhash_groups
from closingbell.llm.token_files import token_file_digests
from closingbell.llm.vectors import close_vectors


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    return simhash_groups(documents(spark, folder))


def byte_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return token_digests(documents(spark, folder), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to binary token files and index them from what the files hold."""
    return token_file_digests(documents(spark, folder), tokenizer_file("word_bpe_49k.json"))


def repeated_string_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every string of 100 bytes that also starts earlier from the documents, and digest the rest."""
    return repeat_digests(documents(spark, folder))


def close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the near-duplicates of every embedding and keep one of each group."""
    return close_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that hold a benchmark item."""
    return find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts."""
    return document_shards(documents(spark, folder))


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document from its text and the page it was taken from."""
    return document_languages(documents(spark, folder), spark.read.parquet(f"{folder}/pages.parquet"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """List the licence notices in all documents with their spans."""
    return find_licences(documents(spark, folder))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """List the strongest phrases of two to four words of each language."""
    return collocations(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by counts of bad signs and by its share of content lines."""
    return quality_rules(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
