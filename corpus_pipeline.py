"""Prepares a document corpus for training: each stage reads what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.contamination import without_items
from closingbell.llm.language import document_languages
from closingbell.llm.queries import tokenizer_file
from closingbell.llm.byte_bpe import encode_documents
from closingbell.llm.repeats import without_repeats
from closingbell.llm.simhash import simhash_groups
from closingbell.llm.tables import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents whose text is in no known language."""
    found = document_languages(docs, spark.read.parquet(f"{folder}/pages.parquet"))
    return docs.join(found.where("not accepted").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    dropped = simhash_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def repeats_cut(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes that an earlier document has; texts that nothing is left of go."""
    cut = without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where("n_chars > 0")


def benchmark_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left with the multilingual byte-level vocabulary."""
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_each_group),
    ("repeated strings", repeats_cut),
    ("benchmark items", benchmark_removed),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
