"""Corpus jobs on repeated rows, null ids, clashing extra columns and empty tables. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closingbell.llm.byte_bpe import token_digests
from closingbell.llm.language import document_languages
from closingbell.llm.licences import find_licences
from closingbell.llm.queries import tokenizer_file
from closingbell.llm.sharding import document_shards
from closingbell.llm.simhash import simhash_groups
from closingbell.llm.vectors import close_vectors

NOTICE = "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."
WORDS = "the river runs past the old mill and on to the sea where boats wait for the tide"
ROWS = [
    (1, WORDS, "en", "a"), (1, WORDS, "en", "a"), (2, WORDS, None, None), (None, WORDS + " again", "en", "a"),
    (3, None, "en", "a"), (4, "", "en", None), (5, f"{WORDS} {NOTICE}", "en", "b"),
]
COLUMNS = "doc_id long, text string, lang string, source string"
CLASHES = ["node", "component", "component_id", "links", "n_links", "label", "cell", "part", "block", "shard", "slot", "size", "same", "accepted", "url", "html", "id", "content", "hashes", "start"]


def languages(docs):
    pages = docs.sparkSession.createDataFrame([(1, "https://made-up.example/a", f"<html lang='en'><p>{WORDS}</p>"), (None, None, None)], "page_id long, url string, html string")
    return document_languages(docs, pages)


JOBS = {
    "languages": languages,
    "near-duplicates": simhash_groups,
    "shards": document_shards,
    "licences": find_licences,
    "tokens": lambda docs: token_digests(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    "vectors": lambda docs: close_vectors(docs.withColumn("embedding", F.transform(F.split("text", " "), lambda word: F.length(word).cast("double"))), "doc_id", "embedding", "lang"),
}


@pytest.mark.parametrize("name", JOBS)
def test_extra_columns_change_nothing_and_no_row_is_lost(spark, name):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    plain = sorted(map(str, JOBS[name](docs).collect()))
    assert sorted(map(str, JOBS[name](docs.withColumns({c: F.lit("clash") for c in CLASHES})).collect())) == plain
    assert len(plain) == (1 if name == "licences" else len(ROWS))


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_empty_results(spark, name):
    assert JOBS[name](spark.createDataFrame([], COLUMNS)).count() == 0
