"""Each stage of the corpus pipeline on odd rows, and the whole run. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from closingbell.session import fresh_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string, accepted boolean, node long, part int"
WORDS = {
    "en": "the house stands near old river and we walk there with our friends every morning before work begins again".split(),
    "de": "das haus steht nahe dem alten fluss und wir gehen dort mit unseren freunden jeden morgen vor der arbeit".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Words of one language, every third one with a number, so that no two texts are alike."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + (str(draw.randint(0, 10**6)) if k % 3 == 0 else "") for k in range(words))


ITEM = prose(900, 60)
COPY, PASSAGE = prose(901, 120), prose(902, 70)
TEXTS = {
    1: COPY, 2: COPY, 3: COPY + " again", 4: prose(4, 150), 5: prose(5, 150, "de"), 6: prose(6, 90) + " " + ITEM + " " + prose(7, 90),
    7: prose(8, 90) + "\n" + PASSAGE, 8: prose(9, 90) + "\n" + PASSAGE, 9: prose(10, 30000), 10: None, 11: "",
}


@pytest.fixture(scope="module")
def folder(spark):
    """Input tables with nulls, a repeated row and columns that have names of the operators' own."""
    root = fresh_root(spark, "pipeline-test")
    rows = [(k, text, None if k == 4 else "de" if k == 5 else "en", None, len(text or ""), "clash", None, 1, 1) for k, text in TEXTS.items()]
    spark.createDataFrame([*rows, rows[3]], DOCS).write.parquet(f"{root}/documents.parquet")
    pages = [(1, "https://made-up.example/a", f'<html lang="en"><p>{TEXTS[4]}</p></html>'), (2, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def kept_ids(found) -> list[int]:
    return sorted(r.doc_id for r in found.select("doc_id").collect())


def test_language_keeps_texts_in_known_languages(spark, docs, folder):
    found = corpus_pipeline.known_languages(spark, docs, folder)
    assert found.columns == docs.columns
    assert set(range(1, 10)) <= set(kept_ids(found)) and kept_ids(found).count(4) == 2


def test_one_document_of_each_group_stays(spark, docs, folder):
    found = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert found.columns == docs.columns
    ids = kept_ids(found)
    assert 1 in ids and 2 not in ids and {4, 5, 6, 7, 8, 9} <= set(ids)


def test_repeated_strings_are_cut_and_empty_texts_go(spark, docs, folder):
    found = corpus_pipeline.repeats_cut(spark, docs, folder)
    assert found.columns == docs.columns
    texts = {r.doc_id: r for r in found.where("doc_id <> 4").collect()}
    assert texts[1].text == COPY and not {2, 10, 11} & texts.keys()
    assert texts[7].text == TEXTS[7] and PASSAGE not in texts[8].text and texts[8].text.startswith(prose(9, 90))
    assert all(r.n_chars == len(r.text) for r in texts.values())


def test_documents_with_a_benchmark_item_go(spark, docs, folder):
    found = corpus_pipeline.benchmark_removed(spark, docs, folder)
    assert found.columns == docs.columns and kept_ids(found) == sorted([*TEXTS.keys() - {6}, 4])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_an_empty_table(spark, docs, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], docs.schema), folder).count() == 0


def test_whole_run_ends_in_tokens_of_the_kept_documents(spark, folder):
    ids = kept_ids(corpus_pipeline.run(spark, folder))
    assert {1, 5, 7, 8, 9} <= set(ids) and not {2, 6, 11} & set(ids)
