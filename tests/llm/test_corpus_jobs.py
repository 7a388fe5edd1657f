"""The corpus jobs against brute force and round trips.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from closingbell.llm import byte_bpe, elias_fano
from closingbell.llm.contamination import ItemIndex, find_items, without_items
from closingbell.llm.language import identify_languages, page_evidence
from closingbell.llm.licences import common_licences, find_licences
from closingbell.llm.queries import tokenizer_file
from closingbell.llm.repeats import repeat_digests, without_repeats
from closingbell.llm.sharding import document_shards
from closingbell.llm.simhash import fingerprint, simhash_groups
from closingbell.llm.token_files import token_file_digests, worker_encoder
from closingbell.llm.vectors import close_vectors

DOCS = "doc_id long, text string, component_id string, part long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghiklmnoprstué") for _ in range(draw.randint(2, 8))) for _ in range(words))


TEXTS = [None, "", " \n", "a", prose(1, 300), prose(1, 300), prose(1, 290) + " ende", prose(2, 80) + "\n" + prose(3, 70),
         prose(4, 60) + "\n" + prose(3, 70), "a" * 700, "ab" * 400, "x" * 100, "x" * 99, prose(5, 4000), "É　'll don't 12,5\t\r\n  !!'s"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, text, "clash", 1) for k, text in enumerate(TEXTS)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_groups_equal_all_pairs(docs, empty):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    marks = [fingerprint(None if text is None else text.encode()) % 2**64 for text in TEXTS]
    root = list(range(len(marks)))
    for _ in marks:
        root = [min(root[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 3) for mark in marks]
    assert got == {k: (f"{mark:016x}", root[k]) for k, mark in enumerate(marks)}
    assert simhash_groups(empty).count() == 0


def removed(texts, length=100):
    seen, out = set(), {}
    for k, text in enumerate(texts):
        content = (text or "").encode()
        gone = np.zeros(len(content), dtype=bool)
        for start in range(len(content) - length + 1):
            gone[start : start + length] |= content[start : start + length] in seen
            seen.add(content[start : start + length])
        out[k] = (int(gone.sum()), hashlib.sha256(np.frombuffer(content, np.uint8)[~gone].tobytes()).hexdigest())
    return out


def test_repeated_strings_equal_brute_force(docs, empty, spark):
    assert {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeat_digests(docs).collect()} == removed(TEXTS)
    assert repeat_digests(empty).count() == 0
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(TEXTS)
    odd = spark.createDataFrame([(None, "q" * 300), (1, "q" * 300), (1, "q" * 300), (1, prose(9, 50))], "doc_id long, text string")
    kept = sorted((r.text for r in without_repeats(odd).collect()), key=len)
    assert [len(x) for x in kept] == [1, 1, len(prose(9, 50)), 300]


def test_byte_tokens_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.Codec(open(path.removeprefix("file://"), "rb").read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        bytes(ranks.content[a : a + n]): k for k, (a, n) in enumerate(zip(ranks.places, ranks.lengths)) if n})
    for row in byte_bpe.token_digests(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_elias_fano_selects_every_value():
    for count in (0, 1, 511, 513):
        values = np.sort(np.random.default_rng(count).integers(0, 10**6, count))
        coded = elias_fano.Sequence(elias_fano.encode(values))
        assert coded.values().tolist() == values.tolist() == [coded.select(k) for k in range(count)]


def test_token_files_hold_the_library_ids(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for row in sorted(token_file_digests(docs, tokenizer_file("word_bpe_49k.json")).collect()):
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_file_digests(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_tasks_of_a_worker_share_the_words_they_have_seen():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as rules:
        held = {"rules": rules.read()}
    library, text = Tokenizer.from_str(held["rules"]), "Naïve ÉTÉ cafe\u0301 plain words, 中文 don't"
    ids = worker_encoder(held).encode(text)
    assert np.frombuffer(ids, worker_encoder(held).kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert b"plain" in worker_encoder(held)


def test_close_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(12, 16))
    vectors = np.concatenate([base, base[:6] + draw.normal(scale=0.02, size=(6, 16)), base[:2] * 3])
    rows = [(k, x.tolist(), k % 2 if k < 12 else (k - 12) % 6 % 2) for k, x in enumerate(vectors)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, base[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([row[2] for row in rows[: len(vectors)]])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    got = {r.vec_id: r for r in close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[k].n_links for k in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[k].component_id == k and got[k].n_links == 0 for k in (90, 91, 92, 93))
    assert [got[k].component_id for k in range(len(vectors))] == [int(np.flatnonzero(row)[0]) for row in near]


def test_copies_of_a_vector_count_as_links(spark):
    """Copies are merged before the comparison, also more of them than one block of rows holds."""
    base = np.random.default_rng(8).normal(size=(3, 24))
    base[1] = base[0] + 0.001
    vectors = [base[0]] * 2500 + [base[1]] * 40 + [base[2]]
    rows = [(k + 5, x.tolist(), "a") for k, x in enumerate(vectors)] + [(1, base[0].tolist(), "b"), (2545, base[2].tolist(), "a")]
    found = close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    got = {(r.n_links, r.component_id) for r in found if 5 <= r.vec_id < 2545}
    assert len(found) == len(rows) and got == {(2539, 5)}
    # A row that stands twice links with its copy.
    assert [(r.n_links, r.component_id, r.kept) for r in found if r.vec_id == 2545] == [(2, 2545, True)] * 2
    assert [(r.n_links, r.component_id) for r in found if r.vec_id == 1] == [(0, 1)]


@pytest.mark.parametrize("size", [16, 64])
def test_close_vectors_recall_at_the_limit(spark, size):
    """Pairs whose cosine lies just above the limit, each with a direction of its own."""
    draw = np.random.default_rng(size)
    first, other = draw.normal(size=(2, 1500, size))
    first /= np.linalg.norm(first, axis=1)[:, None]
    other -= (other * first).sum(axis=1)[:, None] * first
    other /= np.linalg.norm(other, axis=1)[:, None]
    second = 0.9801 * first + np.sqrt(1 - 0.9801**2) * other
    rows = [(k, x.tolist(), 0) for k, x in enumerate(np.concatenate([first, second]))]
    found = close_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert found.where("vec_id >= 1500 and n_links > 0").count() >= 0.99 * 1500


def test_benchmark_items_are_found_inside_long_texts(docs, empty, spark):
    words = prose(5, 4000).split()
    edited = words[100:140]
    edited[20] = "changed"
    items = spark.createDataFrame([(1, " ".join(words[3000:3030]).upper()), (2, " ".join(edited)), (3, prose(77, 40)), (4, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_items(docs, items).collect()} == {(13, 1), (13, 2)}
    assert without_items(docs, items).count() == len(TEXTS) - 1
    assert find_items(empty, items).count() == find_items(docs, items.where("item_id > 9")).count() == 0


def test_every_copy_of_a_short_item_is_found():
    items = [(k, prose(10_000 + k, 5 + k % 2).encode()) for k in range(2000)]
    texts = [f"{prose(20_000 + k, 40)} {item.decode()} {prose(30_000 + k, 40)}".encode() for k, item in items]
    assert [(text, key) for text, key, _ in ItemIndex(items, 5).matches(texts, 0.8)] == [(k, k) for k in range(2000)]


def test_shards_are_even_and_keep_equal_texts_together(spark, empty):
    rows = [(k, f"text {k // 2}" if k < 60 else "copy" if k < 120 else None) for k in range(203)]
    got = document_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert sorted(r.doc_id for r in got) == list(range(203))
    assert all(x == list(range(len(x))) and len(x) in (25, 26) for x in slots.values())
    shards = {r.doc_id: r.shard for r in got}
    assert all(shards[k] == shards[k + 1] for k in range(0, 60, 2))
    assert document_shards(empty).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    words = {"en": "the house and there with water this is not where they were going", "de": "das haus und nicht mit wasser ist aber auch schon wieder für dich"}
    draw = random.Random(3)
    rows = [(k, " ".join(draw.choices(words[x].split(), k=30)), x if k < 60 else None, x) for k, x in enumerate(["en", "de"] * 50)]
    rows += [(900, "", None, None), (901, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, declared string")
    got = {r.doc_id: r for r in identify_languages(frame, declared_col="declared").collect()}
    assert all(got[k].language == x and got[k].accepted for k, _, _, x in rows[60:100])
    assert not got[900].accepted and not got[901].accepted
    assert identify_languages(empty.selectExpr("*", "text as lang")).count() == 0


def test_declared_language_after_a_long_comment(spark):
    page = ("https://example.org/a/7", f"<!-- {'x' * 5000} --><html lang='de-AT'><body></body></html>")
    assert [r.declared for r in page_evidence(spark.createDataFrame([page], "url string, html string")).collect()] == ["de"]


def test_licence_notices(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore", "licensed UNDER the Apache License version 2.0", "the license of the house", None, ""]
    found = find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(0, "MIT notice"), (1, "Apache-2.0 notice")}
    row = next(r for r in found if r.doc_id == 0)
    assert texts[0].encode()[row.start : row.stop] == b"Released under the MIT License"


def test_whole_licence_texts(spark):
    """Coverage and span refer to the whole text; its opening alone is not the licence."""
    known = common_licences()
    names = ["MIT", "ISC", "BSD-3-Clause", "LGPL-2.1", "MPL-2.0", "CC-BY-SA-4.0", "GPL-3.0"]
    texts = [f"{prose(k, 50)}\n{known[name].strip()}\n{prose(k + 50, 50)}" for k, name in enumerate(names)]
    texts.append(" ".join(known["MIT"].split()[:70]))
    found = {(r.doc_id, r.licence): r for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for k, name in enumerate(names):
        row = found[k, name]
        assert row.coverage == 1 and texts[k].encode()[row.start : row.stop].decode().split()[-3:-1] == known[name].split()[-3:-1]
    assert not [key for key in found if key[0] == len(names)]
