"""Phrase mining against a plain count of all phrases.  All texts are made up for the test."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from closingbell.llm.collocations import Words, collocations

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def expected(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang or "und", tuple(words[k : k + size])] += 1
    found = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    around = Counter()
    for (lang, words), a in found.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                inner = (lang, words[k : k + size])
                around[inner] = max(around[inner], a)
    out = []
    for (lang, words), a in found.items():
        sides = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (left, right) = min((2000000 * a // sum(side), k, side) for k, side in enumerate(sides))
        if 100 * around[lang, words] < 80 * a or not around[lang, words]:
            out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    ranked, rank = set(), Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.add((lang, rank[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


def texts():
    draw = random.Random(4)
    sets = ["new york city hall", "New  York\tcity", "of the", "naïve É bayes", "a a a a", "x", "over, and out", "the end"]
    rows = [(". ".join(draw.choice(sets) + draw.choice([" ", ", ", "\n", "\r\n", "; "]) + draw.choice(sets) for _ in range(draw.randint(0, 12))), draw.choice(["en", "fr", None])) for _ in range(150)]
    return [*rows, (None, "en"), ("", "en"), (" \t\n..", None), ("lone", "xx"), ("b " * 700_000, "en"), ("w" * 70_000 + " end", "fr")]


@pytest.mark.parametrize("min_count, top, shards", [(30, 2000, 2), (3, 7, 3)])
def test_phrases_equal_a_plain_count(spark, min_count, top, shards):
    rows = texts()
    docs = spark.createDataFrame([(k if k % 9 else None, text, lang, "clash", 1) for k, (text, lang) in enumerate(rows)], DOCS).repartition(3)
    got = [tuple(r) for r in collocations(docs, min_count=min_count, top=top, shards=shards).collect()]
    want = expected(rows, min_count, top)
    assert len(got) == len(want) > 5 and set(got) == want


def test_no_texts_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_phrases_are_cut_out_with_small_numbers():
    text = np.frombuffer(b"one two, three " * 50_000, dtype=np.uint8)
    words = Words(text)
    tracemalloc.start()
    phrases = words.phrases(np.arange(len(words.hashes) - 3), 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    size = phrases.buffers()[2].size
    assert phrases[0].as_py() == "one two three one" and phrases[1].as_py() == "two three one two"
    assert peak < 14 * size
