"""Quality rules against plain counts, the line model against all label sequences.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import numpy as np

from closingbell.llm.line_quality import LineModel, quality_rules

DOCS = "doc_id long, text string, quality string, n_words int"
LABELS = "doc_id long, quality int, text string"


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def text(draw, junk):
    word = lambda: "".join(draw.choice("abdeiélnorst") for _ in range(draw.randint(1, 9)))
    end = (lambda: draw.choice(["***", "&&&", " |"])) if junk else (lambda: "")
    return "\n".join(" ".join(word() + end() for _ in range(draw.randint(4, 14))).capitalize() + "." for _ in range(draw.randint(3, 12)))


def test_counts_and_verdicts(spark):
    draw = random.Random(8)
    junk = [k % 4 == 0 for k in range(400)]
    texts = [text(draw, bad) for bad in junk]
    odd = [None, "", " \n\t\n", "one two", "a b c d e f g h " * 9, "x y\nx y\n x y\n" + texts[1], texts[1] + "\n" + texts[1], "é" * 300_000 + " " + texts[2], texts[3] * 2000, "a\x0bb\x0cc\r\nd"]
    rows = [(k, t, "clash", 1) for k, t in enumerate(texts + odd)] + [(None, texts[5], None, None), (5, texts[5], None, None)]
    labels = spark.createDataFrame([(k, int(not junk[k]), "clash") for k in range(0, 400) if k % 3] + [(1, None, None), (None, 0, None)], LABELS)
    got = quality_rules(spark.createDataFrame(rows, DOCS).repartition(3), labels).collect()
    assert len(got) == len(rows)
    by_id = dict(enumerate(texts + odd)) | {None: texts[5]}
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(by_id[r.doc_id])
        assert not (r.kept and r.base_failed)
    unseen = {r.doc_id: r.kept for r in got if r.doc_id is not None and r.doc_id < 400 and r.doc_id % 3 == 0 and not r.base_failed}
    assert np.mean([kept != junk[k] for k, kept in unseen.items()]) > 0.97


def test_without_labels_or_texts(spark):
    docs, labels = spark.createDataFrame([(1, text(random.Random(1), True) + " more words" * 3, "", 0)], DOCS), spark.createDataFrame([], LABELS)
    assert quality_rules(docs, labels).first().kept
    assert quality_rules(docs.limit(0), labels).count() == 0


def test_viterbi_finds_the_best_of_all_sequences():
    draw = np.random.default_rng(2)
    model, lengths = LineModel(draw.normal(size=3), draw.normal(size=(2, 2))), [1, 7, 4, 1, 6]
    features, group = draw.normal(size=(sum(lengths), 3)), np.repeat(range(5), lengths)
    got = model.best_labels(features, group)
    for k in range(5):
        scores = features[group == k] @ model.weights
        best = max(product((0, 1), repeat=lengths[k]), key=lambda y: scores @ y + sum(model.moves[a, b] for a, b in zip(y, y[1:])))
        assert tuple(got[group == k]) == best
