"""Licence notices inside documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.passages import along_chain, chains
from closingbell.llm.words import hashed_words, shingles

GRAM_WORDS = 3
WINNOW_GRAMS = 3  # any run of five equal words has a fingerprint
MIN_COVERAGE = 0.8
BAND_WORDS = 6

LONG_WORDS = 60  # longer templates are aligned along chains of fingerprints

GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {0} General Public License as published by the Free Software "
    "Foundation, either version {1} of the License, or (at your option) any later version."
)
# Standard notices of common licences; their whole texts lie in the folder licence_texts.
NOTICES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0 notice": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "Apache-2.0 file notice": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at",
    "GPL-2.0-or-later notice": GNU_NOTICE.format("", 2),
    "GPL-3.0-or-later notice": GNU_NOTICE.format("", 3),
    "LGPL-2.1-or-later notice": GNU_NOTICE.format("Lesser", 2.1),
    "LGPL-3.0-or-later notice": GNU_NOTICE.format("Lesser", 3),
    "AGPL-3.0-or-later notice": GNU_NOTICE.format("Affero", 3),
}


def common_licences() -> dict[str, str]:
    """The notices and whole texts of common licences by name."""
    folder = resources.files("closingbell.llm") / "licence_texts"
    return NOTICES | {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in folder.iterdir()}


def winnowed(grams: np.ndarray) -> list[tuple[int, int]]:
    """The smallest gram of every window, the last of equal ones, with its place."""
    width = min(WINNOW_GRAMS, len(grams))
    chosen = {min(range(k, k + width), key=lambda i: (grams[i], -i)) for k in range(len(grams) - width + 1)} if width else set()
    return [(int(grams[k]), k) for k in sorted(chosen)]


def banded_alignment(template: list[int], words: list[int], shift: int, band: int) -> tuple[int, int, int]:
    """The most template words matched in order inside a band around a diagonal.

    Word i of the template may match words i + shift - band to i + shift + band.  Returns the
    number matched and the first and last matched word, choosing the shortest such stretch.
    """
    best = [(0, 0, -1)] * (2 * band + 2)  # matched, minus the stretch, first word; by diagonal
    ends = [-1] * (2 * band + 2)
    for i, word in enumerate(template):
        row, row_ends = list(best), list(ends)
        for d in range(2 * band + 1):
            at = i + shift - band + d
            # Leaving out the template's word moves one diagonal down from the row before.
            options = [(best[d + 1], ends[d + 1])]
            if d:
                options.append((row[d - 1], row_ends[d - 1]))
            if 0 <= at < len(words) and words[at] == word:
                matched, _, first = best[d]
                first = at if first < 0 else first
                options.append(((matched + 1, first - at, first), at))
            row[d], row_ends[d] = max(options)
        row[-1], row_ends[-1] = (0, 0, -1), -1
        best, ends = row, row_ends
    (matched, _, first), last = max(zip(best, ends))
    return matched, first, last


class TemplateIndex:
    """Inverted index from winnowed fingerprints to the templates that have them."""

    def __init__(self, templates: Mapping[str, str]):
        self.words = {name: hashed_words(text.encode())[0] for name, text in templates.items()}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            for gram, place in winnowed(shingles(words, GRAM_WORDS)):
                self.index[gram].append((name, place))
        self.known = np.array(sorted(self.index), dtype=np.uint64)

    def find(self, text: bytes, min_coverage: float) -> list[tuple[str, float, int, int]]:
        """Name, coverage, first byte and end of every template in a text."""
        words, starts, stops = hashed_words(text)
        grams = shingles(words, GRAM_WORDS)
        if not len(grams) or not len(self.known):
            return []
        hits = np.flatnonzero(self.known[np.searchsorted(self.known[:-1], grams)] == grams)
        met: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k in hits.tolist():
            for name, place in self.index[int(grams[k])]:
                met[name].append((k, place))
        shifts = {(name, k - place) for name, pairs in met.items() if len(self.words[name]) <= LONG_WORDS for k, place in pairs}
        found: dict[tuple[str, int], tuple[int, int]] = {}
        for name, shift in sorted(shifts):
            own, low = self.words[name].tolist(), max(0, shift - BAND_WORDS)
            near = words[low : shift + len(own) + BAND_WORDS].tolist()
            matched, first, last = banded_alignment(own, near, shift - low, BAND_WORDS)
            if matched >= min_coverage * len(own):
                found[name, low + first] = max(found.get((name, low + first), (0, 0)), (matched, low + last))
        for name, pairs in met.items():
            own = self.words[name]
            if len(own) > LONG_WORDS and len(words) >= min_coverage * len(own):
                pairs.sort()
                for chain in chains(*map(list, zip(*pairs))):
                    for first, end, _, _, matched in along_chain(words, own, [pairs[k] for k in chain], min_coverage):
                        if matched >= min_coverage * len(own):
                            found[name, first] = max(found.get((name, first), (0, 0)), (matched, end - 1))
        return [(name, matched / len(self.words[name]), int(starts[first]), int(stops[last])) for (name, first), (matched, last) in found.items()]


def find_licences(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Find licence texts and notices in documents, by default those of :func:`common_licences`.

    Returns the id, ``licence``, ``coverage`` (the share of the template's words found in order) and the
    matched span (``start``, ``stop``) in bytes, one row per place.  Punctuation and the case of
    A-Z do not matter.  Null and blank texts have none; rows with a null or shared id are read one by one.
    """

    known = common_licences() if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(known)
        for batch in batches:
            found = [(k, *match) for k, text in enumerate(batch.column(1).to_pylist()) for match in index.find(text, min_coverage)]
            if found:
                rows, names, shares, starts, stops = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(names), pa.array(shares), pa.array(starts), pa.array(stops)],
                    names=["id", "licence", "coverage", "start", "stop"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, F.col(text_col).cast("binary")).where(F.col(text_col).isNotNull())
    return texts.mapInArrow(scan, f"`{id_col}` {kind}, licence string, coverage double, start long, stop long")
