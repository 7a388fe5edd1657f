"""Quality rules for whole texts: counts of bad signs, and lines labelled as content or boilerplate.

The labels come from a linear-chain conditional random field over a text's lines: each line has a
score from its own features, each pair of neighbours one from their labels, and the Viterbi algorithm
finds the best sequence.  The share of words in content lines decides whether a text stays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.words import MULTIPLIER, mixed

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
MIN_CONTENT_SHARE = 0.5
TRAINING_TEXTS = 2000  # labelled texts the model is fitted on, and lines taken of each
TRAINING_LINES = 300
CHUNK_BYTES = 4 << 20
STEPS, RATE, PENALTY = 200, 0.1, 1e-3

BYTES = np.arange(256)
SPACE = np.isin(BYTES, [32, *range(9, 14)])
SYMBOL = np.isin(BYTES, list(b"#*$%&|<>"))
DIGIT = np.isin(BYTES, list(b"0123456789"))
UPPER = (BYTES >= 65) & (BYTES <= 90)
STOP = np.isin(BYTES, list(b".!?:;"))
STARTS_CHARACTER = (BYTES & 0xC0) != 0x80
CODES, WEIGHTS = (np.random.default_rng(seed).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1) for seed, size in ((7, 256), (9, 1 << 16)))
FEATURES = 11


def span_hashes(content: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash for each of the spans, which follow one another without overlap and are not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = stops - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    where = place + np.repeat(starts, lengths)
    parts = CODES[content[where]] * WEIGHTS[place & 0xFFFF] * (2 * (place >> 16) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(parts, np.cumsum(lengths) - lengths))


def earlier_equals(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, whether an earlier row of its group has its value, and whether any other has."""
    if not len(values):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((values, group))
    same = (values[order][1:] == values[order][:-1]) & (group[order][1:] == group[order][:-1])
    later, any_other = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[1:]] = same
    any_other[order] = np.append(same, False) | np.append(False, same)
    return later, any_other


class Lines:
    """Texts side by side: counts for each text, and features for each line that has a word."""

    def __init__(self, texts: list[bytes]):
        content = np.frombuffer(b"".join(text + b"\n" for text in texts), dtype=np.uint8)
        ends = np.cumsum([len(text) + 1 for text in texts])
        inside = np.concatenate([[False], ~SPACE[content]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        text_of_word = np.searchsorted(ends, starts, "right")
        self.n_words = np.bincount(text_of_word, minlength=len(texts))
        words = span_hashes(content, starts, stops)
        repeated = self._repeated(words, text_of_word)
        self.n_repeat_words = np.bincount(text_of_word[repeated], minlength=len(texts))

        breaks = np.flatnonzero(content == 10)
        first = np.concatenate([[0], breaks[:-1] + 1])
        word_lines = np.searchsorted(breaks, starts)
        filled, line_of_word = np.unique(word_lines, return_inverse=True)
        first, breaks = first[filled], breaks[filled]
        self.text = np.searchsorted(ends, first, "right")
        duplicate, _ = earlier_equals(self.text, span_hashes(content, first, breaks))
        self.n_dup_lines = np.bincount(self.text[duplicate], minlength=len(texts))

        def within(flags: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[high] - sums[low]

        below = np.concatenate([[0], ends[:-1]])
        characters = STARTS_CHARACTER[content] & ~SPACE[content]
        self.word_chars, self.n_symbols = within(characters, below, ends), within(SYMBOL[content], below, ends)

        self.words = np.bincount(line_of_word, minlength=len(first))
        again = np.concatenate([[False], (words[1:] == words[:-1]) & (line_of_word[1:] == line_of_word[:-1])])
        signed = SYMBOL[content[stops - 1]]
        size = np.maximum(within(characters, first, breaks), 1)
        last = content[stops[np.cumsum(self.words) - 1] - 1]

        def share(flags: np.ndarray) -> np.ndarray:
            return np.bincount(line_of_word[flags], minlength=len(first)) / self.words

        self.features = np.stack([
            np.ones(len(first)), np.log1p(self.words) / 4, within(SYMBOL[content], first, breaks) / size, share(signed), share(again),
            share(repeated), duplicate.astype(float), within(DIGIT[content], first, breaks) / size, share(UPPER[content[starts]]),
            STOP[last].astype(float), np.minimum(size / self.words, 30) / 10,
        ], axis=1) if len(first) else np.zeros((0, FEATURES))

    @staticmethod
    def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
        """The words that lie in a window of eight which the same text holds twice or more."""
        count = len(words) - WINDOW + 1
        if count < 1:
            return np.zeros(len(words), bool)
        windows = np.zeros(count, np.uint64)
        for k in range(WINDOW):
            windows = windows * np.uint64(MULTIPLIER) + words[k : k + count]
        whole = np.flatnonzero(text[:count] == text[WINDOW - 1 :])
        _, repeated = earlier_equals(text[whole], mixed(windows)[whole])
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, whole[repeated], 1)
        np.add.at(cover, whole[repeated] + WINDOW, -1)
        return np.cumsum(cover[:-1]) > 0


def sequences(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk sorted groups side by side: for each step, the groups that go on and their rows."""
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, int)
    lengths = np.diff(np.append(starts, len(group)))
    going, step = np.arange(len(starts)), 0
    while len(going := going[lengths[going] > step]):
        yield going, starts[going] + step
        step += 1


@dataclass
class LineModel:
    """A chain with the labels 0 (boilerplate) and 1 (content).

    ``weights`` score label 1 by a line's features, ``moves[a, b]`` scores label ``b`` after ``a``.
    """

    weights: np.ndarray
    moves: np.ndarray

    def best_labels(self, features: np.ndarray, group: np.ndarray) -> np.ndarray:
        """The Viterbi labels of the lines of sorted groups; equal scores count as content."""
        scores = features @ self.weights
        total, back = np.zeros((len(scores), 2)), np.zeros((len(scores), 2), dtype=np.int8)
        steps = list(sequences(group))
        for going, rows in steps:
            own = np.stack([np.zeros(len(rows)), scores[rows]], axis=1)
            if going is not steps[0][0]:
                paths = total[rows - 1][:, :, None] + self.moves
                back[rows] = paths[:, 1] >= paths[:, 0]
                own += paths.max(axis=1)
            total[rows] = own
        labels = (total[:, 1] >= total[:, 0]).astype(np.int8)
        last = np.append(group[1:] != group[:-1], True)
        for _, rows in reversed(steps):
            inner = rows[~last[rows]]
            labels[inner] = back[inner + 1, labels[inner + 1]]
        return labels

    @classmethod
    def fitted(cls, features: np.ndarray, group: np.ndarray, labels: np.ndarray) -> LineModel:
        """Maximise the likelihood of the labels by gradient steps over forward and backward sums."""
        steps = list(sequences(group))
        inner = np.flatnonzero(group[1:] == group[:-1]) if len(group) else np.zeros(0, int)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[inner], labels[inner + 1]), 1)
        last = np.append(group[1:] != group[:-1], True)
        theta = np.zeros(features.shape[1] + 4)
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, STEPS + 1):
            weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
            own = np.stack([np.zeros(len(features)), features @ weights], axis=1)
            ahead, behind = own.copy(), np.zeros_like(own)
            for _, rows in steps[1:]:
                ahead[rows] += np.logaddexp.reduce(ahead[rows - 1][:, :, None] + moves, axis=1)
            for _, rows in reversed(steps):
                rows = rows[~last[rows]]
                behind[rows] = np.logaddexp.reduce(moves + (own + behind)[rows + 1][:, None, :], axis=2)
            both = ahead + behind
            chance = np.exp(both[:, 1] - np.logaddexp.reduce(both, axis=1))
            pairs = ahead[inner][:, :, None] + moves + (own + behind)[inner + 1][:, None, :]
            pairs = np.exp(pairs - np.logaddexp.reduce(pairs.reshape(-1, 4), axis=1)[:, None, None])
            slope = np.concatenate([features.T @ (labels - chance), (seen - pairs.sum(axis=0)).ravel()]) / max(len(features), 1) - PENALTY * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta + RATE * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        return cls(theta[:-4], theta[-4:].reshape(2, 2))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about four megabytes, with the row each begins at; a longer text stands alone."""
    start, held, size = 0, [], 0
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        if held and size + len(text or b"") > CHUNK_BYTES:
            yield start, held
            start, held, size = row, [], 0
        held.append(text or b"")
        size += len(text or b"")
    if held:
        yield start, held


def line_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit the model on up to 2,000 labelled texts (1: good, 0: bad), drawn by a hash of their ids.

    Of each, a run of up to 300 lines counts.  Lines take the label of their text first; then good-looking
    lines at the edges of bad texts are labelled anew by the model, and it is fitted again.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("good"))
    drawn = known.groupBy(id_col).agg(F.min("good").alias("good")).orderBy(F.xxhash64(id_col), id_col).limit(TRAINING_TEXTS)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(drawn), id_col).select("text", "good")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, good in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                found = Lines([text or b""]).features
                start = zlib.crc32(text or b"") % max(len(found) - TRAINING_LINES + 1, 1)
                yield pa.RecordBatch.from_arrays([pa.array([good]), pa.array([found[start : start + TRAINING_LINES].tobytes()])], names=["good", "features"])

    rows = texts.mapInArrow(features, "good long, features binary").orderBy("good", "features").limit(TRAINING_TEXTS).collect()
    found = [np.frombuffer(row.features).reshape(-1, FEATURES) for row in rows]
    lengths = np.array([len(x) for x in found], dtype=int)
    group, good = np.repeat(np.arange(len(rows)), lengths), np.repeat(np.array([row.good for row in rows], dtype=int), lengths)
    table = np.concatenate([np.zeros((0, FEATURES)), *found])
    if len(np.unique(good)) < 2:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    model = LineModel.fitted(table, group, good)
    again = model.best_labels(table, group)
    mostly = np.bincount(group, again, len(rows)) / np.maximum(lengths, 1) < MIN_CONTENT_SHARE
    return LineModel.fitted(table, group, np.where((good == 0) & mostly[group], again, good))


def quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Judge every text by simple counts and by its share of content lines.

    Words are runs without white space.  Returns the id, ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``# * $ % & | < >``), ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in runs of eight that the text holds twice or more),
    ``base_failed`` (under 20 words, or over 30 % repeated), ``content_share`` (of the words, by
    the labels of their lines) and ``kept``: not failed and at least half content.

    ``labels`` tells for some ids whether the text is good (1) or bad (0).  Without both kinds
    every line counts as content.  A null or empty text has no words and fails; each row is judged
    by itself, so null or repeated ids do no harm.
    """
    model = line_model(docs, labels, id_col, text_col, label_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch.column(1)):
                lines = Lines(texts)
                content = model.best_labels(lines.features, lines.text) * lines.words
                share = np.bincount(lines.text, content, len(texts)) / np.maximum(lines.n_words, 1)
                failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEAT_PERCENT * lines.n_words)
                counts = [lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), *(pa.array(x.astype(np.int64)) for x in counts), pa.array(failed), pa.array(share), pa.array(~failed & (share >= MIN_CONTENT_SHARE))],
                    names=[id_col, *COUNTS, "base_failed", "content_share", "kept"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(id_col, text_col).mapInArrow(judge, f"`{id_col}` {kind}, {columns}, base_failed boolean, content_share double, kept boolean")


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
