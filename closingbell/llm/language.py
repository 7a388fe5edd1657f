"""The language of documents, from their text, their markup, their address and their site."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from closingbell.llm.tables import stored
from closingbell.llm.words import IN_WORD, LOWER

TRIGRAM_BINS = 1 << 15
PIECE_BYTES = 1 << 16
TEXT_WEIGHT = 200  # trigrams overlap and repeat, so a text weighs as much as so many at most
PRIOR_ROWS = 10.0  # rows that a wider group adds to the counts of a narrower one
UNKNOWN_SHARE = 0.01
UNKNOWN = "unknown"
LETTERS = np.where(IN_WORD & ~np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8)), LOWER, 32).astype(np.uint32)


def trigrams(text: bytes | None) -> Iterator[np.ndarray]:
    """The bin of every run of three bytes, piece by piece; case, digits and punctuation do not count."""
    text = b" " + (text or b"") + b" "
    for start in range(0, len(text) - 2, PIECE_BYTES):
        codes = LETTERS[np.frombuffer(text, np.uint8)[start : start + PIECE_BYTES + 2]]
        runs = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
        runs = runs[runs != 0x202020]
        yield (runs * np.uint32(0x9E3779B1)) >> np.uint32(17)


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """How often each trigram bin occurs in each language (columns ``language`` and ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = totals.setdefault(language, np.zeros(TRIGRAM_BINS, dtype=np.int64))
                for runs in trigrams(text):
                    np.add.at(own, runs, 1)
        for language, own in totals.items():
            bins = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(bins)), pa.array(bins), pa.array(own[bins])], names=["language", "bin", "n"])

    counted = labelled.mapInArrow(count, "language string, bin long, n long")
    return counted.groupBy("language", "bin").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, label_col: str, text_col: str) -> tuple[list[str], np.ndarray]:
    """Language names and the log-probability of each trigram bin in each.

    All labelled rows count.  The model has ``TRIGRAM_BINS`` values a language whatever the number
    of rows.  The last column is for text in no known language: all bins alike.
    """
    labelled = docs.select(F.col(label_col).cast("string").alias("language"), F.col(text_col).cast("binary").alias("text"))
    counts = trigram_counts(labelled.where("language is not null and text is not null")).toPandas()
    names = sorted(counts["language"].unique())
    table = np.full((TRIGRAM_BINS, len(names) + 1), 0.5)
    table[counts["bin"], np.searchsorted(names, counts["language"])] += counts["n"]
    table[:, -1] = 1
    return names, np.log(table / table.sum(axis=0))


def with_text_evidence(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``, its log-likelihood in each language (null without letters),
    and add ``guess``, the number of the likeliest."""
    model = rows.sparkSession.sparkContext.broadcast(table.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(0).to_pylist():
                total, count = np.zeros(model.value.shape[1]), 0
                for runs in trigrams(text):
                    total += model.value[runs].sum(axis=0, dtype=np.float64)
                    count += len(runs)
                found.append(total * min(1.0, TEXT_WEIGHT / count) if count else None)
            guesses = pa.array([None if x is None else int(x.argmax()) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(pa.float64())), guesses], names=[*batch.schema.names[1:], "evidence", "guess"])

    rest = rows.drop("text")
    return rows.select("text", *rest.columns).mapInArrow(score, rest.schema.add("evidence", ArrayType(DoubleType())).add("guess", "long"))


def counts_by(scored: DataFrame, key: Column, name: str, size: int) -> DataFrame:
    """For each value of ``key`` how many rows were guessed to be in each language."""
    totals = F.array(*[F.count_if(F.col("guess") == k) for k in range(size)])
    return scored.where(key.isNotNull() & F.col("guess").isNotNull()).groupBy(key.alias(name)).agg(totals.alias(f"{name}_counts"))


def fused(evidence: np.ndarray, guess: int, counts: dict[str, np.ndarray | None], overall: np.ndarray) -> np.ndarray:
    """Posterior probabilities of the languages for one row.

    The site's prior is smoothed towards its domain's, and that towards the corpus's.  The row's own
    guess is taken out of every count, so it does not confirm itself.
    """
    own = np.eye(len(overall))[guess]
    prior = overall + PRIOR_ROWS * np.append(np.full(len(overall) - 1, (1 - UNKNOWN_SHARE) / max(1, len(overall) - 1)), UNKNOWN_SHARE) - own
    prior = prior / prior.sum()
    belief = evidence.copy()
    for name in ("declared", "suffix"):
        if counts[name] is not None:
            given = (counts[name] - own + PRIOR_ROWS * prior) / (overall - own + PRIOR_ROWS)
            belief += np.log(np.maximum(given, 1e-9))
    for name in ("domain", "host"):
        if counts[name] is not None:
            prior = counts[name] - own + PRIOR_ROWS * prior
            prior = prior / prior.sum()
    belief += np.log(np.maximum(prior, 1e-9))
    belief = np.exp(belief - belief.max())
    return belief / belief.sum()


def identify_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
    declared_col: str | None = None, host_col: str | None = None,
) -> DataFrame:
    """Name the language of every document.

    ``label_col`` holds known languages to learn from; null where unknown.  ``declared_col`` is the
    language that a page's markup declares and ``host_col`` the site it came from, whose last part
    is the address suffix.  How much either tells is counted over all rows, by what their texts
    look like, and combined by Bayes' rule.

    Returns the id, ``language``, ``probability`` and ``accepted``.  A text that looks like none
    of the known languages, or has no letters at all, is ``unknown`` and not accepted.  Any other
    column may be null; rows with a null or shared id are judged one by one.  Without any labelled
    text all rows are unknown.
    """
    names, table = train(docs, label_col, text_col)
    host = F.lower(F.col(host_col).cast("string")) if host_col else F.lit(None).cast("string")
    declared = F.lower(F.col(declared_col).cast("string")) if declared_col else F.lit(None).cast("string")
    scored = stored(with_text_evidence(docs.select(F.col(text_col).cast("binary").alias("text"), F.col(id_col).alias("id"), host.alias("host"), declared.alias("declared")), table), "language-evidence")
    scored = scored.withColumns({
        "domain": F.when(F.instr("host", ".") > 0, F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)),
        "suffix": F.when(F.instr("host", ".") > 0, F.substring_index("host", ".", -1)),
    })
    size = len(names) + 1
    overall = np.array(scored.agg(*[F.count_if(F.col("guess") == k) for k in range(size)]).first(), dtype=np.float64)
    joined = scored
    for name in ("declared", "suffix", "domain", "host"):
        joined = joined.join(counts_by(scored, F.col(name), name, size), name, "left")
    groups = ["declared", "suffix", "domain", "host"]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, shares = [], []
            for evidence, guess, *counts in zip(*(column.to_pylist() for column in batch.columns[1:])):
                if evidence is None:
                    languages.append(UNKNOWN)
                    shares.append(1.0)
                    continue
                known = {name: None if x is None else np.array(x, dtype=np.float64) for name, x in zip(groups, counts)}
                belief = fused(np.array(evidence), guess, known, overall)
                languages.append([*names, UNKNOWN][int(belief.argmax())])
                shares.append(float(belief.max()))
            accepted = pa.array([language != UNKNOWN for language in languages], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(shares, pa.float64()), accepted], names=["id", "language", "probability", "accepted"])

    kind = docs.schema[id_col].dataType.simpleString()
    return joined.select("id", "evidence", "guess", *[f"{name}_counts" for name in groups]).mapInArrow(decide, f"`{id_col}` {kind}, language string, probability double, accepted boolean")


def page_evidence(pages: DataFrame) -> DataFrame:
    """What web pages say about the documents taken from them.

    The last number in a page's path is the document's id.  Returns one row per id: ``page_of``,
    the language its markup declares (``declared``, without a region) and its ``host``.
    """
    number = F.regexp_extract("url", r"^[^?#]*/(\d{1,18})(?:\.\w+)?/?(?:[?#].*)?$", 1)
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)
    read = pages.select(
        F.when(number != "", number).cast("long").alias("page_of"), F.when(declared != "", declared).alias("declared"),
        F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1).alias("host"),
    )
    return read.where("page_of is not null").groupBy("page_of").agg(F.min("declared").alias("declared"), F.min("host").alias("host"))


def document_languages(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Languages of documents that carry ``lang`` labels, helped by the pages they were taken from.
    A document without a page has its ``source`` for a site."""
    evidence = page_evidence(pages)
    known = docs.select("doc_id", "text", "lang", "source").join(evidence, F.col("doc_id") == F.col("page_of"), "left")
    return identify_languages(known.withColumn("site", F.coalesce("host", "source")), declared_col="declared", host_col="site")
