"""Near-duplicate documents by SimHash fingerprints and pigeonring candidate chains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from closingbell.llm.components import connected_components
from closingbell.llm.tables import join_roots, pairs_in_groups, split_groups, stored, whole_groups

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
HASH_SEED = 42
PIECE_BYTES = 1 << 20
BLOCK_ROWS = 1000
WHITE_SPACE = b" \t\n\v\f\r"


def word_runs(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in runs of about a megabyte; each run repeats the last ``overlap`` words."""
    kept: list[bytes] = []
    start = 0
    while start < len(text):
        stop = min(start + PIECE_BYTES, len(text))
        while stop < len(text) and text[stop] not in WHITE_SPACE:
            stop += 1
        words = kept + text[start:stop].split()
        if len(words) > overlap or stop == len(text):
            yield words
            kept = words[len(words) - overlap :] if overlap else []
        else:
            kept = words
        start = stop


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 for a text without words."""
    votes, total, few = np.zeros(64, dtype=np.int64), 0, True
    for words in word_runs((text or b"").lower(), shingle_words - 1):
        if len(words) < shingle_words and not (few and words):
            continue
        few = False
        joined = b" ".join(words)
        stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        size = min(shingle_words, len(words))
        starts = np.concatenate([[0], stops[:-size]]).tolist()
        digest = xxhash.xxh64_digest
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (stops[size - 1 :] - 1).tolist())])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: its id and ``fingerprint`` as a long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            marks = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], names=["id", "fingerprint"])

    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(scan, schema)


def chain_keys(value: Column) -> Column:
    """Keys that any two fingerprints within three bits share at least one of.

    On a ring of eight segments, fingerprints that differ in at most three bits have a start
    from which every chain of l segments differs in at most 3 * l / 8 bits.  The first two
    segments of that chain are therefore equal, and the next three hold one difference at
    most, so two of them are equal too.  Each key joins four such segments: 32 equal bits.
    """
    segment = [F.shiftrightunsigned(value, SEGMENT_BITS * k).bitwiseAND(255) for k in range(SEGMENTS)]
    keys = []
    for start in range(SEGMENTS):
        for a, b in ((2, 3), (2, 4), (3, 4)):
            key = F.lit(len(keys)).cast("long")
            for k in (0, 1, a, b):
                key = key * 256 + segment[(start + k) % SEGMENTS]
            keys.append(key)
    return F.array(*keys)


def within_budget(differences: np.ndarray, max_bits: int) -> np.ndarray:
    """Pigeonring filter: rows with a start whose chains all stay within their share of ``max_bits``."""
    counts = np.bitwise_count(differences.view(np.uint8).reshape(-1, SEGMENTS)).astype(np.int16)
    ring = np.concatenate([counts, counts[:, :-1]], axis=1)
    alive = np.ones((len(counts), SEGMENTS), dtype=bool)
    chain = np.zeros((len(counts), SEGMENTS), dtype=np.int16)
    for length in range(1, SEGMENTS + 1):
        chain += ring[:, length - 1 : length - 1 + SEGMENTS]
        alive &= chain * SEGMENTS <= length * max_bits
    return alive.any(axis=1)


def near_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (3 at most) of each other.

    ``marks`` has one row per fingerprint: ``node`` and ``fingerprint``.  Within each candidate
    group only a spanning forest of the true links is returned, so a dense group of n
    fingerprints gives fewer than n links instead of n * n / 2.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, table in whole_groups(batches, ["chain", "part"]):
            value = table.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
            root = np.arange(len(codes))
            for a, b in pairs_in_groups(codes):
                differences = value[a] ^ value[b]
                near = within_budget(differences, max_bits)
                near[near] = np.bitwise_count(differences[near]) <= max_bits
                join_roots(root, a[near], b[near])
            linked = np.flatnonzero(root != np.arange(len(root)))
            nodes = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(linked)), nodes.take(pa.array(root[linked]))], names=["a", "b"])

    node = marks.schema["node"].dataType
    groups = split_groups(marks.withColumn("chain", F.explode(chain_keys(F.col("fingerprint")))), "chain", ["node"], BLOCK_ROWS)
    schema = StructType([StructField("a", node), StructField("b", node)])
    return groups.select("chain", "part", "node", "fingerprint").mapInArrow(compare, schema)


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most ``max_bits`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links.  Words are runs of characters
    other than ASCII white space, A-Z lower-cased; a text with fewer words than a shingle is
    one shingle, and a null or blank text has fingerprint zero, linked like any other.
    Rows sharing an id count as separate texts; a null id never names a group that has another
    id.  An empty table gives an empty result; other columns are not read.
    """
    marks = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    found = connected_components(near_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marks.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
