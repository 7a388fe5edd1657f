"""Exact repeated byte strings across documents, by sampled and induced suffix sorting.

A text of n bytes has n suffixes, so sorting them all moves many times the corpus.  Two strings
of ``length`` equal bytes hold the same sample suffix, though: the one whose first 40 bytes have
the smallest hash.  So the sort recurses:

1. Sample suffixes, about one for every 30 bytes, are sorted by Spark's external sort, which
   keeps runs on disk and merges them through a queue.  Each tuple carries a hash of all bytes
   that its strings cover.  A tuple equal to an earlier one settles all of its strings.
2. Only where samples agree but their surroundings differ do the suffixes between them matter.
   Their order, and the common prefix of neighbours, is induced from the order of the samples,
   one byte to the left at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, IntegerType, LongType, StringType, StructField, StructType

from closingbell.llm.tables import discard, split_groups, stored, whole_groups

LENGTH = 100
SAMPLE_BYTES = 40
PIECE_BYTES = 1 << 20
BLOCK_ROWS = 20_000
MULTIPLIER = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def sample_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 40 bytes from each position on: doubled windows of 1, 2, 4 ... bytes, 8 + 32."""
    codes, power, size = BYTE_CODES[text], MULTIPLIER, 1
    eight = codes
    while size < 32:
        codes = codes[:-size] * np.uint64(power) + codes[size:]
        power, size = power * power % 2**64, size * 2
        if size == 8:
            eight = codes
    codes = eight[: len(codes) - 8] * np.uint64(power) + codes[8:]
    codes ^= codes >> np.uint64(31)
    return codes * np.uint64(MULTIPLIER)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """For each full window of ``width`` values the position of its first smallest one."""
    least, place, size = values, np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        ahead = least[step:] < least[:-step]
        least, place = np.where(ahead, least[step:], least[:-step]), np.where(ahead, place[step:], place[:-step])
        size += step
    return place


def sample_suffixes(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Sample tuples of a text: sample hash, content hash, first string, number of strings and
    distance of the sample from the first string.  Each string of ``length`` bytes is in one tuple."""
    for base in range(0, max(0, len(text) - length + 1), PIECE_BYTES):
        piece = text[base : base + PIECE_BYTES + length - 1]
        hashes = sample_hashes(np.frombuffer(piece, dtype=np.uint8))
        place = smallest_in_windows(hashes, length - SAMPLE_BYTES + 1)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        count = np.diff(np.append(first, len(place)))
        at = place[first]
        digest = xxhash.xxh3_64_intdigest
        contents = [digest(piece[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
        yield from zip(hashes[at].tolist(), contents, (first + base).tolist(), count.tolist(), (at - first).tolist())


def tuple_schema(kind: DataType) -> StructType:
    return StructType([
        StructField("sample", LongType()), StructField("content", LongType()), StructField("doc", kind),
        StructField("start", LongType()), StructField("count", IntegerType()), StructField("reach", IntegerType()),
    ])


def sampled(texts: DataFrame, length: int) -> DataFrame:
    """The sample tuples of all texts (columns ``doc`` and ``text``)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, owner = [], []
            for k, text in enumerate(batch.column(1).cast(pa.large_binary())):
                before = len(rows)
                rows += sample_suffixes(text.as_py(), length)
                owner.append(np.full(len(rows) - before, k))
            if rows:
                sample, content, start, count, reach = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.array(sample, dtype=np.uint64).view(np.int64)), pa.array(np.array(content, dtype=np.uint64).view(np.int64)),
                        batch.column(0).take(pa.array(np.concatenate(owner))), pa.array(start, pa.int64()), pa.array(count, pa.int32()), pa.array(reach, pa.int32()),
                    ],
                    names=["sample", "content", "doc", "start", "count", "reach"],
                )

    return texts.mapInArrow(scan, tuple_schema(texts.schema["doc"].dataType))


def settled(samples: DataFrame) -> DataFrame:
    """Sort the samples and tell repeats from those that need a closer look.

    A tuple equal in sample and content to an earlier one repeats it (``open`` false).  The
    first of its content stays open if its sample also has other contents.  Batches are judged
    alone: what touches a batch's edge stays open, so a sample or content in very many
    documents can lie across tasks.  All else is unique and dropped.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sample, content, start = (batch.column(k).to_numpy() for k in (0, 1, 3))
            docs = batch.column(2).dictionary_encode().indices.to_numpy()
            new_sample = np.concatenate([[True], sample[1:] != sample[:-1]])
            new = new_sample | np.concatenate([[True], content[1:] != content[:-1]])
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            repeats = (docs != docs[first]) | (start != start[first])
            run = np.cumsum(new_sample) - 1
            contents = np.bincount(run, weights=new)
            unsure = new & ((contents[run] > 1) | (run == 0) | (run == run[-1]))
            chosen = pa.array(np.flatnonzero(repeats | unsure))
            yield pa.RecordBatch.from_arrays([*(c.take(chosen) for c in batch.columns), pa.array(unsure).take(chosen)], names=[*batch.schema.names, "open"])

    keys = ["sample", "content", "doc", "start"]
    return samples.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(judge, samples.schema.add("open", "boolean"))


def induced_repeats(codes: np.ndarray, left: np.ndarray, right: np.ndarray, reach: np.ndarray, count: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find strings that an earlier row of the same group also holds.

    Rows come in text order within each group, and ``place`` numbers them so; rows of one place are
    copies and not earlier than each other.  ``right`` holds the bytes from the sample on,
    ``left`` those before it, nearest first.  Starting from the sorted samples, each step moves
    all suffixes one byte to the left: a stable sort by that byte keeps the order known so far,
    and the common prefix of two new neighbours is one more than the least between them.
    Returns the rows and the distances of the found strings from their sample.
    """
    length = right.shape[1]
    order = np.lexsort((right.view(f"S{length}").ravel(), codes))
    differs = right[order[1:]] != right[order[:-1]]
    prefix = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    prefix = np.concatenate([[-1], np.where(codes[order[1:]] == codes[order[:-1]], prefix, -1)])
    rows, distances = [], []
    for distance in range(int(reach.max()) + 1):
        if distance:
            within = np.flatnonzero(reach[order] >= distance)
            byte, group = left[order[within], distance - 1], codes[order[within]]
            sort = np.lexsort((byte, group))
            moved, byte, group = within[sort], byte[sort], group[sort]
            together = np.flatnonzero((byte[1:] == byte[:-1]) & (group[1:] == group[:-1])) + 1
            spans = np.stack([moved[together - 1] + 1, moved[together] + 1], axis=1).ravel()
            order, old, prefix = order[moved], np.append(prefix, -1), np.full(len(moved), -1)
            if len(together):
                prefix[together] = np.minimum.reduceat(old, spans)[::2] + 1
        equal = np.cumsum(prefix < length)
        owned = distance > reach[order] - count[order]
        row, equal = order[owned], equal[owned]
        earliest = np.full(len(order) + 1, len(codes))
        np.minimum.at(earliest, equal, place[row])
        later = row[place[row] != earliest[equal]]
        rows.append(later)
        distances.append(np.full(len(later), distance))
    return np.concatenate(rows), np.concatenate(distances)


def surroundings(texts: DataFrame, samples: DataFrame, length: int) -> DataFrame:
    """The open samples with the bytes that their strings cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, text in enumerate(batch.column(1).cast(pa.large_binary())):
                content, found = text.as_py(), batch.column(2)[k].as_py()
                covered = [content[x["start"] : x["start"] + x["count"] + length - 1] for x in found]
                docs = batch.column(0).take(pa.array(np.full(len(found), k)))
                columns = [pa.array([x[name] for x in found], kind) for name, kind in (("sample", pa.int64()), ("start", pa.int64()), ("count", pa.int32()), ("reach", pa.int32()))]
                yield pa.RecordBatch.from_arrays([docs, *columns, pa.array(covered, pa.binary())], names=["doc", "sample", "start", "count", "reach", "covered"])

    schema = StructType([texts.schema["doc"], *(tuple_schema(LongType())[k] for k in ("sample", "start", "count", "reach")), StructField("covered", BinaryType())])
    opened = samples.where("open").groupBy("doc").agg(F.collect_list(F.struct("sample", "start", "count", "reach")).alias("found"))
    return texts.join(opened, "doc").select("doc", "text", "found").mapInArrow(cut, schema)


def compared(around: DataFrame, length: int) -> DataFrame:
    """Repeats among the open samples: ``doc``, ``start``, ``count`` and ``content``."""
    width = length - SAMPLE_BYTES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, table in whole_groups(batches, ["sample", "part"]):
            table = table.append_column("code", pa.array(codes)).sort_by([("code", "ascending"), ("doc", "ascending"), ("start", "ascending")])
            start, count, reach = (table.column(name).to_numpy() for name in ("start", "count", "reach"))
            covered = table.column("covered").to_pylist()
            right = b"".join([x[r : r + length].ljust(length, b"\0") for x, r in zip(covered, reach.tolist())])
            left = b"".join([x[:r].rjust(width, b"\0")[::-1] for x, r in zip(covered, reach.tolist())])
            left, right = (np.frombuffer(x, dtype=np.uint8).reshape(len(codes), -1) for x in (left, right))
            docs = table.column("doc").combine_chunks().dictionary_encode().indices.to_numpy()
            place = np.cumsum(np.diff(codes, prepend=0).astype(bool) | np.diff(docs, prepend=0).astype(bool) | np.diff(start, prepend=0).astype(bool))
            rows, distances = induced_repeats(codes, left, right, reach, count, place)
            offsets = reach[rows] - distances
            order = np.lexsort((offsets, rows))
            rows, offsets = rows[order], offsets[order]
            first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (offsets[1:] != offsets[:-1] + 1)])[: len(rows)])
            counts = np.diff(np.append(first, len(rows)))
            rows, offsets = rows[first], offsets[first]
            contents = [xxhash.xxh3_64_intdigest(covered[r][a : a + n + length - 1]) for r, a, n in zip(rows.tolist(), offsets.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    table.column("doc").combine_chunks().take(pa.array(rows)), pa.array(start[rows] + offsets, pa.int64()),
                    pa.array(counts, pa.int32()), pa.array(np.array(contents, dtype=np.uint64).view(np.int64)),
                ],
                names=["doc", "start", "count", "content"],
            )

    kinds = tuple_schema(around.schema["doc"].dataType)
    groups = split_groups(around, "sample", ["doc", "start"], BLOCK_ROWS)
    return groups.mapInArrow(compare, StructType([kinds[k] for k in ("doc", "start", "count", "content")]))


def repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Where documents hold strings of ``length`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same one.  Returns
    one row per document that has any: ``doc`` and ``repeats``, an array of runs of ``count``
    such strings from byte ``start`` on, with a hash of the bytes they cover.  Rows without an id
    take no part; of texts shorter than ``length`` nothing is found.
    """
    if not SAMPLE_BYTES < length <= 255:
        raise ValueError(f"length must lie between {SAMPLE_BYTES + 1} and 255 bytes")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")).where("doc is not null and text is not null")
    samples = stored(sampled(texts, length), "sample-suffixes")
    judged = stored(settled(samples), "settled-samples")
    discard(docs.sparkSession, samples)
    found = compared(surroundings(texts, judged, length), length)
    runs = judged.where("not open").select("doc", "start", "count", "content").unionByName(found)
    return stored(runs.groupBy("doc").agg(F.collect_list(F.struct("start", "count", "content")).alias("repeats")), "repeats")


def covered_spans(text: bytes, repeats: list[dict], length: int) -> list[tuple[int, int]]:
    """The maximal runs of bytes that the repeated strings cover.  A run counts only where the text
    has the bytes it was found with, so rows that share an id do not cut each other's texts."""
    spans: list[tuple[int, int]] = []
    for start, stop, content in sorted((x["start"], x["start"] + x["count"] + length - 1, x["content"]) for x in repeats):
        if xxhash.xxh3_64_intdigest(text[start:stop]) != content % 2**64:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    return spans


def kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_repeats(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``docs`` with a last column of repeats; null where a document has none."""
    found = repeated_strings(docs, id_col, text_col, length)
    key, repeats = "key of repeats", "repeats of text"
    found = found.toDF(key, repeats)
    return docs.join(found, docs[id_col] == found[key], "left").select(*(docs[c] for c in docs.columns), repeats)


def repeat_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """What cutting all repeated strings of ``length`` bytes leaves of each text.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the bytes left.  Every byte of a string that also starts earlier goes, judged
    on the input; strings never cross documents.  A null text counts as empty.  Rows without an
    id are left whole, and so is the first of several equal texts.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, repeats in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                content = text.as_py() or b""
                spans = covered_spans(content, repeats.as_py() or [], length)
                rows.append((len(content), sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept_bytes(content, spans)).hexdigest()))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), *(StructField(k, LongType()) for k in ("n_bytes", "n_removed", "n_spans")), StructField("kept_sha256", StringType())])
    texts = docs.select(id_col, F.col(text_col).cast("string").alias(text_col))
    return with_repeats(texts, id_col, text_col, length).mapInArrow(digest, schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with every repeated string of ``length`` bytes cut from its texts.

    All rows and columns stay.  What a cut leaves of a character of several bytes goes too.
    """
    names = docs.columns
    place = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, repeats in zip(batch.column(place), batch.column(batch.num_columns - 1)):
                found = repeats.as_py()
                if found and text.is_valid:
                    content = text.as_py().encode()
                    texts.append(kept_bytes(content, covered_spans(content, found, length)).decode(errors="ignore"))
                else:
                    texts.append(text.as_py())
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return with_repeats(docs, id_col, text_col, length).mapInArrow(cut, docs.schema)
