"""Benchmark items inside training documents, by containment search over sized MinHash windows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from closingbell.llm.words import SHINGLE_WORDS, hashed_words, shingles

MIN_CONTAINMENT = 0.8
PERMUTATIONS = 48
FACTORS = np.random.default_rng(13).integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
ITEMS_PER_SCAN = 5000
BLOCK = 8
SHORT = 2  # items of so few shingles are looked up by them
CHUNK_SHINGLES = 1 << 16
NEVER = np.uint64(2**64 - 1)


def size_class(count: int) -> int:
    """Items of up to 8, 16, 32 ... shingles form classes 0, 1, 2 ..."""
    return max(0, (count - 1).bit_length() - 3)


class ItemIndex:
    """MinHash values of a block of items, by size class.

    A short item has a tiny share of a long document's shingles, so whole documents cannot be
    compared by MinHash.  Each size class therefore has windows of its own: twice its largest
    item, and half overlapping, so that an item lies inside one and makes up a quarter of it or more.
    Items of one or two shingles would make up less, and are looked up by the shingles themselves.
    """

    def __init__(self, items: list[tuple[object, bytes]], shingle_words: int):
        self.shingle_words = shingle_words
        self.items = [(key, np.unique(shingles(hashed_words(text)[0], shingle_words))) for key, text in items]
        minima: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.short: dict[int, list[int]] = defaultdict(list)
        for k, (_, own) in enumerate(self.items):
            if len(own) <= SHORT:
                for shingle in own.tolist():
                    self.short[shingle].append(k)
            else:
                for least in (own[None, :] * FACTORS[:, None]).min(axis=1).tolist():
                    minima[size_class(len(own))][least].append(k)
        self.short_known = np.array(sorted(self.short), dtype=np.uint64)
        self.classes = {}
        for level, by_value in minima.items():
            bits = max(16, len(by_value).bit_length() + 6)
            values = np.array(sorted(by_value), dtype=np.uint64)
            seen = np.zeros(1 << bits, dtype=bool)
            seen[values >> np.uint64(64 - bits)] = True
            self.classes[level] = np.uint64(64 - bits), seen, values, by_value

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of window start and item that agree in a MinHash value; windows are ``(start, stop)``."""
        found: set[tuple[int, int, int]] = set()
        rows = -(-len(hashes) // BLOCK)
        grid = np.full(rows * BLOCK, NEVER)
        grid[: len(hashes)] = hashes
        grid, empty = np.ascontiguousarray(grid.reshape(rows, BLOCK).T), grid.reshape(rows, BLOCK).T == NEVER
        gaps = empty.any()
        for factor in FACTORS:
            values = grid * factor
            if gaps:
                values[empty] = NEVER
            least = values.min(axis=0)
            for level in range(max(self.classes, default=-1) + 1):
                if level in self.classes:
                    shift, seen, known, by_value = self.classes[level]
                    windows = np.minimum(least, np.append(least[1:], NEVER))
                    hits = np.flatnonzero(seen[windows >> shift])
                    places = np.searchsorted(known[:-1], windows[hits])
                    for k in hits[known[places] == windows[hits]].tolist():
                        start = k * BLOCK << level
                        found.update((start, start + (2 * BLOCK << level), item) for item in by_value[int(windows[k])])
                if len(least) % 2:
                    least = np.append(least, NEVER)
                least = np.minimum(least[::2], least[1::2])
        return found

    def matches(self, texts: list[bytes], min_containment: float) -> Iterator[tuple[int, object, float]]:
        """Text number, item key and containment of every item found in a text."""
        for first, group in grouped_shingles(texts, self.shingle_words):
            offsets = np.cumsum([0, *map(len, group)])
            pairs = set()
            hashes = np.concatenate(group)
            if len(self.short_known):
                hits = np.flatnonzero(self.short_known[np.searchsorted(self.short_known[:-1], hashes)] == hashes)
                owners = np.searchsorted(offsets, hits, side="right") - 1
                pairs.update((text, item) for text, k in zip(owners.tolist(), hits.tolist()) for item in self.short[int(hashes[k])])
            for start, stop, item in self.candidates(hashes):
                a, b = np.searchsorted(offsets, [start, min(stop, offsets[-1]) - 1], side="right") - 1
                pairs.update((text, item) for text in range(a, b + 1))
            for text, item in sorted(pairs):
                key, own = self.items[item]
                share = float(np.isin(own, group[text]).mean())
                if share >= min_containment:
                    yield first + text, key, share


def grouped_shingles(texts: list[bytes], size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The shingles of each text, in groups of texts of bounded total size."""
    first, group, total = 0, [], 0
    for k, text in enumerate(texts):
        group.append(shingles(hashed_words(text)[0], size))
        total += len(group[-1])
        if total >= CHUNK_SHINGLES or k + 1 == len(texts):
            yield first, group
            first, group, total = k + 1, [], 0


def find_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find the documents that hold a benchmark item.

    Returns the document's id, the item's id and ``containment``: the share of the item's distinct
    word shingles that the whole document has, at least ``min_containment``.  Case and
    punctuation do not matter.  Items with fewer words than a shingle match only documents of
    the same few words; null and blank texts match nothing; rows that share an id are judged
    one by one.  Items are held in blocks of ``ITEMS_PER_SCAN``, each compared in one scan of the
    documents, so memory stays bounded for a benchmark of any size.
    """
    spark = docs.sparkSession
    chosen = items.select(F.col(item_col), F.lower(item_text_col).cast("binary").alias("content")).where("content is not null")
    schema = StructType([docs.schema[id_col], StructField(item_col, items.schema[item_col].dataType), StructField("containment", DoubleType())])
    blocks = max(1, -(-chosen.count() // ITEMS_PER_SCAN))
    texts = docs.select(id_col, F.lower(text_col).cast("binary")).where(F.col(text_col).isNotNull())

    def scan_for(known) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(known.value, shingle_words)
            for batch in batches:
                found = list(index.matches(batch.column(1).to_pylist(), min_containment))
                if found:
                    rows, keys, shares = zip(*found)
                    item_type = pa.array([key for key, _ in known.value]).type
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(keys, item_type), pa.array(shares)], names=schema.names)

        return texts.mapInArrow(scan, schema)

    found = []
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64(item_col, "content"), F.lit(blocks)) == block).collect()
        found.append(scan_for(spark.sparkContext.broadcast([(row[0], bytes(row[1])) for row in part])))
    return reduce(DataFrame.unionByName, found)


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    leaks = find_items(docs, items, id_col, text_col).select(F.col(id_col).alias("id of leak")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["id of leak"], "left_anti")
