"""Hard negatives for contrastive training: close vectors of other labels, searched through an R-tree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
CLOSEST_PERCENT, FARTHEST_PERCENT = 95, 50
PARTS, PART_ROWS = 32, 1 << 16  # at least so many parts, and about so many rows in each
LEAF_ROWS = 64
TILED = 3  # coordinates that the rows of a label are tiled by
QUERIES = 256  # anchors searched side by side
NOTHING = -(1 << 62)
ANCHOR = (1 << 31) - 1  # leaf number of the anchors, which come after all leaves of a part
PACKED = "part long, leaf int, id long, label long, vector binary"


def whole_numbers(vector: list[float | None] | None, scale: int) -> bytes | None:
    """The components times ``scale``, rounded down, or None if the vector or a part of it is null or not finite."""
    if not vector or None in vector:
        return None
    values = np.array(vector, dtype=np.float64)
    return np.floor(values * scale).tobytes() if np.isfinite(values).all() else None


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([whole_numbers(x, scale) for x in batch.column(2).to_pylist()], pa.binary())
            first = pa.array([None if x is None else np.frombuffer(x[:8])[0] for x in packed.to_pylist()], pa.float64())
            table = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), first, packed], names=["id", "label", "first", "vector"])
            yield table.filter(packed.is_valid())

    rows = vectors.mapInArrow(scan, "id long, label long, first double, vector binary")
    return rows.groupBy("id").agg(F.min(F.struct("label", "first", "vector")).alias("row")).select("id", "row.*")


def tiles(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Sort-tile-recursive packing: rows in leaves of at most ``LEAF_ROWS`` that lie close together."""
    axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:TILED]

    def cut(rows: np.ndarray, left: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // LEAF_ROWS)
        if leaves == 1:
            yield rows
            return
        rows = rows[np.argsort(vectors[rows, axes[len(axes) - left]], kind="stable")]
        slabs = leaves if left == 1 else int(np.ceil(leaves ** (1 / left)))
        step = -(-leaves // slabs) * LEAF_ROWS
        for start in range(0, len(rows), step):
            yield from cut(rows[start : start + step], max(left - 1, 1))

    return cut(np.arange(len(vectors)), len(axes))


def packed_parts(rows: DataFrame, parts: int) -> DataFrame:
    """All rows in parts by label and first component, and in each part packed into leaves of one label."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("id", pa.int64()), ("label", pa.int64()), ("vector", pa.binary())]))
        if not table.num_rows:
            return
        labels, packed = table.column("label").to_numpy(), table.column("vector").to_pylist()
        sizes, leaf = np.array([len(x) // 8 for x in packed]), 0
        for size, label in np.unique(np.stack([sizes, labels]), axis=1).T:
            rows = np.flatnonzero((sizes == size) & (labels == label))
            for tile in tiles(np.stack([np.frombuffer(packed[k]) for k in rows])):
                part = (TaskContext.get().partitionId() << 32) + int(size)
                found = table.take(pa.array(rows[tile])).combine_chunks().to_batches()[0]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(tile), part)), pa.array(np.full(len(tile), leaf, np.int32)), *found.columns], names=["part", "leaf", "id", "label", "vector"])
                leaf += 1

    # The id splits even a third of all rows that are equal.
    return rows.repartitionByRange(parts, "label", "first", "id").select("id", "label", "vector").mapInArrow(pack, PACKED)


class Boxes:
    """The leaves of one part with their minimum bounding boxes."""

    def __init__(self, table: pa.Table):
        self.ids, labels, leaf = (table.column(name).to_numpy() for name in ("id", "label", "leaf"))
        self.vectors = np.stack([np.frombuffer(x) for x in table.column("vector").to_pylist()])
        self.starts = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
        self.stops = np.append(self.starts[1:], len(leaf))
        self.low, self.high = np.minimum.reduceat(self.vectors, self.starts), np.maximum.reduceat(self.vectors, self.starts)
        self.labels = labels[self.starts]

    def search(self, ids, labels, queries, low, high, same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``k`` rows, by score and then id, of each query in each of its score windows.

        Only rows of the query's own label count, or only those of others.  A box gives an interval
        for the products with its rows.  Each query takes its boxes by their upper ends and stops at
        the first that lies below all its windows or below the k-th score found in each.
        """
        above, below = np.maximum(queries, 0), np.minimum(queries, 0)
        upper = above @ self.high.T + below @ self.low.T
        lower = above @ self.low.T + below @ self.high.T
        upper[(self.labels == labels[:, None]) != same] = -np.inf
        order = np.argsort(-upper, axis=1, kind="stable")
        scores = np.full((*low.shape, k), NOTHING)
        found = np.zeros((*low.shape, k), dtype=np.int64)
        going = np.arange(len(queries))
        for step in range(len(self.labels)):
            box = order[going, step]
            needed = np.maximum(low[going], scores[going, :, -1])
            alive = (upper[going, box][:, None] >= needed).any(axis=1) & np.isfinite(upper[going, box])
            going, box, needed = going[alive], box[alive], needed[alive]
            if not len(going):
                break
            inside = ((upper[going, box][:, None] >= needed) & (lower[going, box][:, None] <= high[going])).any(axis=1)
            row, box = going[inside], box[inside]
            places = self.starts[box][:, None] + np.arange(LEAF_ROWS)
            real = places < self.stops[box][:, None]
            places = np.where(real, places, 0)
            products = np.matmul(self.vectors[places], queries[row][:, :, None])[:, :, 0].astype(np.int64)
            real &= self.ids[places] != ids[row][:, None]
            fits = real[:, None] & (products[:, None] >= needed[inside][:, :, None]) & (products[:, None] <= high[row][:, :, None])
            at, window = np.nonzero(fits.any(axis=2))
            new = np.where(fits[at, window], products[at], NOTHING)
            all_scores = np.concatenate([scores[row[at], window], new], axis=1)
            all_ids = np.concatenate([found[row[at], window], self.ids[places[at]]], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[row[at], window] = np.take_along_axis(all_scores, best, axis=1)
            found[row[at], window] = np.take_along_axis(all_ids, best, axis=1)
        return scores, found


def searched(packed: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """For each anchor and each of its ``targets``, the first ``k`` rows of every part.

    Anchors have ``id``, ``label``, ``vector`` and ``targets`` (positive scores; one null without any).
    They go to every part of their vector length; a part is held once, and anchors stream past it.
    """
    length = F.col("part").bitwiseAND((1 << 32) - 1)
    parts = packed.select("part").distinct().groupBy(length.alias("length")).agg(F.collect_list("part").alias("parts"))
    spread = anchors.withColumn("length", F.floor(F.length("vector") / 8)).join(parts, "length").select(
        F.explode("parts").alias("part"), F.lit(ANCHOR).alias("leaf"), "id", "label", "vector", "targets"
    )
    rows = packed.withColumn("targets", F.lit(None).cast("array<long>")).unionByName(spread)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, boxes = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + (batch.column(1).to_numpy() == ANCHOR)
            cuts = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                piece = batch.slice(start, stop - start)
                if keys[start] % 2 == 0:
                    held = held if part == keys[start] else []
                    held.append(piece)
                    part, boxes = keys[start], None
                    continue
                boxes = boxes or Boxes(pa.Table.from_batches(held))
                for at in range(0, len(piece), QUERIES):
                    yield best_rows(boxes, piece.slice(at, QUERIES), same, k)

    sorted_rows = rows.repartition("part").sortWithinPartitions("part", "leaf")
    return sorted_rows.mapInArrow(search, "anchor long, target int, id long, score long")


def best_rows(boxes: Boxes, anchors: pa.RecordBatch, same: bool, k: int) -> pa.RecordBatch:
    ids, labels = (anchors.column(name).to_numpy() for name in ("id", "label"))
    queries = np.stack([np.frombuffer(x) for x in anchors.column("vector").to_pylist()])
    targets = anchors.column("targets").to_pylist()
    low = np.full((len(ids), max(map(len, targets))), -NOTHING)
    high = np.full_like(low, NOTHING)
    for row, scores in enumerate(targets):
        for place, score in enumerate(scores):
            low[row, place] = NOTHING + 1 if score is None else -(-FARTHEST_PERCENT * score // 100)
            high[row, place] = -NOTHING if score is None else CLOSEST_PERCENT * score // 100
    scores, found = boxes.search(ids, labels, queries, low, high, same, k)
    row, target, place = np.nonzero(scores > NOTHING)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[row]), pa.array(target.astype(np.int32)), pa.array(found[row, target, place]), pa.array(scores[row, target, place])],
        names=["anchor", "target", "id", "score"],
    )


def ranked(rows: DataFrame, limit: int) -> DataFrame:
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def hard_negatives(vectors: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """Up to three hard negatives for each anchor and each of its positives.

    A row's score is its inner product with the anchor, over components times ``scale`` and rounded
    down.  Higher scores come first, then smaller ids.  The positives of an anchor (a row for which
    ``anchor`` holds) are its first five other rows of the same label.  The negatives are the first
    rows of other labels that score 50 to 95 % of the positive's score.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or a vector, and vectors with null or non-finite parts, take no part.
    Of rows that share an id one counts.  Vectors of different lengths have no score.  Scores must
    stay below 2**53, where doubles are exact.
    """
    given = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = stored(usable(given.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"), F.col(vector_col).alias("vector")), scale), "whole-vectors")
    parts = max(PARTS, -(-known.count() // PART_ROWS))
    packed = stored(packed_parts(known, parts), "packed-vectors")
    wanted = given.where(anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    anchors = known.join(wanted, "id", "left_semi").select("id", "label", "vector")
    close = searched(packed, anchors.withColumn("targets", F.array(F.lit(None).cast("long"))), True, POSITIVES)
    positives = stored(ranked(close, POSITIVES).select("anchor", (F.col("rank") - 1).alias("target"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    targets = positives.groupBy(F.col("anchor").alias("id")).agg(F.sort_array(F.collect_list(F.struct("target", "positive_score")))["positive_score"].alias("targets"))
    found = ranked(searched(packed, anchors.join(targets, "id"), False, NEGATIVES), NEGATIVES)
    return found.join(positives, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
