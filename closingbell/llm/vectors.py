"""Near-duplicate embeddings by lattice hashing on E8."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.tables import join_roots, pairs_in_groups, split_groups, stored, whole_groups

MIN_COSINE = 0.98
TABLES = 6
CELLS = 2  # the own cell and the nearest neighbouring ones
SCALE = 2.12  # usual length of a projected unit vector, in lattice units
SEED = 17
BLOCK_ROWS = 1000


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a lattice point to its neighbours."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    halves = [np.array(signs) for signs in product((0.5, -0.5), repeat=8) if sum(s < 0 for s in signs) % 2 == 0]
    return np.array(pairs + halves)


STEPS = minimal_vectors()


def nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    whole = np.rint(points)
    odd = np.flatnonzero(whole.sum(axis=1) % 2)
    worst = np.abs(points[odd] - whole[odd]).argmax(axis=1)
    whole[odd, worst] += np.where(points[odd, worst] >= whole[odd, worst], 1, -1)
    return whole


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Decode to E8: the nearer of the even points and the even points moved by one half."""
    plain, moved = nearest_even(points), nearest_even(points - 0.5) + 0.5
    nearer = ((points - plain) ** 2).sum(axis=1) <= ((points - moved) ** 2).sum(axis=1)
    return np.where(nearer[:, None], plain, moved)


def lattice_cells(vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Keys of the cells each unit vector falls into or lies next to: rows x tables x cells."""
    rng, size = np.random.default_rng(SEED), max(8, vectors.shape[1])
    keys = np.empty((len(vectors), TABLES, CELLS), dtype=np.uint64)
    for table in range(TABLES):
        basis = np.linalg.qr(rng.normal(size=(size, 8)))[0][: vectors.shape[1]]
        points = vectors @ basis * SCALE * np.sqrt(size / 8)
        home = nearest_lattice_points(points)
        near = np.argsort((home - points) @ STEPS.T, axis=1)[:, : CELLS - 1]
        cells = np.concatenate([home[:, None], home[:, None] + STEPS[near]], axis=1)
        packed = np.ascontiguousarray((2 * cells).astype(np.int8)).view(np.uint64)[:, :, 0]
        keys[:, table] = (packed ^ groups[:, None]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(table)
    return keys


def usable(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector at unit length, or None if it is null, zero or holds null or non-finite parts."""
    if not vector or None in vector:
        return None
    values = np.array(vector, dtype=np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or not largest:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def with_cells(vectors: DataFrame) -> DataFrame:
    """``node``, ``label``, ``cells`` and the packed unit vector of every usable row.

    Rows of one label with equal unit vectors also have the same key in ``same``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [usable(x) for x in batch.column(2).to_pylist()]
            labels = batch.column(1).to_numpy()
            for size in {len(x) for x in units if x is not None}:
                rows = np.array([k for k, x in enumerate(units) if x is not None and len(x) == size])
                unit = np.stack([units[k] for k in rows])
                cells = lattice_cells(unit, labels[rows].view(np.uint64) + np.uint64(size)).reshape(len(rows), -1)
                packed = [x.tobytes() for x in unit]
                same = [blake2b(x, digest_size=16, key=label.tobytes()).digest() for x, label in zip(packed, labels[rows])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows)), pa.array(labels[rows]),
                        pa.array(list(cells.view(np.int64)), pa.list_(pa.int64())), pa.array(packed, pa.binary()), pa.array(same, pa.binary()),
                    ],
                    names=["node", "label", "cells", "unit", "same"],
                )

    kind = vectors.schema["node"].dataType.simpleString()
    return vectors.mapInArrow(scan, f"node {kind}, label long, cells array<long>, unit binary, same binary")


def compared(rows: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the distinct vectors that share a cell; each stands for ``copies`` rows.

    Gives ``a``, ``b`` links that connect all close vectors of a group, and rows without ``b``
    that hold in ``links`` how many close rows the group adds to the vector ``same``.  A pair that
    shares several cells counts in the smallest one only, so no list of pairs is ever built.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, table in whole_groups(batches, ["cell", "part"]):
            cell, label, block, diagonal, copies = (table.column(name).to_numpy() for name in ("cell", "label", "block", "diagonal", "copies"))
            cells = np.concatenate([np.asarray(x) for x in table.column("cells").to_numpy()]).reshape(len(codes), TABLES, CELLS)
            units = table.column("unit").to_pylist()
            sizes = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
            padded = np.zeros((len(units), int(sizes.max()) // 8))
            for k, unit in enumerate(units):
                padded[k, : sizes[k] // 8] = np.frombuffer(unit)
            root, links = np.arange(len(codes)), np.zeros(len(codes), dtype=np.int64)
            for a, b in pairs_in_groups(codes):
                own = (diagonal[a] | (block[a] != block[b])) & (label[a] == label[b]) & (sizes[a] == sizes[b])
                a, b = a[own], b[own]
                close = np.einsum("ij,ij->i", padded[a], padded[b]) >= min_cosine
                a, b = a[close], b[close]
                shared = cells[a][:, :, :, None] == cells[b][:, :, None, :]
                first = np.where(shared, cells[a][:, :, :, None], np.iinfo(np.int64).max).min(axis=(1, 2, 3), initial=np.iinfo(np.int64).max)
                counted = first == cell[a]
                np.add.at(links, a[counted], copies[b[counted]])
                np.add.at(links, b[counted], copies[a[counted]])
                join_roots(root, a, b)
            nodes = table.column("node").combine_chunks()
            joined, linked = np.flatnonzero(root != np.arange(len(root))), np.flatnonzero(links)
            ends = pa.concat_arrays([nodes.take(pa.array(root[joined])), pa.nulls(len(linked), nodes.type)])
            counts = np.concatenate([np.zeros(len(joined), dtype=np.int64), links[linked]])
            rows = pa.array(np.concatenate([joined, linked]))
            same = table.column("same").combine_chunks().take(rows)
            yield pa.RecordBatch.from_arrays([same, nodes.take(rows), ends, pa.array(counts)], names=["same", "a", "b", "links"])

    kind = rows.schema["node"].dataType.simpleString()
    groups = split_groups(rows.withColumn("cell", F.explode(F.array_distinct("cells"))), "cell", ["same"], BLOCK_ROWS)
    return groups.mapInArrow(compare, f"same binary, a {kind}, b {kind}, links long")


def close_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine`` and name their groups.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is the row's
    own id).  Vectors that are null, zero or hold null or non-finite parts, and those without
    a label, link with nothing.  Rows that share an id share their links.

    Candidates share a cell of the E8 lattice in one of several random projections; each is then
    compared exactly, so no link lies below the limit.  With these parameters over 99 % of the
    links at a cosine of 0.98 are found; for much lower limits ``SCALE`` has to shrink.
    Equal vectors are merged first and compared once, so any number of copies costs linear work.
    """
    rows = vectors.select(F.col(id_col).alias("node"), F.xxhash64(F.col(label_col)).alias("label"), F.col(vector_col).alias("vector"))
    labelled = rows.where(F.col("node").isNotNull() & vectors[label_col].isNotNull())
    placed = stored(with_cells(labelled), "lattice-cells")
    distinct = placed.groupBy("same", "label", "cells", "unit").agg(F.min("node").alias("node"), F.count("*").alias("copies"))
    distinct = stored(distinct, "distinct-vectors")
    found = stored(compared(distinct, min_cosine), "vector-links")
    near = found.where("b is null").groupBy("same").agg(F.sum("links").alias("near"))
    linked = (
        distinct.join(near, "same", "left")
        .select("same", F.col("node").alias("first"), (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"))
        .where("links > 0")
    )
    members = stored(placed.select("node", "same").join(linked, "same"), "linked-vectors")
    counts = members.groupBy("node").agg(F.sum("links").alias("n_links"))
    copies = members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(found.where("b is not null").select("a", "b").unionByName(copies))
    component = F.coalesce("component", "node")
    return (
        rows.select("node").join(counts, "node", "left").join(groups, "node", "left")
        .select(F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("node") == component).alias("kept"))
    )
