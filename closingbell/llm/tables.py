"""Shared steps of the corpus jobs: stored cuts, bounded groups and Arrow batches of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.session import fresh_root

WRITTEN: dict[str, str] = {}  # folders that this process wrote, by their unique names


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only a re-read, not the work behind ``df``.
    """
    path = fresh_root(df.sparkSession, label)
    WRITTEN[path.rsplit("/", 1)[-1]] = path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` wrote in this process and nothing reads any more.

    Tables from anywhere else are left alone.
    """
    for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & WRITTEN.keys():
        path = spark._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(name))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def split_groups(rows: DataFrame, key: str, unit: list[str], limit: int) -> DataFrame:
    """Deal groups of equal ``key`` into parts of about ``2 * limit`` rows at most.

    Drops groups of one row.  A group larger than ``limit`` is cut into blocks by a hash of the
    columns ``unit``, and each two blocks, or a block alone, form a part; so any two rows of a
    group meet.  Adds ``part``, ``block`` and ``diagonal``, which tells parts of a single block.
    Rows come back clustered and sorted by ``(key, part)``, ready for :func:`whole_groups`.
    """
    sizes = (
        rows.groupBy(key)
        .agg(F.count("*").alias("group_rows"))
        .where("group_rows > 1")
        .select(key, F.ceil(F.col("group_rows") / limit).alias("blocks"))
    )
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (
        rows.join(sizes, key)
        .withColumn("block", F.pmod(F.xxhash64(*unit), F.col("blocks")))
        .withColumn("other", F.explode(others))
        .withColumns({"part": low * F.col("blocks") + high, "diagonal": low == high})
        .drop("blocks", "other")
        .repartition(key, "part")
        .sortWithinPartitions(key, "part")
    )


def group_codes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Number the runs of equal keys of a sorted table, from 0."""
    changed = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.cumsum(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Regroup sorted batches so that each table holds whole groups; yields group numbers and table."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        if not held.num_rows:
            continue
        codes = group_codes(held, keys)
        cut = int(np.searchsorted(codes, codes[-1]))
        if cut:
            yield codes[:cut], held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield group_codes(held, keys), held


def pairs_in_groups(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All row pairs of each group, as index arrays: neighbours first, then rows two apart, and so on."""
    first, step = np.arange(len(codes)), 1
    while True:
        first = first[first + step < len(codes)]
        first = first[codes[first] == codes[first + step]]
        if not len(first):
            return
        yield first, first + step
        step += 1


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of the linked rows ``a`` and ``b`` in ``root``; each root is its tree's smallest row."""
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up
