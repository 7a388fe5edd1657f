"""Copying warehouse rows into a relational database for BI tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sink_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str] | None = None,
) -> int:
    """Insert the rows of ``rows`` whose key the database table does not hold.

    Existing keys are read back through Spark's JDBC source (only the key
    columns), the new rows are appended in batches, and the number inserted is
    returned.  A second run inserts nothing.  A missing table is created by
    the first append.
    """
    props = dict(properties or {})
    try:
        existing = spark.read.jdbc(url, f"(SELECT {', '.join(key)} FROM {table}) keys", properties=props)
        fresh = rows.join(existing, list(key), "left_anti")
    except Exception:
        fresh = rows
    fresh = fresh.cache()
    try:
        n = fresh.count()
        if n:
            fresh.write.jdbc(url, table, mode="append", properties=props)
        return n
    finally:
        fresh.unpersist()
