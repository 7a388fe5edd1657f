"""Runs that change stored rows in several steps and can be taken up again where they stopped.

Each run has a numbered folder under the warehouse root.  A step first writes its result there; only a
finished table is used.  Started again, a run finds what it finished and repeats the rest, so a stop
at any point leads to the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closingbell.session import fresh_root

CORRECTIONS, ADMISSIONS, RECHECKS = "corrections", "admissions", "rechecks"


def finished(spark: SparkSession, folder: str) -> list[str]:
    """The tables below ``folder`` whose write was completed, told by Spark's ``_SUCCESS`` file."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def kept(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier attempt completed below ``folder``, or else the one made and written now."""
    if not finished(spark, folder):
        make().write.parquet(f"{folder}/{fresh_root(spark, 'table').rsplit('/', 1)[-1]}")
    return spark.read.parquet(finished(spark, folder)[0])


def closed_runs(wh, kind: str) -> int:
    return len(finished(wh.spark, f"{wh.root}/ops/{kind}/*/done"))


def open_run(wh, kind: str) -> tuple[int, str]:
    """The number and folder of the run to go on with: the one that stopped, or a new one."""
    number = closed_runs(wh, kind) + 1
    return number, f"{wh.root}/ops/{kind}/{number}"


def close_run(wh, folder: str) -> None:
    kept(wh.spark, f"{folder}/done", lambda: wh.spark.range(1))
