"""First-write-wins loads on natural keys.

The warehouse never updates a stored row.  An incoming batch is reduced to the
earliest row per key in arrival order, and only keys absent from the target
are appended (``INSERT ... ON CONFLICT DO NOTHING`` semantics).  Arrival order
is carried explicitly, because Spark has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Arrival order of price records: history before daily files, daily files by
# their path date, then landing time, path and position in the document.
PRICE_ARRIVAL = ["phase", "path_date", "landed_at", "doc_path", "pos"]
LINE_ARRIVAL = ["landed_at", "doc_path", "pos"]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The earliest row of each key under ``order``.

    Planned as a ``row_number() = 1`` filter, which Spark executes with a
    partial group limit before the shuffle, so repeated keys are cut down on
    the map side.  Groups are keyed by the natural key (a symbol and a date),
    so no group holds more than the copies of one candle.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_arrival_rank", F.row_number().over(w)).where("_arrival_rank = 1").drop(
        "_arrival_rank"
    )


def absent_keys(incoming: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not in ``target`` (a stored row wins)."""
    return incoming.join(target.select(*key), list(key), "left_anti")
