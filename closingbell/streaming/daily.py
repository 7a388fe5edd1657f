"""Stream daily price documents into staging and the incremental fact.

A stream follows either raw storage itself (:func:`stream_documents`, one JSON document a file) or a
folder that receives the documents' lines as Parquet files (:func:`stream_daily`).  Its checkpoint
picks up each new file once.  A micro-batch takes all files that wait and loads their business
dates in ascending order (see :func:`closingbell.plans.days.load_days`).

Three small tables lie beside the stream's own checkpoint.  ``marks`` keeps the mark each batch began
with and ``batches`` its new candles: a batch that stopped anywhere, even within a write, goes on
from there.  ``landings`` keeps when each document first landed: only that landing counts, in
whichever batch a later copy arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import DAILY_ROOT
from closingbell.plans import loads
from closingbell.plans.days import load_days
from closingbell.plans.warehouse import Warehouse
from closingbell.session import prepare_session
from closingbell.sources.documents import folder_exists, lines_of_documents

DOCUMENT_SCHEMA = "value string, domain string, date string"
LINE_SCHEMA = "doc_path string, landed_at timestamp, pos int, envelope string, record string"


def kept_rows(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(folder) if folder_exists(spark, folder) else spark.createDataFrame([], schema)


def mark_of_batch(wh: Warehouse, batch_id: int, checkpoint: str) -> dt.date | None:
    """The high-water mark the batch first began with; kept on the first attempt."""
    folder, schema = f"{checkpoint}/marks", "batch_id bigint, mark date"
    kept = kept_rows(wh.spark, folder, schema).where(F.col("batch_id") == batch_id).agg(F.min("mark")).first()[0]
    if kept is not None:
        return kept
    mark = loads.high_water_mark(wh)
    wh.spark.createDataFrame([(batch_id, mark)], schema).write.mode("append").parquet(folder)
    return mark


def first_landings(lines: DataFrame, checkpoint: str) -> DataFrame:
    """Lines of documents that no earlier landing was streamed of; notes the new documents.

    A document whose lines arrive in several batches has one landing time, so all of them count.
    """
    spark, folder, schema = lines.sparkSession, f"{checkpoint}/landings", "doc_path string, first_landed timestamp"
    known = kept_rows(spark, folder, schema)
    arrived = lines.groupBy("doc_path").agg(F.min("landed_at").alias("first_landed"))
    arrived.join(known, "doc_path", "left_anti").hint("rebalance").write.mode("append").parquet(folder)
    first = kept_rows(spark, folder, schema).groupBy("doc_path").agg(F.min("first_landed").alias("first_landed"))
    return lines.join(first, "doc_path").where("landed_at <= first_landed").select(lines.columns)


def process_daily_batch(wh: Warehouse, lines: DataFrame, batch_id: int, run_ts, checkpoint: str) -> None:
    """Stage one micro-batch of daily lines and add its facts, by ascending business date."""
    mark = mark_of_batch(wh, batch_id, checkpoint)
    load_days(wh, first_landings(lines, checkpoint), run_ts, folder=f"{checkpoint}/batches/{batch_id}", mark=mark)


def run_stream(stream: DataFrame, checkpoint: str, process) -> None:
    """Process everything that waits and stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_daily(spark: SparkSession, landing: str, warehouse_root: str, checkpoint: str, run_ts) -> None:
    """Load every file of daily lines that has landed since the last run."""
    wh = Warehouse(prepare_session(spark), warehouse_root)
    stream = spark.readStream.schema(LINE_SCHEMA).parquet(landing)
    run_stream(stream, checkpoint, lambda lines, batch_id: process_daily_batch(wh, lines, batch_id, run_ts, checkpoint))


def stream_documents(wh: Warehouse, raw_root: str, checkpoint: str, run_ts) -> None:
    """Load every daily document that was stored below ``raw_root`` since the last run.

    The documents are read as they lie in storage, each file as one text with its universe and date
    from the path.
    """
    if not folder_exists(wh.spark, f"{raw_root}/{DAILY_ROOT}"):
        return
    stream = wh.spark.readStream.schema(DOCUMENT_SCHEMA).option("wholetext", "true").text(f"{raw_root}/{DAILY_ROOT}")

    def process(docs: DataFrame, batch_id: int) -> None:
        process_daily_batch(wh, lines_of_documents(docs, raw_root, "daily"), batch_id, run_ts, checkpoint)

    run_stream(stream, checkpoint, process)
