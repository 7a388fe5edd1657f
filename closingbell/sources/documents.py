"""Documents in raw storage, read back as the lines that the staging loads take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import DAILY_ROOT, HISTORY_ROOT, LISTING_ROOT, daily_path, history_path, listing_path

LINE_SCHEMA = "doc_path string, landed_at timestamp, pos int, envelope string, record string"
DATA_KEY = ',"data":'
LANDING_TIMES = "landing_times"

# By kind of document: its folder, the second part of its key, and its path.
KINDS = {
    "history": (HISTORY_ROOT, "symbol", lambda: history_path(F.col("domain"), F.col("symbol"))),
    "daily": (DAILY_ROOT, "date", lambda: daily_path(F.col("domain"), F.to_date("date"))),
    "listing": (LISTING_ROOT, "date", lambda: listing_path(F.col("domain"), F.to_date("date"))),
}


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def stored_texts(spark: SparkSession, folder: str, part: str) -> DataFrame:
    """Every file below ``folder`` as one ``value``, with ``domain`` and ``part`` from its path as text."""
    schema = f"value string, domain string, {part} string"
    # A folder that no document was written to yet has no parts to read.
    if not folder_exists(spark, folder) or part not in spark.read.text(folder).columns:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).text(folder, wholetext=True)


def lines_of_documents(docs: DataFrame, raw_root: str, kind: str) -> DataFrame:
    """The records of documents given as ``value``, ``domain`` and the second part of their key.

    A document's keys before ``data`` are its envelope.  Records keep their keys, nulls and
    numbers.  ``landed_at`` is when the reply or page behind the document was received.
    """
    path = KINDS[kind][2]
    elements = F.try_variant_get(F.try_parse_json("value"), "$.data", "array<variant>")
    lines = docs.select(
        path().alias("doc_path"), F.concat(F.substring_index("value", DATA_KEY, 1), F.lit("}")).alias("envelope"),
        F.posexplode(elements).alias("pos", "element"),
    )
    times = docs.sparkSession.read.schema("doc_path string, landed_at timestamp").parquet(f"{raw_root}/{LANDING_TIMES}")
    landed = times.groupBy("doc_path").agg(F.max("landed_at").alias("landed_at"))
    return lines.join(landed, "doc_path").select("doc_path", "landed_at", "pos", "envelope", F.to_json("element").alias("record"))


def document_lines(spark: SparkSession, raw_root: str, kind: str, date: str | None = None) -> DataFrame:
    """The records of all stored documents of one kind, or of one ``date`` (ISO text) only."""
    folder, part, _ = KINDS[kind]
    if not folder_exists(spark, f"{raw_root}/{LANDING_TIMES}"):
        return spark.createDataFrame([], LINE_SCHEMA)
    docs = stored_texts(spark, f"{raw_root}/{folder}", part)
    return lines_of_documents(docs if date is None else docs.where(F.col(part) == date), raw_root, kind)


def saved_universes(spark: SparkSession, config_root: str) -> DataFrame:
    """The ticker lists saved under ``config_root``, one row per file."""
    files = stored_texts(spark, f"{config_root}/config/domains", "file")
    saved = F.from_json("value", "date string, symbols array<string>")
    path = F.concat(F.lit("config/domains/"), "domain", F.lit("/"), "file", F.lit(".json"))
    return files.select(path.alias("file_path"), "domain", saved["date"].alias("list_date"), saved["symbols"].alias("symbols"))
