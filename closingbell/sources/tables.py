"""Reading the landed input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ["doc_path", "landed_at", "pos", "envelope", "record"]

INPUT_TABLES = (
    "quote_lines",
    "listing_lines",
    "universe_lists",
    "constituent_pages",
    "fetch_replies",
    "vendor_answers",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a landed price document (history or daily)."""
    return read_table(spark, folder, "quote_lines").select(*LINE_COLUMNS)


def listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of a landed company listing document."""
    return read_table(spark, folder, "listing_lines").select(*LINE_COLUMNS)


def universe_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One row per saved universe file."""
    return read_table(spark, folder, "universe_lists")


def constituent_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched constituent web page."""
    return read_table(spark, folder, "constituent_pages")


def fetch_replies(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vendor reply that has not been landed yet."""
    return read_table(spark, folder, "fetch_replies")


def vendor_answers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recorded answer of the vendor to a history or daily request."""
    return read_table(spark, folder, "vendor_answers")
