"""The star schema in natural terms: securities, trade dates and price facts.

A security is a (symbol, cik) pair from the staging listings.  Facts join
staging candles to securities on the ticker alone, so a ticker with two CIKs
contributes each candle once per CIK, and a candle whose ticker is not listed
never reaches the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import date_parts
from closingbell.operators.contracts import PRICE_FIELDS
from closingbell.operators.keyed import LINE_ARRIVAL, first_per_key
from closingbell.sources.raw import path_snapshot

MEASURES = [*PRICE_FIELDS, "volume"]
SECURITY_COLUMNS = ["symbol", "cik", "name", "sector", "sub_industry", "domain"]
FACT_COLUMNS = ["symbol", "cik", "trade_date", *MEASURES]


def securities(staging_listings: DataFrame) -> DataFrame:
    """One row per (symbol, cik) with its attributes (first listing wins upstream)."""
    return staging_listings.select(*SECURITY_COLUMNS)


def trade_dates(staging_candles: DataFrame) -> DataFrame:
    """Every observed trade date with its parts (no calendar fill)."""
    d = staging_candles.select(F.col("trade_date").alias("date")).distinct()
    return d.select("date", *date_parts(F.col("date")))


def join_dimension_keys(staging_candles: DataFrame, security_keys: DataFrame) -> DataFrame:
    """Staging candles joined to every security row with the same ticker.

    ``security_keys`` holds ``symbol`` plus the security's key columns.  It is
    broadcast once its size is proven small; otherwise the join shuffles.
    """
    keys = security_keys
    return staging_candles.join(keys, "symbol", "inner")


def natural_fact(
    staging_candles: DataFrame, staging_listings: DataFrame, attributes: tuple[str, ...] = ()
) -> DataFrame:
    """The price fact in natural terms: (symbol, cik, trade_date) and measures,
    plus any security ``attributes`` (for example sector) carried by the same join."""
    keys = staging_listings.select("symbol", "cik", *attributes).dropDuplicates(["symbol", "cik"])
    return join_dimension_keys(staging_candles, keys).select(*FACT_COLUMNS, *attributes)


def unlisted_candles(staging_candles: DataFrame, staging_listings: DataFrame) -> DataFrame:
    """Per staging ticker absent from the listings: candle count and date span."""
    listed = staging_listings.select("symbol").distinct()
    return (
        staging_candles.join(listed, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("candles"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def reused_tickers(staging_listings: DataFrame) -> DataFrame:
    """Tickers carried by two or more CIKs, with the CIKs ascending and their names."""
    pairs = staging_listings.groupBy("symbol", "cik").agg(F.min("name").alias("name"))
    grouped = pairs.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("cik", "name"))).alias("pairs"),
        F.count(F.lit(1)).alias("n"),
    )
    return grouped.where("n > 1").select(
        "symbol",
        F.col("pairs.cik").alias("ciks"),
        F.col("pairs.name").alias("names"),
    )


def join_star(fact: DataFrame, security_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Facts with their security attributes and date parts, in natural terms.

    ``fact`` carries ``symbol_sk`` and ``trade_date_sk``; the dimensions carry
    ``stock_meta_sk`` and ``date_sk``.
    """
    sec = security_dim.select(
            F.col("stock_meta_sk").alias("symbol_sk"), "symbol", "cik", "name", "sector", "sub_industry"
        )
    dates = date_dim.select(
            F.col("date_sk").alias("trade_date_sk"),
            F.col("date").alias("trade_date"),
            "day",
            "month",
            "year",
            "day_of_week",
        )
    return fact.join(sec, "symbol_sk").join(dates, "trade_date_sk")


def listing_history(listings: DataFrame) -> DataFrame:
    """Each security's name, sector and industry over time.

    ``listings`` are valid listing rows with their provenance.  The first row of a security in a
    snapshot counts.  A period starts where a label changes and ends where the next one starts; a
    snapshot that leaves the security out ends nothing.
    """
    security, labels = ["symbol", "cik"], ["name", "sector", "sub_industry"]
    dated = first_per_key(listings.withColumn("valid_from", path_snapshot()), [*security, "valid_from"], LINE_ARRIVAL)
    by_date = Window.partitionBy(*security).orderBy("valid_from")
    now = F.struct(*labels)
    changes = dated.withColumn("starts", ~now.eqNullSafe(F.lag(now).over(by_date))).where("starts")
    return changes.select(*security, *labels, "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"))
