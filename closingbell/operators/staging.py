"""Validated candidates and first-wins staging tables, as DataFrames.

A *candidate* is one stored raw line after its contract: typed values or a
reject reason, plus the provenance that orders arrivals.  Staging keeps the
first valid candidate per natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.contracts import (
    CANDLE_COLUMNS,
    DAILY,
    HISTORY,
    LISTING_COLUMNS,
    validate_candles,
    validate_listings,
)
from closingbell.operators.keyed import LINE_ARRIVAL, PRICE_ARRIVAL, first_per_key
from closingbell.sources.raw import (
    CURRENT_SUFFIX,
    path_date,
    scan_raw_daily,
    scan_raw_history,
    scan_raw_listing,
    universe_members,
)

CANDLE_KEY = ["symbol", "trade_date"]
LISTING_KEY = ["symbol", "cik"]
NOT_IN_UNIVERSE = "not_in_universe"


PROVENANCE = ["doc_path", "pos", "reject_reason", "landed_at", "record", "phase", "path_date"]


def history_candidates(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """Every line of every stored history document, validated.

    Lines of documents whose path ticker is not in the latest list of their
    universe are rejected as ``not_in_universe``.  Membership is a left join
    with the (broadcast, bounded) member list, so the lines are read once.
    """
    docs = scan_raw_history(quote_lines).withColumn(
        "_universe", F.concat(F.col("path_domain"), F.lit(CURRENT_SUFFIX))
    )
    members = universe_members(universe_lists).select(
            F.col("domain").alias("_universe"), F.col("symbol").alias("path_symbol"), F.lit(True).alias("_member")
        )
    flagged = docs.join(members, ["_universe", "path_symbol"], "left")
    validated = validate_candles(flagged, HISTORY, carry=("_member",))
    outside = F.col("_member").isNull()
    return validated.select(
        *[F.when(~outside, F.col(c)).alias(c) for c in CANDLE_COLUMNS],
        "doc_path",
        "pos",
        F.when(outside, F.lit(NOT_IN_UNIVERSE)).otherwise(F.col("reject_reason")).alias("reject_reason"),
        "landed_at",
        "record",
    ).withColumns({"phase": F.lit(0), "path_date": F.lit(None).cast("date")})


def daily_candidates(quote_lines: DataFrame, business_date=None) -> DataFrame:
    """Every line of the stored daily documents (of one business date, if given), validated."""
    docs = scan_raw_daily(quote_lines, business_date)
    validated = validate_candles(docs.drop("path_domain", "path_date"), DAILY)
    return validated.withColumns({"phase": F.lit(1), "path_date": path_date()})


def listing_candidates(listing_lines: DataFrame, snapshot_date=None) -> DataFrame:
    """Every line of the stored listing documents, validated."""
    return validate_listings(scan_raw_listing(listing_lines, snapshot_date).drop("path_domain"))


def valid(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reject_reason").isNull())


def rejected(candidates: DataFrame) -> DataFrame:
    return candidates.where(F.col("reject_reason").isNotNull())


def first_candles(candidates: DataFrame) -> DataFrame:
    """The first valid candle per (symbol, trade_date) in arrival order, with
    the provenance of the winning line."""
    return first_per_key(valid(candidates), CANDLE_KEY, PRICE_ARRIVAL)


def first_listings(candidates: DataFrame) -> DataFrame:
    """The first valid listing per (symbol, cik) in arrival order."""
    return first_per_key(valid(candidates), LISTING_KEY, LINE_ARRIVAL)


def staging_candles(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """The staging candle table after the history backfill and every daily
    file in ascending path date: one first-wins pass over all arrivals."""
    candidates = history_candidates(quote_lines, universe_lists).unionByName(
        daily_candidates(quote_lines)
    )
    return first_candles(candidates).select(*CANDLE_COLUMNS)


def staging_listings(listing_lines: DataFrame) -> DataFrame:
    """The staging listing table after every stored listing snapshot."""
    return first_listings(listing_candidates(listing_lines)).select(*LISTING_COLUMNS)
