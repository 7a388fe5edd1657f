"""Referential and key checks over the written warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def check_foreign_keys(fact: DataFrame, mart: DataFrame, security_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Child rows whose security or date key has no parent row; empty for a consistent build."""
    sec = security_dim.select(F.col("stock_meta_sk").alias("_k"))
    dates = date_dim.select(F.col("date_sk").alias("_k"))

    def orphans(child: DataFrame, table: str, child_key: str, fk: str, parent: DataFrame) -> DataFrame:
        return child.join(parent, child[fk] == parent["_k"], "left_anti").select(
            F.lit(table).alias("child_table"), F.col(child_key).alias("child_key"), F.lit(fk).alias("missing")
        )

    return (
        orphans(fact, "curated.fact_stock_prices", "stock_price_sk", "symbol_sk", sec)
        .unionByName(orphans(fact, "curated.fact_stock_prices", "stock_price_sk", "trade_date_sk", dates))
        .unionByName(orphans(mart, "mart.stock_perf_current", "stock_perf_sk", "stock_meta_sk", sec))
    )


def surrogate_keys(wh) -> DataFrame:
    """Every dimension, fact and mart row with its natural key (values joined
    by ``|``, dates ISO) and its surrogate key."""
    sec = wh.read("curated.dim_stock_meta")
    dates = wh.read("curated.dim_trade_date")
    fact = wh.read("curated.fact_stock_prices")
    mart = wh.read("mart.stock_perf_current")
    def iso(c):
        return F.date_format(c, "yyyy-MM-dd")

    sec_rows = sec.select(
        F.lit("curated.dim_stock_meta").alias("table_name"),
        F.concat_ws("|", "symbol", F.col("cik").cast("string")).alias("natural_key"),
        F.col("stock_meta_sk").alias("sk"),
    )
    date_rows = dates.select(
        F.lit("curated.dim_trade_date").alias("table_name"), iso(F.col("date")).alias("natural_key"), F.col("date_sk").alias("sk")
    )
    fact_rows = (
        fact.join(sec.select(F.col("stock_meta_sk").alias("symbol_sk"), "symbol", "cik"), "symbol_sk")
        .join(dates.select(F.col("date_sk").alias("trade_date_sk"), "date"), "trade_date_sk")
        .select(
            F.lit("curated.fact_stock_prices").alias("table_name"),
            F.concat_ws("|", "symbol", F.col("cik").cast("string"), iso(F.col("date"))).alias("natural_key"),
            F.col("stock_price_sk").alias("sk"),
        )
    )
    mart_rows = mart.select(
        F.lit("mart.stock_perf_current").alias("table_name"),
        F.concat_ws("|", "symbol", F.col("cik").cast("string"), iso(F.col("as_of_date"))).alias("natural_key"),
        F.col("stock_perf_sk").alias("sk"),
    )
    return sec_rows.unionByName(date_rows).unionByName(fact_rows).unionByName(mart_rows)


def outside(price: str) -> F.Column:
    return (F.col(price) < F.col("low")) | (F.col(price) > F.col("high"))


def price_range_anomalies(candles: DataFrame) -> DataFrame:
    """Candles with a high below their low, or an open or close outside the two.

    A price equal to the low or high is inside; when the high is below the low, all flags are true.
    """
    flags = {
        "high_below_low": F.col("high") < F.col("low"),
        "open_outside": (F.col("high") < F.col("low")) | outside("open"),
        "close_outside": (F.col("high") < F.col("low")) | outside("close"),
    }
    flagged = candles.select("symbol", "trade_date", "open", "high", "low", "close", *[flag.alias(name) for name, flag in flags.items()])
    return flagged.where("high_below_low or open_outside or close_outside")


def quality_by_day(staged: DataFrame, listings: DataFrame, marks: DataFrame) -> DataFrame:
    """How complete, plausible and current the staged candles of each trading day are.

    ``staged`` has each candle with ``phase`` and ``path_date`` of its load and whether it is
    ``outdated``; ``marks`` has the fact's latest date before each ``path_date``.  ``expected`` counts
    the symbols whose first and newest candle lie around the day.  A candle is ``late`` if it was
    listed and yet did not reach the fact, because it was not past the mark.
    """
    listed = listings.select("symbol").distinct().withColumn("listed", F.lit(True))
    joined = staged.join(listed, "symbol", "left").join(F.broadcast(marks), "path_date", "left")
    past = F.coalesce(F.col("trade_date") > F.col("mark"), F.lit(False))
    candles = joined.groupBy("trade_date").agg(
        F.count("*").alias("candles"),
        F.count_if((F.col("high") < F.col("low")) | outside("open") | outside("close")).alias("out_of_range"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.count_if("outdated").alias("outdated"),
        F.count_if(F.col("listed").isNull()).alias("unlisted"),
        F.count_if((F.col("phase") == 1) & F.col("listed").isNotNull() & ~past).alias("late"),
    )
    # The windows hold one row for each trading day.
    spans = staged.groupBy("symbol").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("newest"))
    ends = spans.select(F.explode(F.array(F.struct(F.col("first").alias("trade_date"), F.lit(1).alias("begin"), F.lit(0).alias("end")), F.struct(F.col("newest").alias("trade_date"), F.lit(0).alias("begin"), F.lit(1).alias("end")))).alias("e")).select("e.*")
    ends = ends.groupBy("trade_date").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
    days = Window.orderBy("trade_date")
    begun = F.sum(F.coalesce("begin", F.lit(0))).over(days.rowsBetween(Window.unboundedPreceding, 0))
    ended = F.coalesce(F.sum(F.coalesce("end", F.lit(0))).over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = candles.join(ends, "trade_date", "left").withColumn("expected", begun - ended)
    return counted.select("trade_date", "candles", "expected", (F.col("expected") - F.col("candles")).alias("missing"), "out_of_range", "zero_volume", "outdated", "unlisted", "late")
