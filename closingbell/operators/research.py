"""Research reports over the price fact: a momentum backtest and sector indexes.

Both use the adjusted close, so that splits and dividends are no price moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.returns import exact_return
from closingbell.operators.windows import SECURITY

MOMENTUM_DAYS = 180
BUCKETS = 10


def momentum_backtest(fact: DataFrame, days: int = MOMENTUM_DAYS, buckets: int = BUCKETS) -> DataFrame:
    """Rank securities each month by their trailing return and average what each group does next month.

    A security stands in a month by its last row there.  ``momentum`` is its return over ``days``
    rows, ``next_return`` that up to its last row of the following calendar month.  A month's
    securities are dealt into ``buckets`` groups of equal size by momentum, then symbol and CIK.  A
    security that stops trading stays ranked and is missing from ``followed`` only.
    """
    by_date = Window.partitionBy(*SECURITY).orderBy("trade_date")
    month = F.trunc("trade_date", "month")
    rows = fact.select(*SECURITY, month.alias("month"), "trade_date", F.col("adjusted_close").alias("price"), F.lag("adjusted_close", days).over(by_date).alias("base"))
    rows = rows.withColumn("month_after", F.lead("month").over(by_date)).where("month_after is null or month_after > month")
    follows = F.lead("month").over(by_date) == F.add_months("month", 1)
    rows = rows.withColumn("next_price", F.when(follows, F.lead("price").over(by_date)))
    returns = rows.select(*SECURITY, "month", exact_return(F.col("price"), F.col("base")).alias("momentum"), exact_return(F.col("next_price"), F.col("price")).alias("next_return"))
    ranked = returns.where("momentum is not null")
    place = F.row_number().over(Window.partitionBy("month").orderBy("momentum", *SECURITY)) - 1
    members = F.count("*").over(Window.partitionBy("month"))
    return ranked.withColumn("bucket", (F.floor(place * buckets / members) + 1).cast("int")).groupBy("month", "bucket").agg(
        F.count("*").alias("securities"), F.count("next_return").alias("followed"),
        F.avg(F.col("momentum").cast("double")).alias("avg_momentum"), F.avg(F.col("next_return").cast("double")).alias("avg_next_return"),
    )


def sector_index(fact: DataFrame, listing_periods: DataFrame) -> DataFrame:
    """Equally weighted daily return and index level (from 100) of each sector.

    ``listing_periods`` tells the sector of a security by period; before its first period the first
    one holds.  A security's first row, and one after a price of zero, have no return.  Missing
    sectors form one of their own.
    """
    by_date = Window.partitionBy(*SECURITY).orderBy("trade_date")
    before = F.lag("adjusted_close").over(by_date).cast("double")
    returns = fact.select(*SECURITY, "trade_date", (F.col("adjusted_close").cast("double") / F.nullif(before, F.lit(0.0)) - 1).alias("ret")).where("ret is not null")
    first = F.lag("valid_from").over(Window.partitionBy(*SECURITY).orderBy("valid_from")).isNull()
    periods = listing_periods.select(*SECURITY, "sector", F.when(~first, F.col("valid_from")).alias("since"), F.col("valid_to").alias("until"))
    inside = "(since is null or trade_date >= since) and (until is null or trade_date < until)"
    daily = returns.join(periods, SECURITY).where(inside).groupBy("sector", "trade_date").agg(F.count("*").alias("securities"), F.avg("ret").alias("avg_return"))
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("index_level", F.product(F.col("avg_return") + 1).over(so_far) * 100)
