"""Per-security time-series windows over the price fact.

Every window is partitioned by the security (symbol, cik) and ordered by
trade date.  The fact's grain is one row per security and date, so a window
partition holds at most one row per trading day of that security's history
(about 250 a year), whatever the size of the table.  All offsets count rows:
missing days are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.returns import exact_return

SECURITY = ["symbol", "cik"]
DEFAULT_HORIZONS = (30, 60, 90, 180)


def _by_date(key: Sequence[str] = SECURITY):
    return Window.partitionBy(*key).orderBy("trade_date")


def lag_close(fact: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS, price: str = "close") -> DataFrame:
    """Each fact row with the price ``n`` rows earlier for every horizon ``n``."""
    w = _by_date()
    return fact.select(
        *SECURITY,
        "trade_date",
        F.col(price).alias("close"),
        *[F.lag(price, n).over(w).alias(f"close_{n}") for n in horizons],
    )


def recency_rank(fact: DataFrame) -> DataFrame:
    """Each fact row numbered from the security's newest date (1) backwards."""
    w = Window.partitionBy(*SECURITY).orderBy(F.col("trade_date").desc())
    return fact.select(*SECURITY, "trade_date", F.row_number().over(w).alias("rn"))


def _priced(fact: DataFrame, horizons: Sequence[int], price: str, load: str | None = None) -> DataFrame:
    """Bases for every horizon plus a newest-row flag, from one ascending sort.
    With ``load``, the newest row of each load of a security is flagged.

    ``lead(trade_date) IS NULL`` marks the newest row, so no second,
    descending window is needed.
    """
    w = _by_date()
    newest = F.lead("trade_date", 1).over(w).isNull()
    if load:
        newest = newest | (F.lead(load, 1).over(w) != F.col(load))
    return fact.select(
        "*",
        *[F.lag(price, n).over(w).alias(f"_base_{n}") for n in horizons],
        newest.alias("_newest"),
    )


def latest_per_security(fact: DataFrame, min_lag: int = 30) -> DataFrame:
    """Each security's newest row, kept when a close ``min_lag`` rows earlier exists."""
    p = _priced(fact, [min_lag], "close")
    return p.where(F.col("_newest") & F.col(f"_base_{min_lag}").isNotNull()).select(
        *SECURITY, F.col("trade_date").alias("as_of_date"), "close"
    )


def performance_history(
    fact: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS, price: str = "close"
) -> DataFrame:
    """Trailing returns on every date that has at least ``min(horizons)`` earlier rows."""
    p = _priced(fact, horizons, price)
    first = min(horizons)
    return p.where(F.col(f"_base_{first}").isNotNull()).select(
        *SECURITY,
        "trade_date",
        F.col(price).alias("close"),
        *[exact_return(F.col(price), F.col(f"_base_{n}")).alias(f"perf_{n}td") for n in horizons],
    )


def snapshot_candidates(
    fact: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS, price: str = "close", load: str | None = None
) -> DataFrame:
    """Per security, the newest row with a base for the smallest horizon, its
    returns, and ``invalid_return`` when a base is zero or a return does not
    fit decimal(10,6).  Extra columns of ``fact`` are carried through.

    ``load`` names a column that tells which load added a row.  If each load added later
    dates only, this gives the snapshots that were taken after every load."""
    p = _priced(fact, horizons, price, load)
    first = min(horizons)
    newest = p.where(F.col("_newest") & F.col(f"_base_{first}").isNotNull())
    perf = {f"perf_{n}td": exact_return(F.col(price), F.col(f"_base_{n}")) for n in horizons}
    invalid = F.lit(False)
    for n in horizons:
        base = F.col(f"_base_{n}")
        invalid = invalid | (base.isNotNull() & F.col(f"perf_{n}td").isNull())
    with_perf = newest.withColumns(perf)
    return with_perf.withColumns(
        {"latest_close": F.col(price), "as_of_date": F.col("trade_date"), "invalid_return": invalid}
    ).drop(*[f"_base_{n}" for n in horizons], "_newest")


def simple_returns(fact: DataFrame, price: str = "close") -> DataFrame:
    """Return of each row against the security's previous row, rounded once to
    6 places; null when the previous price is zero or the return is too large."""
    w = _by_date()
    prev = F.lag(price, 1).over(w)
    with_prev = fact.select(*SECURITY, "trade_date", F.col(price).alias("_p"), prev.alias("_prev"))
    return with_prev.where(F.col("_prev").isNotNull()).select(
        *SECURITY, "trade_date", exact_return(F.col("_p"), F.col("_prev")).alias("ret")
    )


def stale_securities(fact: DataFrame) -> DataFrame:
    """Securities whose newest fact row is older than the market's newest
    trading day, with how many market trading days they are behind.

    Market trading days are the distinct fact dates (one row per calendar day
    at most, so ranking them in one window and broadcasting them is bounded);
    each security's last date is matched to its rank with an equi-join.
    """
    days = fact.select("trade_date").distinct()
    ranked = days.select(
        F.col("trade_date").alias("last_date"),
        (F.row_number().over(Window.orderBy(F.col("trade_date").desc())) - 1).alias("days_behind"),
        F.max("trade_date").over(Window.partitionBy(F.lit(1))).alias("market_date"),
    )
    last = fact.groupBy(*SECURITY).agg(F.max("trade_date").alias("last_date"))
    return last.join(F.broadcast(ranked), "last_date").where("days_behind > 0").select(
        *SECURITY, "last_date", "market_date", F.col("days_behind").cast("int")
    )


def monthly_candles(fact: DataFrame) -> DataFrame:
    """Roll daily fact rows up to one candle per security and calendar month.

    Opens with the month's first trading day and closes with its last; only partial sums and
    extremes are shuffled.
    """
    month = F.trunc("trade_date", "month").alias("month")
    return fact.groupBy(*SECURITY, month, "sector", F.col("sub_industry").alias("industry")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.max_by("adjusted_close", "trade_date").alias("adjusted_close"),
        F.sum(F.col("volume").cast("decimal(28,0)")).cast("decimal(38,0)").alias("volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def snapshot_drift(snapshots: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """How each trailing return changed since the security's snapshot before.

    A sudden change points to a bad price that entered the mart.  A security's first snapshot
    gives no row; a change is null where either return is.
    """
    returns = [f"perf_{n}td" for n in horizons]
    before = F.lag(F.struct("as_of_date", "latest_close", *returns)).over(Window.partitionBy(*SECURITY).orderBy("as_of_date"))
    return snapshots.withColumn("before", before).where("before is not null").select(
        *SECURITY, "as_of_date", F.col("before.as_of_date").alias("previous_as_of_date"),
        "latest_close", F.col("before.latest_close").alias("previous_close"),
        *[(F.col(name) - F.col(f"before.{name}")).alias(name.replace("perf", "change")) for name in returns],
    )


def trading_gaps(candles: DataFrame) -> DataFrame:
    """Stretches of trading days inside a ticker's history for which it has no candle.

    Returns count rows, so a gap silently lengthens their period.  A trading day is a date on which
    any ticker has a candle; the window that numbers them holds one row per calendar day.
    """
    calendar = Window.orderBy("trade_date")
    days = candles.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(calendar).cast("long").alias("day"),
        F.lag("trade_date").over(calendar).alias("day_before"), F.lead("trade_date").over(calendar).alias("day_after"),
    )
    following = F.lead(F.struct("day", "day_before")).over(Window.partitionBy("symbol").orderBy("trade_date"))
    numbered = candles.select("symbol", "trade_date").join(days, "trade_date").withColumn("following", following)
    return numbered.where(F.col("following.day") > F.col("day") + 1).select(
        "symbol", F.col("day_after").alias("gap_start"), F.col("following.day_before").alias("gap_end"),
        (F.col("following.day") - F.col("day") - 1).alias("missing_days"),
    )
