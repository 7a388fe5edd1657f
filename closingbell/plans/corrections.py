"""Taking over prices that the vendor corrected or re-adjusted after they were loaded.

Every other load keeps the first candle it wrote.  This one brings the newest values into staging, the
fact and the mart, and keeps the values it replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.contracts import PRICE_FIELDS
from closingbell.operators.keyed import LINE_ARRIVAL
from closingbell.operators.staging import CANDLE_KEY, valid
from closingbell.operators.windows import DEFAULT_HORIZONS
from closingbell.plans import loads
from closingbell.plans.runs import CORRECTIONS, close_run, kept, open_run
from closingbell.plans.warehouse import Warehouse

VALUES = [*PRICE_FIELDS, "volume"]
RETURNS = ["latest_close", *[f"perf_{n}td" for n in DEFAULT_HORIZONS]]
STAGING, FACT, MART, REJECTED = "staging.stocks", "curated.fact_stock_prices", "mart.stock_perf_current", "quality.rejected_snapshots"


def corrected_values(staged: DataFrame, candidates: DataFrame) -> DataFrame:
    """Staged candles whose values differ from the newest valid record: their key, ``old`` and ``new`` values."""
    newest = valid(candidates).groupBy(*CANDLE_KEY).agg(F.max_by(F.struct(*VALUES), F.struct(*LINE_ARRIVAL)).alias("new"))
    both = staged.select(*CANDLE_KEY, F.struct(*VALUES).alias("old")).join(newest, CANDLE_KEY)
    differs = [~F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}")) for v in VALUES]
    return both.where(F.array_contains(F.array(*differs), True))


def with_new_values(rows: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The rows with the values in ``new`` where ``changes`` has their key."""
    joined = rows.join(changes.select(*key, "new"), key, "left")
    return joined.withColumns({v: F.when(F.col("new").isNotNull(), F.col(f"new.{v}")).otherwise(F.col(v)) for v in VALUES}).drop("new")


def corrected_years(wh: Warehouse, table: str, changes: DataFrame, key: list[str]) -> DataFrame:
    """All rows of the years that hold a change, corrected.  Other years are not read."""
    day = "trade_date" if "trade_date" in changes.columns else F.to_date(F.col("trade_date_sk").cast("string"), "yyyyMMdd")
    years = [row.y for row in changes.select(F.year(day).alias("y")).distinct().collect()]
    return with_new_values(wh.read_partitioned(table).where(F.col("trade_year").isin(years)), changes, key)


def snapshots_again(wh: Warehouse, changed: DataFrame, run_ts) -> DataFrame:
    """The mart rows of the securities in ``changed``, computed anew: for every date on which one has a
    snapshot, valid or not, and for its newest.  Rows whose returns stay keep their time of refresh."""
    securities = changed.select("symbol_sk").distinct()
    fact = wh.read(FACT).select("symbol_sk", "trade_date_sk", "close").join(securities, "symbol_sk", "left_semi")
    priced = loads.with_natural_keys(wh, fact).withColumn("load", F.col("trade_date"))
    key = ["symbol", "cik", "as_of_date"]
    newest = priced.groupBy("symbol", "cik").agg(F.max("trade_date").alias("as_of_date"))
    wanted = newest.union(wh.read(MART).select(*key)).union(wh.read(REJECTED).select(*key)).distinct()
    rows = loads.snapshot_rows(priced, run_ts, load="load").join(wanted, key, "left_semi")
    before = wh.read(MART).select("stock_perf_sk", F.struct(*RETURNS).alias("before"), F.col("refreshed_at").alias("refreshed_before"))
    same = F.struct(*RETURNS).eqNullSafe(F.col("before"))
    rows = rows.join(before, "stock_perf_sk", "left")
    return rows.withColumn("refreshed_at", F.when(same, F.col("refreshed_before")).otherwise(F.col("refreshed_at"))).drop("refreshed_before")


def apply_corrections(wh: Warehouse, candidates: DataFrame, run_ts) -> DataFrame:
    """Bring the newest valid values of every staged candle into staging, the fact and the mart.

    ``candidates`` are the validated price lines.  No row is added or removed and surrogate keys stay.
    Replaced candles go to ``quality.replaced_candles``, replaced returns to ``quality.replaced_snapshots``.
    Only years with a change are rewritten.  A run that stopped is finished by the next
    one; a second run changes nothing.  Returns the changed fact rows with their new values and the
    two closes they had before.
    """
    spark = wh.spark
    run, folder = open_run(wh, CORRECTIONS)
    at = F.lit(run_ts).cast("timestamp").alias("replaced_at")
    changes = kept(spark, f"{folder}/changes", lambda: corrected_values(wh.read(STAGING), candidates))
    natural = ["stock_price_sk", "symbol_sk", "trade_date_sk", "symbol", "cik", "trade_date"]
    changed = kept(
        spark, f"{folder}/changed_facts",
        lambda: loads.with_natural_keys(wh, wh.read(FACT)).join(changes.select(*CANDLE_KEY, "new"), CANDLE_KEY)
        .select(*natural, "new", F.col("close").alias("old_close"), F.col("adjusted_close").alias("old_adjusted_close")),
    )
    if not changes.isEmpty():
        wh.insert_new("quality.replaced_candles", changes.select(F.lit(run).alias("run"), *CANDLE_KEY, "old.*", at))
        wh.replace(STAGING, kept(spark, f"{folder}/staging", lambda: corrected_years(wh, STAGING, changes, CANDLE_KEY)))
    if not changed.isEmpty():
        wh.replace(FACT, kept(spark, f"{folder}/fact", lambda: corrected_years(wh, FACT, changed.drop("trade_date"), ["symbol_sk", "trade_date_sk"])))
        again = kept(spark, f"{folder}/snapshots", lambda: snapshots_again(wh, changed, run_ts))
        securities = changed.select(F.col("symbol_sk").alias("stock_meta_sk"), "symbol", "cik").distinct()
        mart = kept(spark, f"{folder}/mart", lambda: wh.read(MART).join(securities, "stock_meta_sk", "left_anti").unionByName(again.where("not invalid_return").drop("invalid_return", "before")))
        invalid = again.where("invalid_return").select("symbol", "cik", "as_of_date", F.lit("invalid_return").alias("reason"), "refreshed_at")
        rejected = kept(spark, f"{folder}/rejected", lambda: wh.read(REJECTED).join(securities, ["symbol", "cik"], "left_anti").unionByName(invalid))
        replaced = again.where(F.col("before").isNotNull() & (F.col("invalid_return") | ~F.struct(*RETURNS).eqNullSafe(F.col("before"))))
        wh.insert_new("quality.replaced_snapshots", replaced.select(F.lit(run).alias("run"), "stock_perf_sk", "symbol", "cik", "as_of_date", "before.*", at))
        wh.replace(MART, mart)
        wh.replace(REJECTED, rejected)
    close_run(wh, folder)
    return changed.select("symbol", "cik", "trade_date", "new.*", "old_close", "old_adjusted_close")
