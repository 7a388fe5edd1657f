"""Candles that come in after their dates were curated, taken through every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.contracts import CANDLE_COLUMNS
from closingbell.operators.keyed import absent_keys
from closingbell.operators.staging import CANDLE_KEY
from closingbell.plans import loads
from closingbell.plans.loads import LoadReport
from closingbell.plans.runs import kept
from closingbell.plans.warehouse import Warehouse

STAGING, DATES, FACT = "staging.stocks", "curated.dim_trade_date", "curated.fact_stock_prices"


def add_late_candles(wh: Warehouse, candles: DataFrame, folder: str, step: str, run_ts) -> tuple[LoadReport, DataFrame]:
    """Stage ``candles`` (one per key) and add their dates, their facts however old they are, and the mart rows missing.

    Keys that are staged already keep their candle, and stored mart rows stay as they are.  The added fact
    rows, which are also returned, are kept in the run's ``folder``, so a run that stopped can be repeated.
    Staging and fact are read only in the years of the candles, apart from the closes of the affected securities.
    """
    report = LoadReport(step)
    years = F.col("trade_year").isin([row.year for row in candles.select(F.year("trade_date").alias("year")).distinct().collect()])
    report.inserted[STAGING] = wh.insert_new(STAGING, candles, partitions=years)
    report.inserted[DATES] = loads.load_dim_date(wh, run_ts, candles)
    staged = wh.read_partitioned(STAGING).where(years).select(*CANDLE_COLUMNS).join(candles.select(*CANDLE_KEY), CANDLE_KEY, "left_semi")
    facts = wh.read_partitioned(FACT).where(years)
    added = kept(wh.spark, f"{folder}/facts", lambda: absent_keys(loads.fact_of_candles(wh, staged), facts, ["symbol_sk", "trade_date_sk"]))
    report.inserted[FACT] = wh.insert_new(FACT, added, partitions=years)
    securities = added.select("symbol_sk").distinct()
    priced = loads.with_natural_keys(wh, wh.read(FACT).select("symbol_sk", "trade_date_sk", "close").join(securities, "symbol_sk", "left_semi"))
    report.inserted |= loads.store_snapshots(wh, loads.snapshot_rows(priced, run_ts), run_ts).inserted
    for target in (STAGING, DATES, FACT):
        wh.log(step, target, report.inserted[target], run_ts)
    return report, added
