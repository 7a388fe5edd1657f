"""Many business dates in one pass against one date after the other, stops within a run, and the mart.

All tickers, prices and replies are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from lines import LINE_SCHEMA, at, candle, daily_envelope, daily_path, history, listing_lines, trading_days, universe
from pyspark.sql import functions as F

from closingbell.plans import days, loads
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root

RUN = dt.datetime(2024, 2, 1, 6, 0, 0)
DAYS = trading_days(dt.date(2023, 10, 2), 40)
TABLES = ["staging.stocks", "curated.dim_trade_date", "curated.fact_stock_prices", "quality.quarantine", "mart.stock_perf_current"]


def daily_records():
    """By document date: late candles, a date that outruns the next document, repeats, an unlisted ticker and a bad record."""
    return {
        36: [("AAA", 36, 50), ("BBB", 10, 7), ("ZZZ", 39, 1)],
        37: [("AAA", 36, 99), ("AAA", 39, 52), ("BBB", 36, 8)],
        38: [("AAA", 38, 51), ("BBB", 38, 9), ("AAA", 37, None)],
        39: [("BBB", 39, 10), ("AAA", 39, 77)],
    }


def quotes(spark):
    rows = history("AAA", range(100, 134), DAYS[:34]) + history("BBB", range(10, 43), [d for k, d in enumerate(DAYS[:34]) if k != 10])
    for k, sent in daily_records().items():
        path, envelope = daily_path("t1", DAYS[k]), daily_envelope(DAYS[k])
        rows += [(path, at(6, 20), n, envelope, candle(DAYS[day], close, code=symbol)) for n, (symbol, day, close) in enumerate(sent)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def warehouse(spark, root=None):
    wh = Warehouse(spark, root or fresh_root(spark, "days-test"))
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]), RUN)
    loads.stage_history(wh, quotes(spark), universe(spark, ["AAA", "BBB"]), RUN)
    loads.curate_full(wh, RUN)
    loads.performance_snapshot(wh, RUN)
    return wh


def contents(wh):
    return {table: sorted(map(str, wh.read(table).drop("ingested_at", "source", "record").collect())) for table in TABLES}


@pytest.fixture(scope="module")
def one_by_one(spark):
    wh, lines, counts = warehouse(spark), quotes(spark), []
    for k in daily_records():
        staged = loads.stage_daily(wh, lines, dt.date.fromisoformat(DAYS[k]) + dt.timedelta(days=1), RUN)
        curated = loads.curate_incremental(wh, RUN)
        loads.performance_snapshot(wh, RUN)
        counts += [staged.inserted, curated.inserted]
    return contents(wh), counts


def test_one_pass_equals_one_date_after_the_other(spark, one_by_one):
    wh = warehouse(spark)
    reports, facts = days.load_days(wh, quotes(spark), RUN)
    days.snapshots_of_days(wh, facts, RUN)
    assert contents(wh) == one_by_one[0]
    assert [r.inserted for r in reports] == one_by_one[1]
    assert [r.counts["rejected"] for r in reports[::2]] == [0, 0, 1, 0]
    again, facts = days.load_days(wh, quotes(spark), RUN)
    assert not sum(n for r in again for n in r.inserted.values())
    assert not days.snapshots_of_days(wh, facts, RUN).inserted["mart.stock_perf_current"]


class Stops(Warehouse):
    """Stores part of one table and then stops, as a lost job may."""

    def append(self, table, rows):
        if table != self.last:
            return super().append(table, rows)
        super().append(table, rows.where(F.xxhash64(*rows.columns) % 2 == 0))
        raise RuntimeError("stopped")


def test_rejected_records_can_stop_a_load(spark):
    wh = warehouse(spark)
    before = contents(wh)
    with pytest.raises(ValueError, match="price:open"):
        days.load_days(wh, quotes(spark), RUN, on_error="fail")
    assert contents(wh) == before
