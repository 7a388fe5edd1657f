"""Load scenarios on small made-up tables: first write wins, reruns, marks, returns."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from lines import (
    LINE_SCHEMA,
    at,
    candle,
    daily_envelope,
    daily_path,
    history,
    history_envelope,
    history_path,
    listing_lines,
    trading_days,
    universe,
)
from pyspark.sql import functions as F

from closingbell.plans import loads
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root

RUN = dt.datetime(2024, 2, 1, 6, 0, 0)


def lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, fresh_root(spark, "test"))


def staged(wh):
    return {(r.symbol, r.trade_date): r for r in wh.read("staging.stocks").collect()}


def test_first_write_wins_and_rerun(spark, wh):
    q = lines(spark, [
        (history_path("t1", "AAA"), at(6), 0, history_envelope("AAA"), candle("2024-01-02", 10)),
        (history_path("t1", "AAA"), at(6), 1, history_envelope("AAA"), candle("2024-01-02", 11)),
    ])
    u = universe(spark, ["AAA"])
    first = loads.stage_history(wh, q, u, RUN)
    assert first.inserted["staging.stocks"] == 1
    later = lines(spark, [(daily_path("t1", "2024-01-02"), at(6, 4), 0, daily_envelope("2024-01-02"),
                           candle("2024-01-02", 12, code="AAA"))])
    assert loads.stage_daily(wh, later, dt.date(2024, 1, 3), RUN).inserted["staging.stocks"] == 0
    assert staged(wh)[("AAA", dt.date(2024, 1, 2))].close == Decimal("10.0000")
    again = loads.stage_history(wh, q, u, RUN)
    assert again.inserted["staging.stocks"] == 0


def test_bad_first_copy(spark, wh):
    q = lines(spark, [
        (history_path("t1", "AAA"), at(6), 0, history_envelope("AAA"), candle("2024-01-02", "n/a")),
        (history_path("t1", "AAA"), at(6), 1, history_envelope("AAA"), candle("2024-01-02", 9)),
    ])
    report = loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    assert report.counts["rejected"] == 1
    assert staged(wh)[("AAA", dt.date(2024, 1, 2))].close == Decimal("9.0000")
    reasons = [r.reject_reason for r in wh.read("quality.quarantine").collect()]
    assert reasons == ["price:open"]


def test_history_outside_universe_is_rejected(spark, wh):
    q = lines(spark, history("ZZZ", [5], ["2024-01-02"]))
    loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    assert staged(wh) == {}
    assert [r.reject_reason for r in wh.read("quality.quarantine").collect()] == ["not_in_universe"]


def test_history_tagged_incremental_rejects_every_record(spark, wh):
    env = history_envelope("AAA", ingestion_type="incremental")
    q = lines(spark, [(history_path("t1", "AAA"), at(6), i, env, candle(d, 1)) for i, d in enumerate(["2024-01-02", "2024-01-03"])])
    loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    assert {r.reject_reason for r in wh.read("quality.quarantine").collect()} == {"ingestion_type"}


def test_empty_fact_loads_dates_not_facts(spark, wh):
    q = lines(spark, history("AAA", [1, 2], ["2024-01-02", "2024-01-03"]))
    loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    report = loads.curate_incremental(wh, RUN)
    assert report.inserted == {"curated.dim_trade_date": 2, "curated.fact_stock_prices": 0}


def test_late_data_reaches_staging_but_not_incremental_fact(spark, wh):
    days = ["2024-01-08", "2024-01-09", "2024-01-10"]
    q = lines(spark, history("AAA", [1, 2, 3], days) + history("BBB", [1], ["2024-01-08"]))
    u = universe(spark, ["AAA", "BBB"])
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]), RUN)
    loads.stage_history(wh, q, u, RUN)
    loads.curate_full(wh, RUN)
    assert loads.high_water_mark(wh) == dt.date(2024, 1, 10)
    daily = lines(spark, [
        (daily_path("t1", "2024-01-11"), at(6, 12), i, daily_envelope("2024-01-11"), candle(d, 5, code="BBB"))
        for i, d in enumerate(["2024-01-09", "2024-01-10", "2024-01-11"])
    ])
    assert loads.stage_daily(wh, daily, dt.date(2024, 1, 12), RUN).inserted["staging.stocks"] == 3
    assert loads.curate_incremental(wh, RUN).inserted["curated.fact_stock_prices"] == 1
    assert loads.curate_full(wh, RUN).inserted["curated.fact_stock_prices"] == 2


def test_reused_ticker_unlisted_symbol_and_changed_sector(spark, wh):
    q = lines(spark, history("AAA", [1], ["2024-01-02"]) + history("CCC", [1], ["2024-01-02"]))
    listing = listing_lines(spark, [("AAA", 1, {}), ("AAA", 2, {}), ("AAA", 1, {"sector": "Utilities"})])
    loads.stage_listing(wh, listing, RUN)
    loads.stage_history(wh, q, universe(spark, ["AAA", "CCC"]), RUN)
    report = loads.curate_full(wh, RUN)
    assert report.inserted["curated.fact_stock_prices"] == 2
    assert report.counts["unlisted_candles"] == 1
    assert {r.trade_date for r in wh.read("curated.dim_trade_date").select(F.col("date").alias("trade_date")).collect()} == {dt.date(2024, 1, 2)}
    sectors = {(r.symbol, r.cik): r.sector for r in wh.read("curated.dim_stock_meta").collect()}
    assert sectors == {("AAA", 1): "energy", ("AAA", 2): "energy"}


def _series(spark, wh, symbol, n, zero_at=None, start=dt.date(2023, 1, 2)):
    days = trading_days(start, n)
    closes = [0 if zero_at is not None and i == zero_at else 100 + i + 1 for i in range(n)]
    return history(symbol, closes, days)


@pytest.mark.parametrize(
    "n, expected",
    [
        (30, None),
        (31, ("0.297030", None, None, None)),
        (61, ("0.229008", "0.594059", None, None)),
        (91, ("0.186335", "0.458015", "0.891089", None)),
        (180, ("0.120000", "0.272727", "0.473684", None)),
        (181, ("0.119522", "0.271493", "0.471204", "1.782178")),
    ],
)
def test_history_length_boundaries(spark, wh, n, expected):
    q = lines(spark, _series(spark, wh, "AAA", n))
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {})]), RUN)
    loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    loads.curate_full(wh, RUN)
    loads.performance_snapshot(wh, RUN)
    rows = loads.mart_rows(wh).collect()
    if expected is None:
        assert rows == []
        return
    (row,) = rows
    got = tuple(None if v is None else str(v) for v in (row.perf_30td, row.perf_60td, row.perf_90td, row.perf_180td))
    assert got == expected
    assert loads.performance_snapshot(wh, RUN).inserted["mart.stock_perf_current"] == 0


def test_zero_base_is_rejected_and_stale_security_keeps_its_date(spark, wh):
    q = lines(spark, _series(spark, wh, "AAA", 40, zero_at=9) + _series(spark, wh, "BBB", 35))
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]), RUN)
    loads.stage_history(wh, q, universe(spark, ["AAA", "BBB"]), RUN)
    loads.curate_full(wh, RUN)
    report = loads.performance_snapshot(wh, RUN)
    assert report.counts["rejected"] == 1
    (row,) = loads.mart_rows(wh).collect()
    assert row.symbol == "BBB"
    assert row.as_of_date == dt.date.fromisoformat(trading_days(dt.date(2023, 1, 2), 35)[-1])


def test_create_layers_is_idempotent(spark, wh):
    created = wh.create_layers()
    assert "staging.stocks" in created and "mart.stock_perf_current" in created
    assert wh.create_layers() == []
    assert wh.read("curated.fact_stock_prices").columns[:3] == ["stock_price_sk", "symbol_sk", "trade_date_sk"]
    assert wh.read("staging.stocks").count() == 0


def test_run_timestamp_as_text(spark, wh):
    q = lines(spark, history("AAA", [1], ["2024-01-02"]))
    loads.stage_history(wh, q, universe(spark, ["AAA"]), "2024-02-01 06:00:00")
    (row,) = wh.read("ops.load_log").collect()
    assert row.logged_at == dt.datetime(2024, 2, 1, 6, 0) and row.inserted == 1


def test_weekend_run_is_skipped_when_asked(spark, wh):
    daily = lines(spark, [(daily_path("t1", "2024-01-06"), at(6, 7), 0, daily_envelope("2024-01-06"),
                           candle("2024-01-05", 3, code="AAA"))])
    assert loads.stage_daily(wh, daily, dt.date(2024, 1, 7), RUN, skip_weekends=True).inserted == {}
    assert loads.stage_daily(wh, daily, dt.date(2024, 1, 7), RUN).inserted["staging.stocks"] == 1
