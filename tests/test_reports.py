"""Reports over a small made-up market, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from lines import (
    LINE_SCHEMA, at, candle, daily_envelope, daily_path, history, listing_lines, trading_days, universe,
)
from pyspark.sql import functions as F

from closingbell.operators import checks, quality, reconcile, staging, windows
from closingbell.plans import jobs, loads
from closingbell.plans.days import load_days
from closingbell.plans.replay import replay_layers
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root
from closingbell.sources.raw import is_history

RUN = dt.datetime(2024, 2, 1, 6, 0, 0)


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """AAA has two CIKs and a late candle, BBB misses two days, CCC is not listed."""
    root = str(tmp_path_factory.mktemp("market"))
    rows = history("AAA", [10, 11, 12], ["2024-01-02", "2024-01-03", "2024-01-05"])
    rows += history("BBB", [20, 21], ["2024-01-02", "2024-01-03"]) + history("CCC", [5], ["2024-01-02"])
    sent = [("AAA", "2024-01-08", 13), ("AAA", "2024-01-04", 11.5), ("AAA", "2024-01-05", 12.5), ("BBB", "2024-01-08", 22)]
    rows += [(daily_path("t1", "2024-01-08"), at(6, 9), k, daily_envelope("2024-01-08"), candle(d, c, code=s)) for k, (s, d, c) in enumerate(sent)]
    spark.createDataFrame(rows, LINE_SCHEMA).write.parquet(f"{root}/quote_lines.parquet")
    listings = listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]).union(
        listing_lines(spark, [("AAA", 1, {"sector": "Utilities"}), ("AAA", 9, {"name": "New Co"})], "2024-01-05"))
    listings.write.parquet(f"{root}/listing_lines.parquet")
    universe(spark, ["AAA", "BBB", "CCC"]).write.parquet(f"{root}/universe_lists.parquet")
    return root


def rows(df) -> set[tuple]:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_catch_up_and_late_candles_make_up_the_full_fact(spark, folder):
    late = rows(jobs.late_candles_job(spark, folder))
    assert late == {("AAA", cik, day(4), at(6, 9)) for cik in (1, 9)}
    caught_up = rows(jobs.daily_catch_up_job(spark, folder).select("symbol", "cik", "trade_date"))
    full = rows(jobs.join_star_job(spark, folder).select("symbol", "cik", "trade_date"))
    assert caught_up | {r[:3] for r in late} == full and len(full) == len(caught_up) + 2 == 13


def test_candles_after_the_mark_validate_history_once(spark, folder, monkeypatch):
    calls, validated = [], staging.history_candidates
    monkeypatch.setattr(staging, "history_candidates", lambda *tables: calls.append(tables) or validated(*tables))
    after = jobs.after_high_water_mark_job(spark, folder)
    assert rows(after.select("symbol", "trade_date", "close")) == {("AAA", day(8), Decimal("13.0000")), ("BBB", day(8), Decimal("22.0000"))}
    assert len(calls) == 1


def test_gaps_corrections_and_listing_periods(spark, folder):
    assert rows(jobs.trading_gaps_job(spark, folder)) == {("BBB", day(4), day(5), 2)}
    (row,) = jobs.outdated_candles_job(spark, folder).collect()
    assert (row.symbol, row.trade_date, row.close, row.changed) == ("AAA", day(5), Decimal("12.5000"), ["open", "high", "low", "close", "adjusted_close"])
    periods = rows(jobs.listing_history_job(spark, folder).select("symbol", "cik", "sector", "valid_from", "valid_to"))
    assert periods == {
        ("AAA", 1, "energy", day(2), day(5)), ("AAA", 1, "utilities", day(5), None),
        ("AAA", 9, "energy", day(5), None), ("BBB", 2, "energy", day(2), None),
    }


def test_key_reports(spark, folder):
    assert rows(jobs.unlisted_candles_job(spark, folder)) == {("CCC", 1, day(2), day(2))}
    assert {(r.symbol, tuple(r.ciks)) for r in jobs.reused_tickers_job(spark, folder).collect()} == {("AAA", (1, 9))}
    assert rows(jobs.check_unique_job(spark, folder)) == {("AAA", day(5), 2, 2)}
    newer = jobs.after_high_water_mark_job(spark, folder).select("symbol", "trade_date")
    assert rows(newer) == {("AAA", day(8)), ("BBB", day(8))}
    stamps = {(r.symbol, r.cik): r.created_at for r in jobs.audit_timestamps_job(spark, folder).collect()}
    assert stamps["AAA", 1] == stamps["BBB", 2] == stamps["AAA", 9] - dt.timedelta(days=1)


def test_load_counts(spark, folder):
    counts = {(r.step, r.target): r.inserted for r in jobs.load_counts_job(spark, folder).collect()}
    assert counts == {
        ("stage_listing", "staging.stocks_meta"): 3, ("stage_history", "staging.stocks"): 6, ("stage_daily:2024-01-08", "staging.stocks"): 3,
        ("curate_full", "curated.dim_stock_meta"): 3, ("curate_full", "curated.dim_trade_date"): 5,
        ("curate_full", "curated.fact_stock_prices"): 13, ("performance_snapshot", "mart.stock_perf_current"): 0,
    }


def test_second_replay_inserts_and_counts_nothing(spark, folder):
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("quote_lines", "listing_lines", "universe_lists")]
    root = fresh_root(spark, "replayed-twice")
    first, _ = replay_layers(spark, *tables, root, RUN)
    assert sum(r.inserted for r in first.load_counts().collect()) == 33
    second, _ = replay_layers(spark, *tables, root, RUN)
    counts = [r.inserted for r in second.load_counts().collect()]
    assert len(counts) == 7 and not any(counts)


def test_held_lines_are_loaded_without_the_raw_ones(spark, folder):
    quotes, listings, lists = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("quote_lines", "listing_lines", "universe_lists")]
    lists = lists.union(universe(spark, ["DDD"], "t2"))  # DDD has no document
    _, expected = replay_layers(spark, quotes, listings, lists, fresh_root(spark, "raw-lines"), RUN)
    with loads.held(reconcile.price_candidates(quotes, lists)) as candidates:
        _, reports = replay_layers(spark, quotes.where("false"), listings, lists, fresh_root(spark, "held-lines"), RUN, candidates)
    assert reports == expected and reports[1].counts["missing_history_files"] == 1


def test_corrections_validate_prices_once(spark, folder, monkeypatch):
    monkeypatch.delattr(loads, "history_candidates")
    changed = jobs.apply_corrections_job(spark, folder).select("symbol", "cik", "trade_date", "close", "old_close")
    assert rows(changed) == {("AAA", cik, day(5), Decimal("12.5000"), Decimal("12.0000")) for cik in (1, 9)}


def test_second_replay_counts_what_came_in_between(spark, folder):
    quotes, listings, lists = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("quote_lines", "listing_lines", "universe_lists")]
    root = fresh_root(spark, "replayed-later")
    replay_layers(spark, quotes.where(is_history()), listings, lists, root, RUN)
    wh, reports = replay_layers(spark, quotes, listings, lists, root, RUN)
    assert reports[1].inserted == {"stage_history": 0, "stage_daily:2024-01-08": 3}
    assert wh.read("staging.stocks").count() == 9


def test_history_load_reports_repeats(spark, folder):
    quotes = spark.createDataFrame(history("AAA", [1, 2, 3], ["2024-01-02", "2024-01-03", "2024-01-03"]), LINE_SCHEMA)
    report = loads.stage_history(Warehouse(spark, fresh_root(spark, "repeats")), quotes, universe(spark, ["AAA"]), RUN)
    assert (report.inserted["staging.stocks"], report.counts["duplicates"], report.counts["rejected"]) == (2, 1, 0)


def test_newest_documents_are_scanned(spark, folder):
    daily_lines = jobs.scan_raw_daily_job(spark, folder)
    assert rows(daily_lines.select("path_domain", "path_date", "pos")) == {("t1", day(8), k) for k in range(4)}
    (listed, other) = sorted(jobs.scan_raw_listing_job(spark, folder).collect(), key=lambda r: r.pos)
    assert listed.doc_path == other.doc_path and listed.doc_path.endswith("stock_list_2024-01-05.json")
    assert (json.loads(listed.record)["sector"], json.loads(other.record)["name"]) == ("Utilities", "New Co")


def test_keys_are_unique_and_stay(spark, folder, monkeypatch):
    monkeypatch.delattr(loads, "history_candidates")  # both loads share the lines that were validated before
    keys = jobs.surrogate_keys_job(spark, folder).collect()
    found = {(r.table_name, r.natural_key): r.sk for r in keys}
    assert len(found) == len(keys) == len({(r.table_name, r.sk) for r in keys}) == 3 + 5 + 13
    assert found["curated.dim_trade_date", "2024-01-08"] == 20240108
    assert {found["curated.dim_stock_meta", key] for key in ("AAA|1", "AAA|9", "BBB|2")} == {1, 2, 3}


def test_nulls_in_required_columns(spark, folder):
    assert jobs.check_not_null_job(spark, folder).count() == 0
    history_rows, daily_rows, listing_rows = (job(spark, folder) for job in (jobs.contract_history_job, jobs.contract_daily_job, jobs.contract_listing_job))
    broken = history_rows.where("symbol = 'CCC'").withColumn("close", F.lit(None).cast("decimal(12,4)"))
    found = checks.check_not_null(broken, daily_rows, listing_rows).collect()
    assert [(r.source_kind, r.pos, r.column_name) for r in found] == [("history", 0, "close")]


def test_sector_summaries(spark, tmp_path):
    """AAA doubles in 31 days, BBB stands still; both are in one sector."""
    days = trading_days(dt.date(2023, 11, 1), 31)
    quotes = history("AAA", [100] + [200] * 30, days) + history("BBB", [50] * 31, days)
    spark.createDataFrame(quotes, LINE_SCHEMA).write.parquet(f"{tmp_path}/quote_lines.parquet")
    listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]).write.parquet(f"{tmp_path}/listing_lines.parquet")
    universe(spark, ["AAA", "BBB"]).write.parquet(f"{tmp_path}/universe_lists.parquet")
    last = dt.date.fromisoformat(days[-1])
    assert rows(jobs.sector_performance_job(spark, str(tmp_path))) == {("energy", "pipelines", 2, 0.5, None, last)}
    (row,) = jobs.sql_query_job(spark, str(tmp_path)).collect()
    assert (row.sector, row.securities, float(row.avg_perf_30td), row.latest_as_of) == ("energy", 2, 0.5, last)


def test_windows_count_rows_not_days(spark):
    fact = spark.createDataFrame([("AAA", 1, day(n), Decimal(c)) for n, c in ((2, 10), (3, 11), (9, 12))], "symbol string, cik long, trade_date date, close decimal(12,4)")
    assert {(r.trade_date, r.close_2) for r in windows.lag_close(fact, [2]).collect()} == {(day(2), None), (day(3), None), (day(9), Decimal(10))}
    assert {(r.trade_date, r.rn) for r in windows.recency_rank(fact).collect()} == {(day(9), 1), (day(3), 2), (day(2), 3)}
    assert rows(windows.latest_per_security(fact, 2)) == {("AAA", 1, day(9), Decimal(12))}
    assert windows.latest_per_security(fact, 3).count() == 0
    history = {(r.trade_date, str(r.perf_1td)) for r in windows.performance_history(fact, [1]).collect()}
    assert history == {(day(3), "0.100000"), (day(9), "0.090909")}


def test_orphans_are_found(spark):
    fact = spark.createDataFrame([(101, 1, 20240102), (202, 2, 20240103)], "stock_price_sk long, symbol_sk long, trade_date_sk long")
    mart = spark.createDataFrame([(303, 3, day(2))], "stock_perf_sk long, stock_meta_sk long, as_of_date date")
    securities = spark.createDataFrame([(1,), (2,)], "stock_meta_sk long")
    dates = spark.createDataFrame([(20240102, day(2))], "date_sk long, date date")
    found = quality.check_foreign_keys(fact, mart, securities, dates).select("child_key").collect()
    assert sorted(r.child_key for r in found) == [202, 303]


def test_drift_equals_the_snapshots_of_a_real_catch_up(spark, tmp_path):
    """Two daily files after 33 days of history, the first with two new dates."""
    days = trading_days(dt.date(2023, 11, 1), 36)
    lines = history("AAA", range(100, 133), days[:33])
    for k, sent in ((34, [33, 34]), (35, [35])):
        lines += [(daily_path("t1", days[k]), at(6, 20 + k - 34), n, daily_envelope(days[k]), candle(days[i], 200 + i, code="AAA")) for n, i in enumerate(sent)]
    quotes, listings, members = spark.createDataFrame(lines, LINE_SCHEMA), listing_lines(spark, [("AAA", 1, {})]), universe(spark, ["AAA"])
    for name, table in (("quote_lines", quotes), ("listing_lines", listings), ("universe_lists", members)):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    wh = Warehouse(spark, fresh_root(spark, "test"))
    loads.stage_listing(wh, listings, RUN)
    loads.stage_history(wh, quotes, members, RUN)
    loads.curate_full(wh, RUN)
    loads.performance_snapshot(wh, RUN)
    for k in (34, 35):
        load_days(wh, quotes, RUN, [dt.date.fromisoformat(days[k])])
        loads.performance_snapshot(wh, RUN)
    drift = jobs.snapshot_drift_job(spark, str(tmp_path))
    assert rows(drift) == rows(windows.snapshot_drift(loads.mart_rows(wh))) and drift.count() == 2
    with pytest.raises(ValueError, match="already holds AAA"):
        loads.performance_snapshot(wh, RUN, on_conflict="error")
