"""Corrected prices and new universe members, with stops at every table they replace.

All tickers and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from lines import LINE_SCHEMA, at, candle, daily_envelope, daily_path, history, history_envelope, history_path, listing_lines, trading_days, universe
from pyspark.sql import functions as F

from closingbell.operators.reconcile import price_candidates
from closingbell.plans import backfill, corrections, days, loads, members, rechecks
from closingbell.plans.replay import replay_layers
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root

RUN, LATER = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)
DAYS = trading_days(dt.date(2023, 11, 20), 40)  # two calendar years
TABLES = ["staging.stocks", "curated.fact_stock_prices", "mart.stock_perf_current", "quality.rejected_snapshots", "quality.replaced_candles", "quality.replaced_snapshots", "quality.quarantine"]


def contents(wh):
    return {table: sorted(map(str, wh.read(table).collect())) for table in TABLES}


class Stops(Warehouse):
    """Replaces one table with half of its rows and then stops, as a lost job may."""

    last = ""

    def replace(self, table, rows):
        if table != self.last:
            return super().replace(table, rows)
        super().replace(table, rows.where(F.xxhash64(*rows.columns) % 2 == 0))
        raise RuntimeError("stopped")


def corrected_quotes(spark):
    """A second document in another universe has newer values: one changes a return, one makes a base
    zero, one only a volume, and one belongs to a ticker without a listing."""
    rows = history("AAA", range(100, 140), DAYS) + history("BBB", range(10, 50), DAYS) + history("CCC", range(60, 100), DAYS) + history("DDD", range(1, 41), DAYS)
    newer = {"AAA": [(DAYS[9], 90, {}), (DAYS[12], 112, {"volume": 7})], "BBB": [(DAYS[9], 0, {})], "DDD": [(DAYS[0], 2, {})], "CCC": [(DAYS[3], 63, {})]}
    for symbol, records in newer.items():
        rows += [(history_path("t2", symbol), at(9, 9), k, history_envelope(symbol, "t2"), candle(day, close, **more)) for k, (day, close, more) in enumerate(records)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture(scope="module")
def correcting(spark):
    lists = universe(spark, ["AAA", "BBB", "CCC", "DDD"]).union(universe(spark, ["AAA", "BBB", "CCC", "DDD"], "t2"))
    listings = listing_lines(spark, [("AAA", 1, {}), ("AAA", 11, {}), ("BBB", 2, {}), ("CCC", 3, {})])
    quotes = corrected_quotes(spark)

    def build(kind=Warehouse):
        wh, _ = replay_layers(spark, quotes, listings, lists, fresh_root(spark, "amend-test"), RUN)
        return kind(spark, wh.root), price_candidates(quotes, lists)

    return build


def test_corrections_reach_every_layer_once(spark, correcting):
    wh, candidates = correcting()
    before = {t: wh.read(t).count() for t in TABLES[:2]}
    keys = {r[0] for r in wh.read("curated.fact_stock_prices").select("stock_price_sk").collect()}
    old_mart = {r.stock_perf_sk: r for r in wh.read("mart.stock_perf_current").collect()}
    changed = {(r.symbol, r.cik, r.trade_date.isoformat(), int(r.close), int(r.old_close), r.volume) for r in corrections.apply_corrections(wh, candidates, LATER).collect()}
    assert changed == {("AAA", c, DAYS[9], 90, 109, 100) for c in (1, 11)} | {("AAA", c, DAYS[12], 112, 112, 7) for c in (1, 11)} | {("BBB", 2, DAYS[9], 0, 19, 100)}
    assert {t: wh.read(t).count() for t in TABLES[:2]} == before
    assert {r[0] for r in wh.read("curated.fact_stock_prices").select("stock_price_sk").collect()} == keys
    # The mart equals a snapshot of the corrected fact; BBB's base is zero now.
    fresh = loads.snapshot_rows(loads.priced_securities(wh), LATER)
    columns = ["symbol", "cik", "as_of_date", *corrections.RETURNS]
    mart = wh.read("mart.stock_perf_current")
    assert {tuple(r) for r in mart.select(*columns).collect()} == {tuple(r) for r in fresh.where("not invalid_return").select(*columns).collect()}
    assert {(r.symbol, r.refreshed_at) for r in mart.collect()} == {("AAA", LATER), ("CCC", RUN)}
    assert [r.symbol for r in wh.read("quality.rejected_snapshots").collect()] == ["BBB"]
    kept = {r.stock_perf_sk: r.perf_30td for r in wh.read("quality.replaced_snapshots").collect()}
    assert kept == {k: r.perf_30td for k, r in old_mart.items() if r.symbol != "CCC"}
    assert {(r.symbol, int(r.close)) for r in wh.read("quality.replaced_candles").collect()} == {("AAA", 109), ("AAA", 112), ("BBB", 19), ("DDD", 1)}
    after = contents(wh)
    assert corrections.apply_corrections(wh, candidates, LATER).count() == 0 and contents(wh) == after
    # The closes kept for daily snapshots are not those from before the correction.
    assert days.snapshots_of_days(wh, None, LATER).inserted["mart.stock_perf_current"] == 0


@pytest.mark.parametrize("table", ["staging.stocks", "curated.fact_stock_prices", "mart.stock_perf_current"])
def test_stopped_corrections_are_finished(spark, correcting, table):
    whole, candidates = correcting()
    corrections.apply_corrections(whole, candidates, LATER)
    stopping, candidates = correcting(Stops)
    stopping.last = table
    with pytest.raises(RuntimeError, match="stopped"):
        corrections.apply_corrections(stopping, candidates, LATER)
    wh = Warehouse(spark, stopping.root)
    assert corrections.apply_corrections(wh, candidates, LATER).count() == 5
    assert contents(wh) == contents(whole)


def test_new_members_bring_their_history(spark):
    """BBB and CCC join; CCC has no listing, DDD no document, and AAA leaves."""
    rows = history("AAA", range(100, 140), DAYS) + history("BBB", [*range(10, 48), "n/a", 49], DAYS) + history("CCC", [5], DAYS[:1]) + history("EEE", [6], DAYS[:1])
    quotes, listings = spark.createDataFrame(rows, LINE_SCHEMA), listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {}), ("BBB", 22, {})])
    later = spark.createDataFrame([("config/domains/t1_current/2024-02-01.json", "t1_current", "2024-02-01", ["BBB", "CCC", "DDD"])], universe(spark, []).schema)
    lists = universe(spark, ["AAA"]).union(later)
    old = members.first_lists(lists)
    wh, _ = replay_layers(spark, quotes, listings, old, fresh_root(spark, "members-test"), RUN)
    stopping = Stops(spark, wh.root)
    stopping.last = "quality.quarantine"
    with pytest.raises(RuntimeError, match="stopped"):
        members.admit_new_members(stopping, quotes, old, lists, LATER)
    _, added = members.admit_new_members(wh, quotes, old, lists, LATER)
    assert {(r.symbol, r.cik, r.trade_date.isoformat()) for r in added.collect()} == {("BBB", c, d) for c in (2, 22) for k, d in enumerate(DAYS) if k != 38}
    assert {(r.symbol, r.reject_reason) for r in wh.read("quality.quarantine").select(F.regexp_extract("doc_path", "symbol=(\\w+)", 1).alias("symbol"), "reject_reason").collect()} == {("BBB", "price:open"), ("EEE", "not_in_universe")}
    assert {(r.symbol, r.cik) for r in wh.read("mart.stock_perf_current").collect()} == {("AAA", 1), ("BBB", 2), ("BBB", 22)}
    assert [r.symbol for r in wh.read("quality.members_without_history").collect()] == ["DDD"]
    assert wh.read("staging.stocks").where("symbol = 'CCC'").count() == 1
    before = contents(wh)
    report, added = members.admit_new_members(wh, quotes, old, lists, LATER)
    assert not sum(report.inserted.values()) and added.count() == 0 and contents(wh) == before
    assert loads.curate_full(wh, LATER).inserted["curated.fact_stock_prices"] == 0


def test_new_members_are_staged_from_held_rows(spark, monkeypatch):
    """The steps of an admission read its candles and documents several times."""
    quotes, lists = spark.createDataFrame(history("AAA", [1], DAYS) + history("BBB", [2, 3], DAYS), LINE_SCHEMA), universe(spark, ["AAA", "BBB"])
    held, add, missing = [], members.add_late_candles, members.missing_history_files
    monkeypatch.setattr(members, "add_late_candles", lambda wh, candles, *more: held.append(candles.storageLevel.useDisk) or add(wh, candles, *more))
    monkeypatch.setattr(members, "missing_history_files", lambda lines, new: held.append(lines.storageLevel.useDisk) or missing(lines, new))
    wh, _ = replay_layers(spark, quotes, listing_lines(spark, [("BBB", 2, {})]), universe(spark, ["AAA"]), fresh_root(spark, "held-members"), RUN)
    _, added = members.admit_new_members(wh, quotes, universe(spark, ["AAA"]), lists, LATER)
    assert [int(r.close) for r in added.orderBy("trade_date").collect()] == [2, 3] and held == [True, True]


def test_quarantined_records_are_taken_back_once(spark):
    """AAA's document is landed again: day 3 is mended, day 4 too but a daily document's candle came first, day 5
    fails for another reason, and the new document ends before day 39.  BBB joins the universe."""
    closes = [*range(100, 103), "n/a", "n/a", "n/a", *range(106, 139), "n/a"]
    early = history("AAA", closes, DAYS) + history("BBB", [7], DAYS[:1])
    early.append((daily_path("t1", DAYS[4]), at(7), 0, daily_envelope(DAYS[4]), candle(DAYS[4], 55, "AAA")))
    early.append((daily_path("t1", DAYS[6]), at(8), 0, daily_envelope(DAYS[6]), candle(DAYS[6], None, "AAA")))
    newer = history("AAA", [*range(100, 105), 105, *range(106, 139)], DAYS, landed=at(9, 9))
    newer[5] = (*newer[5][:4], candle(DAYS[5], 105, volume=-1))
    listings = listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})])
    wh, _ = replay_layers(spark, spark.createDataFrame(early, LINE_SCHEMA), listings, universe(spark, ["AAA"]), fresh_root(spark, "recheck-test"), RUN)
    facts = wh.read("curated.fact_stock_prices").count()
    quotes, lists = spark.createDataFrame(early + newer, LINE_SCHEMA), universe(spark, ["AAA", "BBB"])

    stopping = Stops(spark, wh.root)
    stopping.last = "quality.quarantine"
    with pytest.raises(RuntimeError, match="stopped"):
        rechecks.recheck_quarantine(stopping, quotes, lists, LATER)
    report, checked = rechecks.recheck_quarantine(wh, quotes, lists, LATER)
    history_records = {(r.doc_path.split("symbol=")[1][:3], r.pos): (r.reason_before, r.reason_now, r.staged) for r in checked.collect() if "historical" in r.doc_path}
    assert history_records == {
        ("AAA", 3): ("price:open", None, True), ("AAA", 4): ("price:open", None, False),
        ("AAA", 5): ("price:open", "negative_volume", False), ("BBB", 0): ("not_in_universe", None, True),
    }
    assert report.counts == {"checked": 5, "passed": 3}
    left = {(r.doc_path, r.pos): r.reject_reason for r in wh.read("quality.quarantine").collect()}
    path = history_path("t1", "AAA")
    assert left.pop((path, 5)) == "negative_volume" and left.pop((path, 39)) == "price:open" and list(left) == [(daily_path("t1", DAYS[6]), 0)]
    close = {(r.symbol, r.trade_date.isoformat()): int(r.close) for r in wh.read("staging.stocks").collect()}
    assert (close["AAA", DAYS[3]], close["AAA", DAYS[4]], close["BBB", DAYS[0]]) == (103, 55, 7)
    assert wh.read("curated.fact_stock_prices").count() == facts + 2

    before = contents(wh)
    report, checked = rechecks.recheck_quarantine(wh, quotes, lists, LATER)
    assert not sum(report.inserted.values()) and report.counts == {"checked": 2, "passed": 0} and contents(wh) == before


def test_second_backfill_reads_changed_documents_only(spark):
    """AAA stays as it was, BBB is landed again with one more day, CCC is new, and DDD joins the universe."""
    early = history("AAA", [1, "n/a", 3], DAYS) + history("BBB", [1, 2], DAYS) + history("DDD", [4, 5], DAYS)
    newer = history("BBB", [8, 9, 10], DAYS, landed=at(9, 9)) + history("CCC", [7], DAYS, landed=at(6))
    first, both = spark.createDataFrame(early, LINE_SCHEMA), spark.createDataFrame(early + newer, LINE_SCHEMA)
    old, new = universe(spark, ["AAA", "BBB", "CCC"]), universe(spark, ["AAA", "BBB", "CCC", "DDD"])
    changed, full = (Warehouse(spark, fresh_root(spark, "backfill-test")) for _ in range(2))
    report, read = backfill.stage_changed_history(changed, first, old, RUN)
    assert report.inserted["staging.stocks"] == 4 and read.count() == 3
    report, read = backfill.stage_changed_history(changed, both, new, LATER)
    assert {(r.doc_path, r.records, r.in_universe) for r in read.collect()} == {(history_path("t1", s), n, True) for s, n in [("BBB", 3), ("CCC", 1), ("DDD", 2)]}
    assert report.inserted["staging.stocks"] == 4
    loads.stage_history(full, first, old, RUN)
    loads.stage_history(full, both, new, LATER)
    assert contents(changed) == contents(full)
    report, read = backfill.stage_changed_history(changed, both, new, LATER)
    assert report.inserted["staging.stocks"] == 0 and read.count() == 0
