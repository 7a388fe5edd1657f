"""Daily stream restarts, constituent pages, landing sinks and vendor replies.

Pages, replies, tickers and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from lines import LINE_SCHEMA, at, candle, daily_envelope, daily_path, history, listing_lines, universe
from pyspark.sql import functions as F

from closingbell.operators import envelopes
from closingbell.plans import loads
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root
from closingbell.streaming.daily import process_daily_batch, stream_daily

RUN = dt.datetime(2024, 2, 1, 6, 0, 0)


def _land_day(spark, landing_dir, day, symbols, closes):
    rows = [
        (daily_path("t1", day), at(6, 20), i, daily_envelope(day), candle(day, c, code=s))
        for i, (s, c) in enumerate(zip(symbols, closes))
    ]
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)


def test_stream_resumes_after_stop_without_repeats(spark):
    root = fresh_root(spark, "stream-test")
    wh = Warehouse(spark, f"{root}/wh")
    days = ["2024-01-02", "2024-01-03", "2024-01-04"]
    q = spark.createDataFrame(history("AAA", [1, 2, 3], days), LINE_SCHEMA)
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {}), ("BBB", 2, {})]), RUN)
    loads.stage_history(wh, q, universe(spark, ["AAA"]), RUN)
    loads.curate_full(wh, RUN)
    landing_dir, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    _land_day(spark, landing_dir, "2024-01-05", ["AAA", "BBB"], [4, 40])
    stream_daily(spark, landing_dir, f"{root}/wh", checkpoint, RUN)
    first = wh.read("staging.stocks").count()
    # A late record for 2024-01-03 (already staged) and new days arrive after a stop.
    _land_day(spark, landing_dir, "2024-01-08", ["AAA", "BBB", "AAA"], [5, 41, 9])
    stream_daily(spark, landing_dir, f"{root}/wh", checkpoint, RUN)
    stream_daily(spark, landing_dir, f"{root}/wh", checkpoint, RUN)
    staged = {(r.symbol, r.trade_date): r.close for r in wh.read("staging.stocks").collect()}
    assert first == 5
    assert len(staged) == 7
    fact_dates = loads.fact_rows(wh).groupBy("symbol").agg(F.max("trade_date").alias("d")).collect()
    assert {r.symbol: r.d for r in fact_dates} == {"AAA": dt.date(2024, 1, 8), "BBB": dt.date(2024, 1, 8)}
    assert wh.read("curated.fact_stock_prices").count() == 7


class StopsWithinFacts(Warehouse):
    """Stores only the newest day of a fact write and then stops, as a lost job may."""

    def append(self, table, rows):
        if table != "curated.fact_stock_prices":
            return super().append(table, rows)
        super().append(table, rows.where("trade_date_sk = 20240108"))
        raise RuntimeError("stopped")


def test_batch_stopped_within_its_fact_write_is_completed(spark):
    root = fresh_root(spark, "stream-stop")
    wh = Warehouse(spark, f"{root}/wh")
    loads.stage_listing(wh, listing_lines(spark, [("AAA", 1, {})]), RUN)
    loads.stage_history(wh, spark.createDataFrame(history("AAA", [1], ["2024-01-04"]), LINE_SCHEMA), universe(spark, ["AAA"]), RUN)
    loads.curate_full(wh, RUN)
    rows = [(daily_path("t1", "2024-01-08"), at(6, 9), k, daily_envelope("2024-01-08"), candle(day, 2, code="AAA"))
            for k, day in enumerate(["2024-01-05", "2024-01-08"])]
    batch = spark.createDataFrame(rows, LINE_SCHEMA)
    with pytest.raises(RuntimeError):
        process_daily_batch(StopsWithinFacts(spark, wh.root), batch, 0, RUN, f"{root}/checkpoint")
    assert {r.trade_date.day for r in loads.fact_rows(wh).collect()} == {4, 8}
    process_daily_batch(wh, batch, 0, RUN, f"{root}/checkpoint")
    assert sorted(r.trade_date.day for r in loads.fact_rows(wh).collect()) == [4, 5, 8]


def test_only_the_first_landing_of_a_streamed_document_counts(spark):
    root = fresh_root(spark, "stream-copies")
    wh = Warehouse(spark, f"{root}/wh")

    def land(batch_id, landed, pos, symbol):
        line = (daily_path("t1", "2024-01-08"), landed, pos, daily_envelope("2024-01-08"), candle("2024-01-08", 2, code=symbol))
        process_daily_batch(wh, spark.createDataFrame([line], LINE_SCHEMA), batch_id, RUN, f"{root}/checkpoint")

    land(0, at(6, 9), 0, "AAA")
    land(1, at(6, 9), 1, "BBB")  # the rest of the same landing
    land(2, at(7, 9), 0, "CCC")  # a later copy
    assert {r.symbol for r in wh.read("staging.stocks").collect()} == {"AAA", "BBB"}


PAGE = """<html><body><p>members</p>
<table class="x"><tr><th>Symbol</th><th>Security</th><th>Sector</th><th>Sub-Industry</th>
<th>Headquarters Location</th><th>Date added</th><th>CIK</th><th>Founded</th></tr>
<tr><td><a href="#">BRK.B</a></td><td>Berk &amp; Co</td><td>Financials</td><td>Insurance</td>
<td>Omaha</td><td>2000-01-01</td><td>0001067983</td><td>1839</td></tr>
<tr><td>AAA</td><td>A Co</td><td>Energy</td><td>Pipelines</td><td>Here</td><td>2001-01-01</td><td>12</td><td>1900</td></tr>
<tr><td>AAA</td><td>A Co</td><td>Energy</td><td>Pipelines</td><td>Here</td><td>2001-01-01</td><td>12</td><td>1900</td></tr>
</table><table><tr><td>other</td></tr></table></body></html>"""

OTHER_FIRST = "<table><tr><th>Name</th></tr><tr><td>x</td></tr></table>" + PAGE


def pages(spark):
    rows = [
        (1, "https://pages.example.invalid/idx/u9?rev=1", dt.datetime(2024, 1, 5, 4, 0), PAGE),
        (2, "https://pages.example.invalid/idx/u9?rev=2", dt.datetime(2024, 1, 2, 4, 0), PAGE),
        (3, "https://pages.example.invalid/idx/u8", dt.datetime(2024, 1, 5, 4, 0), "<p>no table</p>"),
        (4, "https://pages.example.invalid/idx/u7", dt.datetime(2024, 1, 5, 4, 0), OTHER_FIRST),
    ]
    return spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, html string")


def replies(spark):
    rows = [
        (1, "history", "t1", "AAA", dt.date(2024, 1, 4), dt.datetime(2024, 1, 4, 3), 200, '[{"date": "2024-01-02", "close": NaN}]'),
        (2, "history", "t1", "AAA", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 3), 200, '[{"date": "2024-01-02", "close": 1.50}, 7]'),
        (3, "history", "t1", "BBB", dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 3), 404, '{"error": "symbol not found"}'),
        (4, "daily", "t1", "AAA,BBB", dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 6), 200, '[{"code": "AAA", "date": "2024-01-08"}]'),
        (5, "daily", "t1", "AAA,BBB", dt.date(2024, 1, 9), dt.datetime(2024, 1, 9, 7), 200, '[{"code": "AAA", "date": "2024-01-08", "x": null}]'),
        (6, "daily", "t1", "AAA,BBB", dt.date(2024, 1, 7), dt.datetime(2024, 1, 7, 6), 200, "[]"),
        (7, "daily", "t1", "AAA,BBB", dt.date(2024, 1, 10), dt.datetime(2024, 1, 10, 6), 200, '[{"code": "AAA"}]'),
    ]
    return spark.createDataFrame(
        rows, "reply_id bigint, request_kind string, domain string, symbols string, run_date date, received_at timestamp, status int, body string"
    )


def test_flatten_and_wrap(spark):
    flat = {(r.reply_id, r.pos): json.loads(r.element) for r in envelopes.flatten_envelopes(replies(spark)).collect()}
    assert flat[(2, 1)] == 7 and flat[(2, 0)] == {"date": "2024-01-02", "close": 1.5}
    assert 1 not in {k[0] for k in flat} and 6 not in {k[0] for k in flat}
    docs = {r.reply_id: json.loads(r.document) for r in envelopes.wrap_envelopes(replies(spark), "feed", RUN).collect()}
    assert docs[2]["symbol"] == "AAA" and docs[2]["ingestion_type"] == "historical" and docs[2]["data"][1] == 7
    assert docs[5]["eod_date"] == "2024-01-08" and docs[5]["data"] == [{"code": "AAA", "date": "2024-01-08", "x": None}]
    assert docs[2]["ingested_at"] == "2024-02-01T06:00:00+00:00"


def test_market_day_filter(spark):
    rows = [(i, "daily", "t1", "A", dt.date(2024, 1, d), dt.datetime(2024, 1, d), 200, "[]") for i, d in enumerate(range(6, 10))]
    df = spark.createDataFrame(rows, replies(spark).schema)
    got = {r.run_date.day: (r.business_date.day, r.run) for r in envelopes.market_day_filter(df).collect()}
    assert got == {6: (5, True), 7: (6, False), 8: (7, False), 9: (8, True)}


def test_reply_audit_agrees_with_landing(spark):
    existing = spark.createDataFrame([("raw/stocks/daily/incremental/domain=t1/date=2024-01-09/eod_incremental.json",)], "doc_path string")
    audit = {r.reply_id: (r.outcome, r.reason) for r in envelopes.reply_audit(replies(spark), existing).collect()}
    assert audit == {
        1: ("failed", "not_json"), 2: ("landed", None), 3: ("failed", "status"),
        4: ("landed", None), 5: ("superseded", None), 6: ("failed", "empty_list"), 7: ("skipped", None),
    }
