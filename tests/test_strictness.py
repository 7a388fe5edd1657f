"""Inputs close to valid ones that the checks must refuse, and reports over hand-made candles."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from lines import LINE_SCHEMA, candle, history_envelope, history_path, listing_envelope, listing_record
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_wall_clock
from closingbell.operators.checks import check_payload, check_required, coerce_integers, normalize_labels, quantize_prices
from closingbell.operators.contracts import  validate_listings
from closingbell.operators.quality import price_range_anomalies
from closingbell.operators.windows import monthly_candles


def test_payloads_with_text_behind_them_are_refused(spark):
    bodies = ['[{"a":1}] trailing', "[1][2]", "[1]", "\n", None, "{}", "[]", '[1],"#end"', "nope"]
    rows = spark.createDataFrame([(k, 200, body) for k, body in enumerate(bodies)], "reply_id long, status int, body string")
    reasons = {r.reply_id: r.reason for r in check_payload(rows).collect()}
    assert [reasons[k] for k in range(len(bodies))] == ["not_json", "not_json", None, "empty_body", "empty_body", "not_list", "empty_list", "not_json", "not_json"]


def test_records_that_are_no_objects_name_no_key(spark):
    records = ["[1]", candle("2024-01-02", 1) + " junk", candle("2024-01-02", 1)]
    rows = [(history_path("t1", "AAA"), dt.datetime(2024, 1, 3), k, history_envelope("AAA"), record) for k, record in enumerate(records)]
    got = {r.pos: (r.missing_key, r.bad_json) for r in check_required(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got == {0: (None, True), 1: (None, True), 2: (None, False)}


RECORD_TEXTS = [
    candle("2024-01-02", 1, place="Fields, NaN, Infinity, TX"), candle("2024-01-02", float("nan")), candle("2024-01-02", 1).replace('"', "'"),
    candle("2024-01-02", 1, place="a") .replace('"a"', '"a\tb"'), candle("2024-01-02", None), candle("2024-01-02", "NaN"), "{}", "", "5", "null",
    candle("2024-01-02", 1) + candle("2024-01-02", 1), candle("2024-01-02", 1) + ",", candle("2024-01-02", 1)[:-1], "{open: 1}",
    '{"open": 01}', '{"volume": 1, "volume": null}', " " + candle("2024-01-02", -float("inf")) + "\n", candle("2024-01-02", 1, open=...), None,
]


def test_labels_of_records_with_odd_places(spark):
    record = listing_record("AAA", 7).replace("Nowhere", "Fields, Infinity, TX")
    lines = spark.createDataFrame([("p", dt.datetime(2024, 1, 3), 0, listing_envelope(), record)], LINE_SCHEMA)
    assert validate_listings(lines).first().reject_reason is None
    assert {r.field for r in normalize_labels(lines).collect()} == {"name", "sector", "sub_industry"}


@pytest.mark.parametrize("text, valid", [
    ("2024-01-05T10:00:00+02:00", True), ("2024-01-05 10:00:00.123", True), ("2024-01-05T9:5:1", False),
    ("2024-01-05 10:00:00 Europe/Paris", False), ("2024-01", False),
])
def test_only_iso_times_parse(spark, text, valid):
    parsed = spark.createDataFrame([(text,)], "v string").select(parse_wall_clock(F.col("v")).isNotNull().alias("ok")).first().ok
    assert parsed == valid


CANDLES = "symbol string, cik long, trade_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), close decimal(12,4), adjusted_close decimal(12,4), volume long, sector string, sub_industry string"


def day(text, *prices):
    return ("AAA", 1, dt.date.fromisoformat(text), *map(Decimal, prices), Decimal(prices[-1]), 2**62, "s", "i")


def test_price_ranges_and_months(spark):
    rows = [day("2024-01-02", 5, 6, 4, 6), day("2024-01-31", 7, 6, 4, 5), day("2024-02-01", 5, 3, 4, 5)]
    frame = spark.createDataFrame(rows, CANDLES)
    flags = {r.trade_date.isoformat(): (r.high_below_low, r.open_outside, r.close_outside) for r in price_range_anomalies(frame).collect()}
    assert flags == {"2024-01-31": (False, True, False), "2024-02-01": (True, True, True)}
    january = next(r for r in monthly_candles(frame).collect() if r.month.month == 1)
    assert (january.open, january.high, january.low, january.close, january.trading_days) == (5, 6, 4, 5, 2)
    assert january.volume == 2**63
