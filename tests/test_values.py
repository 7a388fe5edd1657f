"""Value rules: prices, integers, dates, times, labels, tickers, returns."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closingbell.functions.dates import iso_weekday, parse_instant, parse_trade_date, parse_wall_clock
from closingbell.functions.labels import normalize_label, normalize_ticker
from closingbell.functions.returns import exact_return
from closingbell.functions.values import coerce_integer, quantize_text
from closingbell.operators.checks import check_payload


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _json_values(spark, raw_values, kind):
    """Parse each raw JSON value text as the record field ``x``."""
    docs = [f'{{"x": {r}}}' for r in raw_values]
    df = spark.createDataFrame([(d,) for d in docs], "r string")
    return df.select(F.from_json("r", f"x {kind}").alias("s")).select(F.col("s.x").alias("x"))


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("1.00005", "1.0001"), ("-1.00005", "-1.0001"), ("2.67505", "2.6751"), ("0.00004", "0.0000"),
        ('"1e2"', "100.0000"), ('" 1.5 "', "1.5000"), ("5e-05", "0.0001"), ("99999999.99994", "99999999.9999"),
        ("99999999.99995", None), ("null", None), ("true", None), ('"abc"', None), ("NaN", None), ('"1_0"', None),
    ],
)
def test_quantize_price(spark, raw, expected):
    got = _json_values(spark, [raw], "string").select(quantize_text(F.col("x")).alias("p")).first().p
    assert (str(got) if got is not None else None) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("0", 0), ("12.9", 12), ('"12"', 12), ("-0.5", 0), ("true", 1), ("-1", -1), ('"12.9"', None),
     ("null", None), ('"0000001234"', 1234), ('" +7 "', 7), ("99999999999999999999", None), ('"1e3"', None)],
)
def test_coerce_integer(spark, raw, expected):
    got = _json_values(spark, [raw], "variant").select(coerce_integer(F.col("x")).alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2024-01-05", dt.date(2024, 1, 5)), ("20240105", dt.date(2024, 1, 5)), ("2024-1-5", None), ("2024", None),
     ("2024-02-30", None), ("2024-01-05T10:00", None), ("2024-W01-5", None), ("0000-01-01", None), (None, None)],
)
def test_parse_trade_date(spark, text, expected):
    assert _one_col(spark, [text]).select(parse_trade_date(F.col("v")).alias("d")).first().d == expected


def test_ingestion_times(spark):
    row = _one_col(spark, ["2026-01-17T10:00:00+02:00"]).select(
        parse_wall_clock(F.col("v")).alias("candle"), parse_instant(F.col("v")).alias("listing")
    ).first()
    assert row.candle == dt.datetime(2026, 1, 17, 10, 0)
    assert row.listing == dt.datetime(2026, 1, 17, 8, 0)
    bad = _one_col(spark, ["20260117T100000", "2026", " 2026-01-17T10:00:00"]).select(
        parse_wall_clock(F.col("v")).alias("t")
    )
    assert [r.t for r in bad.collect()] == [None, None, None]


def test_iso_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "d date")
    assert [r.w for r in df.select(iso_weekday(F.col("d")).alias("w")).collect()] == [7, 1]


@pytest.mark.parametrize(
    "label, expected",
    [("Oil & Gas", "oil_gas"), ("a__b", "a_b"), ("Straße", "strasse"), ("Crème Co.", "cr_me_co"),
     ("***", ""), ("   ", ""), ("", None), (None, None), ("ﬁnance", "finance"), ("  IT CONSULTING ", "it_consulting")],
)
def test_normalize_label(spark, label, expected):
    assert _one_col(spark, [label]).select(normalize_label(F.col("v")).alias("o")).first().o == expected


def test_normalize_label_ignores_case_and_settles(spark):
    labels = ["Oil & Gas", "Health  Care", "A-B-C (Class A)", "REIT's", "Straße 7", "x"]
    rows = _one_col(spark, labels).select(
        normalize_label(F.col("v")).alias("once"),
        normalize_label(F.upper("v")).alias("upper"),
        normalize_label(normalize_label(F.col("v"))).alias("twice"),
    ).collect()
    assert [r.once for r in rows] == ["oil_gas", "health_care", "a_b_c_class_a", "reit_s", "strasse_7", "x"]
    assert all(r.once == r.upper == r.twice for r in rows)


def test_normalize_ticker(spark):
    out = _one_col(spark, ["AAA.B", "A.B.C", "ab-c"]).select(normalize_ticker(F.col("v")).alias("t")).collect()
    assert [r.t for r in out] == ["AAA-B", "A-B-C", "ab-c"]


def test_exact_return_tie(spark):
    df = spark.createDataFrame([(Decimal("127"), Decimal("128"))], "a decimal(12,4), b decimal(12,4)")
    assert str(df.select(exact_return(F.col("a"), F.col("b")).alias("r")).first().r) == "-0.007813"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9)), min_size=1, max_size=40))
def test_exact_return_matches_decimal(spark, pairs):
    rows = [(Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a decimal(12,4), b decimal(12,4)")
    got = [r.r for r in df.select(exact_return(F.col("a"), F.col("b")).alias("r")).collect()]
    for (a, b), r in zip(rows, got):
        if b == 0:
            assert r is None
            continue
        want = (a / b - 1).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        assert r == (want if abs(want) < 10000 else None)


def test_check_payload(spark):
    rows = [(1, 200, '[{"a": 1}]'), (2, 200, "[]"), (3, 200, "{}"), (4, 200, '[{"a": 1'), (5, 503, "oops"),
            (6, 200, None), (7, 200, "  ")]
    df = spark.createDataFrame(rows, "reply_id bigint, status int, body string")
    got = {r.reply_id: (r.reason, r.elements) for r in check_payload(df).collect()}
    assert got == {1: (None, 1), 2: ("empty_list", 0), 3: ("not_list", None), 4: ("not_json", None),
                   5: ("status", None), 6: ("empty_body", None), 7: ("empty_body", None)}

