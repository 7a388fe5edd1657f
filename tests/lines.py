"""Builders for small raw-line tables used by the tests.

All tickers, prices, universes and timestamps here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

LINE_SCHEMA = "doc_path string, landed_at timestamp, pos int, envelope string, record string"


def history_path(domain: str, symbol: str) -> str:
    return f"raw/stocks/daily/historical/domain={domain}/symbol={symbol}/eod_history.json"


def daily_path(domain: str, day: str) -> str:
    return f"raw/stocks/daily/incremental/domain={domain}/date={day}/eod_incremental.json"


def listing_path(domain: str, day: str) -> str:
    return f"raw/stocks/stock_lists/domain={domain}/stock_list_{day}.json"


def history_envelope(symbol: str, domain: str = "t1", **over) -> str:
    env = {"symbol": symbol, "domain": domain, "source": "test-feed", "ingestion_type": "historical",
           "ingested_at": "2024-01-03T06:00:00+00:00"}
    env.update(over)
    return json.dumps({k: v for k, v in env.items() if v is not ...})


def daily_envelope(day: str, domain: str = "t1", **over) -> str:
    env = {"eod_date": day, "domain": domain, "source": "test-feed", "ingestion_type": "incremental",
           "ingested_at": "2024-01-03T06:00:00+00:00"}
    env.update(over)
    return json.dumps({k: v for k, v in env.items() if v is not ...})


def candle(day: str, close, code: str | None = None, **over) -> str:
    rec = {"date": day, "open": close, "high": close, "low": close, "close": close,
           "adjusted_close": close, "volume": 100}
    if code is not None:
        rec = {"code": code, **rec}
    rec.update(over)
    return json.dumps({k: v for k, v in rec.items() if v is not ...})


def listing_envelope(domain: str = "t1", ingested_at: str = "2024-01-02T07:00:00+00:00") -> str:
    return json.dumps({"domain": domain, "source": "test-page", "ingested_at": ingested_at})


def listing_record(symbol: str, cik, name="Test Co", sector="Energy", sub_industry="Pipelines") -> str:
    return json.dumps({"symbol": symbol, "name": name, "sector": sector, "sub_industry": sub_industry,
                       "headquarters": "Nowhere", "CIK": cik})


def at(hour: int, day: int = 3) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, 0, 0)


def trading_days(start: dt.date, n: int) -> list[str]:
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def history(symbol, closes, days, landed=None, domain="t1"):
    """History lines of one made-up ticker."""
    landed = landed or at(6)
    env = history_envelope(symbol, domain)
    return [(history_path(domain, symbol), landed, i, env, candle(d, c)) for i, (d, c) in enumerate(zip(days, closes))]


def universe(spark, members, domain="t1"):
    return spark.createDataFrame(
        [(f"config/domains/{domain}_current/2024-01-01.json", f"{domain}_current", "2024-01-01", members)],
        "file_path string, domain string, list_date string, symbols array<string>",
    )


def listing_lines(spark, pairs, day="2024-01-02"):
    rows = [
        (listing_path("t1", day), at(7, 2), i, listing_envelope(), listing_record(sym, cik, **extra))
        for i, (sym, cik, extra) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)
