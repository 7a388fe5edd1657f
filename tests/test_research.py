"""Momentum groups, sector indexes, daily quality and recorded vendor answers, on made-up markets."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from closingbell.operators import quality, research

FACT = "symbol string, cik long, trade_date date, adjusted_close decimal(12,4)"


def market(seed: int):
    """Prices by (symbol, cik) and date, with gaps, zeros and securities that stop."""
    draw, out = random.Random(seed), {}
    for k in range(23):
        days = [dt.date(2023, 1, 2) + dt.timedelta(days=n) for n in range(draw.choice([70, 200, 200]))]
        out[f"S{k % 21:02}", k] = {d: Decimal(draw.choice([0] + [draw.randint(1, 99999)] * 40)) / 100 for d in days if draw.random() < 0.9}
    return out


def frame(spark, prices):
    return spark.createDataFrame([(*security, day, price) for security, days in prices.items() for day, price in days.items()], FACT).repartition(3)


def rounded(price, base):
    if price is None or not base:
        return None
    value = (Decimal(price) / base - 1).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    return value if abs(value) < 10000 else None


def test_momentum_groups_equal_a_plain_ranking(spark):
    prices, months = market(3), defaultdict(list)
    for security, series in prices.items():
        days = sorted(series)
        last = {(d.year, d.month): k for k, d in enumerate(days)}
        for (year, month), k in last.items():
            after = last.get((year, month + 1))
            momentum = rounded(series[days[k]], series[days[k - 20]] if k >= 20 else None)
            if momentum is not None:
                months[dt.date(year, month, 1)].append((momentum, security, rounded(None if after is None else series[days[after]], series[days[k]])))
    want = defaultdict(list)
    for month, rows in months.items():
        for i, (momentum, _, following) in enumerate(sorted(rows, key=lambda r: r[:2])):
            want[month, 10 * i // len(rows) + 1].append((momentum, following))
    got = research.momentum_backtest(frame(spark, prices), days=20).collect()
    assert len(got) == len(want) > 40
    for r in got:
        members = want[r.month, r.bucket]
        followed = [float(f) for _, f in members if f is not None]
        assert (r.securities, r.followed) == (len(members), len(followed))
        assert r.avg_momentum == pytest.approx(sum(float(m) for m, _ in members) / len(members))
        assert r.avg_next_return == (pytest.approx(sum(followed) / len(followed)) if followed else None)


def test_sector_levels_follow_the_sector_of_the_day(spark):
    prices, move = market(5), dt.date(2023, 3, 1)
    periods = []
    for symbol, cik in prices:
        first = ["energy", "utilities", None][cik % 3]
        periods.append((symbol, cik, first, dt.date(2023, 2, 1), move if cik % 4 == 0 else None))
        if cik % 4 == 0:
            periods.append((symbol, cik, "materials", move, None))
    returns = defaultdict(list)
    for (symbol, cik), series in prices.items():
        days = sorted(series)
        for before, day in zip(days, days[1:]):
            if series[before]:
                sector = "materials" if cik % 4 == 0 and day >= move else ["energy", "utilities", None][cik % 3]
                returns[sector, day].append(float(series[day]) / float(series[before]) - 1)
    listing = spark.createDataFrame(periods, "symbol string, cik long, sector string, valid_from date, valid_to date")
    got = {(r.sector, r.trade_date): r for r in research.sector_index(frame(spark, prices), listing).collect()}
    assert got.keys() == returns.keys()
    level = defaultdict(lambda: 100.0)
    for sector, day in sorted(returns, key=lambda key: key[1]):
        average = sum(returns[sector, day]) / len(returns[sector, day])
        level[sector] *= 1 + average
        r = got[sector, day]
        assert (r.securities, r.avg_return, r.index_level) == (len(returns[sector, day]), pytest.approx(average, abs=1e-12), pytest.approx(level[sector]))


def test_quality_counts_by_day(spark):
    def row(symbol, day, close=5, volume=9, phase=0, path=None, outdated=False):
        return (symbol, dt.date(2024, 1, day), 5, 6, 4, close, close, volume, phase, path and dt.date(2024, 1, path), outdated)

    rows = [row("AAA", 2), row("AAA", 5, volume=0), row("BBB", 2, close=7, outdated=True), row("BBB", 3), row("BBB", 5), row("BBB", 4, phase=1, path=8), row("ZZZ", 3, phase=1, path=8)]
    schema = "symbol string, trade_date date, open int, high int, low int, close int, adjusted_close int, volume long, phase int, path_date date, outdated boolean"
    marks = spark.createDataFrame([(dt.date(2024, 1, 8), dt.date(2024, 1, 5))], "path_date date, mark date")
    listings = spark.createDataFrame([("AAA",), ("BBB",), ("BBB",)], "symbol string")
    got = {r.trade_date.day: tuple(r)[1:] for r in quality.quality_by_day(spark.createDataFrame(rows, schema), listings, marks).collect()}
    # candles, expected, missing, out_of_range, zero_volume, outdated, unlisted, late
    assert got == {2: (2, 2, 0, 1, 0, 1, 0, 0), 3: (2, 3, 1, 0, 0, 0, 1, 0), 4: (1, 2, 1, 0, 0, 0, 0, 1), 5: (2, 2, 0, 0, 1, 0, 0, 0)}
