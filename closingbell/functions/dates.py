"""Date and time parsing, date parts and daily landing folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE = r"^[0-9]{8}$"
_ISO_DATETIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2}(:[0-9]{2})?)?)?)?\z"
)

DAILY_ROOT = "raw/stocks/daily/incremental"
HISTORY_ROOT = "raw/stocks/daily/historical"
LISTING_ROOT = "raw/stocks/stock_lists"


def parse_trade_date(text: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYYMMDD`` in ASCII digits forming a real date, else null.

    Partial dates (``2024-1-5``, a bare year), impossible dates (``2024-02-31``),
    week dates, a time part and year zero all give null.
    """
    real_year = F.substring(text, 1, 4) != "0000"
    return (
        F.when(text.rlike(_ISO_DATE) & real_year, F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(_COMPACT_DATE) & real_year, F.try_to_date(text, "yyyyMMdd"))
    )


def _iso_datetime_text(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATETIME), text)


def parse_wall_clock(text: Column) -> Column:
    """ISO date-time text with its offset discarded, the wall clock read as UTC.

    Price documents record ingestion this way.  Requires a full date; anything
    that is not an ISO date-time gives null.  The session time zone is UTC.
    """
    ntz = _iso_datetime_text(text).try_cast("timestamp_ntz")
    return ntz.cast("timestamp")


def parse_instant(text: Column) -> Column:
    """ISO date-time text converted to UTC using its offset (listing documents)."""
    return _iso_datetime_text(text).try_cast("timestamp")


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def date_parts(d: Column) -> list[Column]:
    """day, month, year and ISO day_of_week of a date column."""
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        iso_weekday(d).alias("day_of_week"),
    ]


def business_date(run_date: Column) -> Column:
    """A daily run fetches the previous calendar day."""
    return F.date_sub(run_date, 1)


def daily_folder(domain: Column, bdate: Column) -> Column:
    return F.concat(
        F.lit(f"{DAILY_ROOT}/domain="), domain, F.lit("/date="), F.date_format(bdate, "yyyy-MM-dd")
    )


def daily_path(domain: Column, bdate: Column) -> Column:
    return F.concat(daily_folder(domain, bdate), F.lit("/eod_incremental.json"))


def history_path(domain: Column, symbol: Column) -> Column:
    return F.concat(
        F.lit(f"{HISTORY_ROOT}/domain="), domain, F.lit("/symbol="), symbol, F.lit("/eod_history.json")
    )


def listing_path(domain: Column, snapshot: Column) -> Column:
    return F.concat(
        F.lit(f"{LISTING_ROOT}/domain="),
        domain,
        F.lit("/stock_list_"),
        F.date_format(snapshot, "yyyy-MM-dd"),
        F.lit(".json"),
    )


def is_market_run(run_date: Column) -> Column:
    """False for Sunday and Monday runs, whose business date is a weekend day."""
    return ~F.weekday(run_date).isin(0, 6)
