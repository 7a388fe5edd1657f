"""The warehouse loads: staging, star schema and the performance mart.

Every load validates, quarantines rejects keyed by (doc_path, pos), inserts
only new natural keys, and records how many rows it really inserted in
``ops.load_log``.  Any load can be rerun: the second run inserts nothing.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import date_parts
from closingbell.operators.contracts import CANDLE_COLUMNS, LISTING_COLUMNS
from closingbell.operators.keyed import first_per_key
from closingbell.operators.staging import (
    CANDLE_KEY,
    daily_candidates,
    first_candles,
    first_listings,
    history_candidates,
    listing_candidates,
    rejected,
)
from closingbell.operators.star import FACT_COLUMNS
from closingbell.operators.windows import DEFAULT_HORIZONS, snapshot_candidates
from closingbell.plans.warehouse import Warehouse
from closingbell.sources.raw import missing_history_files, path_date

DATE_KEY_FACTOR = 100_000_000  # fact and mart keys: security key * 10^8 + yyyyMMdd


@dataclass
class LoadReport:
    """What one load did: rows inserted per target plus named counts."""

    step: str
    inserted: dict[str, int] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


def _ts(run_ts) -> F.Column:
    return F.lit(run_ts).cast("timestamp")


def quarantine(wh: Warehouse, candidates: DataFrame, source_kind: str, run_ts, known_empty: bool = False) -> int:
    """Write rejected lines once per (doc_path, pos); a replay adds nothing."""
    if known_empty or rejected(candidates).isEmpty():
        return 0
    kind = F.lit(source_kind)
    if source_kind == "price":
        kind = F.when(F.col("phase") == 0, F.lit("history")).otherwise(F.lit("daily"))
    bad = rejected(candidates).select(
        kind.alias("source_kind"),
        "doc_path",
        "pos",
        "reject_reason",
        "record",
        "landed_at",
        _ts(run_ts).alias("quarantined_at"),
    )
    return wh.insert_new("quality.quarantine", first_per_key(bad, ["doc_path", "pos"], ["landed_at"]))


def load_candles(
    wh: Warehouse, candidates: DataFrame, step: str, source_kind: str, run_ts, prune_years: bool = False,
    on_error: str = "quarantine",
) -> LoadReport:
    """Quarantine rejects and insert the first valid candle per key.  Valid records whose key
    is stored already or came earlier in the batch are reported as ``duplicates``.  With ``on_error="fail"``
    a rejected record raises instead, before anything is written.

    With ``prune_years`` (small daily batches), only the staging partitions of
    the years the batch touches are read for existing keys."""
    candidates = candidates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = LoadReport(step)
        if on_error == "fail" and (bad := rejected(candidates).select("doc_path", "pos", "reject_reason").first()):
            raise ValueError(f"{step}: record {bad.pos} of {bad.doc_path} is rejected: {bad.reject_reason}")
        # One pass over the batch: how many records are valid or rejected, and which years does it touch?
        stats = candidates.agg(
            F.count_if(F.col("reject_reason").isNull()).alias("good"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("bad"),
            F.collect_set(F.year("trade_date")).alias("years"),
        ).first()
        partitions = F.col("trade_year").isin([int(y) for y in stats.years]) if prune_years else None
        report.counts["rejected"] = quarantine(wh, candidates, source_kind, run_ts, known_empty=stats.bad == 0)
        inserted = wh.insert_new(
            "staging.stocks", first_candles(candidates).select(*CANDLE_COLUMNS), partitions=partitions
        )
        report.inserted["staging.stocks"] = inserted
        report.counts["duplicates"] = stats.good - inserted
        wh.log(step, "staging.stocks", inserted, run_ts)
        return report
    finally:
        candidates.unpersist()


def stage_listing(wh: Warehouse, listing_lines: DataFrame, run_ts) -> LoadReport:
    """Load every stored listing snapshot: first valid row per (symbol, cik) wins."""
    candidates = listing_candidates(listing_lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = LoadReport("stage_listing")
        report.counts["rejected"] = quarantine(wh, candidates, "listing", run_ts)
        inserted = wh.insert_new("staging.stocks_meta", first_listings(candidates).select(*LISTING_COLUMNS))
        report.inserted["staging.stocks_meta"] = inserted
        wh.log("stage_listing", "staging.stocks_meta", inserted, run_ts)
        return report
    finally:
        candidates.unpersist()


def stage_history(wh: Warehouse, quote_lines: DataFrame, universe_lists: DataFrame, run_ts) -> LoadReport:
    """Backfill staging candles from the stored history documents of universe members."""
    report = load_candles(
        wh, history_candidates(quote_lines, universe_lists), "stage_history", "history", run_ts
    )
    report.counts["missing_history_files"] = missing_history_files(quote_lines, universe_lists).count()
    return report


def stage_daily(wh: Warehouse, quote_lines: DataFrame, run_date, run_ts, skip_weekends: bool = False, on_error: str = "quarantine") -> LoadReport:
    """Add the daily documents of business date ``run_date - 1`` to staging candles.

    With ``skip_weekends``, a Sunday or Monday run (a weekend business date)
    does nothing; holidays are not considered.  With ``on_error="fail"`` a rejected
    record stops the load before it writes.
    """
    business = _as_date(run_date) - dt.timedelta(days=1)
    step = f"stage_daily:{business.isoformat()}"
    if skip_weekends and business.weekday() >= 5:
        return LoadReport(step)
    return load_candles(wh, daily_candidates(quote_lines, business), step, "daily", run_ts, prune_years=True, on_error=on_error)


def daily_path_dates(quote_lines: DataFrame) -> list[dt.date]:
    """The distinct path dates of landed daily documents, ascending (one per business day)."""
    rows = (
        quote_lines.where(F.col("doc_path").contains("/incremental/"))
        .select(path_date().alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
        .orderBy("d")
        .collect()
    )
    return [r.d for r in rows]


def _only_rejects_keep_text(candidates: DataFrame) -> DataFrame:
    """Only the quarantine needs a record's text, so valid rows are held without it."""
    return candidates.withColumn("record", F.when(F.col("reject_reason").isNotNull(), F.col("record")))


@contextlib.contextmanager
def held(candidates: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> Iterator[DataFrame]:
    """Validated lines for several steps: computed on first use and kept until the block ends.

    They are kept on disk by default, so that the steps in between have all the memory.
    """
    candidates = _only_rejects_keep_text(candidates).persist(level)
    try:
        yield candidates
    finally:
        candidates.unpersist()


def _insert_by_step(wh: Warehouse, candidates: DataFrame) -> dict[tuple[int, dt.date | None], int]:
    """Insert the first valid candle of every new key; counts by phase and path date what was inserted."""
    known = wh.read("staging.stocks").select(*CANDLE_KEY)
    fresh = first_candles(candidates).join(known, CANDLE_KEY, "left_anti").select(*CANDLE_COLUMNS, "phase", "path_date")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Counted first: ``fresh`` depends on staging, so the append makes Spark drop and recompute what it holds.
        counts = {(r["phase"], r["path_date"]): r["count"] for r in fresh.groupBy("phase", "path_date").count().collect()}
        wh.append("staging.stocks", fresh.select(*CANDLE_COLUMNS))
        return counts
    finally:
        fresh.unpersist()


def stage_daily_all(wh: Warehouse, quote_lines: DataFrame, run_ts) -> LoadReport:
    """Stage every landed daily document as if ``stage_daily`` ran for each
    path date in ascending order, in one pass.

    Arrival order puts earlier path dates first, so the first valid record of
    a key across all dates is the one the date-by-date runs would insert.
    """
    dates = daily_path_dates(quote_lines)
    report = LoadReport("stage_daily")
    if not dates:
        return report
    candidates = _only_rejects_keep_text(daily_candidates(quote_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report.counts["rejected"] = quarantine(wh, candidates, "daily", run_ts)
        counts = _insert_by_step(wh, candidates)
        for d in dates:
            report.inserted[f"stage_daily:{d.isoformat()}"] = counts.get((1, d), 0)
            wh.log(f"stage_daily:{d.isoformat()}", "staging.stocks", counts.get((1, d), 0), run_ts)
        return report
    finally:
        candidates.unpersist()


def stage_prices(
    wh: Warehouse, quote_lines: DataFrame, universe_lists: DataFrame, run_ts, candidates: DataFrame | None = None
) -> LoadReport:
    """Stage the history backfill and every landed daily document in one pass,
    with the result of ``stage_history`` followed by ``stage_daily`` for each
    path date in ascending order.

    Every stored price line is validated once, rejects are quarantined in one
    write, and the first valid record per key in arrival order (history
    first, then daily by path date) is inserted in one write; the rows each
    step would have inserted are logged per step.

    A caller that needs the validated lines for other steps too passes them as
    ``candidates`` (see ``held``); ``quote_lines`` is then not read.
    """
    if candidates is None:
        validated = history_candidates(quote_lines, universe_lists).unionByName(daily_candidates(quote_lines))
        with held(validated, StorageLevel.MEMORY_AND_DISK) as candidates:
            return stage_prices(wh, quote_lines, universe_lists, run_ts, candidates)
    # Each landed document has lines among the candidates, so they tell which documents there are.
    dates = daily_path_dates(candidates)
    report = LoadReport("stage_prices")
    report.counts["rejected"] = quarantine(wh, candidates, "price", run_ts)
    counts = _insert_by_step(wh, candidates)
    for step, key in [("stage_history", (0, None)), *((f"stage_daily:{d.isoformat()}", (1, d)) for d in dates)]:
        report.inserted[step] = counts.get(key, 0)
        wh.log(step, "staging.stocks", counts.get(key, 0), run_ts)
    report.counts["missing_history_files"] = missing_history_files(candidates, universe_lists).count()
    return report


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# ---------------------------------------------------------------- star schema


def load_dim_security(wh: Warehouse, run_ts) -> int:
    """Add new (symbol, cik) pairs from staging listings; known pairs never change.

    New keys continue after the current maximum, numbered in (symbol, cik)
    order.  Only the new pairs of one run are numbered, and they are bounded by
    the size of a listing, so the single ordered window stays small.
    """
    dim = wh.read("curated.dim_stock_meta")
    incoming = wh.read("staging.stocks_meta").select("symbol", "cik", "name", "sector", "sub_industry", "domain")
    fresh = incoming.join(dim.select("symbol", "cik"), ["symbol", "cik"], "left_anti")
    top = dim.agg(F.max("stock_meta_sk").alias("top")).first().top or 0
    numbered = fresh.withColumn(
        "stock_meta_sk", F.lit(top) + F.row_number().over(Window.orderBy("symbol", "cik"))
    )
    out = numbered.withColumn("created_at", _ts(run_ts))
    return wh.append("curated.dim_stock_meta", out)


def load_dim_date(wh: Warehouse, run_ts, candles: DataFrame | None = None) -> int:
    """Add every trade date of ``candles`` (default: all of staging) not yet in the date dimension.

    The key is the date as ``yyyyMMdd``, so it needs no coordination."""
    candles = wh.read("staging.stocks") if candles is None else candles
    dates = candles.select(F.col("trade_date").alias("date")).distinct()
    fresh = dates.join(wh.read("curated.dim_trade_date").select("date"), "date", "left_anti")
    out = fresh.select(
        F.date_format("date", "yyyyMMdd").cast("bigint").alias("date_sk"),
        "date",
        *date_parts(F.col("date")),
        _ts(run_ts).alias("created_at"),
    )
    return wh.append("curated.dim_trade_date", out)


def _security_keys(wh: Warehouse, *columns) -> DataFrame:
    return wh.read("curated.dim_stock_meta").select(*columns)


def _date_keys(wh: Warehouse, *columns) -> DataFrame:
    """The date dimension holds one row per calendar day, so it is small by
    construction (36,525 rows per century) and always broadcast."""
    return F.broadcast(wh.read("curated.dim_trade_date").select(*columns))


def fact_of_candles(wh: Warehouse, candles: DataFrame, unlisted: Observation | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Candles swapped to dimension keys: every security row of the ticker, and the date.

    With ``unlisted``, candles whose ticker has no security row are counted
    (as ``n``) while the rows are produced, instead of in a separate job.
    Columns named in ``carry`` are passed through.
    """
    sec = _security_keys(wh, "symbol", F.col("stock_meta_sk").alias("symbol_sk"))
    dates = _date_keys(wh, F.col("date").alias("trade_date"), F.col("date_sk").alias("trade_date_sk"))
    if unlisted is None:
        joined = candles.join(sec, "symbol").join(dates, "trade_date")
    else:
        matched = candles.join(sec, "symbol", "left").observe(
            unlisted, F.count_if(F.col("symbol_sk").isNull()).alias("n")
        )
        joined = matched.where(F.col("symbol_sk").isNotNull()).join(dates, "trade_date")
    return joined.select(
        (F.col("symbol_sk") * DATE_KEY_FACTOR + F.col("trade_date_sk")).alias("stock_price_sk"),
        "symbol_sk",
        "trade_date_sk",
        "open",
        "high",
        "low",
        "close",
        "adjusted_close",
        "volume",
        *carry,
    )


def curate_full(wh: Warehouse, run_ts) -> LoadReport:
    """Both dimensions, then every missing fact row; reports candles without a listing."""
    report = LoadReport("curate_full")
    report.inserted["curated.dim_stock_meta"] = load_dim_security(wh, run_ts)
    report.inserted["curated.dim_trade_date"] = load_dim_date(wh, run_ts)
    staging = wh.read("staging.stocks")
    unlisted = Observation("unlisted_candles")
    report.inserted["curated.fact_stock_prices"] = wh.insert_new(
        "curated.fact_stock_prices", fact_of_candles(wh, staging, unlisted)
    )
    report.counts["unlisted_candles"] = int(unlisted.get.get("n", 0))
    for target, n in report.inserted.items():
        wh.log("curate_full", target, n, run_ts)
    return report


def high_water_mark(wh: Warehouse):
    """The latest trade date that has a fact row; None when the fact is empty.

    A date key is its ``yyyyMMdd`` value (see ``load_dim_date``), so the
    greatest key of the fact is the greatest date with a fact row, and the
    date dimension need not be read.  Of the fact, only the newest year's keys are.
    """
    fact = wh.read_partitioned("curated.fact_stock_prices")
    year = fact.agg(F.max("trade_year").alias("y")).first().y
    return None if year is None else date_of_key(fact.where(F.col("trade_year") == year).agg(F.max("trade_date_sk").alias("k")).first().k)


def date_of_key(date_sk: int) -> dt.date:
    """The date a date-dimension key stands for (keys are ``yyyyMMdd``)."""
    return dt.date(date_sk // 10000, date_sk // 100 % 100, date_sk % 100)


def curate_incremental(wh: Warehouse, run_ts, bootstrap: bool = False, mark: dt.date | None = None) -> LoadReport:
    """New staging dates into the date dimension, then facts strictly after the
    high-water mark taken before the run.  Securities are not refreshed.  An empty
    fact has no mark and stays empty, unless ``bootstrap`` asks to fill it completely.
    To finish a run that was interrupted, pass the ``mark`` it began with.

    The mark is used as a literal, so the staging scan prunes to the
    ``trade_year`` partitions at or after it.
    """
    report = LoadReport("curate_incremental")
    mark = mark or high_water_mark(wh)
    report.counts["mark"] = mark
    report.inserted["curated.dim_trade_date"] = load_dim_date(wh, run_ts)
    facts = 0
    if mark is None and bootstrap:
        facts = wh.insert_new("curated.fact_stock_prices", fact_of_candles(wh, wh.read("staging.stocks")))
    if mark is not None:
        staging = wh.read_partitioned("staging.stocks")
        newer = staging.where((F.col("trade_year") >= mark.year) & (F.col("trade_date") > F.lit(mark)))
        newer = newer.select(*CANDLE_COLUMNS)
        facts = wh.insert_new(
            "curated.fact_stock_prices",
            fact_of_candles(wh, newer),
            partitions=F.col("trade_year") >= mark.year,
        )
    report.inserted["curated.fact_stock_prices"] = facts
    for target, n in report.inserted.items():
        wh.log("curate_incremental", target, n, run_ts)
    return report


# ---------------------------------------------------------------- mart


def priced_securities(wh: Warehouse, price: str = "close") -> DataFrame:
    """Fact rows with the security's natural key and attributes and the trade date."""
    return with_natural_keys(wh, wh.read("curated.fact_stock_prices").select("symbol_sk", "trade_date_sk", price))


def with_natural_keys(wh: Warehouse, fact: DataFrame) -> DataFrame:
    sec = _security_keys(wh, F.col("stock_meta_sk").alias("symbol_sk"), "symbol", "cik", "sector", "sub_industry")
    dates = _date_keys(wh, F.col("date_sk").alias("trade_date_sk"), F.col("date").alias("trade_date"))
    return fact.join(sec, "symbol_sk").join(dates, "trade_date_sk")


def snapshot_rows(
    priced: DataFrame, run_ts, price: str = "close", horizons: Sequence[int] = DEFAULT_HORIZONS, load: str | None = None
) -> DataFrame:
    """Mart rows (valid or not) from priced fact rows; see ``snapshot_candidates``."""
    cand = snapshot_candidates(priced, horizons, price, load)
    perf_cols = [F.col(f"perf_{n}td") for n in horizons]
    return cand.select(
        (F.col("symbol_sk") * DATE_KEY_FACTOR + F.date_format("as_of_date", "yyyyMMdd").cast("bigint")).alias(
            "stock_perf_sk"
        ),
        F.col("symbol_sk").alias("stock_meta_sk"),
        "symbol",
        "cik",
        "sector",
        F.col("sub_industry").alias("industry"),
        F.col("latest_close").cast("decimal(12,4)").alias("latest_close"),
        *perf_cols,
        "as_of_date",
        _ts(run_ts).alias("refreshed_at"),
        "invalid_return",
    )


def performance_snapshot(
    wh: Warehouse, run_ts, price: str = "close", horizons: Sequence[int] = DEFAULT_HORIZONS, on_conflict: str = "skip"
) -> LoadReport:
    """Append each security's latest trailing returns to the mart.

    Securities whose base is zero or whose return does not fit are written to
    ``quality.rejected_snapshots`` instead.  Earlier snapshots are kept, and a
    rerun adds no second row per (security, as_of_date); with ``on_conflict="error"`` it
    raises before it writes.
    """
    return store_snapshots(wh, snapshot_rows(priced_securities(wh, price), run_ts, price, horizons), run_ts, on_conflict)


def store_snapshots(wh: Warehouse, rows: DataFrame, run_ts, on_conflict: str = "skip") -> LoadReport:
    """Append mart rows whose key is new, and keep invalid ones apart."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        report = LoadReport("performance_snapshot")
        known = wh.read("mart.stock_perf_current").select("stock_meta_sk", "as_of_date")
        if on_conflict == "error" and (row := rows.join(known, ["stock_meta_sk", "as_of_date"], "left_semi").first()):
            raise ValueError(f"the mart already holds {row.symbol} as of {row.as_of_date}")
        bad = rows.where("invalid_return").select(
            "symbol", "cik", "as_of_date", F.lit("invalid_return").alias("reason"), "refreshed_at"
        )
        report.counts["rejected"] = wh.insert_new("quality.rejected_snapshots", bad)
        good = rows.where(~F.col("invalid_return")).drop("invalid_return")
        inserted = wh.insert_new("mart.stock_perf_current", good)
        report.inserted["mart.stock_perf_current"] = inserted
        wh.log("performance_snapshot", "mart.stock_perf_current", inserted, run_ts)
        return report
    finally:
        rows.unpersist()


MART_COLUMNS = [
    "symbol",
    "cik",
    "sector",
    "industry",
    "latest_close",
    "perf_30td",
    "perf_60td",
    "perf_90td",
    "perf_180td",
    "as_of_date",
    "refreshed_at",
]


def mart_rows(wh: Warehouse) -> DataFrame:
    return wh.read("mart.stock_perf_current").select(*MART_COLUMNS)


def fact_in_natural_terms(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Fact rows with symbol, CIK and trade date in the place of their keys."""
    sec = _security_keys(wh, F.col("stock_meta_sk").alias("symbol_sk"), "symbol", "cik")
    dates = _date_keys(wh, F.col("date_sk").alias("trade_date_sk"), F.col("date").alias("trade_date"))
    return fact.join(sec, "symbol_sk").join(dates, "trade_date_sk").select(*FACT_COLUMNS)


def fact_rows(wh: Warehouse) -> DataFrame:
    """The stored fact in natural terms (symbol, cik, trade_date, measures)."""
    return fact_in_natural_terms(wh, wh.read("curated.fact_stock_prices"))
