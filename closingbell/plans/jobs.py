"""Runnable jobs over a folder of landed input tables.

Each job takes a Spark session and the folder holding the landed tables
(``quote_lines``, ``listing_lines``, ``universe_lists``, ``constituent_pages``
and ``fetch_replies`` as Parquet) and returns a DataFrame.  Jobs that build
warehouse tables write them under a fresh folder inside the session's shared
checkpoint folder and return what they wrote, read back.  The run timestamp of
a job is the latest landing time of its inputs, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import checks, envelopes, quality, reconcile, research
from closingbell.operators import staging as stg
from closingbell.operators import star, windows
from closingbell.operators.contracts import (
    CANDLE_COLUMNS,
    DAILY,
    HISTORY,
    LISTING_COLUMNS,
    validate_candles,
    validate_listings,
)
from closingbell.operators.keyed import LINE_ARRIVAL, first_per_key
from closingbell.plans import backfill, corrections, daily, days, landing, loads, members, rechecks
from closingbell.plans.replay import replay_layers
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root, prepare_session
from closingbell.sources import raw, tables, vendor

CONTRACT_CANDLE_OUTPUT = [*CANDLE_COLUMNS, "doc_path", "pos", "reject_reason"]
CONTRACT_LISTING_OUTPUT = ["doc_path", "pos", *LISTING_COLUMNS, "reject_reason"]
NATURAL_FACT = star.FACT_COLUMNS
DEFAULT_SOURCE = "eodfeed"


def _inputs(spark: SparkSession, folder: str):
    prepare_session(spark)
    return (
        tables.quote_lines(spark, folder),
        tables.listing_lines(spark, folder),
        tables.universe_lists(spark, folder),
    )


def run_timestamp(lines: DataFrame) -> dt.datetime:
    """A deterministic run timestamp: the latest landing time of the inputs."""
    return lines.agg(F.max("landed_at").alias("t")).first().t


def _replay(spark: SparkSession, folder: str, candidates: DataFrame | None = None):
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh, reports = replay_layers(spark, q, l, u, fresh_root(spark, "replay"), run_ts, candidates)
    return wh, reports, run_ts


# ------------------------------------------------------------------ marts


def performance_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the warehouse from the landed documents and return the
    performance mart: per security its latest close and 30/60/90/180
    trading-day returns."""
    wh, _, _ = _replay(spark, folder)
    return loads.mart_rows(wh)


def replay_layers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild staging, the star schema and the mart into a fresh root; the mart rows."""
    wh, _, _ = _replay(spark, folder)
    return loads.mart_rows(wh)


def _final_staging(spark: SparkSession, folder: str):
    q, l, u = _inputs(spark, folder)
    return stg.staging_candles(q, u), stg.staging_listings(l), q


def _natural_fact(spark: SparkSession, folder: str) -> DataFrame:
    candles, listings, _ = _final_staging(spark, folder)
    return star.natural_fact(candles, listings)


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    candles, listings, _ = _final_staging(spark, folder)
    return star.natural_fact(candles, listings, attributes=("sector", "sub_industry"))


def _snapshot(spark: SparkSession, folder: str, price: str, horizons) -> DataFrame:
    q = tables.quote_lines(spark, folder)
    run_ts = run_timestamp(q)
    cand = windows.snapshot_candidates(_priced(spark, folder), horizons, price)
    return cand.where(~F.col("invalid_return")).select(
        "symbol",
        "cik",
        "sector",
        F.col("sub_industry").alias("industry"),
        F.col("latest_close").cast("decimal(12,4)").alias("latest_close"),
        *[F.col(f"perf_{n}td") for n in horizons],
        "as_of_date",
        F.lit(run_ts).cast("timestamp").alias("refreshed_at"),
    )


def adjusted_performance_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """The performance snapshot on adjusted close, so splits do not look like losses."""
    return _snapshot(spark, folder, "adjusted_close", windows.DEFAULT_HORIZONS)


def sector_performance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and industry of the latest snapshot: securities covered and
    the average 30- and 180-day returns."""
    snap = _snapshot(spark, folder, "close", windows.DEFAULT_HORIZONS)
    return snap.groupBy("sector", "industry").agg(
        F.count(F.lit(1)).alias("securities"),
        F.avg(F.col("perf_30td").cast("double")).alias("avg_perf_30td"),
        F.avg(F.col("perf_180td").cast("double")).alias("avg_perf_180td"),
        F.max("as_of_date").alias("latest_as_of"),
    )


def performance_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30/60/90/180 trading-day returns on every trading date of every security."""
    return windows.performance_history(_natural_fact(spark, folder))


def lag_close_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row with the close 30, 60, 90 and 180 rows earlier."""
    return windows.lag_close(_natural_fact(spark, folder))


def recency_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact row numbered from its security's newest date."""
    return windows.recency_rank(_natural_fact(spark, folder))


def latest_per_security_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's newest fact row, when it has a close 30 rows earlier."""
    return windows.latest_per_security(_natural_fact(spark, folder))


def simple_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily simple return of each fact row against the security's previous row."""
    return windows.simple_returns(_natural_fact(spark, folder))


# ------------------------------------------------------------------ star schema


def join_dimension_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging candles joined to securities (every CIK of the ticker) and dates."""
    return _natural_fact(spark, folder)


def curate_full_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage everything, build both dimensions and the fact; the fact in natural terms."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh = Warehouse(spark, fresh_root(spark, "curate-full"))
    loads.stage_listing(wh, l, run_ts)
    loads.stage_prices(wh, q, u, run_ts)
    loads.curate_full(wh, run_ts)
    return loads.fact_rows(wh)


def _history_warehouse(spark: SparkSession, folder: str, label: str):
    """A warehouse whose staging holds history and listings, curated in full."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh = Warehouse(spark, fresh_root(spark, label))
    loads.stage_listing(wh, l, run_ts)
    loads.stage_history(wh, q, u, run_ts)
    loads.curate_full(wh, run_ts)
    return wh, q, run_ts


def curate_incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """After a full curation of history, stage every daily file and add the
    facts past the high-water mark; the fact rows this run added."""
    wh, q, run_ts = _history_warehouse(spark, folder, "curate-incremental")
    loads.stage_daily_all(wh, q, run_ts)
    before = wh.read("curated.fact_stock_prices").select("stock_price_sk")
    loads.curate_incremental(wh, run_ts)
    added = wh.read("curated.fact_stock_prices").join(before, "stock_price_sk", "left_anti")
    sec = wh.read("curated.dim_stock_meta").select(F.col("stock_meta_sk").alias("symbol_sk"), "symbol", "cik")
    dates = wh.read("curated.dim_trade_date").select(F.col("date_sk").alias("trade_date_sk"), F.col("date").alias("trade_date"))
    return added.join(sec, "symbol_sk").join(dates, "trade_date_sk").select(*NATURAL_FACT)


def high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest date with a fact row after curating the history backfill."""
    q, l, u = _inputs(spark, folder)
    return _latest_fact_date(stg.first_candles(stg.history_candidates(q, u)), l)


def _latest_fact_date(history: DataFrame, listing_lines: DataFrame) -> DataFrame:
    fact = star.natural_fact(history.select(*CANDLE_COLUMNS), stg.staging_listings(listing_lines))
    return fact.agg(F.max("trade_date").alias("mark"))


def after_high_water_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging candles (after every daily file) dated after the history fact's mark.

    The first history candles are stored, so that history is validated once for both the mark and
    staging.  They come before all daily records, so none that they displaced could win later.
    """
    q, l, u = _inputs(spark, folder)
    path = fresh_root(spark, "history-candles")
    first = stg.first_candles(stg.history_candidates(q, u)).drop("record")
    first.write.parquet(path)
    history = spark.read.schema(first.schema).parquet(path)
    mark = _latest_fact_date(history, l).first().mark
    candles = stg.first_candles(history.unionByName(stg.daily_candidates(q).drop("record"))).select(*CANDLE_COLUMNS)
    if mark is None:
        return candles.limit(0)
    return candles.where(F.col("trade_date") > F.lit(mark))


def dim_security_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging listings and the security dimension; its natural columns."""
    q, l, _ = _inputs(spark, folder)
    run_ts = run_timestamp(l)
    wh = Warehouse(spark, fresh_root(spark, "dim-security"))
    loads.stage_listing(wh, l, run_ts)
    loads.load_dim_security(wh, run_ts)
    return wh.read("curated.dim_stock_meta").select(*star.SECURITY_COLUMNS)


def dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging candles and the date dimension; its natural columns."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh = Warehouse(spark, fresh_root(spark, "dim-date"))
    loads.stage_prices(wh, q, u, run_ts)
    loads.load_dim_date(wh, run_ts)
    return wh.read("curated.dim_trade_date").select("date", "day", "month", "year", "day_of_week")


def join_star_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact joined back to both dimensions as one wide view."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh = Warehouse(spark, fresh_root(spark, "join-star"))
    loads.stage_listing(wh, l, run_ts)
    loads.stage_prices(wh, q, u, run_ts)
    loads.curate_full(wh, run_ts)
    wide = star.join_star(
        wh.read("curated.fact_stock_prices"), wh.read("curated.dim_stock_meta"), wh.read("curated.dim_trade_date")
    )
    return wide.select(
        *NATURAL_FACT, "name", "sector", "sub_industry", "day", "month", "year", "day_of_week"
    )


def audit_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Security dimension loaded at t1 from all but the newest listing snapshot,
    then at t2 from all snapshots: each pair keeps the stamp of its first load."""
    _, l, _ = _inputs(spark, folder)
    t1 = run_timestamp(l)
    t2 = t1 + dt.timedelta(days=1)
    newest = l.select(raw.path_snapshot().alias("s")).agg(F.max("s")).first()[0]
    wh = Warehouse(spark, fresh_root(spark, "audit"))
    loads.stage_listing(wh, l.where(raw.path_snapshot() < F.lit(newest)), t1)
    loads.load_dim_security(wh, t1)
    loads.stage_listing(wh, l, t2)
    loads.load_dim_security(wh, t2)
    return wh.read("curated.dim_stock_meta").select("symbol", "cik", "created_at")


# ------------------------------------------------------------------ staging


def stage_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill staging candles from the stored history documents; the table."""
    q, _, u = _inputs(spark, folder)
    wh = Warehouse(spark, fresh_root(spark, "stage-history"))
    loads.stage_history(wh, q, u, run_timestamp(q))
    return wh.read("staging.stocks")


def stage_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging listings from every stored snapshot; the table."""
    _, l, _ = _inputs(spark, folder)
    wh = Warehouse(spark, fresh_root(spark, "stage-listing"))
    loads.stage_listing(wh, l, run_timestamp(l))
    return wh.read("staging.stocks_meta")


def stage_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily staging load for the newest business date after history
    and every earlier date; the rows that run inserted."""
    q, _, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    dates = loads.daily_path_dates(q)
    wh = Warehouse(spark, fresh_root(spark, "stage-daily"))
    loads.stage_history(wh, q, u, run_ts)
    if not dates:
        return wh.read("staging.stocks").limit(0)
    last = dates[-1]
    earlier = q.where(~raw.is_daily() | (raw.path_date() < F.lit(last)))
    loads.stage_daily_all(wh, earlier, run_ts)
    before = wh.read("staging.stocks").select("symbol", "trade_date")
    loads.stage_daily(wh, q, last + dt.timedelta(days=1), run_ts)
    return wh.read("staging.stocks").join(before, ["symbol", "trade_date"], "left_anti").select(*CANDLE_COLUMNS)


def insert_if_absent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging candles from history landed before the daily period, then every
    valid daily record inserted if its key is new (earliest arrival wins)."""
    q, _, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    first_daily = q.where(raw.is_daily()).agg(F.min("landed_at")).first()[0]
    early = q.where(raw.is_history())
    if first_daily is not None:
        early = early.where(F.col("landed_at") < F.lit(first_daily))
    wh = Warehouse(spark, fresh_root(spark, "insert-if-absent"))
    loads.stage_history(wh, early, u, run_ts)
    incoming = stg.valid(validate_candles(raw.scan_raw_daily(q).drop("path_domain", "path_date"), DAILY))
    batch = first_per_key(incoming, stg.CANDLE_KEY, LINE_ARRIVAL).select(*CANDLE_COLUMNS)
    wh.insert_new("staging.stocks", batch)
    wh.insert_new("staging.stocks", batch)
    return wh.read("staging.stocks")


def load_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each load of a replay really inserted, per step and target."""
    wh, _, _ = _replay(spark, folder)
    return wh.load_counts()


def load_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored price document: records inserted, dropped as repeats, or rejected."""
    q, _, u = _inputs(spark, folder)
    return reconcile.load_reconciliation(reconcile.price_candidates(q, u))


def route_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of rejected price records written by a replay."""
    wh, _, _ = _replay(spark, folder)
    return (
        wh.read("quality.quarantine")
        .where(F.col("source_kind").isin("history", "daily"))
        .select("doc_path", "pos", "reject_reason", "record")
    )


def unlisted_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging tickers no listing carries: candle count and date span."""
    candles, listings, _ = _final_staging(spark, folder)
    return star.unlisted_candles(candles, listings)


def reused_tickers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers mapped to more than one CIK in staging listings."""
    _, l, _ = _inputs(spark, folder)
    return star.reused_tickers(stg.staging_listings(l))


def _staged_by_load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The key and close of every staged candle with the load that added it, written once, and the listings."""
    q, l, u = _inputs(spark, folder)
    staged = reconcile.staged_with_step(reconcile.price_candidates(q, u))
    staged = staged.select("symbol", "trade_date", "close", "phase", "path_date", "landed_at")
    root = fresh_root(spark, "staged-by-load")
    staged.write.parquet(root)
    return spark.read.schema(staged.schema).parquet(root), stg.staging_listings(l)


def late_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows a date-by-date catch-up misses but a full rebuild has: daily
    candles dated on or before the high-water mark when they arrived."""
    staged, listings = _staged_by_load(spark, folder)
    late = reconcile.late_staged(staged, listings)
    keys = listings.select("symbol", "cik").distinct()
    return late.join(keys, "symbol").select("symbol", "cik", "trade_date", "landed_at")


def check_foreign_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and mart rows of a replay whose dimension keys have no parent."""
    wh, _, _ = _replay(spark, folder)
    from closingbell.operators.quality import check_foreign_keys

    return check_foreign_keys(
        wh.read("curated.fact_stock_prices"),
        wh.read("mart.stock_perf_current"),
        wh.read("curated.dim_stock_meta"),
        wh.read("curated.dim_trade_date"),
    )


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate keys of every dimension, fact and mart row after a replay of
    the history backfill and a second run once the daily files arrived."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    root = fresh_root(spark, "surrogate-keys")
    with loads.held(reconcile.price_candidates(q, u)) as candidates:
        replay_layers(spark, q.where(raw.is_history()), l, u, root, run_ts, candidates.where(raw.is_history()))
        wh, _ = replay_layers(spark, q, l, u, root, run_ts + dt.timedelta(days=1), candidates)
    from closingbell.operators.quality import surrogate_keys

    return surrogate_keys(wh)


# ------------------------------------------------------------------ contracts and checks


def contract_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored history line validated into a candle or a reject reason."""
    q, _, _ = _inputs(spark, folder)
    return validate_candles(raw.scan_raw_history(q).drop("path_domain", "path_symbol"), HISTORY).select(
        *CONTRACT_CANDLE_OUTPUT
    )


def contract_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored daily line validated into a candle or a reject reason."""
    q, _, _ = _inputs(spark, folder)
    return validate_candles(raw.scan_raw_daily(q).drop("path_domain", "path_date"), DAILY).select(
        *CONTRACT_CANDLE_OUTPUT
    )


def contract_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored listing line validated, labels normalised, CIK cast."""
    _, l, _ = _inputs(spark, folder)
    return validate_listings(raw.scan_raw_listing(l).drop("path_domain")).select(*CONTRACT_LISTING_OUTPUT)


def check_not_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated candles and listings holding a null in a required column."""
    return checks.check_not_null(
        contract_history_job(spark, folder), contract_daily_job(spark, folder), contract_listing_job(spark, folder)
    )


def check_unique_job(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys repeated among valid history and daily lines."""
    return checks.check_unique(contract_history_job(spark, folder).unionByName(contract_daily_job(spark, folder)))


def check_required_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first missing required key of every price line."""
    q, _, _ = _inputs(spark, folder)
    return checks.check_required(q)


def check_ingestion_type_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose ingestion tag does not match their loader."""
    q, _, _ = _inputs(spark, folder)
    return checks.check_ingestion_type(q)


def check_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's volume coerced to an integer, with a pass flag."""
    q, _, _ = _inputs(spark, folder)
    return checks.check_volume(q)


def coerce_integers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes and CIKs coerced to 64-bit integers."""
    q, l, _ = _inputs(spark, folder)
    return checks.coerce_integers(q, l)


def quantize_prices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw price value rounded half away from zero to 4 places, or null."""
    q, _, _ = _inputs(spark, folder)
    return checks.quantize_prices(q)


def parse_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's date text and the date it names, if real."""
    q, _, _ = _inputs(spark, folder)
    return checks.parse_dates(q)


def date_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each observed trade date split into day, month, year and ISO weekday."""
    q, _, _ = _inputs(spark, folder)
    return checks.date_parts_of(q)


def parse_ingested_at_job(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope ingestion times of every landed price and listing document."""
    q, l, _ = _inputs(spark, folder)
    return checks.parse_ingested_at(q, l)


def normalize_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing labels in lower snake case."""
    _, l, _ = _inputs(spark, folder)
    return checks.normalize_labels(l)


# ------------------------------------------------------------------ raw scans


def scan_raw_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every stored history document with the path's universe and ticker."""
    q, _, _ = _inputs(spark, folder)
    return raw.scan_raw_history(q)


def scan_raw_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the stored daily documents of the newest business date."""
    q, _, _ = _inputs(spark, folder)
    dates = loads.daily_path_dates(q)
    return raw.scan_raw_daily(q, dates[-1] if dates else dt.date(1970, 1, 1))


def scan_raw_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each universe's stored listing document for the newest snapshot date."""
    _, l, _ = _inputs(spark, folder)
    newest = l.select(raw.path_snapshot().alias("s")).agg(F.max("s")).first()[0]
    return raw.scan_raw_listing(l, newest)


def scan_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest ticker list of each universe as ordered rows."""
    _, _, u = _inputs(spark, folder)
    return raw.scan_universe(u)


def universe_semi_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history documents whose ticker is in its universe's latest list."""
    q, _, u = _inputs(spark, folder)
    return raw.universe_semi_join(q, u)


def missing_history_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Universe tickers without a landed history document."""
    q, _, u = _inputs(spark, folder)
    return raw.missing_history_files(q, u)


# ------------------------------------------------------------------ vendor replies


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.fetch_replies(spark, folder)


def check_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each vendor reply is a usable, non-empty JSON array."""
    return checks.check_payload(_replies(spark, folder))


def landing_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Business date and landing folder of every daily reply."""
    return envelopes.landing_partitions(_replies(spark, folder))


def market_day_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which daily run dates go ahead (weekend business dates are skipped)."""
    return envelopes.market_day_filter(_replies(spark, folder))


def flatten_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every usable reply."""
    return envelopes.flatten_envelopes(_replies(spark, folder))


def wrap_envelopes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable reply packed into a document envelope."""
    replies = _replies(spark, folder)
    run_ts = replies.agg(F.max("received_at")).first()[0]
    return envelopes.wrap_envelopes(replies, DEFAULT_SOURCE, run_ts)


# ------------------------------------------------------------------ catch-up


def daily_catch_up_job(spark: SparkSession, folder: str) -> DataFrame:
    """A warehouse curated on history catches up every missed daily run, as if
    each day was staged and its facts past the mark added in turn; the final fact."""
    wh, q, run_ts = _history_warehouse(spark, folder, "catch-up")
    days.load_days(wh, q, run_ts)
    return loads.fact_rows(wh)


# ------------------------------------------------------------------ constituent pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.constituent_pages(spark, folder)


def html_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listing fields from the first table of every constituent page."""
    from closingbell.sources import html

    return html.html_listing(_pages(spark, folder))


def html_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers of the Symbol column of every page's first table."""
    from closingbell.sources import html

    return html.html_universe(_pages(spark, folder))


def normalize_tickers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol cells of the pages and their warehouse form."""
    from closingbell.sources import html

    return html.normalize_tickers(_pages(spark, folder))


def land_listing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land one listing document per universe and snapshot date from the pages; pages without a
    members table go to ``quality.unusable_pages``."""
    pages, wh = _pages(spark, folder), Warehouse(spark, fresh_root(spark, "landing"))
    daily.report_unusable_pages(wh, pages, pages.agg(F.max("fetched_at")).first()[0])
    return landing.land_listing(pages, wh.root, daily.PAGE_SOURCE)


def refresh_universe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Save each universe's ticker list (dated and latest) from its newest page that has a
    Symbol column; universes without one go to ``quality.universes_without_page``."""
    pages, wh = _pages(spark, folder), Warehouse(spark, fresh_root(spark, "universe"))
    daily.report_universes(wh, pages, pages.agg(F.max("fetched_at")).first()[0])
    return landing.refresh_universe(pages, wh.root)


def land_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land usable history replies as raw history documents; the others go to
    ``quality.failed_replies`` with their reason."""
    replies, wh = _replies(spark, folder), Warehouse(spark, fresh_root(spark, "landing"))
    run_ts = replies.agg(F.max("received_at")).first()[0]
    daily.report_replies(wh, replies, envelopes.HISTORY_KIND, spark.createDataFrame([], "doc_path string"), run_ts)
    return landing.land_history(replies, wh.root, DEFAULT_SOURCE, run_ts)


def land_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land usable daily replies once per universe and business date,
    skipping paths already landed; replies that do not land go to ``quality.failed_replies``."""
    replies, wh = _replies(spark, folder), Warehouse(spark, fresh_root(spark, "landing"))
    run_ts = replies.agg(F.max("received_at")).first()[0]
    existing = tables.quote_lines(spark, folder).where(raw.is_daily()).select("doc_path")
    daily.report_replies(wh, replies, envelopes.DAILY_KIND, existing, run_ts)
    return landing.land_daily(replies, existing, wh.root, DEFAULT_SOURCE, run_ts)


# ------------------------------------------------------------------ SQL over the warehouse


SECTOR_SUMMARY_SQL = """
SELECT sector, count(*) AS securities, avg(perf_30td) AS avg_perf_30td, max(as_of_date) AS latest_as_of
FROM stock_perf_current
WHERE as_of_date >= :since
GROUP BY sector
"""


def sql_query_job(spark: SparkSession, folder: str) -> DataFrame:
    """A parameterised SQL query over the tables of a replay (securities per
    sector in the mart since a date)."""
    from closingbell.plans.sql import run_sql

    wh, _, _ = _replay(spark, folder)
    return run_sql(wh, SECTOR_SUMMARY_SQL, {"since": dt.date(1900, 1, 1)})


# ------------------------------------------------------------------ price reports


def price_range_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged candles whose prices contradict each other: high below low, or open or close outside them."""
    candles, _, _ = _final_staging(spark, folder)
    return quality.price_range_anomalies(candles)


def monthly_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """One candle per security and calendar month, with sector and industry."""
    return windows.monthly_candles(_priced(spark, folder))


def stale_securities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Securities that stopped trading before the market's newest day, and by how many trading days."""
    return windows.stale_securities(_natural_fact(spark, folder))


def snapshot_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each security's returns between the mart snapshots of a catch-up, one taken after every date."""
    staged, listings = _staged_by_load(spark, folder)
    reached = reconcile.catch_up_staged(staged, listings).join(listings.select("symbol", "cik").distinct(), "symbol")
    loaded = reached.withColumn("load", F.coalesce("path_date", F.lit("0001-01-01").cast("date")))
    return windows.snapshot_drift(windows.snapshot_candidates(loaded, load="load").where(~F.col("invalid_return")))


def trading_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of trading days for which a ticker has no staged candle."""
    candles, _, _ = _final_staging(spark, folder)
    return windows.trading_gaps(candles)


def outdated_candles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged candles that the vendor has since corrected or adjusted."""
    q, _, u = _inputs(spark, folder)
    return reconcile.outdated_candles(reconcile.price_candidates(q, u))


def listing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each security's name, sector and industry by period."""
    _, l, _ = _inputs(spark, folder)
    return star.listing_history(stg.valid(stg.listing_candidates(l)))


def quality_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, how complete, plausible and current the candles of a caught-up warehouse are."""
    q, l, u = _inputs(spark, folder)
    staged = reconcile.staged_with_currency(reconcile.price_candidates(q, u))
    root = fresh_root(spark, "quality-by-day")
    staged.write.parquet(root)
    staged, listings = spark.read.schema(staged.schema).parquet(root), stg.staging_listings(l)
    return quality.quality_by_day(staged, listings, reconcile.catch_up_marks(staged, listings))


def momentum_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """How securities grouped by their trailing return do in the month after."""
    return research.momentum_backtest(_natural_fact(spark, folder))


def sector_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily return and index level of every sector, each security in the sector of its day."""
    return research.sector_index(_natural_fact(spark, folder), listing_history_job(spark, folder))


# ------------------------------------------------------------------ amended histories


def admit_new_members_job(spark: SparkSession, folder: str) -> DataFrame:
    """On a warehouse built with each universe's first list, load the histories of tickers that only
    the latest list has; the facts it added."""
    q, l, u = _inputs(spark, folder)
    run_ts, old = run_timestamp(q), members.first_lists(u)
    wh, _ = replay_layers(spark, q, l, old, fresh_root(spark, "members"), run_ts)
    return members.admit_new_members(wh, q, old, u, run_ts)[1]


def stage_changed_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the first landing of every document with each universe's first list, then backfill
    again from everything; the documents that the second backfill had to read."""
    q, _, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    wh = Warehouse(spark, fresh_root(spark, "backfills"))
    backfill.stage_changed_history(wh, raw.stored_copies(q, latest=False), members.first_lists(u), run_ts)
    return backfill.stage_changed_history(wh, q, u, run_ts)[1]


def recheck_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """On a warehouse built from the first landing of every document and the first list of every universe,
    check the quarantined price records against the newest ones; what became of each."""
    q, l, u = _inputs(spark, folder)
    run_ts = run_timestamp(q)
    early = raw.stored_copies(q, latest=False)
    wh, _ = replay_layers(spark, early, l, members.first_lists(u), fresh_root(spark, "rechecks"), run_ts)
    return rechecks.recheck_quarantine(wh, q, u, run_ts)[1]


def apply_corrections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the vendor's newest prices into a warehouse built by a replay; the changed facts."""
    q, _, u = _inputs(spark, folder)
    with loads.held(reconcile.price_candidates(q, u)) as candidates:
        wh, _, run_ts = _replay(spark, folder, candidates)
        return corrections.apply_corrections(wh, candidates, run_ts)


# ------------------------------------------------------------------ vendor fetches


def _requests(spark: SparkSession, folder: str):
    """Universe members, the vendor's recorded answers and the date of the newest lists."""
    prepare_session(spark)
    lists = tables.universe_lists(spark, folder)
    return raw.scan_universe(lists), tables.vendor_answers(spark, folder), lists.agg(F.max(F.to_date("list_date"))).first()[0]


def fetch_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the full history of every universe ticker; the usable replies.  Tickers that fail are
    skipped and kept with their reason in ``quality.failed_requests``."""
    answers = vendor.fetch_history(*_requests(spark, folder))
    wh = Warehouse(spark, fresh_root(spark, "fetch"))
    answers.write.parquet(f"{wh.root}/replies")
    answers = spark.read.schema(answers.schema).parquet(f"{wh.root}/replies").withColumnRenamed("kind", "request_kind")
    failed = answers.where("error is not null").select("request_kind", "domain", "symbols", "run_date", F.col("error").alias("reason"))
    wh.insert_new("quality.failed_requests", failed.withColumn("reported_at", F.col("run_date").cast("timestamp")))
    return answers.where("error is null").drop("error")


def fetch_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the previous day's candles of every universe in one request each; any failure ends the run."""
    return vendor.fetch_daily(*_requests(spark, folder)).withColumnRenamed("kind", "request_kind").drop("error")


# ------------------------------------------------------------------ whole runs


def bootstrap_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """Start a warehouse from vendor replies and constituent pages alone; its fact."""
    replies = _replies(spark, folder)
    run_ts = replies.agg(F.max("received_at")).first()[0]
    return loads.fact_rows(daily.bootstrap_warehouse(spark, fresh_root(spark, "bootstrap"), replies, _pages(spark, folder), DEFAULT_SOURCE, run_ts))


def daily_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily cycle for every waiting reply on a warehouse built by a replay; the facts it added."""
    wh, _, _ = _replay(spark, folder)
    replies = _replies(spark, folder)
    run_ts = replies.agg(F.max("received_at")).first()[0]
    before = loads.fact_rows(wh).select("symbol", "cik", "trade_date")
    landed = tables.quote_lines(spark, folder).where(raw.is_daily()).select("doc_path")
    daily.daily_run(wh, replies, landed, DEFAULT_SOURCE, run_ts)
    return loads.fact_rows(wh).join(before, ["symbol", "cik", "trade_date"], "left_anti").select(*NATURAL_FACT)


def stream_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the waiting daily replies on a warehouse built by a replay and follow their stored documents
    as a stream; the staging candles it added."""
    from closingbell.streaming.daily import stream_documents

    wh, _, _ = _replay(spark, folder)
    replies = _replies(spark, folder)
    run_ts = replies.agg(F.max("received_at")).first()[0]
    before = wh.read("staging.stocks").select(*stg.CANDLE_KEY)
    existing = tables.quote_lines(spark, folder).where(raw.is_daily()).select("doc_path")
    landing.land_daily(replies, existing, wh.root, DEFAULT_SOURCE, run_ts)
    stream_documents(wh, wh.root, f"{wh.root}/stream", run_ts)
    return wh.read("staging.stocks").join(before, stg.CANDLE_KEY, "left_anti").select(*CANDLE_COLUMNS)


def vendor_reply_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor reply's landing outcome: landed, skipped as already landed,
    superseded by another reply for the same path, or failed with its reason."""
    landed = tables.quote_lines(spark, folder).select("doc_path")
    return envelopes.reply_audit(_replies(spark, folder), landed)
