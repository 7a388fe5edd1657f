"""The daily loads for any number of business dates in one pass.

Loading dates one after another means that each date sees the fact's latest date as the dates before
left it.  That mark only moves forward, so it can be worked out for all dates at once, and every
table is then written once, whatever the number of dates.

The new candles are first kept in a table of their own, beside the mark that the run began with.
A run that stopped anywhere goes on from there when it is started again with the same folder: each
later step inserts only what its table lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.contracts import CANDLE_COLUMNS
from closingbell.operators.keyed import absent_keys
from closingbell.operators.reconcile import mark_winners
from closingbell.operators.staging import CANDLE_KEY, daily_candidates, valid
from closingbell.operators.windows import DEFAULT_HORIZONS
from closingbell.plans import loads
from closingbell.plans.loads import LoadReport
from closingbell.plans.runs import CORRECTIONS, closed_runs, kept
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root
from closingbell.sources.raw import path_date

STAGING, FACT, DATES = "staging.stocks", "curated.fact_stock_prices", "curated.dim_trade_date"
BEFORE_ALL = dt.date(1000, 1, 1)


def by_day(rows: DataFrame, *values) -> dict[dt.date, object]:
    """One row for each business date, which is all that reaches the driver."""
    return {row.path_date: row for row in rows.groupBy("path_date").agg(*values).collect()}


def marks_of_days(days: Sequence[dt.date], mark: dt.date, newest: dict[dt.date, dt.date]) -> dict[dt.date, dt.date]:
    """The mark each date finds: the greatest date that reached the fact before it."""
    marks = {}
    for day in days:
        marks[day] = mark
        mark = max(mark, newest.get(day, mark))
    return marks


def add_facts(wh: Warehouse, new: DataFrame, days: Sequence[dt.date], mark: dt.date, folder: str) -> DataFrame:
    """Add the staged candles past the mark of their date; returns the added rows with ``path_date``.

    Candles that were staged before this run and lie past the first mark count for the first date.
    """
    staged = wh.read_partitioned(STAGING).where((F.col("trade_year") >= mark.year) & (F.col("trade_date") > F.lit(mark)))
    due = staged.select(*CANDLE_COLUMNS).join(new.select(*CANDLE_KEY, "path_date"), CANDLE_KEY, "left")
    due = due.withColumn("path_date", F.coalesce("path_date", F.lit(days[0])))
    listed = due.join(wh.read("curated.dim_stock_meta").select("symbol").distinct(), "symbol", "left_semi")
    newest = {day: row.top for day, row in by_day(listed, F.max("trade_date").alias("top")).items()}
    marks = wh.spark.createDataFrame(list(marks_of_days(days, mark, newest).items()), "path_date date, mark date")
    past = due.join(F.broadcast(marks), "path_date").where("trade_date > mark")
    stored = wh.read_partitioned(FACT).where(F.col("trade_year") >= mark.year)
    added = kept(wh.spark, f"{folder}/facts", lambda: absent_keys(loads.fact_of_candles(wh, past, carry=("path_date",)), stored, ["symbol_sk", "trade_date_sk"]))
    wh.insert_new(FACT, added, partitions=F.col("trade_year") >= mark.year)
    return added


def load_days(
    wh: Warehouse, lines: DataFrame, run_ts, days: Sequence[dt.date] | None = None, folder: str | None = None,
    mark: dt.date | None = None, on_error: str = "quarantine", bootstrap: bool = False,
) -> tuple[list[LoadReport], DataFrame | None]:
    """Stage the daily documents of all ``days`` (default: every date in ``lines``) and add their facts,
    with the result of ``stage_daily`` and ``curate_incremental`` for one date after the other.

    Returns two reports for each date and the added fact rows.  An empty fact has no mark and
    stays empty, unless ``bootstrap`` asks to fill it.  With ``on_error="fail"`` a rejected record
    raises before any table of the warehouse is written.  To finish a run that was interrupted, give the
    ``folder`` and the ``mark`` it began with.
    """
    spark = wh.spark
    days = sorted(days if days is not None else loads.daily_path_dates(lines))
    if not days:
        return [], None
    folder = folder or fresh_root(spark, "days")
    mark = mark or loads.high_water_mark(wh) or (BEFORE_ALL if bootstrap else None)
    wanted = lines.where(path_date().isin(days))
    first = kept(spark, f"{folder}/first", lambda: mark_winners(daily_candidates(wanted)).where("inserted or reject_reason is not null").drop("inserted"))
    found = by_day(first, F.count_if(F.col("reject_reason").isNotNull()).alias("bad"), F.collect_set(F.year("trade_date")).alias("years"))
    bad = {day: row.bad for day, row in found.items()}
    if on_error == "fail" and any(bad.values()):
        row = first.where("reject_reason is not null").first()
        raise ValueError(f"record {row.pos} of {row.doc_path} is rejected: {row.reject_reason}")
    years = F.col("trade_year").isin(sorted({int(year) for row in found.values() for year in row.years}))
    new = kept(spark, f"{folder}/new", lambda: absent_keys(valid(first), wh.read_partitioned(STAGING).where(years), CANDLE_KEY))

    loads.quarantine(wh, first, "daily", run_ts, known_empty=not any(bad.values()))
    wh.insert_new(STAGING, new, partitions=years)
    staged = {day: row.n for day, row in by_day(new, F.count("*").alias("n")).items()}
    dates = new.groupBy("trade_date").agg(F.min("path_date").alias("path_date")).join(wh.read(DATES).select(F.col("date").alias("trade_date")), "trade_date", "left_anti")
    dated = {day: row.n for day, row in by_day(dates, F.count("*").alias("n")).items()}
    dated[days[0]] = dated.get(days[0], 0) + loads.load_dim_date(wh, run_ts) - sum(dated.values())
    facts = add_facts(wh, new, days, mark, folder) if mark else None
    curated = {day: row.n for day, row in by_day(facts, F.count("*").alias("n")).items()} if mark else {}

    reports = []
    with wh.deferred_log():
        for day in days:
            reports.append(LoadReport(f"stage_daily:{day}", {STAGING: staged.get(day, 0)}, {"rejected": bad.get(day, 0)}))
            reports.append(LoadReport(f"curate_incremental:{day}", {DATES: dated.get(day, 0), FACT: curated.get(day, 0)}))
        for report in reports:
            for target, n in report.inserted.items():
                wh.log(report.step, target, n, run_ts)
    return reports, facts


# ---------------------------------------------------------------- mart

RECENT = "mart/recent_closes"


def newest_closes(facts: DataFrame) -> DataFrame:
    """As many of the newest closes of each security as its returns need."""
    newest = Window.partitionBy("symbol_sk").orderBy(F.desc("trade_date_sk"))
    rows = facts.select("symbol_sk", "trade_date_sk", "close").withColumn("age", F.row_number().over(newest))
    return rows.where(F.col("age") <= max(DEFAULT_HORIZONS) + 1).drop("age")


def snapshots_of_days(wh: Warehouse, added: DataFrame | None, run_ts, on_conflict: str = "skip") -> LoadReport:
    """Append the mart rows that ``performance_snapshot`` would append after each date of the added facts.

    The closes before the run come from a small table of each security's newest ones, not from the
    fact.  The table is filed under the numbers of fact rows and of price corrections it was made from:
    after any other load they differ, and the table is made anew.
    """
    spark, count = wh.spark, wh.read(FACT).count()  # answered from file footers
    added = (added if added is not None else wh.read(FACT).limit(0).withColumn("path_date", F.lit(BEFORE_ALL))).select("symbol_sk", "trade_date_sk", "close", "path_date")
    added = added.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = count - added.count()
        known = added.select("symbol_sk", "trade_date_sk")
        folder = f"{wh.root}/{RECENT}/corrections={closed_runs(wh, CORRECTIONS)}"
        recent = kept(spark, f"{folder}/rows={before}", lambda: newest_closes(absent_keys(wh.read(FACT), known, ["symbol_sk", "trade_date_sk"])))
        closes = recent.withColumn("path_date", F.lit(BEFORE_ALL)).unionByName(added)
        if count > before:
            kept(spark, f"{folder}/rows={count}", lambda: newest_closes(closes))
        rows = loads.snapshot_rows(loads.with_natural_keys(wh, closes), run_ts, load="path_date")
        if on_conflict == "error":  # the snapshots before this run are stored already
            rows = rows.join(added.select((F.col("symbol_sk") * loads.DATE_KEY_FACTOR + F.col("trade_date_sk")).alias("stock_perf_sk")), "stock_perf_sk", "left_semi")
        return loads.store_snapshots(wh, rows, run_ts, on_conflict)
    finally:
        added.unpersist()
