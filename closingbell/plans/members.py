"""Loading the price history of tickers that joined a universe after the backfill."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.contracts import CANDLE_COLUMNS
from closingbell.operators.staging import NOT_IN_UNIVERSE, first_candles, history_candidates
from closingbell.plans import loads
from closingbell.plans.late import add_late_candles
from closingbell.plans.loads import LoadReport
from closingbell.plans.runs import ADMISSIONS, close_run, kept, open_run
from closingbell.plans.warehouse import Warehouse
from closingbell.sources.raw import CURRENT_SUFFIX, is_history, missing_history_files, path_domain, path_symbol, universe_members

QUARANTINE = "quality.quarantine"


def first_lists(universe_lists: DataFrame) -> DataFrame:
    """Each universe's file with the least list date."""
    oldest = universe_lists.groupBy("domain").agg(F.min(F.to_date("list_date")).alias("oldest"))
    return universe_lists.join(oldest, "domain").where(F.to_date("list_date") == F.col("oldest")).drop("oldest")


def checked_again(quarantine: DataFrame, candidates: DataFrame) -> DataFrame:
    """The quarantine after records of unknown members were validated: valid ones leave, others get their own reason."""
    known = candidates.select("doc_path", "pos", F.coalesce("reject_reason", F.lit("")).alias("now"))
    waiting = F.col("reject_reason") == NOT_IN_UNIVERSE
    joined = quarantine.join(known, ["doc_path", "pos"], "left").where(~waiting | F.col("now").isNull() | (F.col("now") != ""))
    return joined.withColumn("reject_reason", F.when(waiting, F.coalesce("now", "reject_reason")).otherwise(F.col("reject_reason"))).drop("now")


def admit_new_members(wh: Warehouse, quote_lines: DataFrame, old_lists: DataFrame, new_lists: DataFrame, run_ts) -> tuple[LoadReport, DataFrame]:
    """Load the stored histories of tickers that are in the new lists of their universe but not in the old ones.

    New candles go to staging, and their dates and facts are added however old they are; the
    mart gets the rows it lacks.  Records that are valid now leave the quarantine.  New tickers
    without a history document go to ``quality.members_without_history``.  A run that stopped is
    finished by the next one; a second run adds nothing.  Returns the report and the added fact rows.
    """
    spark = wh.spark
    _, folder = open_run(wh, ADMISSIONS)
    newcomers = universe_members(new_lists).join(universe_members(old_lists), ["domain", "symbol"], "left_anti")
    names = F.concat(path_domain(), F.lit(CURRENT_SUFFIX)).alias("domain"), path_symbol().alias("symbol")
    lines = quote_lines.where(is_history()).select("*", *names).join(newcomers, ["domain", "symbol"], "left_semi").drop("domain", "symbol")
    candidates = history_candidates(lines, new_lists).persist(StorageLevel.MEMORY_AND_DISK)
    candles = first_candles(candidates).select(*CANDLE_COLUMNS).persist(StorageLevel.DISK_ONLY)
    try:
        report, added = add_late_candles(wh, candles, folder, "admit_new_members", run_ts)
        wh.replace(QUARANTINE, kept(spark, f"{folder}/quarantine", lambda: checked_again(wh.read(QUARANTINE), candidates)))
        # The candidates have lines of every document that a new ticker has.
        missing = missing_history_files(candidates, new_lists).join(newcomers, ["domain", "symbol"], "left_semi")
        report.counts["missing_history_files"] = wh.insert_new(
            "quality.members_without_history", missing.select(F.col("domain").alias("universe"), "symbol", F.lit(run_ts).cast("timestamp").alias("reported_at"))
        )
        close_run(wh, folder)
        return report, loads.fact_in_natural_terms(wh, added)
    finally:
        candles.unpersist()
        candidates.unpersist()
