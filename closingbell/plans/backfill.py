"""Repeated history backfills that read only the documents that changed since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.staging import history_candidates
from closingbell.plans.loads import LoadReport, load_candles
from closingbell.plans.warehouse import Warehouse
from closingbell.session import fresh_root
from closingbell.sources.raw import CURRENT_SUFFIX, is_history, path_domain, path_symbol, universe_members

LOADED = "ops.loaded_documents"
LANDING = ["doc_path", "landed_at", "in_universe"]


def stored_documents(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """The stored landing of every history document, its number of records, and whether its ticker is in the universe.

    Only paths and landing times are read, and both are counted before the shuffle.
    """
    landings = quote_lines.where(is_history()).groupBy("doc_path", "landed_at").agg(F.count("*").alias("records"))
    stored = landings.groupBy("doc_path").agg(F.max(F.struct("landed_at", "records")).alias("stored")).select("doc_path", "stored.*")
    members = universe_members(universe_lists).withColumn("member", F.lit(True))
    named = stored.withColumns({"domain": F.concat(path_domain(), F.lit(CURRENT_SUFFIX)), "symbol": path_symbol()})
    return named.join(members, ["domain", "symbol"], "left").select(
        "doc_path", "landed_at", F.coalesce("member", F.lit(False)).alias("in_universe"), "records"
    )


def stage_changed_history(wh: Warehouse, quote_lines: DataFrame, universe_lists: DataFrame, run_ts) -> tuple[LoadReport, DataFrame]:
    """Backfill staging from the history documents that no earlier backfill of this kind has read as they are now.

    Those are new documents, documents that were landed again, and documents whose ticker joined or left its
    universe.  Staging and quarantine come out as after ``stage_history``, because all other records
    are staged or rejected already.  Returns the report and the documents read.  They are noted after
    their candles are stored, so a run that stopped reads them again and inserts what is missing.
    """
    spark, folder = wh.spark, fresh_root(wh.spark, "changed-history")
    changed = stored_documents(quote_lines, universe_lists).join(wh.read(LOADED).select(*LANDING), LANDING, "left_anti")
    changed.write.parquet(folder)
    changed = spark.read.schema(changed.schema).parquet(folder)
    since = changed.agg(F.min("landed_at")).first()[0]
    if since is None:
        return LoadReport("stage_changed_history", {"staging.stocks": 0}, {"rejected": 0, "duplicates": 0, "documents": 0}), changed
    # The literal lets the scan skip files and row groups that only hold older landings.
    lines = quote_lines.where(is_history() & (F.col("landed_at") >= F.lit(since))).join(changed, ["doc_path", "landed_at"], "left_semi")
    report = load_candles(wh, history_candidates(lines, universe_lists), "stage_changed_history", "history", run_ts)
    report.counts["documents"] = wh.insert_new(LOADED, changed.withColumn("loaded_at", F.lit(run_ts).cast("timestamp")))
    return report, changed
