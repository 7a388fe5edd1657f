"""Checking quarantined price records again, after their documents or universes changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.contracts import CANDLE_COLUMNS
from closingbell.operators.keyed import absent_keys
from closingbell.operators.staging import CANDLE_KEY, daily_candidates, first_candles, history_candidates
from closingbell.plans.late import STAGING, add_late_candles
from closingbell.plans.loads import LoadReport
from closingbell.plans.runs import RECHECKS, close_run, kept, open_run
from closingbell.plans.warehouse import Warehouse
from closingbell.sources.raw import is_daily, is_history, stored_copies

QUARANTINE = "quality.quarantine"
PLACE = ["doc_path", "pos"]


def waiting_candidates(quarantine: DataFrame, quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """The quarantined price records as the stored documents hold them now, validated; no other record is parsed."""
    waiting = quarantine.select(*PLACE)
    history = stored_copies(quote_lines.where(is_history()), latest=True).join(waiting, PLACE, "left_semi")
    daily = stored_copies(quote_lines.where(is_daily()), latest=False).join(waiting, PLACE, "left_semi")
    return history_candidates(history, universe_lists).unionByName(daily_candidates(daily))


def outcomes(quarantine: DataFrame, candidates: DataFrame, staged: DataFrame) -> DataFrame:
    """Each quarantined record that was found again, with its reason then and now (null: it passes)."""
    now = candidates.groupBy(*PLACE).agg(
        F.max("reject_reason").alias("reason_now"), F.max("record").alias("record_now"), F.max("landed_at").alias("landed_now")
    )
    return (
        quarantine.join(now, PLACE)
        .join(staged.select(*PLACE, *CANDLE_KEY, F.lit(True).alias("staged")).distinct(), PLACE, "left")
        .select(
            "source_kind", *PLACE, F.col("reject_reason").alias("reason_before"), "reason_now", F.coalesce("staged", F.lit(False)).alias("staged"),
            *CANDLE_KEY, "record_now", "landed_now",
        )
    )


def still_waiting(quarantine: DataFrame, checked: DataFrame) -> DataFrame:
    """The quarantine without the records that pass; the others get the text and reason they have now."""
    found = checked.select(*PLACE, "reason_now", "record_now", "landed_now", F.lit(True).alias("found"))
    return quarantine.join(found, PLACE, "left").where("found is null or reason_now is not null").select(
        "source_kind", *PLACE, F.coalesce("reason_now", "reject_reason").alias("reject_reason"),
        F.when(F.col("found"), F.col("record_now")).otherwise(F.col("record")).alias("record"),
        F.coalesce("landed_now", "landed_at").alias("landed_at"), "quarantined_at",
    )


def recheck_quarantine(wh: Warehouse, quote_lines: DataFrame, universe_lists: DataFrame, run_ts) -> tuple[LoadReport, DataFrame]:
    """Validate the quarantined price records again and load those that pass now.

    A record passes after its history document was landed again with a usable value, or after its
    ticker joined the universe.  Among the records that pass, the first of each candle in arrival
    order is staged, unless another document's candle is stored already.  Its date, fact and missing mart
    rows follow, however old it is.  Records that pass leave the quarantine, and records that the stored
    document no longer has stay there unchanged, as do listing records.

    Returns the report and what became of each record that was found again: ``reason_before``,
    ``reason_now`` (null: it passes) and whether it was ``staged``, with its ticker and date.  A run that
    stopped is finished by the next one; a second run adds nothing.
    """
    spark = wh.spark
    _, folder = open_run(wh, RECHECKS)
    candidates = kept(spark, f"{folder}/candidates", lambda: waiting_candidates(wh.read(QUARANTINE), quote_lines, universe_lists))
    first = kept(spark, f"{folder}/first", lambda: absent_keys(first_candles(candidates), wh.read(STAGING), CANDLE_KEY))
    checked = kept(spark, f"{folder}/outcomes", lambda: outcomes(wh.read(QUARANTINE), candidates, first))
    report, _ = add_late_candles(wh, first.select(*CANDLE_COLUMNS), folder, "recheck_quarantine", run_ts)
    wh.replace(QUARANTINE, kept(spark, f"{folder}/quarantine", lambda: still_waiting(wh.read(QUARANTINE), checked)))
    report.counts["checked"] = checked.count()
    report.counts["passed"] = checked.where("reason_now is null").count()
    close_run(wh, folder)
    return report, checked.drop("record_now", "landed_now")
