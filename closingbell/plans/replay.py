"""Rebuild every layer from raw storage into a fresh warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.plans import loads
from closingbell.plans.warehouse import Warehouse


def replay_layers(
    spark: SparkSession,
    quote_lines: DataFrame,
    listing_lines: DataFrame,
    universe_lists: DataFrame,
    root: str,
    run_ts,
    candidates: DataFrame | None = None,
) -> tuple[Warehouse, list[loads.LoadReport]]:
    """Listings, history, every daily path date in ascending order, the star
    schema and the performance mart, written under ``root``.  History and the
    daily documents are staged in one first-wins pass (``stage_prices``).

    Arrival order reproduces a live warehouse: history documents first, then
    daily documents by path date, each by landing time and position.
    ``candidates`` are the validated price lines, if the caller holds them.
    """
    wh = Warehouse(spark, root)
    with wh.deferred_log():
        reports = [
            loads.stage_listing(wh, listing_lines, run_ts),
            loads.stage_prices(wh, quote_lines, universe_lists, run_ts, candidates),
            loads.curate_full(wh, run_ts),
            loads.performance_snapshot(wh, run_ts),
        ]
    return wh, reports
