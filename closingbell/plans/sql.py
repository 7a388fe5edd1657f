"""Parameterised SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from closingbell.plans.warehouse import TABLES, Warehouse


def register_views(wh: Warehouse) -> list[str]:
    """Register every written table as a temporary view named after the table
    (``stocks``, ``stocks_meta``, ``dim_stock_meta``, ``dim_trade_date``,
    ``fact_stock_prices``, ``stock_perf_current`` ...)."""
    names = []
    for table in TABLES:
        if wh.exists(table):
            view = table.split(".")[1]
            wh.read(table).createOrReplaceTempView(view)
            names.append(view)
    return names


def run_sql(wh: Warehouse, query: str, params: Mapping | None = None) -> DataFrame:
    """Run ``query`` with named parameters (``:name``) over the warehouse views."""
    register_views(wh)
    return wh.spark.sql(query, args=dict(params or {}))
