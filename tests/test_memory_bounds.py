"""Steps over long texts hold a bounded number of them at once.  All rows are made up for the test."""

from __future__ import annotations

import re

import pandas as pd

from closingbell.operators.checks import check_ingestion_type, parse_ingested_at

LINES = "doc_path string, landed_at timestamp, pos int, envelope string, record string"


def lines(spark):
    envelope = '{"ingestion_type": "historical", "ingested_at": "2024-01-02T03:04:05+00:00"}'
    rows = [(f"raw/historical/{k % 3}", None, k, envelope, "{}") for k in range(30)]
    return spark.createDataFrame(rows, LINES)


def first_aggregate(df) -> str:
    """The aggregate that reads the lines themselves: the last one in the printed plan."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return re.findall(r"(\w+Aggregate)\(", plan)[-1]


def test_ingestion_type_merges_lines_without_sorting_them(spark):
    found = check_ingestion_type(lines(spark))
    assert first_aggregate(found) == "HashAggregate"
    assert sorted((r.doc_path, r.ok) for r in found.collect()) == [(f"raw/historical/{k}", True) for k in range(3)]


def test_ingestion_times_merge_lines_without_sorting_them(spark):
    found = parse_ingested_at(lines(spark), lines(spark))
    assert first_aggregate(found) == "HashAggregate"
    assert [r.raw for r in found.collect()] == ["2024-01-02T03:04:05+00:00"] * 6
