"""Spark jobs against their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from closingbell.operators import checks, envelopes
from closingbell.plans import jobs
from closingbell.sources import raw

CASES = [
    ("scan_universe", jobs.scan_universe_job, raw.SCAN_UNIVERSE_SQL),
    ("scan_raw_history", jobs.scan_raw_history_job, raw.SCAN_RAW_HISTORY_SQL),
    ("universe_semi_join", jobs.universe_semi_join_job, raw.UNIVERSE_SEMI_JOIN_SQL),
    ("missing_history_files", jobs.missing_history_files_job, raw.MISSING_HISTORY_FILES_SQL),
    ("landing_partitions", jobs.landing_partitions_job, envelopes.LANDING_PARTITIONS_SQL),
    ("market_day_filter", jobs.market_day_filter_job, envelopes.MARKET_DAY_FILTER_SQL),
    ("check_payload", jobs.check_payload_job, checks.CHECK_PAYLOAD_SQL),
    ("check_ingestion_type", jobs.check_ingestion_type_job, checks.CHECK_INGESTION_TYPE_SQL),
]

TABLES = ["quote_lines", "listing_lines", "universe_lists", "constituent_pages", "fetch_replies"]


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def duck(folder, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job, sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, name, job, sql):
    path = str(data_dir / folder)
    got = sorted((tuple(_norm(v) for v in row) for row in job(spark, path).collect()), key=repr)
    assert got == duck(path, sql)
