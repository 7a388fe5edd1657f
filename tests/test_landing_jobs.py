"""The registered landing jobs over folders of made-up replies and pages, with what they report."""

from __future__ import annotations

from pathlib import Path

from test_stream_and_sources import PAGE, pages, replies

from closingbell.plans import jobs
from closingbell.plans.warehouse import Warehouse
from closingbell.session import checkpoint_base

SKIPPED = "raw/stocks/daily/incremental/domain=t1/date=2024-01-09/eod_incremental.json"
TITLED = PAGE.replace("<tr>", "<tr><th colspan=8>Members</th></tr><tr>", 1)
NARROW = "<table><tr><th>Symbol</th><th>Name</th></tr><tr><td>C.D</td><td>x</td></tr></table>"


def run(spark, job, folder, label):
    """The job's rows and the warehouse it made."""
    base = Path(checkpoint_base(spark).removeprefix("file:"))
    before = set(base.glob(f"{label}-*"))
    rows = job(spark, str(folder)).collect()
    (root,) = set(base.glob(f"{label}-*")) - before
    return rows, Warehouse(spark, str(root))


def reported(wh, table, *columns):
    return {tuple(r) for r in wh.read(f"quality.{table}").select(*columns).collect()}


def test_daily_replies_that_do_not_land_are_reported(spark, tmp_path):
    replies(spark).write.parquet(f"{tmp_path}/fetch_replies.parquet")
    lines = "doc_path string, landed_at timestamp, pos int, envelope string, record string"
    spark.createDataFrame([(SKIPPED, None, 0, "{}", "{}")], lines).write.parquet(f"{tmp_path}/quote_lines.parquet")
    rows, wh = run(spark, jobs.land_daily_job, tmp_path, "landing")
    assert [r.doc_path.split("/")[5] for r in rows] == ["date=2024-01-08"]
    assert reported(wh, "failed_replies", "reply_id", "reason") == {(5, "superseded"), (6, "empty_list"), (7, "skipped")}


def test_history_replies_that_do_not_land_are_reported(spark, tmp_path):
    replies(spark).write.parquet(f"{tmp_path}/fetch_replies.parquet")
    rows, wh = run(spark, jobs.land_history_job, tmp_path, "landing")
    assert [(r.symbol, r.records) for r in rows] == [("AAA", 2)]
    assert reported(wh, "failed_replies", "reply_id", "reason") == {(1, "not_json"), (3, "status")}
