"""Scans of landed raw documents, stored copies and universe lists.

Landed documents arrive as lines: one row per element of a document's ``data``
array, with the document path, the landing time, the element position and the
JSON text of the envelope and of the record.  A path may be landed more than
once.  The *stored copy* of a history or listing path is its latest landing
(a later write replaces the file); the stored copy of a daily path is its
earliest landing (daily files are written once and never replaced).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HISTORY_MARK = "/historical/"
DAILY_MARK = "/incremental/"


def path_domain(doc_path="doc_path"):
    return F.regexp_extract(F.col(doc_path), r"domain=([^/]+)", 1)


def path_symbol(doc_path="doc_path"):
    return F.regexp_extract(F.col(doc_path), r"symbol=([^/]+)", 1)


def path_date(doc_path="doc_path"):
    return F.try_to_date(
        F.regexp_extract(F.col(doc_path), r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"
    )


def path_snapshot(doc_path="doc_path"):
    return F.try_to_date(
        F.regexp_extract(F.col(doc_path), r"stock_list_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$", 1),
        "yyyy-MM-dd",
    )


def is_history(doc_path="doc_path"):
    return F.col(doc_path).contains(HISTORY_MARK)


def is_daily(doc_path="doc_path"):
    return F.col(doc_path).contains(DAILY_MARK)




def stored_copies(lines: DataFrame, latest: bool, **parts: Column) -> DataFrame:
    """Lines of the stored landing of each path: the latest (``latest=True``)
    or the earliest landing.  Repeated lines of that landing are all kept.

    The landing time per path is aggregated first (two narrow columns, with a
    partial aggregate before the shuffle) and semi-joined back on
    ``(doc_path, landed_at)``.  That side holds one row per path; adaptive execution
    broadcasts it when its real size allows, and then the lines are not shuffled.
    ``parts`` are columns to add that depend on the path alone; they are computed once per path.
    """
    pick = F.max("landed_at") if latest else F.min("landed_at")
    chosen = lines.groupBy("doc_path").agg(pick.alias("landed_at"))
    return lines.join(chosen.withColumns(parts), ["doc_path", "landed_at"], "inner" if parts else "left_semi")


def scan_raw_history(quote_lines: DataFrame) -> DataFrame:
    """Stored history documents with the path's universe and ticker."""
    history = quote_lines.where(is_history())
    return stored_copies(history, latest=True, path_domain=path_domain(), path_symbol=path_symbol()).select(
        "doc_path", "landed_at", "pos", "envelope", "record", "path_domain", "path_symbol"
    )


def scan_raw_daily(quote_lines: DataFrame, business_date=None) -> DataFrame:
    """Stored daily documents, optionally only those whose path date is ``business_date``.

    The date filter is applied before the stored-copy choice so it prunes the
    scan (a partition filter on a date-partitioned landing).
    """
    daily = quote_lines.where(is_daily())
    if business_date is not None:
        daily = daily.where(path_date() == F.lit(business_date).cast("date"))
    return stored_copies(daily, latest=False).select(
        "doc_path",
        "landed_at",
        "pos",
        "envelope",
        "record",
        path_domain().alias("path_domain"),
        path_date().alias("path_date"),
    )


def scan_raw_listing(listing_lines: DataFrame, snapshot_date=None) -> DataFrame:
    """Stored listing documents, optionally only those of one snapshot date."""
    lines = listing_lines
    if snapshot_date is not None:
        lines = lines.where(path_snapshot() == F.lit(snapshot_date).cast("date"))
    return stored_copies(lines, latest=True).select(
        "doc_path",
        "landed_at",
        "pos",
        "envelope",
        "record",
        path_domain().alias("path_domain"),
    )


def latest_universe_files(universe_lists: DataFrame) -> DataFrame:
    """Per universe, the saved file with the greatest list date (compared as
    dates).  ``latest.json`` repeats the newest dated file, so either one of a
    tie gives the same list; the dated file is preferred for determinism."""
    ranked = universe_lists.select(
        "domain",
        "file_path",
        "symbols",
        F.struct(
            F.try_to_date("list_date", "yyyy-MM-dd").alias("d"),
            (~F.col("file_path").endswith("/latest.json")).alias("dated"),
            F.col("file_path").alias("f"),
        ).alias("rank"),
    )
    return ranked.groupBy("domain").agg(
        F.max_by(F.struct("file_path", "symbols"), "rank").alias("latest")
    ).select("domain", "latest.file_path", "latest.symbols")


def scan_universe(universe_lists: DataFrame) -> DataFrame:
    """The latest ticker list of each universe as ordered rows (duplicates kept)."""
    return latest_universe_files(universe_lists).select(
        "domain", F.posexplode("symbols").alias("pos", "symbol")
    ).select("domain", F.col("pos").cast("int").alias("pos"), "symbol")


def universe_members(universe_lists: DataFrame) -> DataFrame:
    """Distinct (domain, symbol) pairs of the latest lists."""
    return scan_universe(universe_lists).select("domain", "symbol").distinct()


CURRENT_SUFFIX = "_current"


def universe_semi_join(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """Stored history documents whose path ticker is in the latest list of the
    universe ``<path domain>_current``; one row per document."""
    docs = scan_raw_history(quote_lines).select("doc_path", "path_domain", "path_symbol").distinct()
    members = universe_members(universe_lists).select(
        F.col("domain").alias("u_domain"), F.col("symbol").alias("u_symbol")
    )
    cond = (F.concat(docs.path_domain, F.lit(CURRENT_SUFFIX)) == members.u_domain) & (
        docs.path_symbol == members.u_symbol
    )
    return docs.join(members, cond, "left_semi")


def missing_history_files(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """Universe tickers with no landed history document for their universe."""
    landed = (
        quote_lines.where(is_history())
        .select(
            F.concat(path_domain(), F.lit(CURRENT_SUFFIX)).alias("domain"),
            path_symbol().alias("symbol"),
        )
        .distinct()
    )
    return universe_members(universe_lists).join(landed, ["domain", "symbol"], "left_anti")


# Reference SQL (DuckDB dialect, input tables as views under their names) for
# the scans above; the test suite checks the Spark jobs against it.

SCAN_UNIVERSE_SQL = """
WITH ranked AS (
    SELECT domain, symbols,
           row_number() OVER (PARTITION BY domain
                              ORDER BY CAST(list_date AS DATE) DESC,
                                       (file_path NOT LIKE '%/latest.json') DESC,
                                       file_path DESC) AS rn
    FROM universe_lists)
SELECT domain, CAST(generate_subscripts(symbols, 1) - 1 AS INTEGER) AS pos, unnest(symbols) AS symbol
FROM ranked WHERE rn = 1
"""

SCAN_RAW_HISTORY_SQL = """
WITH h AS (SELECT * FROM quote_lines WHERE doc_path LIKE '%/historical/%'),
     latest AS (SELECT doc_path, max(landed_at) AS landed_at FROM h GROUP BY doc_path)
SELECT h.doc_path, h.landed_at, h.pos, h.envelope, h.record,
       regexp_extract(h.doc_path, 'domain=([^/]+)', 1) AS path_domain,
       regexp_extract(h.doc_path, 'symbol=([^/]+)', 1) AS path_symbol
FROM h JOIN latest ON h.doc_path = latest.doc_path AND h.landed_at = latest.landed_at
"""

UNIVERSE_SEMI_JOIN_SQL = """
WITH ranked AS (
    SELECT domain, symbols,
           row_number() OVER (PARTITION BY domain ORDER BY CAST(list_date AS DATE) DESC,
                              (file_path NOT LIKE '%/latest.json') DESC, file_path DESC) AS rn
    FROM universe_lists),
     members AS (SELECT DISTINCT domain, unnest(symbols) AS symbol FROM ranked WHERE rn = 1),
     docs AS (SELECT DISTINCT doc_path,
                     regexp_extract(doc_path, 'domain=([^/]+)', 1) AS path_domain,
                     regexp_extract(doc_path, 'symbol=([^/]+)', 1) AS path_symbol
              FROM quote_lines WHERE doc_path LIKE '%/historical/%')
SELECT doc_path, path_domain, path_symbol FROM docs
WHERE EXISTS (SELECT 1 FROM members m WHERE m.domain = docs.path_domain || '_current'
                                        AND m.symbol = docs.path_symbol)
"""

MISSING_HISTORY_FILES_SQL = """
WITH ranked AS (
    SELECT domain, symbols,
           row_number() OVER (PARTITION BY domain ORDER BY CAST(list_date AS DATE) DESC,
                              (file_path NOT LIKE '%/latest.json') DESC, file_path DESC) AS rn
    FROM universe_lists),
     members AS (SELECT DISTINCT domain, unnest(symbols) AS symbol FROM ranked WHERE rn = 1),
     landed AS (SELECT DISTINCT regexp_extract(doc_path, 'domain=([^/]+)', 1) || '_current' AS domain,
                                regexp_extract(doc_path, 'symbol=([^/]+)', 1) AS symbol
                FROM quote_lines WHERE doc_path LIKE '%/historical/%')
SELECT domain, symbol FROM members
EXCEPT
SELECT domain, symbol FROM landed
"""
