"""Vendor replies: landing folders, flattening and wrapping into documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import business_date, daily_folder, is_market_run
from closingbell.operators.checks import check_payload

HISTORY_KIND = "history"
DAILY_KIND = "daily"


def landing_partitions(replies: DataFrame) -> DataFrame:
    """Each daily reply's business date and the landing folder it names."""
    daily = replies.where(F.col("request_kind") == DAILY_KIND)
    b = business_date(F.col("run_date"))
    return daily.select("reply_id", b.alias("business_date"), daily_folder(F.col("domain"), b).alias("folder"))


def market_day_filter(replies: DataFrame) -> DataFrame:
    """Per daily run date: its business date and whether the run goes ahead
    (weekend business dates are skipped; holidays are not considered)."""
    runs = replies.where(F.col("request_kind") == DAILY_KIND).select("run_date").distinct()
    return runs.select(
        "run_date", business_date(F.col("run_date")).alias("business_date"), is_market_run(F.col("run_date")).alias("run")
    )


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies whose payload passes ``check_payload``."""
    checked = check_payload(replies).where(F.col("reason").isNull()).select("reply_id")
    return replies.join(checked, "reply_id", "left_semi")


def flatten_envelopes(replies: DataFrame) -> DataFrame:
    """One row per array element of each usable reply, with its position and
    JSON text (elements that are not objects included)."""
    elements = F.try_variant_get(F.try_parse_json(F.col("body")), "$", "array<variant>")
    return usable_replies(replies).select(
        "reply_id", F.posexplode(elements).alias("pos", "element")
    ).select("reply_id", F.col("pos").cast("int"), F.to_json("element").alias("element"))


def _document(kind: Column, symbol: Column, domain: Column, eod_date: Column, source: Column, run_ts) -> Column:
    """Envelope JSON text with the body's array spliced in unchanged as ``data``."""
    ts = F.date_format(F.lit(run_ts).cast("timestamp"), "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    history = F.to_json(
        F.struct(
            symbol.alias("symbol"),
            domain.alias("domain"),
            source.alias("source"),
            F.lit("historical").alias("ingestion_type"),
            ts.alias("ingested_at"),
        )
    )
    daily = F.to_json(
        F.struct(
            F.date_format(eod_date, "yyyy-MM-dd").alias("eod_date"),
            domain.alias("domain"),
            source.alias("source"),
            F.lit("incremental").alias("ingestion_type"),
            ts.alias("ingested_at"),
        )
    )
    head = F.when(kind == HISTORY_KIND, history).otherwise(daily)
    # Splice: drop the envelope's closing brace and append the raw array text,
    # so every element and number is kept exactly as the vendor sent it.
    without_brace = F.substring(head, F.lit(1), F.length(head) - 1)
    return F.concat(without_brace, F.lit(',"data":'), F.trim(F.col("body")), F.lit("}"))


def wrap_envelopes(replies: DataFrame, source: str, run_ts) -> DataFrame:
    """One JSON document per usable reply: lineage fields plus the body's array as ``data``."""
    ok = usable_replies(replies)
    doc = _document(
        F.col("request_kind"),
        F.col("symbols"),
        F.col("domain"),
        business_date(F.col("run_date")),
        F.lit(source),
        run_ts,
    )
    return ok.select("reply_id", doc.alias("document"))



# Reference SQL (DuckDB dialect) for the reply summaries above; the test suite
# checks the Spark jobs against it.

LANDING_PARTITIONS_SQL = """
SELECT reply_id,
       CAST(run_date - INTERVAL 1 DAY AS DATE) AS business_date,
       'raw/stocks/daily/incremental/domain=' || domain || '/date='
           || strftime(CAST(run_date - INTERVAL 1 DAY AS DATE), '%Y-%m-%d') AS folder
FROM fetch_replies WHERE request_kind = 'daily'
"""

MARKET_DAY_FILTER_SQL = """
SELECT DISTINCT run_date,
       CAST(run_date - INTERVAL 1 DAY AS DATE) AS business_date,
       dayofweek(run_date) NOT IN (0, 1) AS run
FROM fetch_replies WHERE request_kind = 'daily'
"""


def reply_audit(replies: DataFrame, landed_paths: DataFrame) -> DataFrame:
    """What the landing jobs do with each vendor reply, and why.

    ``outcome`` is ``failed`` (with the payload check's reason), ``skipped``
    for a daily reply whose path is already landed (``landed_paths.doc_path``),
    ``superseded`` for a reply that loses to another reply of the same path
    in this run (the earliest daily reply, the latest history reply wins), or
    ``landed``.
    """
    from closingbell.functions.dates import daily_path, history_path

    checked = replies.join(check_payload(replies), "reply_id")
    path = F.when(
        F.col("request_kind") == DAILY_KIND, daily_path(F.col("domain"), business_date(F.col("run_date")))
    ).otherwise(history_path(F.col("domain"), F.col("symbols")))
    with_path = checked.withColumn("doc_path", path)
    existing = landed_paths.select("doc_path").distinct().withColumn("_landed", F.lit(True))
    flagged = with_path.join(existing, "doc_path", "left")
    is_daily_reply = F.col("request_kind") == DAILY_KIND
    usable = F.col("reason").isNull() & ~(is_daily_reply & F.col("_landed").isNotNull())
    order = F.when(F.col("request_kind") == DAILY_KIND, F.unix_micros("received_at")).otherwise(
        -F.unix_micros("received_at")
    )
    w = Window.partitionBy("doc_path", usable.alias("_u")).orderBy(order, "reply_id")
    rank = F.row_number().over(w)
    outcome = (
        F.when(F.col("reason").isNotNull(), "failed")
        .when(F.col("_landed").isNotNull() & (F.col("request_kind") == DAILY_KIND), "skipped")
        .when(rank > 1, "superseded")
        .otherwise("landed")
    )
    return flagged.select(
        "reply_id", "request_kind", "domain", "run_date", "doc_path", outcome.alias("outcome"), "reason"
    )
