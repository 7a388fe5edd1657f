"""Set-based accounting of what the date-by-date loads do.

Staging keeps the first valid candle per key across history and then the
daily files in ascending path date, so one first-wins pass over all
arrivals tells, for every line, whether it was inserted, dropped as a repeat
or rejected, and on which daily step each candle entered staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.contracts import PRICE_FIELDS
from closingbell.operators.keyed import LINE_ARRIVAL, PRICE_ARRIVAL
from closingbell.operators.staging import CANDLE_KEY, daily_candidates, history_candidates, valid


def price_candidates(quote_lines: DataFrame, universe_lists: DataFrame) -> DataFrame:
    """Every stored price line, validated, with its arrival order."""
    return history_candidates(quote_lines, universe_lists).unionByName(daily_candidates(quote_lines))


def mark_winners(candidates: DataFrame) -> DataFrame:
    """Candidates with ``inserted``: true on the one line per key that staging keeps.

    Valid lines are grouped by their natural key; a rejected line has no key
    and is grouped by its own (doc_path, pos), so rejects never pile into one
    window partition, however many there are.
    """
    bad = F.col("reject_reason").isNotNull()
    w = Window.partitionBy(
        bad, F.when(bad, F.col("doc_path")), F.when(bad, F.col("pos")), *CANDLE_KEY
    ).orderBy(*PRICE_ARRIVAL)
    rank = F.when(~bad, F.row_number().over(w))
    return candidates.withColumn("inserted", F.coalesce(rank == 1, F.lit(False)))


def load_reconciliation(candidates: DataFrame) -> DataFrame:
    """Per stored document: records = inserted + duplicates + rejected,
    from one window over all stored lines and one partial aggregate per document."""
    marked = mark_winners(candidates)
    return marked.groupBy("doc_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("inserted").alias("inserted"),
        F.count_if(F.col("reject_reason").isNull() & ~F.col("inserted")).alias("duplicates"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    ).select(
        "doc_path",
        *[F.col(c).cast("bigint").alias(c) for c in ["records", "inserted", "duplicates", "rejected"]],
    )


def staged_with_step(candidates: DataFrame) -> DataFrame:
    """The final staging candles with the step that inserted each (``phase`` 0
    for the history backfill, else the daily ``path_date``) and its landing."""
    marked = mark_winners(valid(candidates))
    return marked.where("inserted").drop("inserted")


def catch_up_marks(staged: DataFrame, securities: DataFrame) -> DataFrame:
    """Per daily path date, the high-water mark the incremental load sees.

    The mark only moves forward: before date ``d`` it is the greatest listed
    trade date among history candles and the candles staged on earlier dates.
    Inserted-and-listed candles on ``d`` newer than that mark reach the fact.
    The per-date table holds one row per business day, so its running maximum
    is a small window.
    """
    listed = staged.join(
        securities.select("symbol").distinct(), "symbol", "left_semi"
    )
    initial = listed.where("phase = 0").agg(F.max("trade_date").alias("m0"))
    per_date = listed.where("phase = 1").groupBy("path_date").agg(F.max("trade_date").alias("top"))
    dates = staged.where("phase = 1").select("path_date").distinct()
    per_date = dates.join(per_date, "path_date", "left")
    w = Window.orderBy("path_date").rowsBetween(Window.unboundedPreceding, -1)
    running = per_date.withColumn("_before", F.max("top").over(w))
    m0 = initial.first().m0
    mark = F.greatest(F.lit(m0).cast("date"), F.col("_before")) if m0 is not None else F.col("_before")
    # An empty fact before the first date has no mark, and nothing is added until it has one.
    if m0 is None:
        mark = F.lit(None).cast("date")
    return running.select("path_date", mark.alias("mark"))


def catch_up_staged(staged: DataFrame, securities: DataFrame) -> DataFrame:
    """The staged candles that reach the fact in a date-by-date catch-up:
    all history candles, and daily candles newer than the mark of their date."""
    marks = catch_up_marks(staged, securities)
    daily = staged.where("phase = 1").join(F.broadcast(marks), "path_date", "left")
    reached = daily.where(F.col("mark").isNotNull() & (F.col("trade_date") > F.col("mark"))).drop("mark")
    return staged.where("phase = 0").unionByName(reached)


def late_staged(staged: DataFrame, securities: DataFrame) -> DataFrame:
    """Daily candles the catch-up skipped because they were dated on or before the mark."""
    marks = catch_up_marks(staged, securities)
    daily = staged.where("phase = 1").join(F.broadcast(marks), "path_date", "left")
    return daily.where(F.col("mark").isNull() | (F.col("trade_date") <= F.col("mark"))).drop("mark")


def outdated_candles(candidates: DataFrame) -> DataFrame:
    """Staged candles that differ from the vendor's newest valid record for the same key.

    Staging keeps the first record and never takes over corrections.  Gives the newest record's
    values, its document, and the names of the columns that ``changed``.
    """
    values = [*PRICE_FIELDS, "volume"]
    staged = F.min_by(F.struct(*values), F.struct(*PRICE_ARRIVAL)).alias("staged")
    newest = F.max_by(F.struct(*values, "doc_path"), F.struct(*LINE_ARRIVAL)).alias("newest")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"staged.{v}").eqNullSafe(F.col(f"newest.{v}")), F.lit(v)) for v in values]))
    both = valid(candidates).groupBy(*CANDLE_KEY).agg(staged, newest)
    return both.select(*CANDLE_KEY, "newest.*", changed.alias("changed")).where(F.size("changed") > 0)


def staged_with_currency(candidates: DataFrame) -> DataFrame:
    """Each staged candle with the load that added it (``phase``, ``path_date``) and whether a newer
    record makes it ``outdated``; one grouping of all valid lines."""
    values = F.struct(*PRICE_FIELDS, "volume")
    staged = F.min_by(F.struct(*PRICE_FIELDS, "volume", "phase", "path_date", values.alias("own")), F.struct(*PRICE_ARRIVAL)).alias("staged")
    both = valid(candidates).groupBy(*CANDLE_KEY).agg(staged, F.max_by(values, F.struct(*LINE_ARRIVAL)).alias("newest"))
    return both.select(*CANDLE_KEY, "staged.*", (~F.col("staged.own").eqNullSafe(F.col("newest"))).alias("outdated")).drop("own")
