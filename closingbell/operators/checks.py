"""Line-level checks and coercions, each reported per raw line or value.

These expose the individual rules the record contracts combine, so a data
team can see exactly which value failed and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import date_parts, parse_instant, parse_trade_date, parse_wall_clock
from closingbell.functions.json_values import as_string, json_object, json_text, json_type, one_json_value
from closingbell.functions.labels import normalize_label
from closingbell.functions.values import coerce_integer, quantize_text
from closingbell.operators.contracts import (
    CANDLE_COLUMNS,
    DAILY,
    HISTORY,
    LABEL_FIELDS,
    PRICE_FIELDS,
    missing,
    parse_lines,
    record_value,
)
from closingbell.sources.raw import is_daily, is_history


def check_payload(replies: DataFrame) -> DataFrame:
    """Whether each vendor reply is a usable payload.

    ``reason`` is null for status 200 with a body that parses as strict JSON
    whose top value is a non-empty array; otherwise the first of ``status``,
    ``empty_body``, ``not_json``, ``not_list``, ``empty_list``.  ``elements``
    is the array length, null when the body is not a list.
    """
    body = F.col("body")
    parsed = F.try_parse_json(one_json_value(body))
    kind = json_type(parsed)
    size = F.when(kind == "array", F.json_array_length(body))
    reason = (
        F.when(F.col("status") != 200, "status")
        .when(body.isNull() | body.rlike(r"^\s*$"), "empty_body")
        .when(parsed.isNull(), "not_json")
        .when(kind != "array", "not_list")
        .when(size == 0, "empty_list")
    )
    return replies.select(
        "reply_id", reason.alias("reason"), size.cast("int").alias("elements")
    )


def check_required(quote_lines: DataFrame) -> DataFrame:
    """The first required key missing from each price line (envelope keys
    first); a present key holding null passes.  ``bad_json`` marks a record
    that is not a JSON object; such a line names no key."""
    keys = {
        part: list(dict.fromkeys(getattr(HISTORY, f"{part}_keys") + getattr(DAILY, f"{part}_keys"))) for part in ("envelope", "record")
    }
    parsed = parse_lines(quote_lines, keys["envelope"], keys["record"])

    def first_missing(spec):
        absent = [F.when(missing(part, k), F.lit(k)) for part in keys for k in getattr(spec, f"{part}_keys")]
        return F.coalesce(*absent)

    bad = F.col("_record").isNull()
    named = F.when(~bad & is_history(), first_missing(HISTORY)).when(~bad & is_daily(), first_missing(DAILY))
    return parsed.select("doc_path", F.col("pos").cast("int").alias("pos"), named.alias("missing_key"), bad.alias("bad_json"))


def documents_of(lines: DataFrame) -> DataFrame:
    """One row per landing of a document, with the envelope of its first line.

    All lines of a landing repeat its envelope.  Equal ones are merged by hash first, so a task
    holds its documents and never sorts its lines.
    """
    merged = lines.groupBy("doc_path", "landed_at", "envelope").agg(F.min("pos").alias("pos"))
    first = merged.groupBy("doc_path", "landed_at").agg(F.min(F.struct("pos", "envelope")).alias("line"))
    return first.select("doc_path", "landed_at", "line.envelope")


def check_ingestion_type(quote_lines: DataFrame) -> DataFrame:
    """Per landed document, whether its ingestion tag matches its loader
    (``historical`` for history paths, ``incremental`` for daily paths)."""
    docs = documents_of(quote_lines)
    found = F.from_json(F.col("envelope"), "ingestion_type string").getField("ingestion_type")
    expected = F.when(is_history(), "historical").when(is_daily(), "incremental")
    return docs.select(
        "doc_path", "landed_at", expected.alias("expected"), found.alias("found")
    ).withColumn("ok", F.coalesce(F.col("found") == F.col("expected"), F.lit(False)))


def check_volume(quote_lines: DataFrame) -> DataFrame:
    """Each line's volume coerced to an integer; ``ok`` false when it is not
    an integer or is negative."""
    staged = quote_lines.select("doc_path", F.col("pos").cast("int").alias("pos"), record_value("volume").alias("_v"))
    coerced = staged.select("doc_path", "pos", coerce_integer(F.col("_v")).alias("volume"))
    return coerced.withColumn("ok", F.coalesce(F.col("volume") >= 0, F.lit(False)))


def coerce_integers(quote_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Volumes of price records and CIKs of listing records as 64-bit integers
    (sign not checked); one row per record that has the key."""
    def one(lines: DataFrame, key: str) -> DataFrame:
        staged = lines.select(
            "doc_path",
            F.col("pos").cast("int").alias("pos"),
            record_value(key).alias("_v"),
        )
        return staged.where(F.col("_v").isNotNull()).select(
            "doc_path", "pos", F.lit(key).alias("field"), coerce_integer(F.col("_v")).alias("value")
        )

    return one(quote_lines, "volume").unionByName(one(listing_lines, "CIK"))


def quantize_prices(quote_lines: DataFrame) -> DataFrame:
    """One row per price key present in a record that is a JSON object: the
    value's JSON text and the price rounded half away from zero to 4 places."""
    texts, values = (json_object("record", dict.fromkeys(PRICE_FIELDS, kind)) for kind in ("string", "variant"))
    staged = quote_lines.select("doc_path", F.col("pos").cast("int").alias("pos"), texts.alias("_t"), values.alias("_v"))
    fields = [F.struct(F.lit(p).alias("field"), F.col("_t")[p].alias("text"), F.col("_v")[p].alias("value")) for p in PRICE_FIELDS]
    return staged.select("doc_path", "pos", F.explode(F.array(*fields)).alias("_f")).where(F.col("_f.value").isNotNull()).select(
        "doc_path",
        "pos",
        F.col("_f.field").alias("field"),
        json_text(F.col("_f.value")).alias("raw"),
        quantize_text(F.col("_f.text")).alias("price"),
    )


def parse_dates(quote_lines: DataFrame) -> DataFrame:
    """Each record's date text and the calendar date it names, if any."""
    staged = quote_lines.select(
        "doc_path",
        F.col("pos").cast("int").alias("pos"),
        record_value("date").alias("_d"),
    )
    kind = json_type(F.col("_d"))
    raw = F.when(kind == "string", as_string(F.col("_d"))).when(kind != "null", json_text(F.col("_d")))
    text = F.when(kind == "string", as_string(F.col("_d")))
    return staged.where(F.col("_d").isNotNull()).select(
        "doc_path", "pos", raw.alias("raw"), parse_trade_date(text).alias("trade_date")
    )


def date_parts_of(quote_lines: DataFrame) -> DataFrame:
    """Distinct parsed trade dates with day, month, year and ISO weekday."""
    dates = parse_dates(quote_lines).select(F.col("trade_date").alias("date")).where("date IS NOT NULL").distinct()
    return dates.select("date", *date_parts(F.col("date")))


def parse_ingested_at(quote_lines: DataFrame, listing_lines: DataFrame) -> DataFrame:
    """Per landed document, the envelope's ingestion time: price documents keep
    the wall clock (offset dropped), listing documents convert to UTC."""
    def one(lines: DataFrame, parse) -> DataFrame:
        docs = documents_of(lines)
        v = json_object("envelope", {"ingested_at": "variant"})["ingested_at"]
        text = F.when(json_type(v) == "string", as_string(v))
        raw = F.when(json_type(v) == "string", as_string(v)).when(json_type(v) != "null", json_text(v))
        return docs.select("doc_path", "landed_at", raw.alias("raw"), parse(text).alias("parsed"))

    return one(quote_lines, parse_wall_clock).unionByName(one(listing_lines, parse_instant))


def normalize_labels(listing_lines: DataFrame) -> DataFrame:
    """Name, sector and sub-industry labels in lower snake case, one row per
    string-valued label of a listing record."""
    labels = json_object("record", dict.fromkeys(LABEL_FIELDS, "variant"))
    read = listing_lines.select("doc_path", F.col("pos").cast("int").alias("pos"), labels.alias("_l"))
    values = F.array(*[F.struct(F.lit(k).alias("field"), F.col("_l")[k].alias("value")) for k in LABEL_FIELDS])
    staged = read.select("doc_path", "pos", F.explode(values).alias("_f"))
    strings = staged.where(json_type(F.col("_f.value")) == "string").select(
        "doc_path", "pos", F.col("_f.field").alias("field"), as_string(F.col("_f.value")).alias("label_in")
    )
    return strings.withColumn("label_out", normalize_label(F.col("label_in")))


CANDLE_REQUIRED = CANDLE_COLUMNS
LISTING_REQUIRED = ["symbol", "name", "sector", "sub_industry", "cik", "domain", "source", "ingested_at"]


def check_not_null(history: DataFrame, daily: DataFrame, listing: DataFrame) -> DataFrame:
    """Validated rows (null reject reason) holding a null in a required column.

    Inputs are contract outputs; one row per (source_kind, doc_path, pos, column).
    """
    def one(df: DataFrame, kind: str, columns) -> DataFrame:
        ok = df.where(F.col("reject_reason").isNull())
        nulls = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
        return ok.select(
            F.lit(kind).alias("source_kind"),
            "doc_path",
            "pos",
            F.explode(F.array_compact(nulls)).alias("column_name"),
        )

    return (
        one(history, "history", CANDLE_REQUIRED)
        .unionByName(one(daily, "daily", CANDLE_REQUIRED))
        .unionByName(one(listing, "listing", LISTING_REQUIRED))
    )


def check_unique(candles: DataFrame) -> DataFrame:
    """Natural keys (symbol, trade_date) occurring on two or more valid lines:
    how many lines, and how many distinct value tuples among them.

    A partial aggregate per key runs before the shuffle; a key holds only the
    copies of one candle.
    """
    valid = candles.where(F.col("reject_reason").isNull())
    values = F.struct("open", "high", "low", "close", "adjusted_close", "volume")
    per_variant = valid.groupBy("symbol", "trade_date", values.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_variant.groupBy("symbol", "trade_date").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where("copies > 1").select(
        "symbol", "trade_date", F.col("copies").cast("bigint"), F.col("variants").cast("bigint")
    )


# Reference SQL (DuckDB dialect) for the simpler checks; the test suite checks
# the Spark jobs against it.

CHECK_PAYLOAD_SQL = """
SELECT reply_id,
       CASE WHEN status <> 200 THEN 'status'
            WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(body) <> 'ARRAY' THEN 'not_list'
            WHEN json_array_length(body) = 0 THEN 'empty_list' END AS reason,
       CASE WHEN body IS NOT NULL AND trim(body) <> '' AND json_valid(body) AND json_type(body) = 'ARRAY'
            THEN CAST(json_array_length(body) AS INTEGER) END AS elements
FROM fetch_replies
"""

CHECK_INGESTION_TYPE_SQL = """
SELECT DISTINCT doc_path, landed_at,
       CASE WHEN doc_path LIKE '%/historical/%' THEN 'historical'
            WHEN doc_path LIKE '%/incremental/%' THEN 'incremental' END AS expected,
       json_extract_string(envelope, '$.ingestion_type') AS found,
       coalesce(json_extract_string(envelope, '$.ingestion_type') =
                CASE WHEN doc_path LIKE '%/historical/%' THEN 'historical'
                     WHEN doc_path LIKE '%/incremental/%' THEN 'incremental' END, false) AS ok
FROM quote_lines
"""
