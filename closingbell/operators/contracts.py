"""Record contracts: validate raw JSON lines into typed rows or a reject reason.

Each contract reports the *first* failure of a record, in a fixed order, as
``reject_reason``; valid rows have a null reason and typed values, rejected
rows keep only their ``doc_path`` and ``pos`` (and the raw text for the
quarantine).  The checks are JVM column expressions over a VARIANT parse of
the envelope and record text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_instant, parse_trade_date, parse_wall_clock
from closingbell.functions.json_values import END_KEY, UNREAD, as_string, flat_object, json_object, json_type, object_keys
from closingbell.functions.labels import normalize_label
from closingbell.functions.values import PRICE_TYPE, coerce_integer, quantize_text

PRICE_FIELDS = ["open", "high", "low", "close", "adjusted_close"]

CANDLE_COLUMNS = [
    "symbol",
    "domain",
    "source",
    "ingestion_type",
    "ingested_at",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "adjusted_close",
    "volume",
]

CANDLE_TYPES = {
    "symbol": "string",
    "domain": "string",
    "source": "string",
    "ingestion_type": "string",
    "ingested_at": "timestamp",
    "trade_date": "date",
    "open": "decimal(12,4)",
    "high": "decimal(12,4)",
    "low": "decimal(12,4)",
    "close": "decimal(12,4)",
    "adjusted_close": "decimal(12,4)",
    "volume": "bigint",
}

LISTING_COLUMNS = [
    "symbol",
    "name",
    "sector",
    "sub_industry",
    "cik",
    "domain",
    "source",
    "ingested_at",
]

LISTING_TYPES = {
    "symbol": "string",
    "name": "string",
    "sector": "string",
    "sub_industry": "string",
    "cik": "bigint",
    "domain": "string",
    "source": "string",
    "ingested_at": "timestamp",
}


@dataclass(frozen=True)
class CandleSpec:
    """What a price document must carry and where the symbol comes from."""

    kind: str
    envelope_keys: tuple[str, ...]
    record_keys: tuple[str, ...]
    ingestion_type: str
    symbol_key: str
    symbol_in_record: bool
    null_keys: tuple[str, ...]


HISTORY = CandleSpec(
    kind="history",
    envelope_keys=("symbol", "domain", "source", "ingestion_type", "ingested_at"),
    record_keys=("date", "open", "high", "low", "close", "adjusted_close", "volume"),
    ingestion_type="historical",
    symbol_key="symbol",
    symbol_in_record=False,
    null_keys=("symbol", "domain", "source"),
)

DAILY = CandleSpec(
    kind="daily",
    envelope_keys=("eod_date", "domain", "source", "ingestion_type", "ingested_at"),
    record_keys=("code", "date", "open", "high", "low", "close", "adjusted_close", "volume"),
    ingestion_type="incremental",
    symbol_key="code",
    symbol_in_record=True,
    null_keys=("code", "domain", "source"),
)

LISTING_ENVELOPE_KEYS = ("domain", "source", "ingested_at")
LISTING_RECORD_KEYS = ("symbol", "name", "sector", "sub_industry", "headquarters", "CIK")
LABEL_FIELDS = ("name", "sector", "sub_industry")


def _barrier(df: DataFrame, columns: list[str]) -> DataFrame:
    """Re-emit ``columns`` through a one-row generator.

    Filters on a contract's outputs (``reject_reason IS NULL`` above all) would
    otherwise be pushed below the projections and inline the whole JSON parse
    into the predicate once per referenced field.  Catalyst does not push a
    predicate on generator output below the generator, so each record is
    parsed and checked exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


def missing(part: str, key: str) -> Column:
    """Whether the parsed ``envelope`` or ``record`` lacks ``key``; a key that holds null is there."""
    known = F.coalesce(F.array_contains(F.col(f"_{part}_keys"), F.lit(key)), F.lit(False))
    return F.col(f"_{part}")[key].isNull() & ~known


def record_value(key: str) -> Column:
    """The record's value under ``key`` with its JSON type; null when the record has no such key or is no object."""
    return json_object("record", {key: "variant"})[key]


def record_integer(key: str) -> Column:
    """The record's value under ``key`` as an integer.  Plain digits mean the same as text and as a
    number, so only other values are read again with their type."""
    text = F.col("_record")[key]
    return F.when(text.rlike("^-?[0-9]{1,18}$"), text.cast("bigint")).otherwise(coerce_integer(record_value(key)))


def record_date(key: str) -> Column:
    """The record's date text under ``key`` as a date.  Only a string holds dashes between digits;
    anything else is read again with its type, as the number 20240105 is no date."""
    text, value = F.col("_record")[key], record_value(key)
    typed = F.when(json_type(value) == "string", as_string(value))
    return parse_trade_date(F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text).otherwise(typed))


def with_plain_values(lines: DataFrame, spec: CandleSpec) -> DataFrame:
    """Adds ``_plain``: the typed values of a record that is flat, complete and valid, with numbers as numbers.

    Almost every record is, and reading it with its types is several times faster than reading texts
    and checking them.  All others have a null here and are judged by the full checks.
    """
    kinds = {**dict.fromkeys(spec.record_keys, "string"), **dict.fromkeys(PRICE_FIELDS, "double"), "volume": "bigint"}
    read = lines.withColumn("_read", flat_object("record", kinds))
    # Only a string holds dashes between digits, so a number is never taken for a date here.
    day = F.when(F.col("_read.date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~F.col("_read.date").startswith("0000"), F.col("_read.date").try_cast("date"))
    values = {**{k: F.col(f"_read.{k}") for k in spec.record_keys}, **{p: F.col(f"_read.{p}").try_cast(PRICE_TYPE) for p in PRICE_FIELDS}, "date": day}
    typed = read.withColumn("_typed", F.when(F.col("_read").isNotNull() & F.col("_read")[UNREAD].isNull(), F.struct(*[v.alias(k) for k, v in values.items()])))
    complete = reduce(and_, [F.col(f"_typed.{k}").isNotNull() for k in spec.record_keys]) & (F.col("_typed.volume") >= 0)
    return typed.withColumn("_plain", F.when(complete, F.col("_typed"))).drop("_read", "_typed")


def parse_lines(lines: DataFrame, envelope_keys, record_keys, record: Column | None = None) -> DataFrame:
    """Parse each line's envelope and record once.  ``record`` stands for the column of that name, if given.

    Adds the structs ``_envelope`` and ``_record`` of the needed values as text, null when the line's
    text is not a JSON object.  Only where a value is null are the keys looked up too
    (``_envelope_keys``, ``_record_keys``), to tell a null from an absent key.
    """
    fields = {"envelope": envelope_keys, "record": record_keys}
    texts = {"envelope": F.col("envelope"), "record": F.col("record") if record is None else record}
    whole = {part: json_object(texts[part], dict.fromkeys(of, "string")) for part, of in fields.items()}
    flat = lines.withColumn("_flat", flat_object("envelope", dict.fromkeys(envelope_keys, "string")))
    trusted = F.col("_flat").isNotNull() & F.col("_flat")[UNREAD].isNull()
    envelope = F.when(trusted, F.struct(*[F.col(f"_flat.{k}").alias(k) for k in envelope_keys], F.col("_flat")[UNREAD].alias(END_KEY))).otherwise(whole["envelope"])
    parsed = flat.withColumns({"_envelope": envelope, "_record": whole["record"]}).drop("_flat")
    unsure = {
        part: F.col(f"_{part}").isNotNull() & reduce(or_, [F.col(f"_{part}")[k].isNull() for k in of]) for part, of in fields.items()
    }
    return parsed.withColumns({f"_{part}_keys": F.when(unsure[part], object_keys(texts[part])) for part in fields})


def validate_candles(lines: DataFrame, spec: CandleSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Validate price lines into typed candles.

    Input: line rows (``doc_path``, ``landed_at``, ``pos``, ``envelope``,
    ``record``).  Output: the twelve candle columns, ``doc_path``, ``pos``,
    ``reject_reason`` and, for ordering and quarantine, ``landed_at`` and
    ``record``.  Failure order: missing envelope keys, ingestion type, a
    record that is not a JSON object, missing record keys, each price,
    volume, negative volume, ingestion time, trade date, null values.
    Input columns named in ``carry`` are passed through unchanged.
    """
    plain = F.col("_plain").isNotNull()
    parsed = parse_lines(with_plain_values(lines, spec), spec.envelope_keys, spec.record_keys, F.when(~plain, F.col("record")))
    typed = parsed.withColumns(
        {
            "_prices": F.when(plain, F.struct(*[F.col(f"_plain.{p}").alias(p) for p in PRICE_FIELDS])).otherwise(
                F.struct(*[quantize_text(F.col(f"_record.{p}")).alias(p) for p in PRICE_FIELDS])
            ),
            "_volume": F.when(plain, F.col("_plain.volume")).otherwise(record_integer("volume")),
            "_ingested_at": parse_wall_clock(F.col("_envelope.ingested_at")),
            "_trade_date": F.when(plain, F.col("_plain.date")).otherwise(record_date("date")),
        }
    )

    def in_either(key: str) -> Column:
        return F.when(plain, F.col(f"_plain.{key}")).otherwise(F.col(f"_record.{key}"))

    checks: list[tuple[Column, str]] = []
    checks += [(missing("envelope", k), f"missing:{k}") for k in spec.envelope_keys]
    checks.append((~F.col("_envelope.ingestion_type").eqNullSafe(spec.ingestion_type), "ingestion_type"))
    checks.append((~plain & F.col("_record").isNull(), "record"))
    checks += [(~plain & missing("record", k), f"missing:{k}") for k in spec.record_keys]
    checks += [(F.col(f"_prices.{p}").isNull(), f"price:{p}") for p in PRICE_FIELDS]
    checks.append((F.col("_volume").isNull(), "volume"))
    checks.append((F.col("_volume") < 0, "negative_volume"))
    checks.append((F.col("_ingested_at").isNull(), "ingested_at"))
    checks.append((F.col("_trade_date").isNull(), "date"))
    for k in spec.null_keys:
        in_record = spec.symbol_in_record and k == spec.symbol_key
        value = in_either(k) if in_record else F.col(f"_envelope.{k}")
        checks.append((value.isNull(), f"null:{k}"))

    reasoned = typed.withColumn("reject_reason", _first_reason(checks))
    ok = F.col("reject_reason").isNull()
    symbol_src = in_either(spec.symbol_key) if spec.symbol_in_record else F.col(f"_envelope.{spec.symbol_key}")
    values = {
        "symbol": symbol_src,
        "domain": F.col("_envelope.domain"),
        "source": F.col("_envelope.source"),
        "ingestion_type": F.lit(spec.ingestion_type),
        "ingested_at": F.col("_ingested_at"),
        "trade_date": F.col("_trade_date"),
        **{p: F.col(f"_prices.{p}") for p in PRICE_FIELDS},
        "volume": F.col("_volume"),
    }
    typed_values = F.struct(*[values[c].cast(CANDLE_TYPES[c]).alias(c) for c in CANDLE_COLUMNS])
    checked = reasoned.select(
        F.when(ok, typed_values).alias("_valid"),
        "doc_path",
        F.col("pos").cast("int").alias("pos"),
        "reject_reason",
        "landed_at",
        "record",
        *carry,
    )
    return _barrier(checked, checked.columns).select(
        *[F.col(f"_valid.{c}").alias(c) for c in CANDLE_COLUMNS],
        "doc_path",
        "pos",
        "reject_reason",
        "landed_at",
        "record",
        *carry,
    )


def validate_listings(lines: DataFrame) -> DataFrame:
    """Validate listing lines: labels normalised, CIK cast, headquarters dropped.

    Failure order: missing envelope keys (domain, source, ingested_at), a record
    that is not a JSON object, missing record keys (symbol, name, sector,
    sub_industry, headquarters, CIK), a CIK that is not an integer, an
    ingestion time that is not an ISO date-time, then a null symbol or a label
    that is null after normalisation.  The ticker is kept as written and the
    ingestion time is converted to UTC using its offset.
    """
    parsed = parse_lines(lines, LISTING_ENVELOPE_KEYS, LISTING_RECORD_KEYS)
    typed = parsed.withColumns(
        {
            "_cik": record_integer("CIK"),
            "_ingested_at": parse_instant(F.col("_envelope.ingested_at")),
            "_label_list": F.transform(F.array(*[F.col(f"_record.{k}") for k in LABEL_FIELDS]), normalize_label),
        }
    )
    typed = typed.withColumn(
        "_labels", F.struct(*[F.col("_label_list")[i].alias(k) for i, k in enumerate(LABEL_FIELDS)])
    )
    checks: list[tuple[Column, str]] = []
    checks += [(missing("envelope", k), f"missing:{k}") for k in LISTING_ENVELOPE_KEYS]
    checks.append((F.col("_record").isNull(), "record"))
    checks += [(missing("record", k), f"missing:{k}") for k in LISTING_RECORD_KEYS]
    checks.append((F.col("_cik").isNull(), "cik"))
    checks.append((F.col("_ingested_at").isNull(), "ingested_at"))
    checks.append((F.col("_record.symbol").isNull(), "null:symbol"))
    checks += [(F.col(f"_labels.{k}").isNull(), f"null:{k}") for k in LABEL_FIELDS]
    reasoned = typed.withColumn("reject_reason", _first_reason(checks))
    ok = F.col("reject_reason").isNull()
    values = {
        "symbol": F.col("_record.symbol"),
        "name": F.col("_labels.name"),
        "sector": F.col("_labels.sector"),
        "sub_industry": F.col("_labels.sub_industry"),
        "cik": F.col("_cik"),
        "domain": F.col("_envelope.domain"),
        "source": F.col("_envelope.source"),
        "ingested_at": F.col("_ingested_at"),
    }
    typed_values = F.struct(*[values[c].cast(LISTING_TYPES[c]).alias(c) for c in LISTING_COLUMNS])
    checked = reasoned.select(
        "doc_path",
        F.col("pos").cast("int").alias("pos"),
        F.when(ok, typed_values).alias("_valid"),
        "reject_reason",
        "landed_at",
        "record",
    )
    return _barrier(checked, checked.columns).select(
        "doc_path",
        "pos",
        *[F.col(f"_valid.{c}").alias(c) for c in LISTING_COLUMNS],
        "reject_reason",
        "landed_at",
        "record",
    )
