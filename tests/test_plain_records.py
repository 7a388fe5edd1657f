"""Plain price records are read with their types; all others take the full checks, with the same outcome."""

import datetime as dt
import json

from pyspark.sql import functions as F

from closingbell.functions.json_values import flat_object
from closingbell.operators.contracts import CANDLE_COLUMNS, HISTORY, validate_candles, with_plain_values
from closingbell.sources.raw import scan_raw_history
from lines import LINE_SCHEMA, history_path

ENVELOPE = json.dumps({"symbol": "AB", "domain": "u1", "source": "s", "ingestion_type": "historical", "ingested_at": "2024-01-06T01:02:03+02:00"})
RECORD = '{"date": "2024-01-05", "open": %s, "high": 2.5, "low": 1, "close": 2e0, "adjusted_close": 2.00005, "volume": %s}'

# Opening prices and volumes made up for these tests, some of them broken on purpose.
PLAIN = [("1", "5"), ("1.00005", "0"), ("-0.0", "9223372036854775807"), ("99999999.99994", "7"), ("1E-300", "1")]
ODD = [('"1.5"', "5"), ("null", "5"), ("NaN", "5"), ("99999999.99995", "5"), ("1", "5.7"), ("1", "-1"), ('1, "open": "x"', "5"), ("1", '5}, {"x": 1'), ("1", '"12"')]


def as_lines(spark, records):
    rows = [(f"p{i}", i, ENVELOPE, record) for i, record in enumerate(records)]
    return spark.createDataFrame(rows, "doc_path string, pos int, envelope string, record string").withColumn("landed_at", F.timestamp_seconds(F.lit(0)))


def test_only_complete_valid_records_are_plain(spark):
    lines = as_lines(spark, [RECORD % x for x in PLAIN + ODD])
    plain = [row.pos for row in with_plain_values(lines, HISTORY).where("_plain is not null").orderBy("pos").collect()]
    assert plain == list(range(len(PLAIN)))


def test_full_checks_give_plain_records_the_same_values(spark):
    """A record with an object inside is never plain, so an added one sends the same values through the full checks."""
    records = [RECORD % x for x in PLAIN + ODD]
    nested = [record.replace("{", '{"more": {}, ', 1) for record in records]
    columns = [*CANDLE_COLUMNS, "pos", "reject_reason"]
    quick, full = (validate_candles(as_lines(spark, r), HISTORY).select(columns).orderBy("pos").collect() for r in (records, nested))
    assert quick == full
    assert [row.reject_reason for row in quick[: len(PLAIN)]] == [None] * len(PLAIN)


def test_path_parts_are_read_once_per_document(spark):
    """Only the step that groups the lines by document looks into the paths."""
    rows = [(history_path("t1", symbol), dt.datetime(2024, 1, day), k, ENVELOPE, "{}") for symbol in ("AA", "BB") for day in (3, 4) for k in range(3)]
    found = scan_raw_history(spark.createDataFrame(rows + [(None, dt.datetime(2024, 1, 4), 0, ENVELOPE, "{}")], LINE_SCHEMA))
    readers = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "regexp_extract" in line]
    assert readers and all("Aggregate [doc_path" in line for line in readers)
    assert sorted((r.path_domain, r.path_symbol, r.landed_at.day, r.pos) for r in found.collect()) == [("t1", s, 4, k) for s in ("AA", "BB") for k in range(3)]


def test_only_a_single_object_without_braces_inside_is_flat(spark):
    texts = ['{"a": 1}', '{"a": "é"}', "{}", "{", "}", "", None, '{"a": 1}\n', ' {"a": 1}', '{"a": {}}', '{"a": 1}, {"a": 2}', '{"a": "}"}', "[1]"]
    lines = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "k int, text string")
    assert sorted(r.k for r in lines.where(flat_object("text", {"a": "string"}).isNotNull()).collect()) == [0, 1, 2]
