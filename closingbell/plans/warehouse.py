"""A warehouse root of Parquet tables with insert-if-absent appends.

Tables are plain Parquet folders under one root, so any Hadoop filesystem
works.  The big tables (staging candles and the price fact) are partitioned
by ``trade_year``, which lets incremental loads prune to the years past the
high-water mark.  Loads append only rows whose natural key is new; a rerun
appends nothing.  Exactly one writer per table is assumed.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from closingbell.operators.keyed import absent_keys
from closingbell.session import prepare_session


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


_CANDLE_DDL = (
    "symbol string, domain string, source string, ingestion_type string, ingested_at timestamp, "
    "trade_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
    "close decimal(12,4), adjusted_close decimal(12,4), volume bigint"
)

TABLES = {
    spec.name: spec
    for spec in [
        TableSpec("staging.stocks", _CANDLE_DDL, ("symbol", "trade_date"), ("trade_year",)),
        TableSpec(
            "staging.stocks_meta",
            "symbol string, name string, sector string, sub_industry string, cik bigint, "
            "domain string, source string, ingested_at timestamp",
            ("symbol", "cik"),
        ),
        TableSpec(
            "curated.dim_stock_meta",
            "stock_meta_sk bigint, symbol string, name string, sector string, sub_industry string, "
            "cik bigint, domain string, created_at timestamp",
            ("symbol", "cik"),
        ),
        TableSpec(
            "curated.dim_trade_date",
            "date_sk bigint, date date, day int, month int, year int, day_of_week int, created_at timestamp",
            ("date",),
        ),
        TableSpec(
            "curated.fact_stock_prices",
            "stock_price_sk bigint, symbol_sk bigint, trade_date_sk bigint, open decimal(12,4), "
            "high decimal(12,4), low decimal(12,4), close decimal(12,4), adjusted_close decimal(12,4), "
            "volume bigint",
            ("symbol_sk", "trade_date_sk"),
            ("trade_year",),
        ),
        TableSpec(
            "mart.stock_perf_current",
            "stock_perf_sk bigint, stock_meta_sk bigint, symbol string, cik bigint, sector string, "
            "industry string, latest_close decimal(12,4), perf_30td decimal(10,6), "
            "perf_60td decimal(10,6), perf_90td decimal(10,6), perf_180td decimal(10,6), "
            "as_of_date date, refreshed_at timestamp",
            ("stock_meta_sk", "as_of_date"),
        ),
        TableSpec(
            "quality.quarantine",
            "source_kind string, doc_path string, pos int, reject_reason string, record string, "
            "landed_at timestamp, quarantined_at timestamp",
            ("doc_path", "pos"),
        ),
        TableSpec(
            "quality.rejected_snapshots",
            "symbol string, cik bigint, as_of_date date, reason string, refreshed_at timestamp",
            ("symbol", "cik", "as_of_date"),
        ),
        TableSpec(
            "quality.replaced_candles",
            "run bigint, symbol string, trade_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
            "close decimal(12,4), adjusted_close decimal(12,4), volume bigint, replaced_at timestamp",
            ("run", "symbol", "trade_date"),
        ),
        TableSpec(
            "quality.replaced_snapshots",
            "run bigint, stock_perf_sk bigint, symbol string, cik bigint, as_of_date date, latest_close decimal(12,4), "
            "perf_30td decimal(10,6), perf_60td decimal(10,6), perf_90td decimal(10,6), perf_180td decimal(10,6), replaced_at timestamp",
            ("run", "stock_perf_sk"),
        ),
        TableSpec("quality.members_without_history", "universe string, symbol string, reported_at timestamp", ("universe", "symbol")),
        TableSpec("quality.failed_requests", "request_kind string, domain string, symbols string, run_date date, reason string, reported_at timestamp", ("request_kind", "domain", "symbols", "run_date")),
        TableSpec("quality.failed_replies", "reply_id bigint, reason string, reported_at timestamp", ("reply_id",)),
        TableSpec("quality.unusable_pages", "page_id bigint, url string, reason string, reported_at timestamp", ("page_id",)),
        TableSpec("quality.universes_without_page", "universe string, reported_at timestamp", ("universe",)),
        TableSpec("ops.loaded_documents", "doc_path string, landed_at timestamp, in_universe boolean, records bigint, loaded_at timestamp", ("doc_path", "landed_at", "in_universe")),
        TableSpec(
            "ops.load_log",
            "step string, target string, inserted bigint, logged_at timestamp, run bigint",
            ("run", "step", "target"),
        ),
    ]
}


def as_datetime(value) -> dt.datetime:
    """A run timestamp given as a datetime, a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


class Warehouse:
    """Tables under ``root``; each table is the folder ``root/<schema>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = root.rstrip("/")
        self._pending_log: list[tuple[str, str, int, object]] = []
        self._log_deferred = 0
        self._run: int | None = None

    def path(self, table: str) -> str:
        schema, name = table.split(".")
        return f"{self.root}/{schema}/{name}"

    def schema(self, table: str) -> StructType:
        return StructType.fromDDL(TABLES[table].ddl)

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(path)

    def create_layers(self) -> list[str]:
        """Create every table that does not exist yet as an empty Parquet table
        with its declared columns; existing tables are left untouched.
        Returns the tables created."""
        created = []
        for table, spec in TABLES.items():
            if self.exists(table):
                continue
            stored = StructType(self.schema(table).fields + [StructField(p, IntegerType()) for p in spec.partition_by])
            writer = self.spark.createDataFrame([], stored).write.mode("append")
            if spec.partition_by:
                writer = writer.partitionBy(*spec.partition_by)
            writer.parquet(self.path(table))
            created.append(table)
        return created

    def read(self, table: str) -> DataFrame:
        """The table's rows with its declared columns (partition helpers dropped);
        an empty frame when nothing was written yet."""
        schema = self.schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        stored = StructType(schema.fields + [StructField(p, IntegerType()) for p in TABLES[table].partition_by])
        df = self.spark.read.schema(stored).parquet(self.path(table))
        return df.select(*[F.col(f.name) for f in schema.fields])

    def read_partitioned(self, table: str) -> DataFrame:
        """The table with its partition column, for scans that prune on it."""
        schema = self.schema(table)
        stored = StructType(schema.fields + [StructField(p, IntegerType()) for p in TABLES[table].partition_by])
        if not self.exists(table):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(self.path(table))

    def append(self, table: str, rows: DataFrame) -> int:
        """Append ``rows`` (in the table's column order) and return how many were written.

        Rows of a partitioned table are rebalanced by partition, so each gets a few
        right-sized files; adaptive execution splits a hot year and merges small ones.
        """
        return self._write(table, rows, "append")

    def replace(self, table: str, rows: DataFrame) -> int:
        """Put ``rows`` in the place of the ``trade_year`` partitions they lie in, or of a whole unpartitioned table.

        ``rows`` must be kept elsewhere: if the write stops midway, it has to be repeated from there.
        """
        return self._write(table, rows, "overwrite")

    def _write(self, table: str, rows: DataFrame, mode: str) -> int:
        spec = TABLES[table]
        schema = self.schema(table)
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if "trade_year" in spec.partition_by:
            date_col = "trade_date" if "trade_date" in out.columns else None
            year = F.year(date_col) if date_col else (F.col("trade_date_sk") / 10000).cast("int")
            out = out.withColumn("trade_year", year.cast("int"))
        if spec.partition_by:
            out = out.hint("rebalance", *spec.partition_by)
        counter = Observation(f"rows_{table}")
        observed = out.observe(counter, F.count(F.lit(1)).alias("n"))
        writer = observed.write.mode(mode)
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table))
        return int(counter.get.get("n", 0))

    def insert_new(
        self,
        table: str,
        incoming: DataFrame,
        key: Sequence[str] | None = None,
        partitions=None,
    ) -> int:
        """Append the rows of ``incoming`` whose key the table does not hold.

        ``incoming`` must already hold at most one row per key (the earliest
        arrival).  ``partitions``, a predicate on the partition column
        (``trade_year``) covering every row ``incoming`` can conflict with,
        limits the existing-key scan to those partitions, so a daily load does
        not read the whole history.  Returns the number of rows inserted;
        conflicts are not counted.
        """
        key = list(key or TABLES[table].key)
        existing = self.read(table) if partitions is None else self.read_partitioned(table).where(partitions)
        fresh = absent_keys(incoming, existing, key)
        return self.append(table, fresh)

    def log(self, step: str, target: str, inserted: int, at) -> None:
        """Record a load's inserted row count in ``ops.load_log`` (at once, or at
        the end of an enclosing ``deferred_log`` block)."""
        self._pending_log.append((step, target, int(inserted), as_datetime(at)))
        if not self._log_deferred:
            self.flush_log()

    @contextlib.contextmanager
    def deferred_log(self):
        """Collect the load counts of several steps and write them in one append."""
        self._log_deferred += 1
        try:
            yield self
        finally:
            self._log_deferred -= 1
            if not self._log_deferred:
                self.flush_log()

    def run_number(self) -> int:
        """The number of this run: the loads made through one ``Warehouse`` object are one run."""
        if self._run is None:
            self._run = (self.read("ops.load_log").agg(F.max("run")).first()[0] or 0) + 1
        return self._run

    def load_counts(self) -> DataFrame:
        """Rows that each load of the latest run inserted, per step and target."""
        log = self.read("ops.load_log")
        latest = log.agg(F.max("run").alias("run"))
        return log.join(latest, "run").groupBy("step", "target").agg(F.sum("inserted").cast("bigint").alias("inserted"))

    def flush_log(self) -> None:
        """Append the recorded load counts to ``ops.load_log`` in one write."""
        if not self._pending_log:
            return
        run = self.run_number()
        rows = self.spark.createDataFrame([(*entry, run) for entry in self._pending_log], self.schema("ops.load_log"))
        self._pending_log = []
        self.append("ops.load_log", rows)
