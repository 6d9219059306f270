"""Payment history laid out for file skipping, so a job scans only the data that a batch needs.

The history is materialized once as two narrow tables, one sorted by ID and one by event time. A
batch then reads only the files whose min/max range it overlaps, regardless of payment age.
"""

import hashlib
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit

from txrisk.operators.features import WINDOW_INPUTS
from txrisk.operators.payments import clean_payments
from txrisk.operators.profiles import merchant_profile
from txrisk.operators.reach import Reach
from txrisk.sources.folders import get_modification_time
from txrisk.sources.tables import get_or_build_stage, read_payments

_ID_COLUMN = "transaction_id"


class SortedCopy:
    """A stored copy of payments sorted by an integer column, with per-file min/max statistics."""

    def __init__(self, df: DataFrame, path: str, column: str):
        spark = df.sparkSession

        def sort_rows() -> DataFrame:
            return df.repartitionByRange(column, _ID_COLUMN).sortWithinPartitions(
                column
            )

        def compute_file_stats() -> DataFrame:
            stored_df = spark.read.schema(self._schema).parquet(self._path)
            by_file = stored_df.groupBy(col("_metadata.file_name").alias("name"))
            bounds = F.min(column).alias("first"), F.max(column).alias("last")
            return by_file.agg(*bounds, bool_or(isnull(column)).alias("has_null"))

        self._spark = spark
        self._path = f"{path}/rows"
        self._column = column
        self._schema = get_or_build_stage(spark, self._path, sort_rows).schema
        # Safe to collect: there is at most one file per shuffle partition.
        self._files = get_or_build_stage(
            spark, f"{path}/files", compute_file_stats
        ).collect()

    def within(self, ranges: Reach) -> DataFrame:
        """Return the rows in the given ranges, skipping files that cannot contain a match."""

        def may_match(file: Row) -> bool:
            overlaps = file["first"] is not None and ranges.overlaps(
                file["first"], file["last"]
            )
            return overlaps or (ranges.has_null and file["has_null"])

        paths = [
            f"{self._path}/{file['name']}" for file in self._files if may_match(file)
        ]
        df = self._spark.read.schema(self._schema).parquet(*paths or [self._path])
        return df.where(ranges.holds(self._column) if paths else lit(False))


class PaymentHistory:
    """Immutable raw payments, with sorted copies materialized under ``path`` on first use."""

    def __init__(self, payments: DataFrame, path: str):
        self.spark = payments.sparkSession
        self.cleaned = clean_payments(payments)
        self.path = path
        self._copies: dict[str, SortedCopy] = {}
        self._lock = Lock()

    def with_ids(self, id_ranges: Reach) -> DataFrame:
        """Return the ID, merchant and label of payments in the given ID ranges."""
        return self._copy(_ID_COLUMN, "merchant_id", "is_fraud").within(id_ranges)

    def at_times(self, time_ranges: Reach) -> DataFrame:
        """Return the ID and window inputs of payments in the given event-time ranges."""
        return self._copy("event_time", *WINDOW_INPUTS).within(time_ranges)

    @cached_property
    def profile(self) -> DataFrame:
        """The merchant profile, materialized on first use."""
        path = f"{self.path}/merchant_profile"
        return get_or_build_stage(
            self.spark, path, lambda: merchant_profile(self.cleaned)
        )

    def _copy(self, sort_key: str, *columns: str) -> SortedCopy:
        with self._lock:
            if sort_key not in self._copies:
                df = self.cleaned.select(_ID_COLUMN, *columns)
                self._copies[sort_key] = SortedCopy(
                    df, f"{self.path}/by_{sort_key}", sort_key
                )
            return self._copies[sort_key]


class HistoryWatcher:
    """Tracks a stored history that may be appended to or overwritten while a job is running."""

    def __init__(self, spark: SparkSession, history_path: str, copies_path: str):
        self.spark = spark
        self.history_path = history_path
        self.copies_path = copies_path
        self._last = None

    def current(self) -> PaymentHistory:
        """Return the current history. Its copies are rebuilt whenever the source files change."""
        payments = read_payments(self.spark, self.history_path)
        fingerprint = repr(
            (
                get_modification_time(self.spark, self.history_path),
                sorted(payments.inputFiles()),
            )
        )
        path = f"{self.copies_path}/{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
        if self._last is None or self._last.path != path:
            self._last = PaymentHistory(payments, path)
        return self._last
