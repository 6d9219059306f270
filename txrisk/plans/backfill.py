"""Backfill window features into daily partitions, over date ranges that can be resumed or rerun."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_add, lit, unix_date, when

from txrisk.functions.times import utc_date
from txrisk.functions.values import with_optimizer_barrier
from txrisk.operators.features import FEATURE_WINDOWS, WINDOW_COLUMNS
from txrisk.operators.payments import clean_payments
from txrisk.operators.trailing import with_trailing_windows
from txrisk.sources.folders import cleans_up, new_work_folder, partition_values
from txrisk.sources.tables import overwrite_partitions, read_payments, read_table

_EPOCH = date(1970, 1, 1)
_SCHEMA = """
    transaction_id bigint, tx_count_user_1h bigint, avg_amount_user_24h double,
    tx_count_merchant_1h bigint, tx_date date
"""


class DailyFeatures:
    """Window features of raw payments, partitioned by UTC date (None for null timestamps)."""

    def __init__(self, payments: DataFrame, path: str):
        self.spark = payments.sparkSession
        self.payments = payments
        self.path = path

    def payment_dates(self) -> set[date | None]:
        """Return the distinct payment dates."""
        dates = clean_payments(self.payments).select(utc_date("event_time")).distinct()
        return {day for (day,) in dates.collect()}

    def stored_dates(self) -> set[date | None]:
        """Return the dates already written. A partition is visible only once it is complete."""
        values = partition_values(self.spark, self.path, "tx_date")
        return {value and date.fromisoformat(value) for value in values}

    def write(self, dates: Collection[date | None]) -> None:
        """Compute features for ``dates`` with a one-day lookback and overwrite their partitions."""
        has_string_timestamps = ("tx_timestamp", "string") in self.payments.dtypes
        cleaned = clean_payments(
            self.payments.where(_build_pushdown_filter(dates, has_string_timestamps))
        )
        cleaned = cleaned.withColumn(
            "event_time", with_optimizer_barrier(col("event_time"))
        )
        tx_date = utc_date("event_time")
        window_input = cleaned.where(
            _is_in_dates(tx_date, dates) | _is_in_dates(date_add(tx_date, 1), dates)
        )
        features = with_trailing_windows(window_input, FEATURE_WINDOWS).where(
            _is_in_dates(tx_date, dates)
        )
        features = features.select(
            "transaction_id", *WINDOW_COLUMNS, tx_date.alias("tx_date")
        )
        overwrite_partitions(
            features.hint("rebalance", "tx_date"), self.path, ["tx_date"]
        )

    def summary(self) -> DataFrame:
        """Return control totals for each stored date."""
        stored = self.spark.read.schema(_SCHEMA).parquet(self.path)
        return stored.groupBy("tx_date").agg(
            count("*").alias("row_count"),
            F.sum("tx_count_user_1h").alias("user_count_sum"),
            F.sum("tx_count_merchant_1h").alias("merchant_count_sum"),
            avg("avg_amount_user_24h").alias("mean_user_avg"),
        )


@cleans_up
def run_backfill(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    first_date: date = date.min,
    last_date: date = date.max,
    rerun: bool = False,
) -> DataFrame:
    """Write the missing daily partitions of a date range, or all of them with ``rerun``.

    Payments with a null timestamp are included whenever the range has no ``first_date``.
    """
    table = DailyFeatures(read_payments(spark, input_path), output_path)
    dates = {
        day
        for day in table.payment_dates()
        if first_date <= (day or date.min) <= last_date
    }
    table.write(dates if rerun else dates - table.stored_dates())
    return table.summary()


def backfill_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the first half of the dates, resume for the rest and return daily control totals."""
    payments = read_table(spark, data_dir, "payments")
    table = DailyFeatures(payments, new_work_folder(spark, "daily-features"))
    dates = sorted(table.payment_dates(), key=lambda day: day or date.min)
    table.write(dates[: len(dates) // 2])
    table.write(set(dates) - table.stored_dates())
    return table.summary()


def _is_in_dates(date_col: Column, dates: Collection[date | None]) -> Column:
    epoch_days = [(day - _EPOCH).days for day in dates if day]
    return when(date_col.isNull(), None in dates).otherwise(
        unix_date(date_col).isin(epoch_days)
    )


def _build_pushdown_filter(
    dates: Collection[date | None], has_string_timestamps: bool
) -> Column:
    """Build a Parquet pushdown filter, relying on valid timestamp strings sorting in time order."""
    if None in dates or not dates or not has_string_timestamps:
        return lit(bool(dates))
    lookback_date = date.fromordinal(max(min(dates).toordinal() - 1, 1))
    return col("tx_timestamp").between(
        f"{lookback_date} 00:00:00", f"{max(dates)} 23:59:59"
    )
