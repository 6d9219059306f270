"""Preprocessing shared by all payment jobs: cleaning, filtering and deduplication."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StringType

from txrisk.functions.times import epoch_seconds, time_text
from txrisk.functions.values import with_optimizer_barrier, finite_or_null, is_labelled
from txrisk.operators.deliveries import deduplicate_new_rows
from txrisk.operators.reach import Reach
from txrisk.sources.tables import materialize

# Sort key for a payment's label updates; the highest value takes precedence.
VERDICT_COLUMNS = ("reported_at", "update_id", "is_fraud")


def clean_payments(payments: DataFrame, time_column: str = "tx_timestamp") -> DataFrame:
    """Add ``event_time`` in epoch seconds and replace non-finite amounts with null."""
    event_time = epoch_seconds(time_column, payments.schema[time_column].dataType)
    return payments.withColumns(
        {"amount": finite_or_null("amount"), "event_time": event_time}
    )


def filter_timestamped(cleaned_df: DataFrame, *required_cols: str) -> DataFrame:
    """Keep cleaned payments whose ``event_time`` and required columns are all non-null."""
    valid_df = cleaned_df.withColumn(
        "event_time", with_optimizer_barrier(col("event_time"))
    )
    for name in ("event_time", *required_cols):
        valid_df = valid_df.where(isnotnull(name))
    return valid_df


def clean_timestamped_payments(payments: DataFrame, *required_cols: str) -> DataFrame:
    """Clean raw payments, then apply ``filter_timestamped``."""
    return filter_timestamped(clean_payments(payments), *required_cols)


def filter_by_time_ranges(payments: DataFrame, time_ranges: Reach) -> DataFrame:
    """Clean raw payments and keep those whose event time is in ``time_ranges``.

    Valid timestamp strings sort chronologically, so the ranges are pushed down to the Parquet scan.
    Invalid strings can sort anywhere, so including null event times requires a full scan.
    """
    if (
        isinstance(payments.schema["tx_timestamp"].dataType, StringType)
        and not time_ranges.has_null
    ):
        predicates = (
            col("tx_timestamp").between(*map(time_text, bounds))
            for bounds in time_ranges.ranges
        )
        payments = payments.where(reduce(or_, predicates, lit(False)))
    cleaned_df = clean_payments(payments).withColumn(
        "event_time", with_optimizer_barrier(col("event_time"))
    )
    return cleaned_df.where(time_ranges.holds("event_time"))


def new_payments(incoming_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return incoming payments not in the history, deduplicated, cleaned and materialized for reuse."""
    existing_df = history_df.where(
        Reach.of(incoming_df, "transaction_id").holds("transaction_id")
    )
    new_df = deduplicate_new_rows(incoming_df, existing_df, "transaction_id")
    return materialize(clean_payments(new_df).drop("tx_timestamp"), "new-payments")


def winning_verdicts(updates: DataFrame) -> DataFrame:
    """Return each payment's latest conclusive label update, breaking ties by highest ``update_id``."""
    return (
        updates.where(is_labelled() & col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(struct(*VERDICT_COLUMNS)).alias("latest"))
        .select("transaction_id", "latest.*")
    )
