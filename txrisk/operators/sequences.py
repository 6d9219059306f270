"""Sequential payment patterns: episodes, bursts, repeated charges and country switches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when

from txrisk.functions.times import HOUR, MINUTE, time_bucket
from txrisk.functions.values import is_fraud
from txrisk.operators.features import DEFAULT_THRESHOLDS, MERCHANT_COUNT_1H
from txrisk.operators.running import (
    HOT_KEY_ROWS,
    RunningAggregate,
    slice_skewed_groups,
    with_running,
)
from txrisk.operators.trailing import aggregate_trailing_by_second

_PAYMENT_ORDER = ("event_time", "transaction_id")


def with_session_bounds(buckets_df: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessionize time buckets, replacing ``start_time`` and ``end_time`` with the session bounds.

    A session ends after more than ``gap_seconds`` of inactivity. Each input row aggregates a key's
    activity in one bucket of that length, so a session boundary cannot fall inside it. Even a hot
    key therefore has at most one row per bucket.
    """
    time_window = Window.partitionBy(key).orderBy("end_time")
    gap = col("start_time") - lag("end_time").over(time_window)
    session_start = when(gap.isNull() | (gap > gap_seconds), col("start_time"))
    return (
        buckets_df.withColumn("start_time", session_start)
        .withColumn("start_time", F.max("start_time").over(time_window))
        .withColumn(
            "end_time", F.max("end_time").over(Window.partitionBy(key, "start_time"))
        )
    )


def find_spike_episodes(
    payments: DataFrame,
    hourly_threshold: int = DEFAULT_THRESHOLDS.merchant_payments_per_hour,
    gap_seconds: int = HOUR,
) -> DataFrame:
    """Return one row per session of merchant payments whose trailing hourly count exceeds the threshold."""
    per_second_df = aggregate_trailing_by_second(
        payments,
        [MERCHANT_COUNT_1H],
        spike_count=count("*"),
        fraud_count=count_if(is_fraud()),
    ).withColumnRenamed(MERCHANT_COUNT_1H.name, "peak_count")
    metrics = [
        F.sum("spike_count").alias("spike_count"),
        F.max("peak_count").alias("peak_count"),
        F.sum("fraud_count").alias("fraud_count"),
    ]
    bounds = [
        F.min("event_time").alias("start_time"),
        F.max("event_time").alias("end_time"),
    ]
    buckets_df = (
        per_second_df.where(col("peak_count") > hourly_threshold)
        .groupBy("merchant_id", time_bucket("event_time", gap_seconds).alias("period"))
        .agg(*bounds, *metrics)
    )
    sessions_df = with_session_bounds(buckets_df, "merchant_id", gap_seconds)
    return sessions_df.groupBy("merchant_id", "start_time", "end_time").agg(*metrics)


def find_country_switches(
    payments: DataFrame, within_seconds: int = HOUR, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return payments made within ``within_seconds`` of the user's previous one, in another country."""
    sliced_df = slice_skewed_groups(payments, ["user_id"], _PAYMENT_ORDER, busy_rows)
    previous_payment = RunningAggregate(
        struct(*_PAYMENT_ORDER, "country"), "before", F.max
    )
    return (
        with_running(sliced_df, ["user_id"], _PAYMENT_ORDER, previous=previous_payment)
        .select(
            *payments.columns,
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.country").alias("previous_country"),
            (col("event_time") - col("previous.event_time")).alias("gap_seconds"),
        )
        .where(col("country") != col("previous_country"))
        .where(col("gap_seconds") <= within_seconds)
    )


def find_repeated_charges(
    payments: DataFrame, gap_seconds: int = MINUTE, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return payments made at most ``gap_seconds`` after one with the same user, merchant and amount.

    Each row gets its session's first transaction ID, its repeat number and the preceding time gap.
    """
    charge_key = ["user_id", "merchant_id", "amount"]
    numbered_df = with_running(
        slice_skewed_groups(payments, charge_key, _PAYMENT_ORDER, busy_rows),
        charge_key,
        _PAYMENT_ORDER,
        place=RunningAggregate(lit(1)),
        previous_time=RunningAggregate("event_time", "before", F.max),
    )
    gap = col("event_time") - col("previous_time")
    session_start = when(
        gap.isNull() | (gap > gap_seconds), struct("place", "transaction_id")
    )
    sessions_df = with_running(
        numbered_df,
        charge_key,
        _PAYMENT_ORDER,
        opener=RunningAggregate(session_start, fold=F.max),
    )
    return sessions_df.where(gap <= gap_seconds).select(
        *payments.columns,
        col("opener.transaction_id").alias("first_transaction_id"),
        (col("place") - col("opener.place")).alias("repeat_no"),
        gap.alias("gap_seconds"),
    )
