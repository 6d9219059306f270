"""Merchant profiles: volume, fraud rate and mean amount.

Every profile is derived from additive totals, which support map-side aggregation and can be summed
over folds, accumulated over time or corrected later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from txrisk.functions.times import DAY, time_bucket
from txrisk.functions.values import zero_if_null
from txrisk.operators.payments import filter_timestamped
from txrisk.operators.running import HOT_KEY_ROWS, SLICE, RunningAggregate, with_running
from txrisk.operators.skew import find_hot_keys, join_lookup

# Maps each total to its aggregate function and input column.
TOTALS = {
    "row_count": (F.count, "*"),
    "label_count": (F.count, "is_fraud"),
    "label_sum": (F.sum, "is_fraud"),
    "amount_count": (F.count, "amount"),
    "amount_sum": (F.sum, "amount"),
}

# A profile of this many merchants takes about 100 MB as a hash table.
MAX_BROADCAST_MERCHANTS = 1_000_000


def aggregate_merchant_totals(payments: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate cleaned payments into ``TOTALS`` per merchant, including a null-merchant group."""
    agg_exprs = (
        agg_func(column).alias(name) for name, (agg_func, column) in TOTALS.items()
    )
    return payments.groupBy("merchant_id", *extra_group_cols).agg(*agg_exprs)


def profile_columns(
    count: str = "tx_count_merchant",
    fraud_rate: str = "merchant_fraud_rate",
    mean_amount: str = "merchant_avg_amount",
) -> list[Column]:
    """Derive count, fraud rate and mean amount columns from ``TOTALS``, using the given aliases."""
    return [
        zero_if_null("row_count").alias(count),
        try_divide("label_sum", "label_count").alias(fraud_rate),
        try_divide("amount_sum", "amount_count").alias(mean_amount),
    ]


def merchant_profile(payments: DataFrame) -> DataFrame:
    """Build one profile row per merchant from cleaned payments, batch or streaming."""
    return aggregate_merchant_totals(payments).select("merchant_id", *profile_columns())


def broadcast_profile_if_fits(profile_df: DataFrame) -> DataFrame:
    """Broadcast a profile for the join back to all its source payments, unless it is too large.

    Spark auto-broadcasts only a few megabytes; above that it shuffles and sorts every payment again.
    """
    return (
        broadcast(profile_df)
        if profile_df.count() <= MAX_BROADCAST_MERCHANTS
        else profile_df
    )


def with_merchant_profile(payments: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Join merchant statistics to each payment; they are null for a null or unknown merchant."""
    base_df = payments.drop(
        *(name for name in profile_df.columns if name != "merchant_id")
    )
    return join_lookup(
        base_df, profile_df.where(isnotnull("merchant_id")), ["merchant_id"]
    )


def with_prior_profile(payments: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add a point-in-time merchant profile to cleaned payments, using strictly earlier event times.

    The profile is null if the merchant or event time is null. Regular merchants use a cumulative
    window; hot-key merchants are aggregated per second, accumulated in daily slices and joined back.
    """
    (hot_keys,) = find_hot_keys(payments, {("merchant_id",): busy_rows})
    time_window = Window.partitionBy("merchant_id").orderBy(
        asc_nulls_last("event_time")
    )
    prior_window = time_window.rangeBetween(Window.unboundedPreceding, -1)
    totals_df = payments.where(~hot_keys.condition).withColumns(
        {
            name: agg_func(column).over(prior_window)
            for name, (agg_func, column) in TOTALS.items()
        }
    )
    if hot_keys:
        hot_df = payments.where(hot_keys.condition)
        day = zero_if_null(time_bucket("event_time", DAY))
        per_second_df = aggregate_merchant_totals(
            filter_timestamped(hot_df), "event_time"
        ).withColumn(SLICE, day)
        prior_aggs = {name: RunningAggregate(name, "before") for name in TOTALS}
        per_second_df = with_running(
            per_second_df, ["merchant_id"], ["event_time"], **prior_aggs
        ).drop(SLICE)
        totals_df = totals_df.unionByName(
            join_lookup(hot_df, per_second_df, ["event_time", "merchant_id"])
        )

    profile = struct(
        *profile_columns("prior_count", "prior_fraud_rate", "prior_avg_amount")
    )
    has_merchant_and_time = isnotnull("merchant_id") & isnotnull("event_time")
    enriched_df = totals_df.withColumn("_prior", when(has_merchant_and_time, profile))
    return enriched_df.select(*payments.columns, "_prior.*")


def with_out_of_fold_profile(payments: DataFrame, test_fold: int) -> DataFrame:
    """Add a merchant profile computed from all training folds except the payment's own.

    ``fold_no`` ranges from 0 to ``test_fold``. Test-fold payments are excluded from every profile.
    """
    fold = col("fold_no")
    train_df = payments.where(col("merchant_id").isNotNull() & (fold != test_fold))
    other_folds = array_remove(sequence(lit(0), lit(test_fold)), fold)
    out_of_fold_df = (
        aggregate_merchant_totals(train_df, "fold_no")
        .withColumn("fold_no", explode(other_folds))
        .groupBy("merchant_id", "fold_no")
        .agg(*(F.sum(name).alias(name) for name in TOTALS))
        .select("merchant_id", "fold_no", *profile_columns(count="peer_count"))
    )
    return join_lookup(payments, out_of_fold_df, ["merchant_id", "fold_no"]).fillna(
        {"peer_count": 0}
    )
