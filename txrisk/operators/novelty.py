"""Novelty features: how often a user has previously used a payment's merchant, country and device."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, when

from txrisk.functions.times import DAY, time_bucket
from txrisk.functions.values import flag, zero_if_null
from txrisk.operators.running import HOT_KEY_ROWS, SLICE, RunningAggregate, with_running
from txrisk.operators.skew import find_hot_keys, join_lookup
from txrisk.sources.tables import repartition_for_window, materialize

# Maps each count to the column on which the user's earlier payments must match the current one.
FAMILIARITY_COUNTS = {
    "same_merchant_count": "merchant_id",
    "same_country_count": "country",
    "same_device_count": "device_type",
}

NOVELTY_COLUMNS = ("prior_count", "idle_seconds", *FAMILIARITY_COUNTS, "novelty_count")

_GROUP_KEYS = {"prior_count": ["user_id"]} | {
    name: ["user_id", key] for name, key in FAMILIARITY_COUNTS.items()
}
_TIME = "event_time"


def with_novelty(payments: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``NOVELTY_COLUMNS`` to cleaned payments, using each user's strictly earlier event times.

    All are null if the user or event time is null, and a count is null if its match column is null.
    Regular users need one shuffle; hot-key users are pre-aggregated per second and joined back.
    """
    (hot_keys,) = find_hot_keys(payments, {("user_id",): busy_rows})
    stats_df = _with_prior_stats_by_row(
        payments.where(~hot_keys.condition), payments.count()
    )
    if hot_keys:
        hot_df = materialize(payments.where(hot_keys.condition), "busy-users")
        stats_df = stats_df.unionByName(_with_prior_stats_by_second(hot_df))

    has_user_and_time = isnotnull("user_id") & isnotnull(_TIME)
    match_counts = {
        name: when(isnotnull(key), zero_if_null(name))
        for name, key in FAMILIARITY_COUNTS.items()
    }
    feature_exprs = match_counts | {
        "prior_count": zero_if_null("prior_count"),
        "idle_seconds": col(_TIME) - col("_last_time"),
        "novelty_count": sum(flag(count == 0) for count in match_counts.values()),
    }
    output_cols = (
        when(has_user_and_time, feature_exprs[name]).alias(name)
        for name in NOVELTY_COLUMNS
    )
    return stats_df.select(*payments.columns, *output_cols)


def _with_prior_stats_by_row(payments: DataFrame, row_count: int) -> DataFrame:
    def build_prior_window(group_cols: list[str]) -> WindowSpec:
        time_window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(_TIME))
        return time_window.rangeBetween(Window.unboundedPreceding, -1)

    counts = {
        name: F.count("*").over(build_prior_window(group_cols))
        for name, group_cols in _GROUP_KEYS.items()
    }
    last_time = F.max(_TIME).over(build_prior_window(["user_id"]))
    partitioned_df = repartition_for_window(
        payments.repartition("user_id"), row_count, "user_id"
    )
    return partitioned_df.withColumns(counts | {"_last_time": last_time})


def _with_prior_stats_by_second(payments: DataFrame) -> DataFrame:
    result_df = payments
    timestamped_df = payments.where(isnotnull(_TIME))
    for name, group_cols in _GROUP_KEYS.items():
        per_second_df = timestamped_df.groupBy(*group_cols, _TIME).agg(
            F.count("*").alias(name)
        )
        prior_aggs = {name: RunningAggregate(name, "before")}
        if name not in FAMILIARITY_COUNTS:
            prior_aggs["_last_time"] = RunningAggregate(_TIME, "before", F.max)
        sliced_df = per_second_df.withColumn(SLICE, time_bucket(_TIME, DAY))
        totals_df = with_running(sliced_df, group_cols, [_TIME], **prior_aggs).drop(
            SLICE
        )
        result_df = join_lookup(result_df, totals_df, [_TIME, *group_cols])
    return result_df
