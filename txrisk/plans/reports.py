"""Reports on fraud distribution and risk rule performance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    grouping,
    inline,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from txrisk.functions.times import utc_date
from txrisk.functions.values import flag, is_fraud, is_labelled, zero_if_null, sum_if
from txrisk.operators import features
from txrisk.operators.payments import clean_payments, clean_timestamped_payments
from txrisk.operators.running import SLICE, RunningAggregate, with_running
from txrisk.operators.trailing import TrailingWindow, aggregate_trailing_by_second
from txrisk.schemas import RISK_FLAGS
from txrisk.sources.tables import materialize, read_table

TOP_MERCHANTS = 10
TREND_DAYS = 7

_THRESHOLDS_PER_SLICE = 100_000


def risk_flag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk flag's precision, recall, lift and count of frauds no other flag detects."""
    labelled = features.feature_table(read_table(spark, data_dir, "payments")).where(
        is_labelled()
    )
    has_single_flag = sum(map(col, RISK_FLAGS)) == 1

    def build_flag_counts(name: str) -> Column:
        is_flagged = col(name) == 1
        return struct(
            lit(name).alias("flag_name"),
            count_if(is_flagged).alias("flagged_count"),
            count_if(is_flagged & is_fraud()).alias("flagged_frauds"),
            count_if(is_flagged & is_fraud() & has_single_flag).alias("sole_frauds"),
        )

    totals = labelled.agg(
        array(*map(build_flag_counts, RISK_FLAGS)).alias("flags"),
        count_if(is_fraud()).alias("fraud_count"),
        avg("is_fraud").alias("fraud_share"),
    )
    return (
        totals.select(inline("flags"), "fraud_count", "fraud_share")
        .withColumns(_precision_and_recall())
        .withColumn("lift", try_divide("flag_precision", "fraud_share"))
        .drop("fraud_count", "fraud_share")
    )


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each hourly velocity threshold for users and merchants."""
    payments = read_table(spark, data_dir, "payments")
    user_histogram = _velocity_histogram(payments, "user", features.USER_COUNT_1H)
    merchant_histogram = _velocity_histogram(
        payments, "merchant", features.MERCHANT_COUNT_1H
    )
    histogram = materialize(
        user_histogram.unionByName(merchant_histogram), "velocity-histogram"
    )
    cumulative_counts = with_running(
        histogram.withColumn(
            SLICE, floor(-col("velocity_limit") / _THRESHOLDS_PER_SLICE)
        ),
        ["entity_type"],
        [desc("velocity_limit")],
        faster_payments=RunningAggregate("payments", "before"),
        faster_frauds=RunningAggregate("frauds", "before"),
        fraud_count=RunningAggregate("frauds", "all"),
    )
    flagged_counts = cumulative_counts.select(
        "entity_type",
        "velocity_limit",
        zero_if_null("faster_payments").alias("flagged_count"),
        zero_if_null("faster_frauds").alias("flagged_frauds"),
        "fraud_count",
    )
    return flagged_counts.withColumns(_precision_and_recall()).drop("fraud_count")


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud rate and fraud losses by day, country and device, with all subtotals."""
    dimensions = {
        "tx_date": "all_dates",
        "country": "all_countries",
        "device_type": "all_devices",
    }
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    # Pre-aggregate the payments, because the cube expands each input row into eight grouping sets.
    pre_aggregated = (
        payments.withColumn("tx_date", utc_date("event_time"))
        .groupBy(*dimensions)
        .agg(*_fraud_aggregates())
    )
    measures = [name for name in pre_aggregated.columns if name not in dimensions]
    cube = pre_aggregated.cube(*dimensions).agg(
        *(
            grouping(name).cast("int").alias(indicator)
            for name, indicator in dimensions.items()
        ),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select(
        *dimensions.values(), *dimensions, "payment_count", *_fraud_summary()
    )


def top_risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants above the fraud rate threshold by fraud count; keep the top ten per country."""
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    rank_window = Window.partitionBy("country").orderBy(
        desc("fraud_count"), "merchant_id"
    )
    fraud_rate = col("fraud_count") / col("labelled_count")
    return (
        payments.where(is_labelled() & isnotnull("country") & isnotnull("merchant_id"))
        .groupBy("country", "merchant_id")
        .agg(*_fraud_aggregates())
        .where(fraud_rate > features.DEFAULT_THRESHOLDS.merchant_fraud_rate)
        .withColumn("risk_rank", row_number().over(rank_window))
        .where(col("risk_rank") <= TOP_MERCHANTS)
        .select("country", "risk_rank", "merchant_id", *_fraud_summary())
    )


def merchant_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's trailing 7-day fraud rate and flag days it crosses above the threshold."""
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "merchant_id"
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("day_no")
    trailing_window = merchant_window.rangeBetween(1 - TREND_DAYS, 0)
    is_risky = flag(
        col("fraud_rate_7d") > features.DEFAULT_THRESHOLDS.merchant_fraud_rate
    )
    return (
        payments.groupBy("merchant_id", utc_date("event_time").alias("tx_date"))
        .agg(*_fraud_aggregates())
        .withColumn("day_no", unix_date("tx_date"))
        .withColumn("labelled_7d", F.sum("labelled_count").over(trailing_window))
        .withColumn("frauds_7d", F.sum("fraud_count").over(trailing_window))
        .withColumn("fraud_rate_7d", try_divide("frauds_7d", "labelled_7d"))
        .withColumn(
            "turned_risky",
            flag(is_risky > lag(is_risky, default=0).over(merchant_window)),
        )
        .drop("day_no", "labelled_count", "fraud_count", "fraud_amount")
    )


def _velocity_histogram(
    payments: DataFrame, entity_type: str, window: TrailingWindow
) -> DataFrame:
    """Count labelled payments and frauds by hourly velocity, measured at one-second granularity."""
    per_second_counts = aggregate_trailing_by_second(
        clean_timestamped_payments(payments, window.key),
        [window],
        payments=count_if(is_labelled()),
        frauds=count_if(is_fraud()),
    )
    return (
        per_second_counts.where(col("payments") > 0)
        .groupBy(col(window.name).alias("velocity_limit"))
        .agg(F.sum("payments").alias("payments"), F.sum("frauds").alias("frauds"))
        .withColumn("entity_type", lit(entity_type))
    )


def _precision_and_recall() -> dict[str, Column]:
    return {
        "flag_precision": try_divide("flagged_frauds", "flagged_count"),
        "flag_recall": try_divide("flagged_frauds", "fraud_count"),
    }


def _fraud_aggregates() -> list[Column]:
    return [
        count("*").alias("payment_count"),
        count_if(is_labelled()).alias("labelled_count"),
        count_if(is_fraud()).alias("fraud_count"),
        sum_if(is_fraud(), "amount").alias("fraud_amount"),
    ]


def _fraud_summary() -> list[Column | str]:
    fraud_rate = try_divide("fraud_count", "labelled_count").alias("fraud_rate")
    return ["labelled_count", "fraud_count", fraud_rate, "fraud_amount"]
