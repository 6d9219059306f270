"""Rule-based alerts that analysts can act on without a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.operators import features, sequences
from txrisk.operators.payments import clean_timestamped_payments
from txrisk.operators.trailing import with_trailing_windows
from txrisk.sources.tables import read_table


def user_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments where the user made more than three in the trailing hour.

    Each alert includes the amount relative to the user's 24-hour average.
    """
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "user_id"
    )
    payments = payments.select("transaction_id", "user_id", "event_time", "amount")
    exceeds_threshold = (
        col(features.USER_COUNT_1H.name)
        > features.DEFAULT_THRESHOLDS.user_payments_per_hour
    )
    alerts = with_trailing_windows(payments, features.USER_WINDOWS).where(
        exceeds_threshold
    )
    ratio = features.amount_relative_to(features.USER_MEAN_24H.name)
    return alerts.withColumn("amount_vs_user_avg_24h", ratio)


def merchant_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant velocity spikes, grouping per-payment alerts into one row per episode."""
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "merchant_id"
    )
    return sequences.find_spike_episodes(payments)


def country_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible account takeover: a country change within an hour of a user's last payment."""
    payments_with_country = read_table(spark, data_dir, "payments").where(
        col("country") != ""
    )
    payments = clean_timestamped_payments(payments_with_country, "user_id")
    payments = payments.select("transaction_id", "user_id", "country", "event_time")
    return sequences.find_country_switches(payments).drop("event_time")


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate charges: the same user, merchant and amount within a minute."""
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "user_id", "merchant_id"
    )
    charges = payments.where(col("amount") > 0)
    charges = charges.select(
        "transaction_id", "user_id", "merchant_id", "amount", "event_time"
    )
    return sequences.find_repeated_charges(charges).drop("event_time")
