"""Behavioural payment features: trailing windows, merchant profile, ratios and risk flags."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, try_divide

from txrisk.functions.times import DAY, HOUR
from txrisk.functions.values import flag
from txrisk.operators.payments import (
    clean_payments,
    new_payments,
    filter_by_time_ranges,
)
from txrisk.operators.profiles import (
    broadcast_profile_if_fits,
    merchant_profile,
    with_merchant_profile,
)
from txrisk.operators.reach import Reach
from txrisk.operators.trailing import TrailingWindow, with_trailing_windows

USER_COUNT_1H = TrailingWindow("tx_count_user_1h", "user_id", HOUR)
USER_MEAN_24H = TrailingWindow("avg_amount_user_24h", "user_id", DAY, "mean", "amount")
MERCHANT_COUNT_1H = TrailingWindow("tx_count_merchant_1h", "merchant_id", HOUR)

USER_WINDOWS = (USER_COUNT_1H, USER_MEAN_24H)
FEATURE_WINDOWS = (*USER_WINDOWS, MERCHANT_COUNT_1H)
WINDOW_COLUMNS = tuple(window.name for window in FEATURE_WINDOWS)
WINDOW_INPUTS = ("user_id", "merchant_id", "amount", "event_time")
LONGEST_WINDOW = max(window.seconds for window in FEATURE_WINDOWS)

_REQUIRED_COLUMNS = (
    "user_id",
    "merchant_id",
    "amount",
    "country",
    "device_type",
    "is_fraud",
)


@dataclass(frozen=True)
class RiskThresholds:
    """Thresholds for the risk flags. A flag is set when the value strictly exceeds its threshold."""

    high_amount: float = 3000
    foreign_high_amount: float = 2500
    foreign_countries: tuple[str, ...] = ("OTHER",)
    user_payments_per_hour: int = 3
    merchant_payments_per_hour: int = 20
    merchant_fraud_rate: float = 0.04


DEFAULT_THRESHOLDS = RiskThresholds()


def feature_table(
    payments: DataFrame,
    limits: RiskThresholds = DEFAULT_THRESHOLDS,
    time_column: str = "tx_timestamp",
) -> DataFrame:
    """Add the sixteen derived columns to every raw payment, labelled or not.

    Keys may be numeric or strings. The time column may be a string, a timestamp or epoch seconds.
    """
    missing = [
        name
        for name in (*_REQUIRED_COLUMNS, time_column)
        if name not in payments.columns
    ]
    if missing:
        raise ValueError(f"the payments lack the columns {', '.join(missing)}")
    cleaned_df = clean_payments(payments, time_column)
    return with_features(
        cleaned_df,
        broadcast_profile_if_fits(merchant_profile(cleaned_df)),
        limits=limits,
    )


def incoming_features(
    incoming_df: DataFrame, history_df: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Compute features for new raw payments.

    The raw history supplies the window lookback rows, and the merchant profile unless one is given.
    """
    payments = new_payments(incoming_df, history_df)
    lookback_df = filter_by_time_ranges(history_df, get_lookback_ranges(payments))
    if profile_df is None:
        profile_df = merchant_profile(clean_payments(history_df))
    return with_features(payments, profile_df, lookback_df)


def get_lookback_ranges(payments: DataFrame) -> Reach:
    """Return event-time ranges that cover the trailing windows of the cleaned payments."""
    return Reach.of(payments, "event_time").widened(LONGEST_WINDOW)


def with_features(
    payments: DataFrame,
    profile_df: DataFrame,
    lookback_df: DataFrame | None = None,
    limits: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add all features to cleaned payments, including ``lookback_df`` in the window aggregates."""
    windowed_df = with_trailing_windows(payments, FEATURE_WINDOWS, lookback_df)
    return with_profile_features(windowed_df, profile_df, limits)


def with_profile_features(
    windowed_df: DataFrame,
    profile_df: DataFrame,
    limits: RiskThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Add profile, amount and flag features to payments that already have window aggregates.

    Labels affect the features only through ``profile_df``.
    """
    amount = col("amount")
    is_high_amount = amount > limits.high_amount
    is_foreign = col("country").isin(*limits.foreign_countries)
    is_risky_merchant = col("merchant_fraud_rate") > limits.merchant_fraud_rate
    is_high_velocity_user = col(USER_COUNT_1H.name) > limits.user_payments_per_hour
    is_high_velocity_merchant = (
        col(MERCHANT_COUNT_1H.name) > limits.merchant_payments_per_hour
    )
    return with_merchant_profile(windowed_df, profile_df).withColumns(
        {
            "amount_log": log(amount + 1),
            "amount_vs_user_avg_24h": amount_relative_to(USER_MEAN_24H.name),
            "amount_vs_merchant_avg": amount_relative_to("merchant_avg_amount"),
            "is_high_amount": flag(is_high_amount),
            "high_amount_mobile": flag(
                is_high_amount & (col("device_type") == "mobile")
            ),
            "merchant_risky_high_amount": flag(is_high_amount & is_risky_merchant),
            "foreign_high_amount": flag(
                is_foreign & (amount > limits.foreign_high_amount)
            ),
            "repeat_user_fast": flag(is_high_velocity_user),
            "merchant_velocity_spike": flag(is_high_velocity_merchant),
        }
    )


def amount_relative_to(mean_col: str) -> Column:
    """Return ``amount / (mean_col + 1)``, or null where the ratio is undefined."""
    return try_divide("amount", col(mean_col) + 1)
