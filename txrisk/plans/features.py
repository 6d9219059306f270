"""Jobs that build feature tables and merchant profiles from payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk.functions.times import DAY, MINUTE, WEEK
from txrisk.functions.values import with_optimizer_barrier, is_labelled, zero_if_null
from txrisk.models.fitting import fold_no
from txrisk.operators import profiles
from txrisk.operators.curves import compute_auc
from txrisk.operators.features import feature_table, incoming_features
from txrisk.operators.novelty import NOVELTY_COLUMNS, with_novelty
from txrisk.operators.payments import clean_payments, clean_timestamped_payments
from txrisk.operators.trailing import TrailingWindow, with_trailing_windows
from txrisk.plans.ingestion import run_csv_ingest
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import (
    resolve_column_name,
    overwrite_table,
    preview_table,
    read_payments,
    read_table,
    get_table_path,
)

PROFILE_FOLDS = 5

# Columns printed after a build as a sanity check.
PREVIEW_COLUMNS = (
    "user_id",
    "merchant_id",
    "amount",
    "tx_count_user_1h",
    "avg_amount_user_24h",
    "merchant_fraud_rate",
    "is_high_amount",
    "is_fraud",
)

USER_HORIZONS = (
    TrailingWindow("tx_count_10m", "user_id", 10 * MINUTE),
    TrailingWindow("tx_count_24h", "user_id", DAY),
    TrailingWindow("tx_count_7d", "user_id", WEEK),
    TrailingWindow("amount_sum_24h", "user_id", DAY, "sum", "amount"),
    TrailingWindow("amount_max_7d", "user_id", WEEK, "max", "amount"),
    TrailingWindow("merchant_count_24h", "user_id", DAY, "distinct", "merchant_id"),
)


@cleans_up
def run_feature_build(
    spark: SparkSession, input_path: str, output_path: str, time_column: str = ""
) -> DataFrame:
    """Build and write the feature table from a Parquet payment history, preserving column names.

    Event time is read from ``tx_timestamp`` or ``timestamp`` unless ``time_column`` is set.
    """
    payments = spark.read.parquet(input_path)
    features = feature_table(
        payments,
        time_column=time_column or resolve_column_name(payments, "tx_timestamp"),
    )
    table = overwrite_table(features, output_path)
    preview_table(table.select(*PREVIEW_COLUMNS), f"built {output_path}")
    return table


@cleans_up
def run_csv_feature_build(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    input_format: str = "csv",
) -> DataFrame:
    """Build and write the feature table from CSV files, quarantining malformed lines."""
    typed_path = new_work_folder(spark, "typed")
    payments = run_csv_ingest(
        spark, input_path, typed_path, quarantine_path, input_format
    )
    return overwrite_table(feature_table(payments), output_path)


def run_profile_build(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Build and write the merchant profile from a Parquet payment history."""
    payments = clean_payments(read_payments(spark, input_path))
    return overwrite_table(profiles.merchant_profile(payments), output_path)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing velocity and spend, merchant profile, ratios and risk flags to the history."""
    output_path = new_work_folder(spark, "features")
    return run_feature_build(spark, get_table_path(data_dir, "payments"), output_path)


def csv_to_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the archived CSV files, which have string keys."""
    work_dir = new_work_folder(spark, "csv-features")
    lines_path = get_table_path(data_dir, "csv_lines")
    output_paths = f"{work_dir}/features", f"{work_dir}/quarantine"
    return run_csv_feature_build(
        spark, lines_path, *output_paths, input_format="parquet"
    )


def featurize_incoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for new, unlabelled incoming payments, including all late arrivals."""
    features = incoming_features(
        read_table(spark, data_dir, "incoming_payments"),
        read_table(spark, data_dir, "payments"),
    )
    return features.drop("country", "device_type", "arrived_at")


def multi_horizon_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user activity for each payment over trailing 10-minute, 24-hour and 7-day windows."""
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "user_id"
    )
    return with_trailing_windows(payments, USER_HORIZONS).select(
        "transaction_id", "user_id", *(window.name for window in USER_HORIZONS)
    )


def user_novelty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute merchant, country and device novelty and user idle time for each payment."""
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    return with_novelty(payments).select("transaction_id", "user_id", *NOVELTY_COLUMNS)


def merchant_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's volume, fraud rate and mean amount over the full history."""
    output_path = new_work_folder(spark, "merchant-profile")
    return run_profile_build(spark, get_table_path(data_dir, "payments"), output_path)


def point_in_time_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the merchant profile just before each payment, excluding its own and later labels."""
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    return profiles.with_prior_profile(payments).select(
        "transaction_id",
        "merchant_id",
        "prior_count",
        "prior_fraud_rate",
        "prior_avg_amount",
    )


def out_of_fold_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's out-of-fold merchant profile, holding out the last fold."""
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    return _with_out_of_fold_profile(payments).select(
        "transaction_id",
        "merchant_id",
        "fold_no",
        "peer_count",
        "merchant_fraud_rate",
        "merchant_avg_amount",
    )


def merchant_rate_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC for each profile type, using the merchant fraud rate as the only predictor.

    The whole-history rate includes each payment's own label. Any gain over the out-of-fold and
    point-in-time profiles is target leakage and will not carry over to live scoring.
    """
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    whole_history = profiles.with_merchant_profile(
        payments, profiles.merchant_profile(payments)
    )
    out_of_fold = _with_out_of_fold_profile(payments)
    point_in_time = profiles.with_prior_profile(payments)

    def select_scores(df: DataFrame, profile_kind: str, rate_column: str) -> DataFrame:
        return df.where(is_labelled()).select(
            lit(profile_kind).alias("profile_kind"),
            zero_if_null(rate_column).alias("probability"),
            "is_fraud",
        )

    scores = (
        select_scores(whole_history, "whole_history", "merchant_fraud_rate")
        .union(select_scores(out_of_fold, "out_of_fold", "merchant_fraud_rate"))
        .union(select_scores(point_in_time, "point_in_time", "prior_fraud_rate"))
    )
    return compute_auc(scores, ["profile_kind"])


def _with_out_of_fold_profile(payments: DataFrame) -> DataFrame:
    with_folds = payments.withColumn(
        "fold_no", with_optimizer_barrier(fold_no("transaction_id", PROFILE_FOLDS))
    )
    return profiles.with_out_of_fold_profile(with_folds, test_fold=PROFILE_FOLDS - 1)
