"""Scoring feature tables and raw payments with saved releases."""

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit, row_number

from txrisk.concurrency import map_concurrently
from txrisk.functions.values import flag, is_fraud, is_labelled
from txrisk.incremental import BatchLog
from txrisk.models.releases import Registry, apply_threshold
from txrisk.operators.curves import SCORE_DECIMALS, score_counts
from txrisk.operators.features import incoming_features
from txrisk.operators.payments import winning_verdicts
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import (
    overwrite_table,
    read_feature_records,
    read_payments,
    read_table,
    ensure_min_partitions,
    get_table_paths,
)

REVIEWS_PER_DAY = 50

_LOSS_DECIMALS = 6
_LIVE_INPUTS = ("payments", "incoming_payments", "saved_models")


def run_table_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output_path: str,
    key: str = "record_id",
    input_format: str = "parquet",
) -> DataFrame:
    """Score a feature table with every model in the latest release, keeping the label if present."""
    release = Registry(spark, model_path).newest()
    records = read_feature_records(spark, input_path, input_format, key)
    columns = [key, "is_fraud"] if "is_fraud" in records.columns else [key]
    for kind in release.models:
        probability_col = f"{kind}_probability"
        columns += [
            probability_col,
            apply_threshold(probability_col).alias(f"{kind}_prediction"),
        ]
    return overwrite_table(release.score(records).select(columns), output_path)


@cleans_up
def run_payment_scoring(
    spark: SparkSession,
    history_path: str,
    incoming_path: str,
    model_path: str,
    output_path: str,
    profile_path: str = "",
) -> DataFrame:
    """Append predictions for new incoming payments that have not been scored yet.

    Pass the merchant profile from ``run_profile_build`` to avoid re-aggregating the history.
    """
    profile = spark.read.parquet(profile_path) if profile_path else None
    predictions = _score_incoming_payments(
        spark, history_path, incoming_path, model_path, profile
    ).select(
        "transaction_id",
        "user_id",
        "merchant_id",
        flag(isnotnull("tx_count_merchant")).alias("known_merchant"),
        "model_id",
        "fraud_probability",
        "predicted_fraud",
    )
    batch_log = BatchLog(spark, output_path)
    existing_batches = list(batch_log.newest_first())
    if existing_batches:
        predictions = predictions.join(
            batch_log.read(existing_batches), "transaction_id", "left_anti"
        )
    batch_log.append(predictions, batch_no=len(existing_batches))
    return batch_log.read()


@cleans_up
def run_calibration(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    maps_path: str,
    key: str = "record_id",
) -> DataFrame:
    """Fit, save and apply an isotonic calibration from score to fraud rate for each model.

    Fitting on one weighted point per distinct score is equivalent to fitting on all records.
    """
    release = Registry(spark, model_path).newest()
    records = ensure_min_partitions(spark.read.parquet(input_path).where(is_labelled()))

    def calibrate(kind: str) -> DataFrame:
        scored = release.score(records, {kind: "probability"})
        weighted_points = score_counts(scored, []).select(
            col("cutoff").alias("raw_probability"),
            (col("frauds") / col("records")).alias("fraud_rate"),
            "records",
        )
        IsotonicRegression(
            featuresCol="raw_probability",
            labelCol="fraud_rate",
            weightCol="records",
            predictionCol="calibrated_probability",
        ).fit(weighted_points).write().overwrite().save(f"{maps_path}/{kind}")
        model_scores = scored.select(key, lit(kind).alias("model_kind"), "probability")
        return with_calibration(
            model_scores, "probability", f"{maps_path}/{kind}"
        ).drop("probability")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, calibrate, release.models)
    )


def with_calibration(
    scored: DataFrame, probability_col: str, calibrator_path: str
) -> DataFrame:
    """Add the rounded ``raw_probability`` and its calibrated value from a saved isotonic model."""
    rounded = scored.withColumn(
        "raw_probability", F.round(probability_col, SCORE_DECIMALS)
    )
    return IsotonicRegressionModel.load(calibrator_path).transform(rounded)


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived feature record with both models in the latest release."""
    paths = get_table_paths(data_dir, "feature_records", "saved_models")
    return run_table_scoring(spark, *paths, new_work_folder(spark, "scores"))


def score_incoming_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new raw payment, including those missing a user, amount or timestamp."""
    paths = get_table_paths(data_dir, *_LIVE_INPUTS)
    return run_payment_scoring(spark, *paths, new_work_folder(spark, "decisions"))


def daily_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 50 new payments by expected loss, for manual review."""
    loss_desc = F.round("expected_loss", _LOSS_DECIMALS).desc()
    rank_window = Window.partitionBy("arrival_date").orderBy(
        loss_desc, "transaction_id"
    )
    return (
        _score_incoming_payments(spark, *get_table_paths(data_dir, *_LIVE_INPUTS))
        .where(col("amount") > 0)
        .withColumn("expected_loss", col("fraud_probability") * col("amount"))
        .select(
            "arrival_date",
            row_number().over(rank_window).alias("queue_rank"),
            "transaction_id",
            "amount",
            "fraud_probability",
            "expected_loss",
        )
        .where(col("queue_rank") <= REVIEWS_PER_DAY)
    )


def live_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate daily predictions against delayed labels; unlabelled rows are not assumed legitimate."""
    labels = winning_verdicts(read_table(spark, data_dir, "label_updates"))
    is_flagged = col("predicted_fraud") == 1
    return (
        _score_incoming_payments(spark, *get_table_paths(data_dir, *_LIVE_INPUTS))
        .join(labels, "transaction_id", "left")
        .groupBy("arrival_date")
        .agg(
            count("*").alias("scored_count"),
            count_if(is_flagged).alias("flagged_count"),
            count("is_fraud").alias("judged_count"),
            count_if(is_flagged & is_fraud()).alias("true_positives"),
            count_if(is_flagged & ~is_fraud()).alias("false_positives"),
            count_if(~is_flagged & is_fraud()).alias("false_negatives"),
            avg((col("fraud_probability") - col("is_fraud")) ** 2).alias("brier_score"),
        )
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map scores monotonically to observed fraud rates, since class weights inflate probabilities."""
    paths = get_table_paths(data_dir, "feature_records", "saved_models")
    return run_calibration(spark, *paths, new_work_folder(spark, "calibration"))


def _score_incoming_payments(
    spark: SparkSession,
    history_path: str,
    incoming_path: str,
    model_path: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return new payments with features, ``arrival_date`` and the latest release's prediction."""
    release = Registry(spark, model_path).newest()
    history = read_payments(spark, history_path)
    incoming = read_payments(spark, incoming_path)
    features = incoming_features(incoming, history, profile)
    return release.decide(features).withColumns(
        {
            "model_id": lit(release.model_id).cast("long"),
            "arrival_date": col("arrived_at").cast("date"),
        }
    )
