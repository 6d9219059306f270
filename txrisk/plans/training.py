"""Training data preparation, fraud model training and export of scoring artifacts."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from txrisk.functions.draws import hash_uniform
from txrisk.functions.values import is_labelled
from txrisk.models import fitting, mllib
from txrisk.models.fitting import Preparation, fit_release, is_training
from txrisk.models.releases import LINEAR, TREES, Registry, Release
from txrisk.models.scaler import SCALED_COLUMNS, Scaler
from txrisk.operators.curves import compute_auc
from txrisk.operators.features import with_features
from txrisk.operators.payments import clean_payments
from txrisk.operators.profiles import broadcast_profile_if_fits, merchant_profile
from txrisk.schemas import FEATURES
from txrisk.sources.folders import cleans_up, new_work_folder, read_text, write_text
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    read_payments,
    read_table,
    create_single_partition_df,
    get_table_path,
)

SERVING_SAMPLE_SHARE = 0.25

HELD_OUT_SCHEMA = "test_rows bigint, test_frauds bigint, roc_auc double, pr_auc double"

_CONVERGED_LINEAR_LEARNER = fitting.LinearLearner(max_iterations=500, tolerance=1e-8)


@cleans_up
def run_training(
    spark: SparkSession, input_path: str, model_path: str, key: str = "record_id"
) -> DataFrame:
    """Fit both models on 80% of a feature table, publish them and evaluate them on the rest."""
    records = spark.read.parquet(input_path)
    registry = Registry(spark, model_path)
    release = fit_release(
        records, key, fitting.BOTH_MODELS, is_training(key), registry.stages_path
    )
    metrics = evaluate_held_out(
        registry.publish_next(release), records.where(~is_training(key))
    )
    rows = [
        {"model_kind": kind, "train_rows": release.train_rows} | model_metrics
        for kind, model_metrics in metrics.items()
    ]
    return create_single_partition_df(
        spark, rows, f"model_kind string, train_rows bigint, {HELD_OUT_SCHEMA}"
    )


def run_sampled_training(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    key: str = "record_id",
    sample_share: float = SERVING_SAMPLE_SHARE,
) -> DataFrame:
    """Fit boosted trees on a sample of the training set, publish them and score the test set."""
    records = spark.read.parquet(input_path)
    is_sampled = is_training(key) & (hash_uniform(key, "sample") < sample_share)
    registry = Registry(spark, model_path)
    release = fit_release(
        records, key, fitting.TREES_ONLY, is_sampled, registry.stages_path
    )

    sample_rows = lit(release.train_rows).cast("long").alias("sample_rows")
    scored = registry.publish_next(release).decide(
        records.where(is_labelled() & ~is_training(key))
    )
    return scored.select(
        key, "is_fraud", sample_rows, "fraud_probability", "predicted_fraud"
    )


@cleans_up
def run_leak_free_training(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Fit both models on raw payments without leaking test labels into features or statistics.

    Writes ``models``, the ``merchant_profile`` they depend on, and ``held_out_scores``.
    """
    key = "transaction_id"
    payments = clean_payments(read_payments(spark, input_path))
    profile = overwrite_table(
        merchant_profile(payments.where(is_training(key))),
        f"{output_path}/merchant_profile",
    )
    features = with_features(payments, broadcast_profile_if_fits(profile)).where(
        is_labelled()
    )
    features = features.select(
        key, "is_fraud", *FEATURES, is_training(key).alias("is_training")
    )
    features = materialize(features, "leak-free-features")

    registry = Registry(spark, f"{output_path}/models")
    release = fit_release(
        features.where("is_training"), key, stages_path=registry.stages_path
    )
    scored = registry.publish_next(release).score(features.where("NOT is_training"))
    return overwrite_table(
        scored.drop(*FEATURES, "is_training"), f"{output_path}/held_out_scores"
    )


def run_scaler_export(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Fit the scaler on a feature table, export it as JSON and return the reloaded statistics."""
    records = spark.read.parquet(input_path)
    schema = "feature string, feature_no int, mean_value double, std_value double"
    if records.isEmpty():
        return create_single_partition_df(spark, [], schema)
    write_text(spark, output_path, Scaler.fit(records).to_json())
    scaler = Scaler.from_json(read_text(spark, output_path))
    rows = [
        {
            "feature": name,
            "feature_no": index,
            "mean_value": scaler.mean[name],
            "std_value": scaler.std[name],
        }
        for index, name in enumerate(FEATURES)
    ]
    return create_single_partition_df(spark, rows, schema)


def run_model_import(
    spark: SparkSession,
    scaler_path: str,
    trees_path: str,
    model_path: str,
    linear_path: str = "",
) -> DataFrame:
    """Publish a scaler and boosted trees saved by MLlib, and optionally a linear model."""
    models = {TREES: mllib.load_trees(spark, trees_path)}
    if linear_path:
        models[LINEAR] = mllib.convert_linear(LogisticRegressionModel.load(linear_path))
    release = Release(
        mllib.convert_scaler(StandardScalerModel.load(scaler_path)), models
    )
    return Registry(spark, model_path).publish_next(release).as_table(spark)


def evaluate_held_out(release: Release, records: DataFrame) -> dict[str, dict]:
    """Compute ``HELD_OUT_SCHEMA`` metrics on the labelled records for each model in a release."""
    scored = release.score_by_kind(records.where(is_labelled()), "is_fraud")
    auc_rows = compute_auc(scored, ["model_kind"]).collect()
    metrics = {kind: {"test_rows": 0, "test_frauds": 0} for kind in release.models}
    for kind, row_count, fraud_count, roc_auc, pr_auc in auc_rows:
        metrics[kind].update(
            test_rows=row_count, test_frauds=fraud_count, roc_auc=roc_auc, pr_auc=pr_auc
        )
    return metrics


def export_scaler_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scaler as JSON and read back each feature's mean and standard deviation."""
    output_path = f"{new_work_folder(spark, 'scaler')}/scaler.json"
    return run_scaler_export(
        spark, get_table_path(data_dir, "feature_records"), output_path
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the labelled records, and upweight the minority fraud class."""
    records = read_table(spark, data_dir, "feature_records")
    prepared = Preparation.fit(records).transform(records)
    scaled_columns = (
        col(column).alias(name) for name, column in SCALED_COLUMNS.items()
    )
    return prepared.select("record_id", *scaled_columns, "is_fraud", "class_weight")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an 80/20 train/test split that any engine can reproduce from the record ID alone."""
    records = read_table(spark, data_dir, "feature_records")
    hashed = records.select(
        "record_id", fitting.split_random_value("record_id").alias("draw")
    )
    split_name = when(col("draw") < fitting.TRAINING_SHARE, "train").otherwise("test")
    return hashed.withColumn("split_name", split_name)


def train_fraud_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save logistic regression and boosted trees, and return their test metrics."""
    model_path = new_work_folder(spark, "models")
    return run_training(spark, get_table_path(data_dir, "feature_records"), model_path)


def train_sampled_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the lightweight serving model on a 25% sample and return its test set predictions."""
    model_path = new_work_folder(spark, "serving-model")
    return run_sampled_training(
        spark, get_table_path(data_dir, "feature_records"), model_path
    )


def train_leak_free_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the models and merchant profile on training rows only and return test probabilities."""
    output_path = new_work_folder(spark, "leak-free-models")
    return run_leak_free_training(
        spark, get_table_path(data_dir, "payments"), output_path
    )


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the converged logistic model's intercept and standardised coefficients for audit."""
    records = read_table(spark, data_dir, "feature_records")
    model = fit_release(
        records, "record_id", {LINEAR: _CONVERGED_LINEAR_LEARNER}
    ).models[LINEAR]
    terms = {"intercept": model.intercept, **model.coefficients}
    rows = [{"term": term, "coefficient": value} for term, value in terms.items()]
    return create_single_partition_df(spark, rows, "term string, coefficient double")
