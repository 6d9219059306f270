"""Resumable end-to-end pipeline from raw payments to fraud decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txrisk.models.fitting import TREES_ONLY, fit_release
from txrisk.models.releases import Release
from txrisk.operators.features import feature_table, incoming_features
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import get_or_build_stage, read_payments, get_table_paths


@cleans_up
def run_all_stages(
    spark: SparkSession, history_path: str, incoming_path: str, work_path: str
) -> DataFrame:
    """Build ``features``, train the ``model`` and write ``decisions``, all under ``work_path``.

    Each stage reads the previous stage's output. Completed stages are reused and partially written
    ones are rebuilt, so new inputs require a new ``work_path``.
    """
    history = read_payments(spark, history_path)
    incoming = read_payments(spark, incoming_path)
    features = get_or_build_stage(
        spark, f"{work_path}/features", lambda: feature_table(history)
    )
    model_df = get_or_build_stage(spark, f"{work_path}/model", lambda: _train(features))
    return get_or_build_stage(
        spark, f"{work_path}/decisions", lambda: _decide(model_df, incoming, history)
    )


def raw_payments_to_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree ensemble on the payment history and use it to score new incoming payments."""
    input_paths = get_table_paths(data_dir, "payments", "incoming_payments")
    return run_all_stages(spark, *input_paths, new_work_folder(spark, "all-stages"))


def _train(features: DataFrame) -> DataFrame:
    release = fit_release(features, "transaction_id", TREES_ONLY)
    train_rows = lit(release.train_rows).cast("long")
    return release.as_table(features.sparkSession).withColumn("train_rows", train_rows)


def _decide(model_df: DataFrame, incoming: DataFrame, history: DataFrame) -> DataFrame:
    model_row = model_df.first()
    scored = Release.from_row(model_row).decide(incoming_features(incoming, history))
    train_rows = lit(model_row["train_rows"]).cast("long").alias("train_rows")
    return scored.select(
        "transaction_id", train_rows, "fraud_probability", "predicted_fraud"
    )
