"""Model selection: cross-validation, backtesting and champion/challenger promotion."""

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txrisk.concurrency import map_concurrently
from txrisk.functions.times import utc_date
from txrisk.functions.values import is_labelled
from txrisk.models import fitting
from txrisk.models.fitting import (
    ClassCounts,
    LinearLearner,
    TreeLearner,
    fit_release,
    is_training,
)
from txrisk.models.releases import TREES, Registry
from txrisk.operators.curves import compute_auc
from txrisk.operators.features import FEATURE_WINDOWS, with_profile_features
from txrisk.operators.payments import clean_timestamped_payments
from txrisk.operators.profiles import merchant_profile
from txrisk.operators.trailing import with_trailing_windows
from txrisk.plans.training import HELD_OUT_SCHEMA, evaluate_held_out
from txrisk.schemas import FEATURES
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    read_table,
    create_single_partition_df,
    get_table_path,
)

FOLDS = 3
CANDIDATES: fitting.Learners = {
    "lr_0.001": LinearLearner(l2_strength=0.001),
    "lr_0.01": LinearLearner(l2_strength=0.01),
    "lr_0.1": LinearLearner(l2_strength=0.1),
    "gbt_3": TreeLearner(max_depth=3),
    "gbt_5": TreeLearner(max_depth=5),
}

BACKTEST_CUTOFFS = (date(2025, 3, 10), date(2025, 3, 17), date(2025, 3, 24))
BACKTEST_HORIZON = timedelta(days=7)

# Equal AUCs can differ by this much because of floating-point summation order.
_AUC_TOLERANCE = 1e-12


@cleans_up
def run_cross_validation(
    spark: SparkSession, input_path: str, model_path: str, key: str = "record_id"
) -> DataFrame:
    """Cross-validate the candidates, then refit and publish the one with the best mean PR AUC."""
    records = spark.read.parquet(input_path).where(is_labelled())
    records = records.select(
        key, "is_fraud", *FEATURES, fitting.fold_no(key, FOLDS).alias("fold")
    )
    records = materialize(records, "folds")

    def evaluate_fold(fold_no: int) -> dict[str, dict]:
        is_held_out = col("fold") == fold_no
        ClassCounts.of(records.where(is_held_out)).require_both(f"fold {fold_no}")
        release = fit_release(records.where(~is_held_out), key, CANDIDATES)
        return evaluate_held_out(release, records.where(is_held_out))

    fold_metrics = map_concurrently(spark, evaluate_fold, range(FOLDS))
    best_name = max(
        sorted(CANDIDATES),
        key=lambda name: fmean(fold[name]["pr_auc"] for fold in fold_metrics),
    )
    best_learner = CANDIDATES[best_name]
    registry = Registry(spark, model_path)
    refitted = fit_release(
        records,
        key,
        {best_learner.kind: best_learner},
        stages_path=registry.stages_path,
    )
    registry.publish_next(refitted)

    rows = [
        {"candidate": name, "fold_no": fold_no, "is_best": int(name == best_name)}
        | metrics
        for fold_no, fold in enumerate(fold_metrics)
        for name, metrics in fold.items()
    ]
    schema = f"candidate string, fold_no int, {HELD_OUT_SCHEMA}, is_best int"
    return create_single_partition_df(spark, rows, schema)


@cleans_up
def run_promotion(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    challenger_path: str,
    key: str = "record_id",
) -> DataFrame:
    """Retrain the tree model and publish it if its held-out PR AUC exceeds the deployed model's.

    Under ``challenger_path``, the challenger is written to ``models`` and held-out scores to ``contest``.
    """
    records = spark.read.parquet(input_path)
    registry = Registry(spark, registry_path)
    staging = Registry(spark, f"{challenger_path}/models")
    incumbent = registry.newest()
    trained = fit_release(
        records, key, fitting.TREES_ONLY, is_training(key), staging.stages_path
    )
    challenger = staging.publish_next(trained)

    old_col = "incumbent_probability"
    new_col = "challenger_probability"
    held_out = records.where(is_labelled() & ~is_training(key))
    scored = challenger.score(
        incumbent.score(held_out, {TREES: old_col}), {TREES: new_col}
    )
    scored = overwrite_table(
        scored.select(key, "is_fraud", old_col, new_col), f"{challenger_path}/contest"
    )
    aucs = compute_auc(
        scored.unpivot("is_fraud", [old_col, new_col], "side", "probability"), ["side"]
    )
    pr_auc = dict(aucs.select("side", "pr_auc").dropna().collect())

    should_promote = bool(pr_auc) and pr_auc[new_col] > pr_auc[old_col] + _AUC_TOLERANCE
    if should_promote:
        registry.publish_next(challenger)
    return scored.withColumn("promoted", lit(int(should_promote)))


def backtest(payments: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """For each cutoff, train the tree model on earlier raw payments and test it on the next week.

    Trailing window features use no future data or labels, so they are reused across cutoffs.
    """
    spark = payments.sparkSession
    key = "transaction_id"
    windowed = with_trailing_windows(
        clean_timestamped_payments(payments).drop("tx_timestamp"), FEATURE_WINDOWS
    )
    windowed = materialize(
        windowed.withColumn("tx_date", utc_date("event_time")), "windows"
    )

    def evaluate_cutoff(cutoff: date) -> dict:
        is_before_cutoff = col("tx_date") < cutoff
        labelled = windowed.where(
            is_labelled() & (col("tx_date") < cutoff + BACKTEST_HORIZON)
        )
        train_counts = ClassCounts.of(labelled.where(is_before_cutoff))
        test_counts = ClassCounts.of(labelled.where(~is_before_cutoff))
        metrics = {"test_rows": test_counts.labelled, "test_frauds": test_counts.frauds}
        if train_counts.has_both and test_counts.has_both:
            features = with_profile_features(
                labelled, merchant_profile(windowed.where(is_before_cutoff))
            )
            features = materialize(
                features.select(key, "tx_date", "is_fraud", *FEATURES), "week"
            )
            release = fit_release(
                features.where(is_before_cutoff), key, fitting.TREES_ONLY
            )
            metrics = evaluate_held_out(release, features.where(~is_before_cutoff))[
                TREES
            ]
        return {"cutoff_date": cutoff, "train_rows": train_counts.labelled} | metrics

    rows = map_concurrently(spark, evaluate_cutoff, cutoffs)
    return create_single_partition_df(
        spark, rows, f"cutoff_date date, train_rows bigint, {HELD_OUT_SCHEMA}"
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-fold AUCs per regularisation strength and tree depth, marking the best candidate."""
    model_path = new_work_folder(spark, "best-model")
    return run_cross_validation(
        spark, get_table_path(data_dir, "feature_records"), model_path
    )


@cleans_up
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate live performance under weekly retraining by backtesting on historical payments."""
    return backtest(read_table(spark, data_dir, "payments"), BACKTEST_CUTOFFS)


def retrain_and_promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return held-out scores of the deployed and retrained tree models, with the promotion result.

    The data directory is treated as read-only, so promotion publishes to a separate registry.
    """
    work_dir = new_work_folder(spark, "promotion")
    Registry(spark, f"{work_dir}/registry").publish(
        Registry.in_data_dir(spark, data_dir).newest()
    )
    records_path = get_table_path(data_dir, "feature_records")
    return run_promotion(
        spark, records_path, f"{work_dir}/registry", f"{work_dir}/challenger"
    )
