"""Ranking and classification metrics for saved model releases, with detailed breakdowns."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    sequence,
    try_divide,
    when,
)

from txrisk.functions.values import flag, is_fraud, is_labelled, sigmoid, sum_if
from txrisk.models.releases import (
    TREES,
    Registry,
    Release,
    apply_threshold,
    score_by_model,
)
from txrisk.models.scaler import SCALED_COLUMNS
from txrisk.operators import curves
from txrisk.operators.features import feature_table
from txrisk.operators.running import RunningAggregate, slice_evenly, with_running
from txrisk.schemas import FEATURES
from txrisk.sources.tables import (
    read_table,
    create_single_partition_df,
    ensure_min_partitions,
)

DECILES = 10


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and PR AUC of every saved model on all labelled records."""
    releases = Registry.in_data_dir(spark, data_dir).releases()
    records = _labelled_records(spark, data_dir)
    scored = score_by_model(releases, records, "is_fraud")
    auc_df = curves.compute_auc(scored, ["model_id", "model_kind"])
    model_keys = [
        {"model_id": release.model_id, "model_kind": kind}
        for release in releases
        for kind in release.models
    ]
    return _fill_missing_keys(
        create_single_partition_df(
            spark, model_keys, "model_id bigint, model_kind string"
        ),
        auc_df,
    )


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the latest models' ROC and precision-recall curves."""
    scored = _newest(spark, data_dir).score_by_kind(
        _labelled_records(spark, data_dir), "is_fraud"
    )
    points = curves.curve_points(
        curves.score_counts(scored, ["model_kind"]), ["model_kind"]
    )
    false_positives = col("flagged_count") - col("flagged_frauds")
    negative_count = col("record_count") - col("fraud_count")
    return points.select(
        "model_kind",
        "flagged_count",
        "cutoff",
        "flagged_frauds",
        try_divide("flagged_frauds", "fraud_count").alias("true_positive_rate"),
        try_divide(false_positives, negative_count).alias("false_positive_rate"),
        try_divide("flagged_frauds", "flagged_count").alias("flag_precision"),
    )


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latest models' AUCs from about 1,000 curve points, without shuffling scores."""
    release = _newest(spark, data_dir)
    kinds = list(release.models)
    scored = release.score(
        _labelled_records(spark, data_dir), {kind: kind for kind in kinds}
    )
    score_bins = curves.coarse_score_counts(scored, kinds, "model_kind").withColumn(
        "points", lit(1)
    )
    auc_df = curves.compute_auc_from_counts(score_bins, ["model_kind"], "points")
    model_keys = create_single_partition_df(
        spark, [{"model_kind": kind} for kind in kinds], "model_kind string"
    )
    metrics = _fill_missing_keys(model_keys, auc_df).withColumn(
        "points", col("points").cast("int")
    )
    return metrics.withColumnRenamed("points", "curve_points")


def score_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed fraud rates and cumulative gains by score decile."""
    records = _labelled_records(spark, data_dir)
    scored = _newest(spark, data_dir).score_by_kind(records, "record_id", "is_fraud")
    scored = scored.withColumn("cutoff", F.round("probability", curves.SCORE_DECIMALS))
    order_by = [desc("cutoff"), "record_id"]
    ranked = with_running(
        slice_evenly(scored, ["model_kind"], order_by),
        ["model_kind"],
        order_by,
        place=RunningAggregate(lit(1)),
        total=RunningAggregate(lit(1), "all"),
    )
    decile = expr(f"(place - 1) * {DECILES} DIV total + 1").cast("int").alias("decile")
    deciles = ranked.groupBy("model_kind", decile).agg(
        count("*").alias("record_count"),
        count_if(is_fraud()).alias("fraud_count"),
        avg("probability").alias("mean_probability"),
        avg("is_fraud").alias("fraud_rate"),
    )
    model_window = Window.partitionBy("model_kind")
    fraud_sum = F.sum("fraud_count")
    captured_share = try_divide(
        fraud_sum.over(model_window.orderBy("decile")), fraud_sum.over(model_window)
    )
    return deciles.withColumn("captured_share", captured_share)


def decision_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each whole-percent decision threshold on the labelled history.

    Returns the confusion matrix and the fraudulent and legitimate amounts blocked per threshold.
    """
    nearest_percent = rint(col("fraud_probability") * 100).cast("int")
    max_exceeded_threshold = nearest_percent - flag(
        col("fraud_probability") <= nearest_percent / 100
    )
    histogram = (
        _score_labelled_history(spark, data_dir)
        .groupBy(max_exceeded_threshold.alias("highest_passed"), "is_fraud")
        .agg(
            count("*").alias("payments"),
            sum_if(col("amount") > 0, "amount").alias("money"),
        )
    )
    threshold = explode(sequence(lit(1), lit(99))).alias("threshold_percent")
    is_flagged = col("highest_passed") >= col("threshold_percent")
    metrics = (
        histogram.select("*", threshold)
        .groupBy("threshold_percent")
        .agg(
            sum_if(is_flagged & is_fraud(), "payments").alias("true_positives"),
            sum_if(is_flagged & ~is_fraud(), "payments").alias("false_positives"),
            sum_if(~is_flagged & is_fraud(), "payments").alias("false_negatives"),
            sum_if(~is_flagged & ~is_fraud(), "payments").alias("true_negatives"),
            sum_if(is_flagged & is_fraud(), "money").alias("stopped_amount"),
            sum_if(is_flagged & ~is_fraud(), "money").alias("blocked_amount"),
        )
    )
    return _fill_missing_keys(
        spark.range(1, numPartitions=1).select(threshold), metrics
    ).fillna(0)


def segment_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed ensemble's AUCs and alerts by country and device to find weak spots."""
    scored = _score_labelled_history(spark, data_dir)
    is_flagged = col("predicted_fraud") == 1
    return curves.compute_auc(
        scored.withColumnRenamed("fraud_probability", "probability"),
        ["country", "device_type"],
        true_positives=is_flagged & is_fraud(),
        false_positives=is_flagged & ~is_fraud(),
    ).withColumnRenamed("record_count", "labelled_count")


def feature_ablation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the deployed ensemble's feature importance by fixing each in turn at its mean."""
    release = _newest(spark, data_dir)
    ensemble = release.models[TREES]
    baseline_index = len(FEATURES)
    scaled = release.scaler.transform(_labelled_records(spark, data_dir))
    variants = ensemble.with_probability(scaled, "intact_probability").withColumn(
        "feature_no", explode(sequence(lit(0), lit(baseline_index)))
    )
    ablated_cols = {
        column: when(col("feature_no") == i, 0.0).otherwise(col(column))
        for i, column in enumerate(SCALED_COLUMNS.values())
    }
    auc_rows = curves.compute_auc(
        ensemble.with_probability(variants.withColumns(ablated_cols), "probability"),
        ["feature_no"],
        changed=apply_threshold("probability") != apply_threshold("intact_probability"),
    ).collect()
    roc_auc = {row["feature_no"]: row["roc_auc"] for row in auc_rows}
    changed_counts = {row["feature_no"]: row["changed"] for row in auc_rows}
    rows = [
        {
            "feature": name,
            "base_roc_auc": roc_auc.get(baseline_index),
            "ablated_roc_auc": roc_auc.get(i),
            "changed_decisions": changed_counts.get(i, 0),
        }
        for i, name in enumerate(FEATURES)
    ]
    schema = "feature string, base_roc_auc double, ablated_roc_auc double, changed_decisions bigint"
    return create_single_partition_df(spark, rows, schema)


def boosting_round_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's log loss and errors per boosting round, to tune the tree count."""
    releases = Registry.in_data_dir(spark, data_dir).releases()
    records = _labelled_records(spark, data_dir)

    def compute_staged_losses(release: Release) -> DataFrame:
        ensemble = release.models[TREES]
        log_odds = ensemble.log_odds(col("margin"))
        # Numerically stable softplus, ln(1 + e^x): avoids overflow and preserves small losses.
        wrong_class_log_odds = when(is_fraud(), -log_odds).otherwise(log_odds)
        loss = greatest(wrong_class_log_odds, lit(0.0)) + log1p(
            exp(-F.abs(wrong_class_log_odds))
        )
        is_misclassified = apply_threshold(sigmoid(log_odds)) != col("is_fraud")
        return (
            ensemble.staged_margins(release.scaler.transform(records))
            .groupBy("tree_count")
            .agg(
                avg(loss).alias("log_loss"),
                count_if(is_misclassified).alias("error_count"),
            )
            .withColumn("model_id", lit(release.model_id))
        )

    round_keys = [
        {"model_id": release.model_id, "tree_count": tree_no + 1}
        for release in releases
        for tree_no in range(len(release.models[TREES].trees))
    ]
    metrics = reduce(DataFrame.unionByName, map(compute_staged_losses, releases))
    return _fill_missing_keys(
        create_single_partition_df(
            spark, round_keys, "model_id bigint, tree_count int"
        ),
        metrics,
    )


def _newest(spark: SparkSession, data_dir: str) -> Release:
    return Registry.in_data_dir(spark, data_dir).newest()


def _labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "feature_records").where(is_labelled())
    )


def _score_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    features = feature_table(read_table(spark, data_dir, "payments"))
    return _newest(spark, data_dir).decide(features.where(is_labelled()))


def _fill_missing_keys(keys: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``metrics`` onto ``keys`` so every key has a row, filling missing counts with 0."""
    count_cols = [name for name, data_type in metrics.dtypes if data_type == "bigint"]
    return keys.join(metrics, keys.columns, "left").fillna(0, count_cols)
