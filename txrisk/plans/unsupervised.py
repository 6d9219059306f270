"""Unsupervised learning: merchant clustering and payment anomaly detection."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    stddev_samp,
    struct,
    when,
)

from txrisk.concurrency import map_concurrently
from txrisk.functions.values import finite_or_null, zero_if_null
from txrisk.models.rarity import RarityModel, with_signal_bins
from txrisk.operators.features import with_features
from txrisk.operators.payments import clean_payments, new_payments
from txrisk.operators.profiles import merchant_profile
from txrisk.operators.running import SLICE, RunningAggregate, slice_evenly, with_running
from txrisk.sources.tables import materialize, read_table

PEER_GROUPS = 8

# K-means only finds a local optimum, so keep the best of several initialisations.
_KMEANS_STARTS = 4
_KMEANS_ITERATIONS = 100


def merchant_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into eight groups by volume, fraud rate and amount for per-group limits."""
    payments = clean_payments(read_table(spark, data_dir, "payments"))
    feature_exprs = {
        "volume_z": log("tx_count_merchant"),
        "fraud_z": zero_if_null("merchant_fraud_rate"),
        "amount_z": log1p(greatest(finite_or_null("merchant_avg_amount"), lit(0.0))),
    }
    profile = merchant_profile(payments.where(isnotnull("merchant_id")))
    features = profile.withColumns(feature_exprs).select("merchant_id", *feature_exprs)
    features = _standardise(
        materialize(features, "merchant-points"), list(feature_exprs)
    )
    if features.isEmpty():
        return features.withColumn("peer_group", lit(0))

    vectors = features.withColumn("features", array_to_vector(array(*feature_exprs)))
    estimators = [
        KMeans(
            k=PEER_GROUPS,
            maxIter=_KMEANS_ITERATIONS,
            seed=seed,
            predictionCol="peer_group",
        )
        for seed in range(_KMEANS_STARTS)
    ]
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")


def unlabelled_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank new payments by descending anomaly score, with the top contributing signal for each.

    The baseline is fitted on historical payments without their labels, so the ranking can surface
    fraud patterns that the supervised models were never trained on.
    """
    raw_history = read_table(spark, data_dir, "payments")
    history = clean_payments(raw_history).withColumn("is_fraud", lit(None).cast("int"))
    incoming = new_payments(
        read_table(spark, data_dir, "incoming_payments"), raw_history
    )
    all_payments = history.unionByName(incoming, allowMissingColumns=True)
    all_payments = all_payments.withColumn("is_new", isnotnull("arrived_at"))
    features = with_features(all_payments, merchant_profile(history))
    signals = materialize(
        with_signal_bins(features, "transaction_id", "is_new"), "signals"
    )

    scored = RarityModel.fit(signals.where("NOT is_new")).score(signals.where("is_new"))
    order = [desc("anomaly_score"), "transaction_id"]
    sliced = slice_evenly(
        scored.select("transaction_id", "anomaly_score", "top_signal"), [], order
    )
    return with_running(sliced, [], order, anomaly_rank=RunningAggregate(lit(1))).drop(
        SLICE
    )


def _standardise(df: DataFrame, column_names: list[str]) -> DataFrame:
    def compute_mean_and_std(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        return struct(avg(name), when(has_variance, stddev_samp(name))).alias(name)

    stats = df.agg(*map(compute_mean_and_std, column_names)).first()
    return df.withColumns(
        {
            name: (col(name) - mean) / std if std else lit(0.0)
            for name, (mean, std) in zip(column_names, stats)
        }
    )
