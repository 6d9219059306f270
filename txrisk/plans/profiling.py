"""Distributions of features, amounts and traffic, mostly computed from mergeable sketches."""

from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    signum,
    unix_date,
    when,
)

from txrisk.functions.times import utc_date
from txrisk.functions.values import finite_or_null, is_labelled
from txrisk.models.fitting import TreeLearner
from txrisk.models.scaler import SCALED_COLUMNS, Scaler, unpivot_imputed_features
from txrisk.operators.payments import clean_timestamped_payments
from txrisk.schemas import FEATURES
from txrisk.sources.tables import read_table

AMOUNT_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DOMINANT_PERCENT = 1
PAYER_DAYS = 7

# percentile_approx has a relative rank error of at most 1 / accuracy.
_FEATURE_ACCURACY = 5_000
_AMOUNT_ACCURACY = 1_000

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label (null if undefined).

    Features are standardised first, so each correlation reduces to a single sum of products.
    """
    records = read_table(spark, data_dir, "feature_records").where(is_labelled())
    scaler = Scaler.fit(records)
    columns = SCALED_COLUMNS | {"is_fraud": "is_fraud"}
    stddev_exprs = {name: "1" if scaler.std[name] else "0" for name in FEATURES}
    stddev_exprs["is_fraud"] = (
        "IF(min(is_fraud) < max(is_fraud), stddev_samp(is_fraud), 0)"
    )

    def build_correlation_struct(first: str, second: str) -> Column:
        denominator = f"(count(*) - 1) * {stddev_exprs[first]} * {stddev_exprs[second]}"
        return expr(
            f"struct('{first}' AS first_name, '{second}' AS second_name,"
            f" try_divide(sum({columns[first]} * {columns[second]}), {denominator}) AS correlation)"
        )

    pairs = array(*starmap(build_correlation_struct, combinations(columns, 2))).alias(
        "pairs"
    )
    correlations = scaler.transform(records).agg(pairs).select(inline("pairs"))
    correlation = col("correlation")
    clipped = when(F.abs(correlation) > 1, signum(correlation)).otherwise(correlation)
    return correlations.withColumn("correlation", clipped)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate equal-frequency bin boundaries per feature, using the tree learner's bin count."""
    num_bins = TreeLearner().bins
    quantiles = [i / num_bins for i in range(1, num_bins)]
    feature = lit(list(FEATURES))[col("feature_no")].alias("feature")
    return (
        unpivot_imputed_features(read_table(spark, data_dir, "feature_records"))
        .groupBy("feature_no")
        .agg(percentile_approx("value", quantiles, _FEATURE_ACCURACY).alias("cuts"))
        .select(feature, posexplode("cuts").alias("cut_no", "cut_value"))
        .withColumn("cut_no", col("cut_no") + 1)
    )


def approx_merchant_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per merchant, as an alternative to a global amount threshold."""
    payments = read_table(spark, data_dir, "payments").withColumn(
        "amount", finite_or_null("amount")
    )
    quantiles = percentile_approx(
        "amount", list(AMOUNT_QUANTILES.values()), _AMOUNT_ACCURACY
    )
    return (
        payments.where(isnotnull("merchant_id") & isnotnull("amount"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("amount_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(AMOUNT_QUANTILES)),
        )
    )


def approx_merchant_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 7-day distinct users per merchant from daily HLL sketches."""
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "merchant_id"
    )
    daily_sketches = payments.groupBy(
        "merchant_id", utc_date("event_time").alias("tx_date")
    ).agg(
        count("*").alias("payment_count"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy(unix_date("tx_date"))
    weekly_sketch = hll_union_agg("users").over(
        merchant_window.rangeBetween(1 - PAYER_DAYS, 0)
    )
    return daily_sketches.select(
        "merchant_id",
        "tx_date",
        "payment_count",
        hll_sketch_estimate("users").alias("users_1d"),
        hll_sketch_estimate(weekly_sketch).alias("users_7d"),
    )


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and merchants with at least 1% of all payments, which saturate the velocity flags.

    A frequent-items sketch selects a few hundred heavy-hitter candidates; only those are counted.
    """
    payments = read_table(spark, data_dir, "payments")
    key_columns = {"user": "user_id", "merchant": "merchant_id"}
    candidates = payments.freqItems(
        list(key_columns.values()), support=DOMINANT_PERCENT / 200
    ).first()
    candidate_occurrences = payments.select(
        *(
            when(col(key).isin(ids), col(key)).alias(entity_type)
            for (entity_type, key), ids in zip(key_columns.items(), candidates)
        )
    )
    return (
        candidate_occurrences.unpivot([], list(key_columns), "entity_type", "entity_id")
        .where(isnotnull("entity_id"))
        .groupBy("entity_type", "entity_id")
        .agg(count("*").alias("estimated_count"))
        .where(col("estimated_count") * 100 >= payments.count() * DOMINANT_PERCENT)
    )
