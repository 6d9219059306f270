"""Mining interpretable fraud rules from labelled payments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from txrisk.functions.values import is_fraud, is_labelled
from txrisk.operators.features import feature_table
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import materialize, read_table

AMOUNT_THRESHOLDS = (1500, 2000, 2500, 3000)
MIN_PERCENT_OF_FRAUDS = 1
MIN_FRAUD_RATE = 0.2

_CATEGORICAL_COLUMNS = ("country", "device_type")
_FLAGS = (
    "is_risky_user",
    "is_risky_merchant",
    "repeat_user_fast",
    "merchant_velocity_spike",
)
_CONDITIONS = (*_CATEGORICAL_COLUMNS, *_FLAGS, "amount_above")


def mine_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of country, device, watch lists, velocity and amount that indicate fraud."""
    return mine_candidate_rules(feature_table(read_table(spark, data_dir, "payments")))


def mine_candidate_rules(features: DataFrame) -> DataFrame:
    """Return rules that meet the minimum support and fraud rate and have no redundant conditions.

    A null in a rule is a wildcard. Payments are pre-aggregated by the conditions they satisfy,
    so only those few groups are exploded into matching rules.
    """
    counts = materialize(_rule_counts(features.where(is_labelled())), "rule-counts")
    (total_frauds,) = counts.agg(F.max("fraud_count")).first()
    min_support = max((total_frauds or 0) * MIN_PERCENT_OF_FRAUDS / 100, 1)
    frequent_rules = counts.where(col("fraud_count") >= min_support)
    rules = frequent_rules.where(col("fraud_rate") >= MIN_FRAUD_RATE)

    def drop_condition(condition: str) -> Column:
        fields = (
            when(lit(name != condition), col(name)).alias(name) for name in _CONDITIONS
        )
        return when(isnotnull(condition), struct(*fields))

    parent_rules = inline(array_compact(array(*map(drop_condition, _CONDITIONS))))
    return (
        join_lookup(
            rules.select(struct("*").alias("rule"), parent_rules),
            frequent_rules,
            _CONDITIONS,
        )
        .groupBy("rule")
        .agg(F.max("fraud_rate").alias("best_wider_rate"))
        .where(col("best_wider_rate") < col("rule.fraud_rate"))
        .select("rule.*")
    )


def _rule_counts(labelled: DataFrame) -> DataFrame:
    matched_conditions = {name: array(name) for name in _CATEGORICAL_COLUMNS}
    matched_conditions |= {name: array(when(col(name) == 1, 1)) for name in _FLAGS}
    matched_conditions["amount_above"] = array(
        *(when(col("amount") > threshold, threshold) for threshold in AMOUNT_THRESHOLDS)
    )
    grouped = labelled.groupBy(
        *(values.alias(name) for name, values in matched_conditions.items())
    )
    rules = grouped.agg(
        count("*").alias("payments"), count_if(is_fraud()).alias("frauds")
    )
    for name in _CONDITIONS:
        rules = rules.withColumn(name, explode(array_union(name, array(lit(None)))))
    return rules.groupBy(*_CONDITIONS).agg(
        F.sum("payments").alias("matched_count"),
        F.sum("frauds").alias("fraud_count"),
        (F.sum("frauds") / F.sum("payments")).alias("fraud_rate"),
    )
