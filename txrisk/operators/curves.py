"""ROC and precision-recall curves and their AUCs, computed for many groups of scores at once."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    percentile_approx,
    rint,
    split,
    struct,
    try_divide,
    when,
)

from txrisk.functions.values import is_fraud
from txrisk.operators.running import SLICE, RunningAggregate, with_running
from txrisk.sources.tables import materialize

# Probabilities that are equal when rounded to this many decimals are treated as ties.
SCORE_DECIMALS = 9

# With nine decimals, a slice of the unit interval holds fewer than 250,000 distinct scores.
_SCORE_SLICES = 4096

COARSE_GROUPS = 1000

# A coarse curve always splits at this many quantiles of all scores and of fraud scores, which
# bounds its step size on both axes. Ties produce duplicate splits; finer quantiles replace them.
_RECORD_QUANTILES = 500
_FRAUD_QUANTILES = 250
_SPARE_CUTS = 10_000


def round_score(probability: Column) -> Column:
    """Round to ``SCORE_DECIMALS``, using the slow ``round`` only near midpoints or outside [0, 1]."""
    scaled = probability * 10.0**SCORE_DECIMALS
    is_unambiguous = probability.between(0, 1) & (F.abs(scaled - rint(scaled)) < 0.499)
    rounded = rint(scaled) / 10.0**SCORE_DECIMALS
    return when(is_unambiguous, rounded).otherwise(F.round(probability, SCORE_DECIMALS))


def score_counts(
    scored_df: DataFrame, group_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Count ``records`` and ``frauds`` per group and rounded ``probability``, named ``cutoff``.

    ``conditions`` defines additional conditional counts. The result is materialised because
    building a curve reads it twice and scoring is expensive.
    """
    cutoff = round_score(col("probability")).alias("cutoff")
    counts_df = scored_df.groupBy(*group_cols, cutoff).agg(
        *_class_counts(),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return materialize(counts_df, "score-counts")


def coarse_score_counts(
    scored_df: DataFrame, score_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Like ``score_counts``, but with scores bucketed into about a thousand cutoffs.

    ``score_cols`` lists the probability columns; their names are unpivoted into ``group_col``.
    """

    def approx_quantiles(score: Column, count: int) -> Column:
        fractions = split(lit(" ".join(str(i / count) for i in range(count))), " ")
        return coalesce(
            percentile_approx(score, fractions.cast("array<double>")), array()
        )

    def build_quantile_summary(score: Column) -> Column:
        fraud_quantiles = approx_quantiles(when(is_fraud(), score), _FRAUD_QUANTILES)
        return struct(approx_quantiles(score, _SPARE_CUTS), fraud_quantiles)

    summaries = scored_df.agg(
        *(build_quantile_summary(col(name)).alias(name) for name in score_cols)
    ).first()
    splits = [
        _coarse_splits(record_quantiles, fraud_quantiles)
        for record_quantiles, fraud_quantiles in summaries
    ]
    bucket_cols = {name: f"{name}_place" for name in score_cols}
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=score_cols, outputCols=list(bucket_cols.values())
    )
    # A curve depends only on the order of its cutoffs, so use the normalised bucket index instead.
    cutoffs = [
        (col(bucket_col) / max(map(len, splits))).alias(name)
        for name, bucket_col in bucket_cols.items()
    ]
    bucketed_df = bucketizer.transform(scored_df).select("is_fraud", *cutoffs)
    grouped = bucketed_df.unpivot(
        "is_fraud", list(score_cols), group_col, "cutoff"
    ).groupBy(group_col, "cutoff")
    return materialize(grouped.agg(*_class_counts()), "score-counts")


def curve_points(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add cumulative counts at or above each cutoff, and group totals, to ``score_counts`` output."""
    return with_running(
        counts_df.withColumn(SLICE, floor(-col("cutoff") * _SCORE_SLICES)),
        group_cols,
        [desc("cutoff")],
        flagged_count=RunningAggregate("records"),
        flagged_frauds=RunningAggregate("frauds"),
        record_count=RunningAggregate("records", "all"),
        fraud_count=RunningAggregate("frauds", "all"),
    ).drop(SLICE)


def compute_auc_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str], *extra_sum_cols: str
) -> DataFrame:
    """Compute record and fraud counts and trapezoidal ROC and PR AUC per group of ``score_counts``.

    The precision-recall curve starts at the first point's precision. Both AUCs are null unless the
    group contains both classes.
    """
    records = col("records")
    frauds = col("frauds")
    predicted_positives = col("flagged_count")
    true_positives = col("flagged_frauds")
    precision = true_positives / predicted_positives
    previous_precision = coalesce(
        try_divide(true_positives - frauds, predicted_positives - records), precision
    )

    fraud_count = F.sum(frauds)
    non_fraud_count = F.sum(records - frauds)
    has_both_classes = (fraud_count > 0) & (non_fraud_count > 0)
    roc_auc = (
        F.sum((records - frauds) * (true_positives - frauds / 2))
        / fraud_count
        / non_fraud_count
    )
    pr_auc = F.sum(frauds * (precision + previous_precision) / 2) / fraud_count
    return (
        curve_points(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(records).alias("record_count"),
            fraud_count.alias("fraud_count"),
            *(F.sum(name).alias(name) for name in extra_sum_cols),
            when(has_both_classes, roc_auc).alias("roc_auc"),
            when(has_both_classes, pr_auc).alias("pr_auc"),
        )
    )


def compute_auc(
    scored_df: DataFrame, group_cols: Sequence[str], **conditions: Column
) -> DataFrame:
    """Compute exact AUCs from labelled rows with a ``probability``, plus a count per condition."""
    return compute_auc_from_counts(
        score_counts(scored_df, group_cols, **conditions), group_cols, *conditions
    )


def _coarse_splits(
    record_quantiles: list[float], fraud_quantiles: list[float]
) -> list[float]:
    splits = {*record_quantiles[:: _SPARE_CUTS // _RECORD_QUANTILES], *fraud_quantiles}
    candidates = sorted(set(record_quantiles) - splits)
    num_extra = min(len(candidates), COARSE_GROUPS - len(splits))
    splits.update(
        candidates[i * len(candidates) // num_extra] for i in range(num_extra)
    )
    return sorted({-math.inf, 0.0, *splits, math.inf})


def _class_counts() -> list[Column]:
    return [F.count("*").alias("records"), count_if(is_fraud()).alias("frauds")]
