"""Significance test for the difference between two models' ROC AUCs (DeLong et al., 1988)."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_if,
    isnotnull,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from txrisk.functions.values import flag, is_fraud, is_labelled, literal
from txrisk.models.releases import Registry, score_by_model
from txrisk.operators import curves
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import (
    materialize,
    read_table,
    create_single_partition_df,
    ensure_min_partitions,
)

# A two-sided test at the 5% level.
CRITICAL_Z_SCORE = 1.96

_SCORER_KEYS = ["model_id", "model_kind"]
_PAIR_SCHEMA = "first_model_id bigint, first_kind string, second_model_id bigint, second_kind string"


def model_difference_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUCs and the standard error of their difference for each pair of saved models.

    The metrics are null unless each class has at least two records.
    """
    releases = Registry.in_data_dir(spark, data_dir).releases()
    records = ensure_min_partitions(
        read_table(spark, data_dir, "feature_records").where(is_labelled())
    )
    scored = materialize(
        score_by_model(releases, records, "record_id", "is_fraud"), "scores"
    )

    models = sorted(
        (release.model_id, kind) for release in releases for kind in release.models
    )
    index_pairs = list(combinations(range(len(models)), 2))
    columns = (
        "first_model_id",
        "first_kind",
        "second_model_id",
        "second_kind",
        "pair_no",
    )
    pairs = [
        dict(zip(columns, (*models[a], *models[b], i)))
        for i, (a, b) in enumerate(index_pairs)
    ]
    test_results = _run_paired_tests(_compute_placement_values(scored), index_pairs)
    pairs = create_single_partition_df(spark, pairs, f"{_PAIR_SCHEMA}, pair_no int")
    return pairs.join(test_results, "pair_no", "left").drop("pair_no")


def _compute_placement_values(scored: DataFrame) -> DataFrame:
    """Compute, per model, the fraction of the opposite class each record is correctly ranked against."""
    positives_above = col("flagged_frauds") - col("frauds") / 2
    negatives_above = col("flagged_count") - col("records") / 2 - positives_above
    negative_count = col("record_count") - col("fraud_count")
    cutoffs = curves.curve_points(
        curves.score_counts(scored, _SCORER_KEYS), _SCORER_KEYS
    ).select(
        *_SCORER_KEYS,
        "cutoff",
        try_divide(negative_count - negatives_above, negative_count).alias("of_fraud"),
        try_divide(positives_above, "fraud_count").alias("of_honest"),
    )
    rounded = scored.withColumn("cutoff", F.round("probability", curves.SCORE_DECIMALS))
    placement = (
        when(is_fraud(), col("of_fraud")).otherwise(col("of_honest")).alias("value")
    )
    placements_by_model = sort_array(collect_list(struct(*_SCORER_KEYS, placement)))[
        "value"
    ]
    joined = join_lookup(rounded, cutoffs, ["cutoff", *_SCORER_KEYS])
    return joined.groupBy("record_id", "is_fraud").agg(
        placements_by_model.alias("placements")
    )


def _run_paired_tests(
    placements: DataFrame, index_pairs: list[tuple[int, int]]
) -> DataFrame:
    pairs = posexplode(literal(index_pairs, "array<array<int>>")).alias(
        "pair_no", "places"
    )
    first, second = (col("placements")[col("places")[i]] for i in (0, 1))
    variances = (
        try_divide(var_samp(when(is_in_class, first - second)), count_if(is_in_class))
        for is_in_class in (is_fraud(), ~is_fraud())
    )
    auc_diff = F.abs(col("first_roc_auc") - col("second_roc_auc"))
    return (
        placements.select("is_fraud", "placements", pairs)
        .groupBy("pair_no")
        .agg(
            avg(when(is_fraud(), first)).alias("first_roc_auc"),
            avg(when(is_fraud(), second)).alias("second_roc_auc"),
            sqrt(sum(variances)).alias("standard_error"),
        )
        .where(isnotnull("standard_error"))
        .withColumn(
            "is_significant", flag(auc_diff > CRITICAL_Z_SCORE * col("standard_error"))
        )
    )
