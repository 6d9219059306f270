"""Validation, scoring and explanation of logged scoring requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from txrisk.functions.values import with_optimizer_barrier
from txrisk.models import mllib
from txrisk.models.drift import DecileBaseline
from txrisk.models.releases import TREES, Registry, Release, apply_threshold
from txrisk.models.scaler import SCALED_COLUMNS, SERVING_EPSILON, Scaler
from txrisk.operators import requests
from txrisk.schemas import FEATURES, SCORING_REQUESTS
from txrisk.sources.folders import cleans_up, new_work_folder, read_text
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    read_table,
    get_table_paths,
)

REASONS_PER_REQUEST = 3

_PREDICTION_COLUMNS = ("fraud_probability", "predicted_fraud")
_CONTRIBUTION_DECIMALS = 9


@cleans_up
def run_request_scoring(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output_path: str,
    quarantine_path: str,
    lenient: bool = False,
    input_format: str = "parquet",
) -> DataFrame:
    """Score logged requests with the latest release and quarantine invalid ones with their errors.

    Strict mode requires all 13 features. Lenient mode defaults missing features to 0.
    """
    release = Registry(spark, model_path).newest()
    request_log = spark.read.load(requests_path, input_format, SCORING_REQUESTS)
    return write_responses_and_quarantine(
        release, request_log, output_path, quarantine_path, lenient
    )


@cleans_up
def run_exported_model_scoring(
    spark: SparkSession,
    requests_path: str,
    scaler_path: str,
    trees_path: str,
    output_path: str,
    quarantine_path: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score logged requests in lenient mode using only a scaler JSON file and an MLlib tree model."""
    scaler = Scaler.from_json(read_text(spark, scaler_path))
    release = Release(scaler, {TREES: mllib.load_trees(spark, trees_path)})
    request_log = spark.read.load(requests_path, input_format, SCORING_REQUESTS)
    return write_responses_and_quarantine(
        release, request_log, output_path, quarantine_path, lenient=True
    )


def write_responses_and_quarantine(
    release: Release,
    request_log: DataFrame,
    output_path: str,
    quarantine_path: str,
    lenient: bool,
) -> DataFrame:
    """Overwrite the response and quarantine tables, and return the responses."""
    scored = score_checked_requests(
        release, requests.check_and_deduplicate_requests(request_log), lenient
    )
    overwrite_table(get_rejected_requests(scored), quarantine_path)
    responses = scored.where(requests.is_accepted(lenient)).select(
        "request_id",
        size("absent_fields").alias("defaulted_count"),
        *_PREDICTION_COLUMNS,
    )
    return overwrite_table(responses, output_path)


def score_checked_requests(
    release: Release, checked_requests: DataFrame, lenient: bool
) -> DataFrame:
    """Add the fraud probability and prediction to checked requests (null for rejected ones).

    The result is materialized so that payloads are parsed once for both responses and quarantine.
    """
    scored = release.decide(
        requests.with_feature_columns(checked_requests), lenient
    ).drop(*FEATURES)
    predictions = {
        name: when(requests.is_accepted(lenient), col(name))
        for name in _PREDICTION_COLUMNS
    }
    return materialize(scored.withColumns(predictions), "answers")


def get_rejected_requests(scored: DataFrame) -> DataFrame:
    """Return the requests with no score, including their payloads and validation errors."""
    return scored.where(isnull("fraud_probability")).drop(*_PREDICTION_COLUMNS)


def score_requests_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the requests that supply all 13 features."""
    return _score_request_log(spark, data_dir, lenient=False).drop("defaulted_count")


def score_requests_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as the live service does, including those with missing features."""
    return _score_request_log(spark, data_dir, lenient=True)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, distinguishing missing features, invalid features and malformed JSON."""
    return _read_checked_requests(spark, data_dir).select(
        "request_id",
        "verdict",
        array_join("absent_fields", ",").alias("absent_fields"),
        array_join("invalid_fields", ",").alias("invalid_fields"),
    )


def standardize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of accepted requests as the live service does for the latest model."""
    scaler = Registry.in_data_dir(spark, data_dir).newest().scaler
    scaled = scaler.transform(_read_accepted_requests(spark, data_dir), SERVING_EPSILON)
    return scaled.select("request_id", *SCALED_COLUMNS.values()).toDF(
        "request_id", *FEATURES
    )


def request_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per caller and feature, since lenient scoring hides missing features."""

    def build_error_counts(feature: str) -> Column:
        return struct(
            lit(feature).alias("feature"),
            count("*").alias("request_count"),
            count_if(col("verdict") == requests.MALFORMED).alias("malformed_count"),
            count_if(array_contains("absent_fields", feature)).alias("absent_count"),
            count_if(array_contains("invalid_fields", feature)).alias("invalid_count"),
        )

    by_feature = array(*map(build_error_counts, FEATURES)).alias("by_feature")
    errors_by_caller = (
        _read_checked_requests(spark, data_dir).groupBy("caller").agg(by_feature)
    )
    return errors_by_caller.select("caller", inline("by_feature"))


def explain_flagged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason codes: each flagged request's top three features by tree score contribution."""
    release = Registry.in_data_dir(spark, data_dir).newest()
    tree_model = release.models[TREES]
    scaled = release.scaler.transform(
        _read_accepted_requests(spark, data_dir), SERVING_EPSILON
    )
    flagged = tree_model.with_probability(scaled, "probability").where(
        apply_threshold("probability") == 1
    )

    def build_reason(feature: Column, contribution: Column) -> Column:
        rounded = F.round(contribution, _CONTRIBUTION_DECIMALS)
        return struct(
            (-rounded).alias("order"), feature.alias("feature"), rounded.alias("value")
        )

    ranked = sort_array(zip_with(lit(list(FEATURES)), "contributions", build_reason))
    top_reasons = posexplode(F.slice(ranked, 1, REASONS_PER_REQUEST)).alias(
        "place", "reason"
    )
    explained = flagged.withColumn(
        "contributions", with_optimizer_barrier(tree_model.contributions())
    )
    return explained.select("request_id", top_reasons).select(
        "request_id",
        (col("place") + 1).alias("reason_rank"),
        "reason.feature",
        col("reason.value").alias("contribution"),
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each earlier release's predictions on the logged requests with the latest release's."""
    releases = Registry.in_data_dir(spark, data_dir).releases()
    latest_id = releases[-1].model_id
    scored = _read_accepted_requests(spark, data_dir)
    for index, release in enumerate(releases):
        scored = release.score(scored, {TREES: f"probability_{index}"}, lenient=True)
    new_score = col(f"probability_{len(releases) - 1}")

    def compare_to_latest(index: int) -> Column:
        old_score = col(f"probability_{index}")
        old_flagged = apply_threshold(old_score) == 1
        new_flagged = apply_threshold(new_score) == 1
        return struct(
            lit(releases[index].model_id).cast("long").alias("model_id"),
            count_if(old_flagged & new_flagged).alias("both_flagged"),
            count_if(old_flagged & ~new_flagged).alias("only_old_flagged"),
            count_if(~old_flagged & new_flagged).alias("only_new_flagged"),
            count_if(~old_flagged & ~new_flagged).alias("neither_flagged"),
            avg(F.abs(old_score - new_score)).alias("mean_shift"),
            F.max(F.abs(old_score - new_score)).alias("max_shift"),
        )

    comparisons = scored.agg(
        array(*map(compare_to_latest, range(len(releases)))).alias("by_release")
    )
    return comparisons.select(inline("by_release")).where(col("model_id") != latest_id)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily population stability index for live requests vs. training data."""
    baseline = DecileBaseline.fit(read_table(spark, data_dir, "feature_records"))
    request_date = col("received_at").cast("date")
    live_requests = _read_accepted_requests(spark, data_dir).withColumn(
        "request_date", request_date
    )
    return baseline.drift(live_requests, "request_date").withColumnRenamed(
        "live_count", "request_count"
    )


def _score_request_log(spark: SparkSession, data_dir: str, lenient: bool) -> DataFrame:
    work_dir = new_work_folder(spark, "responses")
    paths = get_table_paths(data_dir, "scoring_requests", "saved_models")
    return run_request_scoring(
        spark, *paths, f"{work_dir}/responses", f"{work_dir}/quarantine", lenient
    )


def _read_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.check_and_deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests")
    )


def _read_accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = _read_checked_requests(spark, data_dir).where(
        requests.is_accepted(lenient=True)
    )
    return requests.with_feature_columns(accepted)
