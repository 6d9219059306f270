"""End-to-end checks from training to serving, using saved stages that MLlib can load."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from txrisk.functions.values import is_fraud, is_labelled
from txrisk.models.fitting import TREES_ONLY, fit_release, is_training
from txrisk.models.releases import LINEAR, TREES, Registry, apply_threshold
from txrisk.operators import labelling, requests
from txrisk.plans.features import run_feature_build
from txrisk.plans.requests import run_exported_model_scoring
from txrisk.plans.training import run_training
from txrisk.schemas import COLUMN_ALIASES
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import (
    resolve_column_name,
    overwrite_table,
    read_table,
    get_table_path,
)

_PROBABILITIES = (f"{LINEAR}_probability", f"{TREES}_probability")


def run_model_trial(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Build features from labelled raw payments, train the models and score the holdout set.

    Writes ``features``, ``models`` and ``quality`` (holdout AUC metrics, which are also printed).
    """
    features = run_feature_build(spark, input_path, f"{output_path}/features")
    id_column = resolve_column_name(features, "transaction_id")
    model_path = f"{output_path}/models"
    metrics = run_training(spark, f"{output_path}/features", model_path, id_column)
    overwrite_table(metrics, f"{output_path}/quality").show()
    holdout = features.where(is_labelled() & ~is_training(id_column))
    return Registry(spark, model_path).newest().score(holdout)


def planted_rule_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on rule-based labels and return holdout scores to show which rules the models learn.

    Also prints each model's recall per rule.
    """
    work_dir = new_work_folder(spark, "rule-recovery")
    payments = read_table(spark, data_dir, "payments")
    relabelled = labelling.with_rule_label(payments, labelling.fraud_rules())
    relabelled = relabelled.withColumn(
        "is_fraud", col("rule_label")
    ).withColumnsRenamed(COLUMN_ALIASES)
    overwrite_table(relabelled, f"{work_dir}/transactions")
    scored = run_model_trial(spark, f"{work_dir}/transactions", work_dir)
    output_columns = "id", "fraud_chance", "fired_rule", "rule_label", *_PROBABILITIES
    scored = overwrite_table(
        scored.select(*output_columns, "is_fraud"), f"{work_dir}/held_out_scores"
    )

    recall_exprs = [
        avg(apply_threshold(name)).alias(f"flagged_by_{name}")
        for name in _PROBABILITIES
    ]
    rule_recall = (
        scored.where(is_fraud())
        .groupBy("fired_rule")
        .agg(count("*").alias("frauds"), *recall_exprs)
    )
    overwrite_table(rule_recall, f"{work_dir}/rule_recall").orderBy("fired_rule").show()
    return scored.select(*output_columns)


def train_export_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and score each request with both its exported files and its MLlib stages."""
    work_dir = new_work_folder(spark, "handover")
    records = read_table(spark, data_dir, "feature_records")
    stages_path = f"{work_dir}/stages"
    fit_release(records, "record_id", TREES_ONLY, is_training("record_id"), stages_path)
    responses = run_exported_model_scoring(
        spark,
        get_table_path(data_dir, "scoring_requests"),
        scaler_path=f"{stages_path}/scaler.json",
        trees_path=f"{stages_path}/{TREES}",
        output_path=f"{work_dir}/responses",
        quarantine_path=f"{work_dir}/quarantine",
    )

    checked = requests.check_and_deduplicate_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    valid_requests = requests.with_feature_columns(
        checked.where(requests.is_accepted(lenient=False))
    )
    probability = vector_to_array("probability")[1].alias("stage_probability")
    mllib_scores = (
        load_tree_pipeline(stages_path)
        .transform(valid_requests)
        .select("request_id", probability)
    )
    return responses.join(mllib_scores, "request_id", "left")


def load_tree_pipeline(stages_path: str) -> PipelineModel:
    """Load the saved assembler, scaler and GBT model as a pipeline, using only MLlib."""
    stage_classes = {
        "assembler": VectorAssembler,
        "scaler": StandardScalerModel,
        TREES: GBTClassificationModel,
    }
    return PipelineModel(
        [cls.load(f"{stages_path}/{name}") for name, cls in stage_classes.items()]
    )
