import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from tests import by_hand
from tests.comparison import assert_same_rows
from txrisk import catalog
from txrisk.models import fitting
from txrisk.models.releases import TREES
from txrisk.schemas import FEATURES


def require_packed_training(monkeypatch):
    monkeypatch.setattr(fitting, "MAX_UNPACKED_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were not packed")
    )


def make_noisy_records(spark, count):
    """Generate synthetic records with amount, small-count, binary and constant features."""
    rng = np.random.default_rng(1)
    amounts = rng.lognormal(size=(5, count))
    counts = rng.poisson(3, (2, count))
    columns = np.vstack([amounts, counts, rng.random((5, count)) < 0.3, np.ones(count)])
    fraud_prob = (
        0.1
        + 0.3 * (columns[0] > 1)
        + 0.3 * columns[7] * (columns[5] > 2)
        + 0.1 * columns[8]
    )
    features_pdf = pd.DataFrame(dict(zip(FEATURES, columns)))
    labels = (rng.random(count) < fraud_prob).astype("int32")
    return spark.createDataFrame(
        features_pdf.assign(record_id=range(count), is_fraud=labels)
    )


@pytest.mark.parametrize("count, depth", [(8_000, 2), (45_000, 3)])
def test_packed_training_matches_mllib(spark, tmp_path, monkeypatch, count, depth):
    records_df = make_noisy_records(spark, count)
    learners = {TREES: fitting.TreeLearner(tree_count=10, max_depth=depth)}

    def fit_and_score(name):
        release = fitting.fit_release(
            records_df, "record_id", learners, None, f"{tmp_path}/{name}"
        )
        scores_df = release.score(records_df).select("record_id", "gbt_probability")
        return scores_df, GBTClassificationModel.load(f"{tmp_path}/{name}/{TREES}")

    expected_df, expected_model = fit_and_score("objects")
    require_packed_training(monkeypatch)
    scores_df, model = fit_and_score("packed")
    assert_same_rows(scores_df, expected_df)
    assert model.totalNumNodes == expected_model.totalNumNodes
    assert np.allclose(model.featureImportances, expected_model.featureImportances)
    assert (model.getLabelCol(), model.getMaxDepth()) == ("is_fraud", depth)


def test_large_table_uses_packed_training_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("the rows were not packed")
    )
    feature_exprs = (f"0D AS {name}" for name in FEATURES)
    records_df = spark.range(500_000).selectExpr(
        "id", "int(id < 7) AS is_fraud", *feature_exprs
    )
    learner = fitting.TreeLearner(tree_count=2, row_subsample=1.0)
    first_tree, _ = (
        fitting.fit_release(records_df, "id", {TREES: learner}).models[TREES].trees
    )
    assert [node.node_value for node in first_tree.nodes.values()] == [
        (14 - 500_000) / 500_000
    ]


def test_records_are_passed_to_python_as_two_bigints(spark, monkeypatch):
    require_packed_training(monkeypatch)
    records_df = make_noisy_records(spark, 1_000)
    captured_dtypes = []
    map_in_arrow = type(records_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        captured_dtypes.append([dtype for _, dtype in df.dtypes])
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(records_df), "mapInArrow", spy_map_in_arrow)
    fitting.fit_release(
        records_df, "record_id", {TREES: fitting.TreeLearner(max_depth=1)}
    )
    assert captured_dtypes == [["bigint", "bigint"]]


@pytest.fixture
def packed_result(spark, odd_dir, monkeypatch):
    require_packed_training(monkeypatch)
    return lambda job_name: catalog.standard_jobs()[job_name](spark, odd_dir).toPandas()


def test_leak_free_training_learns_from_packed_rows(packed_result):
    result_pdf = packed_result("train_leak_free_models")
    assert (
        by_hand.compute_roc_auc(result_pdf.gbt_probability, result_pdf.is_fraud) >= 0.72
    )


def test_end_to_end_pipeline_trains_on_all_packed_rows(packed_result, odd_dir):
    result_pdf = packed_result("raw_payments_to_decisions")
    assert set(result_pdf.train_rows) == {
        by_hand.table(odd_dir, "payments").is_fraud.count()
    }
    labeled_pdf = result_pdf.merge(
        by_hand.query_reference_rows(odd_dir, "winning_verdicts")
    )
    assert (
        by_hand.compute_roc_auc(labeled_pdf.fraud_probability, labeled_pdf.verdict)
        >= 0.6
    )


def test_packed_training_recovers_synthetic_fraud_rules(packed_result):
    result_pdf = packed_result("planted_rule_recovery")
    zero_risk_mean = result_pdf.gbt_probability[result_pdf.fraud_chance == 0].mean()
    assert (
        zero_risk_mean
        <= 0.15
        < result_pdf.gbt_probability[result_pdf.rule_label == 1].mean()
    )


def test_cross_validation_evaluates_every_fold_on_packed_rows(packed_result):
    report = packed_result("cross_validate_models")
    assert len(report) == len(report.groupby(["candidate", "fold_no"])) == 15
    assert (report.roc_auc >= 0.72).all()
