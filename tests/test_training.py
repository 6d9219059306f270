import json
import os
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array

from tests import by_hand, odd_tables
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.marks import parametrize_datasets
from txrisk.models import fitting
from txrisk.models.releases import LINEAR, TREES, Registry, apply_threshold
from txrisk.models.scaler import SCALED_COLUMNS, SERVING_EPSILON, Scaler, filled
from txrisk.plans import end_to_end, selection, training
from txrisk.plans.requests import run_request_scoring
from txrisk.schemas import FEATURES, COLUMN_ALIASES
from txrisk.sources.tables import read_table, get_table_path


def labelled(data_dir, table_name, key_column):
    """Return a table's labelled rows with the uniform draw used for the train/test split."""
    labelled_rows = by_hand.table(data_dir, table_name).dropna(subset="is_fraud")
    return labelled_rows.assign(
        draw=by_hand.compute_uniform_draws(labelled_rows[key_column], "split")
    )


@pytest.fixture
def records(data_dir):
    return labelled(data_dir, "feature_records", "record_id")


@parametrize_datasets("train_fraud_models")
def test_both_models_meet_auc_thresholds_on_holdout(result, records):
    report = result.to_pandas()
    holdout = records[records.draw >= 0.8]
    assert sorted(report.model_kind) == ["gbt", "lr"]
    assert (report.train_rows == len(records) - len(holdout)).all()
    assert (report.test_rows == len(holdout)).all()
    assert (report.test_frauds == holdout.is_fraud.sum()).all()
    assert (report.roc_auc >= 0.75).all()
    assert (report.pr_auc >= 2 * holdout.is_fraud.mean()).all()


@parametrize_datasets("train_sampled_serving_model")
def test_serving_model_trained_on_sample_meets_auc_threshold(result, records):
    predictions = result.to_pandas()
    is_sampled = (records.draw < 0.8) & (
        by_hand.compute_uniform_draws(records.record_id, "sample") < 0.25
    )
    assert sorted(predictions.record_id) == sorted(
        records.record_id[records.draw >= 0.8]
    )
    assert (predictions.sample_rows == is_sampled.sum()).all()
    assert (predictions.predicted_fraud == (predictions.fraud_probability > 0.5)).all()
    assert (
        by_hand.compute_roc_auc(predictions.fraud_probability, predictions.is_fraud)
        >= 0.65
    )


@parametrize_datasets("train_leak_free_models")
def test_leak_free_models_meet_auc_threshold_on_holdout(result, data_dir):
    predictions = result.to_pandas()
    payments = labelled(data_dir, "payments", "transaction_id")
    assert sorted(predictions.transaction_id) == sorted(
        payments.transaction_id[payments.draw >= 0.8]
    )
    assert (
        by_hand.compute_roc_auc(predictions.lr_probability, predictions.is_fraud)
        >= 0.72
    )
    assert (
        by_hand.compute_roc_auc(predictions.gbt_probability, predictions.is_fraud)
        >= 0.72
    )


@parametrize_datasets("fit_logistic_coefficients")
def test_logistic_coefficients_minimise_regularised_loss(result, data_dir):
    training_data = by_hand.query_reference_rows(data_dir, "prepare_training_table")
    design_matrix = training_data[list(FEATURES)].assign(intercept=1.0)
    x, y, weights = (
        design_matrix.to_numpy(),
        training_data.is_fraud.to_numpy(),
        training_data.class_weight.to_numpy(),
    )
    weights = weights / weights.sum()
    penalty = 0.01 * (weights @ x**2 - (weights @ x) ** 2)

    def compute_loss(coefs):
        return (
            weights @ (np.logaddexp(0, x @ coefs) - y * (x @ coefs))
            + penalty @ coefs**2 / 2
        )

    optimal_coefs = np.zeros(x.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x @ optimal_coefs))
        hessian = (x.T * weights * probs * (1 - probs)) @ x + np.diag(penalty)
        optimal_coefs -= np.linalg.pinv(hessian) @ (
            x.T @ (weights * (probs - y)) + penalty * optimal_coefs
        )

    fitted_coefs = (
        result.to_pandas().set_index("term").coefficient[design_matrix.columns]
    )
    assert compute_loss(fitted_coefs.to_numpy()) - compute_loss(optimal_coefs) < 1e-6
    assert (fitted_coefs[(design_matrix == 0).all()] == 0).all()


@parametrize_datasets("cross_validate_models")
def test_cross_validation_marks_the_best_candidate(result, records):
    report = result.to_pandas()
    labels_by_fold = records.groupby((records.draw * 3).astype(int)).is_fraud
    assert len(report) == len(report.groupby(["candidate", "fold_no"])) == 15
    assert (report.test_rows == report.fold_no.map(labels_by_fold.count())).all()
    assert (report.test_frauds == report.fold_no.map(labels_by_fold.sum())).all()
    assert (report.roc_auc >= 0.72).all()
    best_candidate = report.groupby("candidate").pr_auc.mean().idxmax()
    assert (report.is_best == (report.candidate == best_candidate)).all()


@pytest.mark.job("walk_forward_backtest", "sample_dir")
def test_backtest_trains_before_cutoff_and_tests_on_following_week(result, sample_dir):
    report = result.to_pandas()
    payments = by_hand.query_reference_rows(sample_dir, "cleaned_history").dropna(
        subset=["is_fraud", "tx_date"]
    )
    assert sorted(report.cutoff_date) == list(selection.BACKTEST_CUTOFFS)
    for row in report.itertuples():
        test_week = payments[
            payments.tx_date.between(row.cutoff_date, row.cutoff_date + timedelta(6))
        ]
        assert row.train_rows == (payments.tx_date < row.cutoff_date).sum()
        assert (row.test_rows, row.test_frauds) == (
            len(test_week),
            test_week.is_fraud.sum(),
        )
    assert report.roc_auc.mean() >= 0.65


def test_backtest_week_without_both_classes_has_null_auc(spark, odd_dir):
    cutoffs = [date(2025, 3, 4), date(2025, 6, 1)]
    valid_week, empty_week = selection.backtest(
        read_table(spark, odd_dir, "payments"), cutoffs
    ).collect()
    assert valid_week.roc_auc >= 0.72
    assert (empty_week.test_rows, empty_week.roc_auc, empty_week.pr_auc) == (
        0,
        None,
        None,
    )
    assert empty_week.train_rows == valid_week.train_rows + valid_week.test_rows


@parametrize_datasets("retrain_and_promote_model")
def test_promotion_is_decided_by_holdout_pr_auc(result, data_dir):
    predictions = result.to_pandas().merge(
        by_hand.query_reference_rows(data_dir, "score_feature_table")
    )
    assert len(predictions) == result.num_rows
    assert np.allclose(predictions.incumbent_probability, predictions.gbt_probability)
    roc_auc, challenger_pr_auc = by_hand.areas(
        predictions.challenger_probability, predictions.is_fraud
    )
    _, incumbent_pr_auc = by_hand.areas(
        predictions.incumbent_probability, predictions.is_fraud
    )
    assert roc_auc >= 0.75
    assert (predictions.promoted == int(challenger_pr_auc > incumbent_pr_auc)).all()


@parametrize_datasets("raw_payments_to_decisions")
def test_end_to_end_decisions_meet_auc_threshold_on_delayed_labels(result, data_dir):
    decisions = result.to_pandas()
    feed = by_hand.query_reference_rows(data_dir, "cleaned_feed")
    assert sorted(decisions.transaction_id) == sorted(feed.transaction_id[feed.is_new])
    assert (
        decisions.train_rows == by_hand.table(data_dir, "payments").is_fraud.count()
    ).all()
    labelled_decisions = decisions.merge(
        by_hand.query_reference_rows(data_dir, "winning_verdicts")
    )
    assert (
        by_hand.compute_roc_auc(
            labelled_decisions.fraud_probability, labelled_decisions.verdict
        )
        >= 0.6
    )


def test_interrupted_run_resumes_from_completed_stages(
    spark, tiny_dir, tmp_path, monkeypatch
):
    table_names = "payments", "incoming_payments"
    for name in table_names:
        renamed_df = read_table(spark, tiny_dir, name).withColumnsRenamed(
            COLUMN_ALIASES
        )
        renamed_df.write.parquet(get_table_path(tmp_path, name))

    def run_pipeline(folder, data_dir=tiny_dir):
        input_paths = (get_table_path(data_dir, name) for name in table_names)
        return end_to_end.run_all_stages(spark, *input_paths, f"{tmp_path}/{folder}")

    def crash_after_partial_write(*_):
        spark.range(1).write.parquet(f"{tmp_path}/stopped/decisions")
        raise InterruptedError

    expected_df = run_pipeline("unbroken with short column names", tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "incoming_features", crash_after_partial_write)
        run_pipeline("stopped")
    monkeypatch.setattr(end_to_end, "feature_table", pytest.fail)
    monkeypatch.setattr(end_to_end, "fit_release", pytest.fail)
    assert_same_rows(run_pipeline("stopped"), expected_df)


def test_holdout_labels_do_not_affect_leak_free_models(spark, tiny_dir, tmp_path):
    payments_df = read_table(spark, tiny_dir, "payments")
    is_holdout = (~fitting.is_training("transaction_id")).cast("int")
    flipped_df = payments_df.withColumn(
        "is_fraud", (payments_df["is_fraud"] + is_holdout) % 2
    )
    scores = []
    for name, df in {"true": payments_df, "flipped": flipped_df}.items():
        df.write.parquet(f"{tmp_path}/{name}")
        scored_df = training.run_leak_free_training(
            spark, f"{tmp_path}/{name}", f"{tmp_path}/out"
        )
        scores.append(to_sorted_rows(scored_df.drop("is_fraud")))
    assert_same_rows(*scores)
    assert (tmp_path / "out" / "merchant_profile").is_dir()


def test_challenger_is_published_only_if_it_outperforms_incumbent(
    spark, odd_dir, sample_dir, tmp_path
):
    registry = Registry(spark, f"{tmp_path}/registry")
    baseline = Registry.in_data_dir(spark, odd_dir).newest()
    registry.publish(baseline)
    paths = (
        get_table_path(sample_dir, "feature_records"),
        registry.path,
        f"{tmp_path}/challenger",
    )

    comparison_df = selection.run_promotion(spark, *paths)
    published = registry.newest()
    assert (
        comparison_df.first()["promoted"] == 1
        and published.model_id == baseline.model_id + 1
    )
    rescored_df = published.score(
        spark.read.parquet(paths[0]).join(comparison_df, "record_id")
    )
    assert rescored_df.where("gbt_probability <> challenger_probability").isEmpty()

    assert selection.run_promotion(spark, *paths).first()["promoted"] == 0
    assert registry.releases() == [baseline, published]


def test_interrupted_publish_preserves_previous_release(spark, odd_dir, tmp_path):
    release = Registry.in_data_dir(spark, odd_dir).newest()
    registry = Registry(spark, str(tmp_path))
    registry.publish(release)
    (tmp_path / "_temporary" / "0").mkdir(parents=True)
    # Simulate a truncated Parquet file left by a killed writer.
    (tmp_path / "_temporary" / "0" / "part-0.parquet").write_bytes(b"PAR1")
    assert registry.newest() == release
    registry.publish(replace(release, model_id=99))
    assert registry.newest().model_id == 99


@pytest.fixture
def raw_vectors(spark, odd_dir):
    records_df = read_table(spark, odd_dir, "feature_records").dropna(subset="is_fraud")
    records_df = records_df.withColumns({name: filled(name) for name in FEATURES})
    return VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(records_df)


def test_imported_release_scores_match_mllib_models(spark, raw_vectors, tmp_path):
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        raw_vectors
    )
    vectors_df = scaler.transform(raw_vectors)
    models = {
        LINEAR: LogisticRegression(labelCol="is_fraud", maxIter=5).fit(vectors_df),
        TREES: GBTClassifier(labelCol="is_fraud", maxIter=4).fit(vectors_df),
    }
    paths = [f"{tmp_path}/{name}" for name in ("scaler", *models)]
    for stage, path in zip((scaler, *models.values()), paths):
        stage.save(path)
    scaler_path, linear_path, trees_path = paths
    for optional_linear_path in ("", linear_path):
        training.run_model_import(
            spark, scaler_path, trees_path, f"{tmp_path}/release", optional_linear_path
        )
    assert list(Registry(spark, f"{tmp_path}/release").release(1).models) == [TREES]

    scored_df = Registry(spark, f"{tmp_path}/release").newest().score(vectors_df)
    for kind, model in models.items():
        mllib_scores_df = model.transform(vectors_df).select(
            "record_id", vector_to_array("probability")[1]
        )
        assert_same_rows(
            scored_df.select("record_id", f"{kind}_probability"), mllib_scores_df
        )


def test_scaler_matches_mllib_standard_scaler(raw_vectors):
    mllib_scaler = StandardScaler(inputCol="raw", withMean=True).fit(raw_vectors)
    scaler_params = json.loads(Scaler.fit(raw_vectors.repartition(7)).to_json())
    assert np.allclose(scaler_params["mean"], mllib_scaler.mean) and np.allclose(
        scaler_params["std"], mllib_scaler.std
    )
    assert scaler_params["std"][FEATURES.index("merchant_fraud_rate")] == 0


def test_constant_feature_scales_to_zero_or_is_divided_by_epsilon(spark):
    scaler = Scaler(dict.fromkeys(FEATURES, 1.0), dict.fromkeys(FEATURES, 0.0))
    zeros_df = spark.createDataFrame([dict.fromkeys(FEATURES, 0.0)])
    assert scaler.transform(zeros_df).first()[SCALED_COLUMNS["amount_log"]] == 0
    assert (
        scaler.transform(zeros_df, SERVING_EPSILON).first()[
            SCALED_COLUMNS["amount_log"]
        ]
        == -1e8
    )


def test_scaler_from_json_rejects_missing_features():
    with pytest.raises(ValueError, match="13 features"):
        Scaler.from_json('{"feature_order": ["amount_log"], "mean": [0], "std": [1]}')


def test_probability_equal_to_threshold_is_not_fraud(spark):
    scores_df = spark.createDataFrame([(0.5,), (0.500001,)], "p double")
    assert [flag for (flag,) in scores_df.select(apply_threshold("p")).collect()] == [
        0,
        1,
    ]


def test_training_on_single_class_raises_missing_class_error(spark, tmp_path):
    non_fraud_rows = [
        {"record_id": record_id, "is_fraud": 0} for record_id in range(20)
    ]
    data_dir = odd_tables.write_tables(tmp_path, feature_records=non_fraud_rows)
    with pytest.raises(fitting.MissingClassError, match="0 of"):
        training.train_fraud_models(spark, data_dir)


def test_models_are_independent_of_core_count_and_loadable_by_mllib(
    spark, tmp_path, monkeypatch
):
    path = get_table_path(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "feature_records"
    )
    for cores in (1, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        report = training.run_training(spark, path, str(tmp_path)).toPandas()
        assert (report.train_rows + report.test_rows >= 70_000).all()
        assert (report.roc_auc >= 0.8).all()

    registry = Registry(spark, str(tmp_path))
    records_df = spark.read.parquet(path).where("record_id % 20 = 0")
    single_core_df, multi_core_df = (
        release.score(records_df) for release in registry.releases()
    )
    vectors_df = records_df.withColumns({name: filled(name) for name in FEATURES})
    for name, stage_cls in (
        ("assembler", VectorAssembler),
        ("scaler", StandardScalerModel),
    ):
        vectors_df = stage_cls.load(f"{registry.stages_path}/{name}").transform(
            vectors_df
        )
    for kind, stage_cls in (
        (LINEAR, LogisticRegressionModel),
        (TREES, GBTClassificationModel),
    ):
        mllib_scores_df = stage_cls.load(f"{registry.stages_path}/{kind}").transform(
            vectors_df
        )
        expected = to_sorted_rows(
            mllib_scores_df.select("record_id", vector_to_array("probability")[1])
        )
        for scored_df in (single_core_df, multi_core_df):
            assert_same_rows(
                scored_df.select("record_id", f"{kind}_probability"), expected
            )


def test_linear_only_release_serves_requests(spark, odd_dir, tmp_path):
    release = Registry.in_data_dir(spark, odd_dir).newest()
    registry = Registry(spark, f"{tmp_path}/models")
    registry.publish_next(replace(release, models={LINEAR: release.models[LINEAR]}))
    paths = (
        get_table_path(odd_dir, "scoring_requests"),
        registry.path,
        f"{tmp_path}/a",
        f"{tmp_path}/b",
    )
    responses = run_request_scoring(spark, *paths).toPandas()
    assert len(responses) == len(
        by_hand.query_reference_rows(odd_dir, "score_requests_strict")
    )
    assert responses.fraud_probability.between(0, 1).all()


@pytest.mark.job("train_export_and_serve", "sample_dir")
def test_exported_model_scores_match_mllib_stages(result, sample_dir):
    deployed_scores = by_hand.query_reference_rows(sample_dir, "score_requests_lenient")
    scores = result.to_pandas().merge(
        deployed_scores, on=["request_id", "defaulted_count"], suffixes=("", "_0")
    )
    assert len(scores) == len(deployed_scores) == result.num_rows
    assert (scores.stage_probability.isna() == (scores.defaulted_count > 0)).all()
    assert (
        abs(scores.stage_probability - scores.fraud_probability).dropna() < 1e-9
    ).mean() >= 0.98
    assert scores.fraud_probability.corr(scores.fraud_probability_0) >= 0.6


@pytest.mark.job("planted_rule_recovery", "sample_dir")
def test_models_learn_synthetic_fraud_rules(result, sample_dir):
    predictions = result.to_pandas()
    ids = by_hand.table(sample_dir, "payments").transaction_id
    assert sorted(predictions.id) == sorted(
        ids[by_hand.compute_uniform_draws(ids, "split") >= 0.8]
    )
    assert (
        by_hand.compute_roc_auc(predictions.lr_probability, predictions.rule_label)
        >= 0.9
    )
    assert (
        by_hand.compute_roc_auc(predictions.gbt_probability, predictions.rule_label)
        >= 0.9
    )
    assert predictions.gbt_probability[predictions.fired_rule == 3].mean() >= 0.6
    assert predictions.gbt_probability[predictions.fraud_chance == 0].mean() <= 0.15
