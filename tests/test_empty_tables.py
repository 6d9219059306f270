"""On empty input, jobs return only their fixed rows, if any, and training raises a clear error."""

import pytest

from txrisk import catalog
from txrisk.models.fitting import MissingClassError

JOBS_REQUIRING_BOTH_CLASSES = (
    "train_fraud_models",
    "train_sampled_serving_model",
    "train_leak_free_models",
    "fit_logistic_coefficients",
    "cross_validate_models",
    "retrain_and_promote_model",
    "raw_payments_to_decisions",
    "train_export_and_serve",
    "planted_rule_recovery",
)

FIXED_ROW_COUNTS = {
    "payment_quality_audit": 16,
    "risk_flag_lift": 6,
    "decision_threshold_sweep": 99,
    "evaluate_saved_models": 4,
    "approx_curve_areas": 2,
    "boosting_round_losses": 6,
    "feature_ablation_importance": 13,
    "feature_correlations": 91,
    "model_swap_impact": 1,
    "walk_forward_backtest": 3,
    "model_difference_significance": 6,
}


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=pytest.mark.job(name, "empty_dir"))
        for name in catalog.standard_jobs()
        if name not in (*JOBS_REQUIRING_BOTH_CLASSES, "describe_feature_table")
    ],
)
def test_job_runs_on_empty_tables(result, name):
    assert result.num_rows == FIXED_ROW_COUNTS.get(name, 0)
    count_columns = [column for column in result.columns if column.type == "int64"]
    assert all(column.null_count == 0 for column in count_columns)


@pytest.mark.job("describe_feature_table", "empty_dir")
def test_describe_feature_table_handles_empty_table(result):
    rows = result.to_pylist()
    assert len(rows) == 26
    for row in rows:
        assert (row["row_count"], row["null_count"], row["max_value"]) == (0, 0, None)
        assert row["distinct_count"] == (None if row["data_type"] == "double" else 0)


@pytest.mark.parametrize("name", JOBS_REQUIRING_BOTH_CLASSES)
def test_training_raises_missing_class_error(spark, empty_dir, name):
    with pytest.raises(MissingClassError, match="both classes"):
        catalog.standard_jobs()[name](spark, empty_dir)
