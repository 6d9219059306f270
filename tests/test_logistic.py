import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql.functions import col, every, lit, nullif, when

from tests.test_boosting import make_noisy_records
from txrisk.functions.draws import is_sampled, hash_uniform
from txrisk.models import fitting
from txrisk.models.releases import LINEAR
from txrisk.schemas import FEATURES


def require_packed_training(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("rows were not packed")
    )


@pytest.mark.parametrize("strength", [0.001, 0.1])
def test_packed_training_matches_mllib_coefficients(
    spark, tmp_path, monkeypatch, strength
):
    key = col("record_id")
    with_outlier = when(key == 5, 1e4).otherwise(col(FEATURES[0]))
    constant_in_training = (key == 0).cast("double")
    records = make_noisy_records(spark, 25_000).withColumns(
        {FEATURES[1]: with_outlier, FEATURES[-1]: constant_in_training}
    )
    learners = {LINEAR: fitting.LinearLearner(l2_strength=strength)}

    def fit_and_load(name):
        fitting.fit_release(
            records, "record_id", learners, key > 0, f"{tmp_path}/{name}"
        )
        return LogisticRegressionModel.load(f"{tmp_path}/{name}/{LINEAR}")

    expected = fit_and_load("vectors")
    monkeypatch.setattr(fitting, "MAX_UNPACKED_ROWS", 0)
    require_packed_training(monkeypatch)
    packed_model = fit_and_load("packed")
    assert np.allclose(
        packed_model.coefficients, expected.coefficients, rtol=0, atol=1e-4
    )
    assert packed_model.intercept == pytest.approx(expected.intercept, abs=1e-4)
    assert packed_model.coefficients[-1] == 0
    assert (packed_model.getLabelCol(), packed_model.getRegParam()) == (
        "is_fraud",
        strength,
    )


def test_large_table_uses_packed_training_on_all_rows(spark, monkeypatch):
    require_packed_training(monkeypatch)
    features = (f"0D AS {name}" for name in FEATURES)
    records = spark.range(450_000).selectExpr(
        "id", "int(id < 150000) AS is_fraud", *features
    )
    model = fitting.fit_release(
        records, "id", {LINEAR: fitting.LinearLearner()}
    ).models[LINEAR]
    assert model.intercept == pytest.approx(np.log(450_000 / 300_000), abs=3e-6)


def test_is_sampled_matches_hash_uniform_threshold(spark):
    df = spark.range(2_000).select(nullif("id", lit(0)).alias("key"))
    uniform = hash_uniform("key", "split")
    (boundary,) = df.where("key = 1").select(uniform).first()
    rates = -1.0, 0.0, 0.01, 0.8, 1.0, boundary, boundary + 2**-53, boundary + 2**-52
    matches = (
        is_sampled("key", "split", rate).eqNullSafe(uniform < rate) for rate in rates
    )
    assert all(df.agg(*map(every, matches)).first())
