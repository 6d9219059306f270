"""Tests for packed-row reuse across cross-validation candidates and for score rounding."""

from unittest.mock import Mock

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, rand

from tests.test_boosting import require_packed_training, make_noisy_records
from txrisk.models import boosting, logistic
from txrisk.models.fitting import LinearLearner, TreeLearner, fit_release
from txrisk.operators.curves import SCORE_DECIMALS, round_score


def test_candidates_reuse_packed_rows_and_match_standalone_fits(spark, monkeypatch):
    require_packed_training(monkeypatch)
    for module in (boosting, logistic):
        monkeypatch.setattr(module, "packed", Mock(wraps=module.packed))
    learners = {
        "shallow": TreeLearner(tree_count=2, max_depth=1),
        "loose": LinearLearner(l2_strength=0.001),
        "coarse": TreeLearner(tree_count=2, max_depth=1, bins=4),
        "deep": TreeLearner(tree_count=2, max_depth=2),
        "tight": LinearLearner(l2_strength=0.1),
    }
    records_df = make_noisy_records(spark, 3_000)
    models = fit_release(records_df, "record_id", learners).models
    assert (boosting.packed.call_count, logistic.packed.call_count) == (2, 1)
    assert list(models) == list(learners)
    for name in ("coarse", "deep", "tight"):
        standalone_models = fit_release(
            records_df, "record_id", {name: learners[name]}
        ).models
        assert models[name] == standalone_models[name]


def test_round_score_matches_spark_round(spark):
    midpoint = (col("id") * 9_973 + 0.5) / 1e9
    edge_cases = map(lit, (0.0, 1.0, 5e-10, -0.3, 1e300, float("nan"), None))
    scores = array(midpoint, midpoint - 1e-16, midpoint + 2e-12, rand(1), *edge_cases)
    df = spark.range(100_000).select(explode(scores).alias("score"))
    score = col("score")
    assert (
        df.where(~round_score(score).eqNullSafe(F.round(score, SCORE_DECIMALS))).count()
        == 0
    )
