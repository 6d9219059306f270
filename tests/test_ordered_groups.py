"""Verify that order-dependent operators return the same results however groups are sliced."""

import random
from itertools import groupby

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import definitions
from txrisk.operators import sequences
from txrisk.operators.curves import compute_auc
from txrisk.operators.payments import clean_payments, clean_timestamped_payments
from txrisk.operators.profiles import with_prior_profile
from txrisk.operators.running import (
    SLICE,
    RunningAggregate,
    slice_skewed_groups,
    with_running,
)
from txrisk.sources.tables import read_table

SCORED_SCHEMA = "probability double, is_fraud int"


@pytest.fixture
def spark(spark):
    """Return a session without AQE partition coalescing, so small slices behave like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(("hot", "hot", None, str(i % 40))), i, rng.randrange(9))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "name string, no long, value long")
    sliced = slice_skewed_groups(df, ["name"], ["no"], busy_rows=20)
    assert sliced.where("name = 'hot'").select(SLICE).distinct().count() > 1

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for *_, value in group]
        expected += [
            (*row, sum(values[: i + 1]), max(values[:i], default=None), sum(values))
            for i, row in enumerate(group)
        ]
    result = with_running(
        sliced,
        ["name"],
        ["no"],
        so_far=RunningAggregate("value"),
        peak=RunningAggregate("value", "before", F.max),
        total=RunningAggregate("value", "all"),
    )
    assert_same_rows(result.drop(SLICE), expected)


def test_country_switches_are_detected_across_slices(spark, odd_dir):
    payments_with_country = read_table(spark, odd_dir, "payments").where(
        "country <> ''"
    )
    payments = clean_timestamped_payments(payments_with_country, "user_id")
    payments = payments.select("transaction_id", "user_id", "country", "event_time")
    assert_same_rows(
        sequences.find_country_switches(payments, busy_rows=20).drop("event_time"),
        connect_duckdb(odd_dir).sql(definitions.sql("country_switch_alerts")),
    )


def test_point_in_time_profiles_match_reference_for_skewed_merchants(spark, odd_dir):
    payments = clean_payments(read_table(spark, odd_dir, "payments"))
    expected = connect_duckdb(odd_dir).sql(
        definitions.sql("point_in_time_merchant_profile")
    )
    assert_same_rows(
        with_prior_profile(payments, busy_rows=30).select(*expected.columns), expected
    )


def test_repeated_charges_are_detected_across_slices(spark):
    event_times = [0] * 150 + [60] * 150 + [121] * 100
    payments = spark.createDataFrame(
        [(i, 1, 1, 9.5, event_time) for i, event_time in enumerate(event_times)],
        "transaction_id long, user_id long, merchant_id long, amount double, event_time long",
    )
    repeats = sequences.find_repeated_charges(payments, busy_rows=20)
    expected = [(i, 0, i, 60 if i == 150 else 0) for i in range(1, 300)]
    expected += [(i, 300, i - 300, 0) for i in range(301, 400)]
    assert_same_rows(
        repeats.drop("user_id", "merchant_id", "amount", "event_time"), expected
    )


@pytest.mark.parametrize(
    ("scored", "areas"),
    [
        (
            [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 1), (0.3, 0), (0.1, 0)],
            (5 / 6, 61 / 72),
        ),
        ([(0.9, 1), (0.9, 0), (0.1, 1)], (1 / 4, 13 / 24)),
        ([(0.5, 0), (0.5 + 1e-12, 1)], (0.5, 0.5)),
        ([(1.0, 1), (0.0, 0)], (1.0, 1.0)),
        ([(0.9, 1), (0.2, 1)], (None, None)),
        ([(0.9, 0)], (None, None)),
    ],
)
def test_auc_on_small_inputs(spark, scored, areas):
    result = compute_auc(spark.createDataFrame(scored, SCORED_SCHEMA), [])
    assert_same_rows(result.select("roc_auc", "pr_auc"), [areas])


def test_auc_matches_mllib_without_binning(spark):
    rng = random.Random(2)
    scores = [round(rng.random() ** 3, 4) for _ in range(3000)]
    scored = spark.createDataFrame(
        [(p, int(rng.random() < p)) for p in scores], SCORED_SCHEMA
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="is_fraud", numBins=0
    )
    metrics = ("areaUnderROC", "areaUnderPR")
    expected = [evaluator.setMetricName(metric).evaluate(scored) for metric in metrics]
    assert_same_rows(compute_auc(scored, []).select("roc_auc", "pr_auc"), [expected])
