import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows
from txrisk.operators.labelling import fraud_rules, with_rule_label
from txrisk.operators.synthetic import uniform_payments
from txrisk.plans.synthesis import run_drop_synthesis
from txrisk.sources.tables import read_table, get_table_path

RULE_PROBABILITIES = (0.6, 0.5, 1.0, 0.2)


def assert_matches_probabilities(outcomes, probabilities):
    """Assert that the success count is within five standard deviations of its expected value."""
    probabilities = np.broadcast_to(probabilities, len(outcomes))
    assert abs(outcomes.sum() - probabilities.sum()) <= 5 * math.sqrt(
        (probabilities * (1 - probabilities)).sum()
    )


def assert_uniform(values, upper_bound):
    assert 0 <= values.min() and values.max() < upper_bound
    assert (
        abs(values.mean() - upper_bound / 2)
        <= 5 * upper_bound / math.sqrt(12 * len(values)) + 0.5
    )


def rule_matches(payments):
    amount = payments.amount.where(np.isfinite(payments.amount))
    return [
        (payments.is_risky_user == 1) & (amount > 2000),
        (payments.is_risky_merchant == 1) & (amount > 1500),
        (payments.country == "OTHER")
        & (payments.device_type == "mobile")
        & (amount > 2500),
        amount > 3000,
    ]


def fraud_chance(payments):
    return 1 - math.prod(
        1 - match * probability
        for match, probability in zip(rule_matches(payments), RULE_PROBABILITIES)
    )


def join_payments(result, data_dir):
    payments = pd.read_parquet(get_table_path(data_dir, "payments"))
    assert result.num_rows == len(payments)
    return payments.merge(result.to_pandas(), on="transaction_id", validate="1:1")


@pytest.mark.job("synthesize_labelled_transactions", "sample_dir")
def test_uniform_payments_match_expected_distributions(result, sample_dir):
    payments = result.to_pandas()
    row_count = len(pd.read_parquet(get_table_path(sample_dir, "payments")))
    assert sorted(payments.transaction_id) == list(range(row_count))
    assert_uniform(payments.user_id, 100_000)
    assert_uniform(payments.merchant_id, 5_000)
    assert_uniform(payments.amount, 5_000)
    timestamps = pd.to_datetime(payments.tx_timestamp, format="%Y-%m-%d %H:%M:%S")
    assert_uniform((datetime(2025, 3, 31) - timestamps).dt.total_seconds(), 2_592_000)
    for country, share in {"US": 0.2, "IN": 0.32, "UK": 0.288, "OTHER": 0.192}.items():
        assert_matches_probabilities(payments.country == country, share)
    assert_matches_probabilities(payments.device_type == "mobile", 0.3)
    assert_matches_probabilities(payments.is_risky_user, 0.02)
    assert_matches_probabilities(payments.is_risky_merchant, 0.015)
    for probability, group in payments.groupby(fraud_chance(payments)):
        assert_matches_probabilities(group.is_fraud, probability)


def test_long_tailed_payments_match_expected_distributions(spark, tmp_path):
    payments = run_drop_synthesis(spark, 4_000, str(tmp_path)).toArrow().to_pandas()
    assert sorted(payments.transaction_id) == list(range(1, len(payments) + 1))
    assert payments.user_id.str.fullmatch(r"U0[01]\d{3}").all()
    assert payments.merchant_id.str.fullmatch(r"M0[012]\d\d").all()
    assert (payments.amount == payments.amount.round(2)).all()
    assert_matches_probabilities(payments.amount > 500, math.exp(-1))
    assert_matches_probabilities(payments.country == "AE", 1 / 5)
    assert_matches_probabilities(payments.device_type == "pos", 1 / 3)
    assert_uniform(
        (payments.tx_timestamp - datetime(2024, 1, 1)).dt.total_seconds(), 2_592_001
    )
    risk = (
        0.01
        + 0.1 * (payments.amount > 3000)
        + 0.05 * payments.merchant_id.str.endswith("99")
    )
    assert_matches_probabilities(payments.is_fraud, risk)


def test_synthetic_rows_depend_only_on_id_and_seed(spark):
    def generate_first_rows(row_count, seed):
        payments_df = uniform_payments(spark, row_count, datetime(2025, 1, 1), seed)
        return payments_df.orderBy("transaction_id").take(50)

    assert (
        generate_first_rows(50, seed=1)
        == generate_first_rows(5000, seed=1)
        != generate_first_rows(50, seed=2)
    )


def test_watchlist_flags_can_be_assigned_per_account(spark):
    payments_df = uniform_payments(
        spark, 50_000, datetime(2025, 1, 1), watch_whole_accounts=True
    )
    flags = payments_df.select("merchant_id", "is_risky_merchant").distinct().toPandas()
    assert flags.merchant_id.is_unique and flags.is_risky_merchant.any()


@pytest.mark.job("label_by_fraud_rules", "odd_dir")
def test_rules_fire_in_order_with_expected_probabilities(result, odd_dir):
    payments = join_payments(result, odd_dir)
    matches = rule_matches(payments)
    assert (payments.rules_matched == sum(matches)).all()
    assert np.allclose(payments.fraud_chance, fraud_chance(payments))
    assert (payments.rule_label == payments.fired_rule.notna()).all()
    prob_none_fired = 1.0
    for rule_no, (match, probability) in enumerate(
        zip(matches, RULE_PROBABILITIES), start=1
    ):
        assert match[payments.fired_rule == rule_no].all()
        assert_matches_probabilities(
            payments.fired_rule == rule_no, prob_none_fired * match * probability
        )
        prob_none_fired = prob_none_fired * (1 - match * probability)


@pytest.mark.job("label_by_fraud_rules", "odd_dir")
def test_rule_label_is_independent_of_other_rows(spark, result, odd_dir):
    subset_df = (
        read_table(spark, odd_dir, "payments")
        .where("transaction_id < 500")
        .repartition(5)
    )
    relabelled_df = with_rule_label(subset_df, fraud_rules()).select(
        *result.column_names
    )
    assert_same_rows(
        relabelled_df, result.filter(np.array(result["transaction_id"]) < 500)
    )


@pytest.mark.job("label_by_additive_risk", "odd_dir")
def test_fraud_probability_is_sum_of_risk_increments(result, odd_dir):
    payments = join_payments(result, odd_dir)
    risk = (
        0.01
        + 0.1 * rule_matches(payments)[3]
        + 0.05 * (payments.merchant_id % 100 == 99)
    )
    assert np.allclose(payments.fraud_chance, risk)
    for probability, group in payments.groupby("fraud_chance"):
        assert_matches_probabilities(group.risk_label, probability)
