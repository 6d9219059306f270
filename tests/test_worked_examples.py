"""Small hand-computed examples that test each job's boundary conditions and tie-breaking."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from tests import odd_tables
from tests.comparison import assert_same_rows
from txrisk.plans import alerts, evaluation, networks, reports, requests, rules
from txrisk.schemas import FEATURES

START = datetime(2025, 3, 1)
START_SECONDS = 1_740_787_200
DAY, WEEK = 86_400, 604_800


def payments(*rows):
    """Build payment records from ``(user, merchant, offset_seconds, label[, amount])`` tuples."""
    return [
        {
            "transaction_id": i,
            "user_id": user,
            "merchant_id": merchant,
            "tx_timestamp": str(START + timedelta(seconds=offset_seconds)),
            "is_fraud": label,
            "amount": amount[0] if amount else 1.0,
        }
        for i, (user, merchant, offset_seconds, label, *amount) in enumerate(rows)
    ]


def scoring_requests(*payloads):
    return [
        {"request_id": i, "received_at": START, "payload": json.dumps(payload)}
        for i, payload in enumerate(payloads)
    ]


def make_stump_release():
    """Build a release with no scaling, a constant 0.5 LR and a high-amount stump (margin 1)."""
    scaler = {"feature_order": FEATURES, "mean": [0] * 13, "std": [1] * 13}
    split = {"feature": "is_high_amount", "threshold": 0.0, "left_no": 1, "right_no": 2}
    nodes = [
        {"node_no": i, "node_value": value} for i, value in enumerate([0.25, 0.0, 1.0])
    ]
    return {
        "model_id": 1,
        "saved_at": START,
        "scaler_json": json.dumps(scaler),
        "lr_intercept": 0.0,
        "lr_coefficients": [{"feature": name, "coefficient": 0.0} for name in FEATURES],
        "trees": [{"tree_weight": 1.0, "nodes": [nodes[0] | split, *nodes[1:]]}],
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        data_dir = odd_tables.write_tables(
            tmp_path, saved_models=[make_stump_release()], **tables
        )
        return job(spark, data_dir)

    return run_job


def test_victim_requires_fraud_at_another_merchant_within_a_week_after_visit(run):
    visits = [(user, 1, 0, 0) for user in (1, 1, 2, 3, 4, 5)]
    frauds = [
        (1, 2, WEEK, 1),
        (2, 2, WEEK + 1, 1),
        (3, 2, 0, 1),
        (4, 1, 5, 1),
        (5, 2, 1, 1),
    ]
    result = run(networks.common_point_of_purchase, payments=payments(*visits, *frauds))
    assert_same_rows(result, [(1, 5, 2, 0.4)])


def test_spike_episode_requires_21_payments_and_allows_gap_of_exactly_one_hour(run):
    offsets = [0] * 21 + [3_600] + [7_201] * 21 + [20_000] * 20
    rows = payments(*((1, 1, offset, int(offset == 3_600)) for offset in offsets))
    first = (START_SECONDS, START_SECONDS + 3_600)
    second = (START_SECONDS + 7_201,) * 2
    expected = [(1, *first, 22, 22, 1), (1, *second, 21, 21, 0)]
    assert_same_rows(run(alerts.merchant_spike_episodes, payments=rows), expected)


def test_fraud_trend_uses_seven_day_window_and_flags_crossing_above_four_percent(run):
    rows = [(1, 1, 0, 0)] * 24 + [
        (1, 1, DAY, 1),
        (1, 1, 7 * DAY - 1, None),
        (1, 1, 7 * DAY, None),
    ]
    result = run(
        reports.merchant_fraud_trend, payments=payments(*rows, (1, 1, 20 * DAY, 1))
    )
    expected = [
        (1, date(2025, 3, 1), 24, 24, 0, 0.0, 0),
        (1, date(2025, 3, 2), 1, 25, 1, 0.04, 0),
        (1, date(2025, 3, 7), 1, 25, 1, 0.04, 0),
        (1, date(2025, 3, 8), 1, 1, 1, 1.0, 1),
        (1, date(2025, 3, 21), 1, 1, 1, 1.0, 0),
    ]
    assert_same_rows(result, expected)


def test_feature_drift_assigns_boundary_value_to_lower_bin(run):
    records = [{"record_id": i, "amount_log": float(i >= 3)} for i in range(10)]
    live = scoring_requests(
        {}, {"amount_log": 0}, {"amount_log": 1}, {"amount_log": 1.5}
    )
    result = run(
        requests.request_feature_drift, feature_records=records, scoring_requests=live
    )
    psi = sum(
        (a - b) * math.log(a / b) for a, b in [(0.5, 0.3), (0.25, 0.7), (0.25, 0.0001)]
    )
    expected = [(START.date(), "amount_log", 4, 0.7, 0.625, psi)]
    assert_same_rows(result.where("feature = 'amount_log'"), expected)


def test_score_of_one_half_is_not_flagged_and_tied_reasons_sort_by_name(run):
    live = scoring_requests({"is_high_amount": 0}, {"is_high_amount": 1})
    expected = [
        (1, 1, "is_high_amount", 0.75),
        (1, 2, "amount_log", 0.0),
        (1, 3, "amount_vs_merchant_avg", 0.0),
    ]
    assert_same_rows(
        run(requests.explain_flagged_requests, scoring_requests=live), expected
    )


def test_deciles_break_score_ties_by_ascending_id(run):
    labels = {1: 1, 2: 0, 3: 0, 4: 1, 5: None}
    records = [
        {
            "record_id": record_id,
            "is_fraud": label,
            "is_high_amount": int(record_id == 3),
        }
        for record_id, label in labels.items()
    ]
    result = run(evaluation.score_decile_gains, feature_records=records)
    shares = {"lr": [0.5, 0.5, 0.5, 1.0], "gbt": [0.0, 0.5, 0.5, 1.0]}
    expected = [
        (kind, *point) for kind in shares for point in zip([1, 3, 6, 8], shares[kind])
    ]
    assert_same_rows(result.select("model_kind", "decile", "captured_share"), expected)


def test_probability_equal_to_threshold_is_not_flagged(run):
    rows = payments((1, 1, 0, 1, 3_000.0), (2, 2, 0, 0, 3_001.0), (3, 3, 0, 1, -5.0))
    result = run(evaluation.decision_threshold_sweep, payments=rows)
    expected = [
        (49, 2, 1, 0, 0, 3_000.0, 3_001.0),
        (50, 0, 1, 2, 0, 0.0, 3_001.0),
        (88, 0, 1, 2, 0, 0.0, 3_001.0),
        (89, 0, 0, 2, 1, 0.0, 0.0),
    ]
    assert_same_rows(result.where("threshold_percent IN (49, 50, 88, 89)"), expected)


def test_count_equal_to_velocity_limit_is_not_flagged(run):
    rows = payments(
        (1, None, 0, 1),
        (1, None, 3_600, 0),
        (1, None, 3_600, None),
        (1, None, 3_601, 1),
    )
    expected = [("user", 1, 2, 1, 0.5, 0.5), ("user", 3, 0, 0, None, 0.0)]
    assert_same_rows(run(reports.velocity_threshold_sweep, payments=rows), expected)


def test_rule_requires_20_percent_fraud_rate_and_no_redundant_conditions(run):
    amounts = [2_000.0] * 5 + [1_500.0] * 5
    rows = payments(
        *((i, i, 0, int(i == 0), amount) for i, amount in enumerate(amounts))
    )
    result = run(
        rules.mine_fraud_rules, payments=[row | {"country": "US"} for row in rows]
    )
    assert_same_rows(result, [(*[None] * 6, 1_500, 5, 1, 0.2)])
