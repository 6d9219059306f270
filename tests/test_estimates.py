"""Compare approximate and fitted job results with exact computations on the same tables."""

import numpy as np
import pytest

from tests import by_hand, odd_tables
from tests.comparison import assert_same_rows, connect_duckdb
from tests.marks import parametrize_datasets
from txrisk import definitions
from txrisk.models.rarity import SIGNALS
from txrisk.plans import unsupervised

COORDINATES = ["volume_z", "fraud_z", "amount_z"]


def assert_near_quantile(value, values, quantile, tolerance):
    assert (values == value).any()
    assert (values < value).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= value).sum() >= (quantile - tolerance) * len(values) - 1


def pool_adjacent_violators(fraud_counts, record_counts):
    pools = []
    for pool in zip(fraud_counts, record_counts, [1] * len(record_counts)):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    return [
        total / weight for total, weight, num_points in pools for _ in range(num_points)
    ]


@parametrize_datasets("approx_feature_quantiles")
def test_approx_feature_quantiles_are_within_tolerance(result, data_dir):
    cuts = result.to_pandas().sort_values("cut_no")
    features = by_hand.fill_missing_features(by_hand.table(data_dir, "feature_records"))
    assert len(cuts) == 13 * 31
    assert cuts.groupby("feature").cut_value.is_monotonic_increasing.all()
    for cut in cuts.itertuples():
        assert_near_quantile(
            cut.cut_value, features[cut.feature], cut.cut_no / 32, 0.001
        )


@parametrize_datasets("approx_merchant_amount_quantiles")
def test_approx_merchant_amount_quantiles_are_within_tolerance(result, data_dir):
    payments = by_hand.table(data_dir, "payments")
    amounts_by_merchant = (
        payments[np.isfinite(payments.amount)].groupby("merchant_id").amount
    )
    assert result.num_rows == len(amounts_by_merchant)
    for row in result.to_pandas().itertuples():
        amounts = amounts_by_merchant.get_group(row.merchant_id)
        assert row.amount_count == len(amounts)
        for value, quantile in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_quantile(value, amounts, quantile, 0.005)


@parametrize_datasets("approx_merchant_distinct_users")
def test_approx_distinct_users_are_within_tolerance(result, data_dir):
    groups = (
        by_hand.query_reference_rows(data_dir, "cleaned_history")
        .groupby(["merchant_id", "tx_date"])
        .user_id
    )
    daily_users = {
        (merchant, day.toordinal()): set(ids.dropna())
        for (merchant, day), ids in groups
    }
    payment_counts = groups.size().to_dict()
    assert result.num_rows == len(daily_users)
    for (
        merchant,
        day,
        payment_count,
        users_1d,
        users_7d,
    ) in result.to_pandas().to_numpy():
        user_sets = [
            daily_users.get((merchant, day.toordinal() - lag), set())
            for lag in range(7)
        ]
        assert payment_count == payment_counts[merchant, day]
        assert users_1d == pytest.approx(len(user_sets[0]), rel=0.05, abs=2)
        assert users_7d == pytest.approx(len(set.union(*user_sets)), rel=0.05, abs=2)


@parametrize_datasets("approx_curve_areas")
def test_approx_auc_is_close_to_exact_auc(result, data_dir):
    scores = by_hand.query_reference_rows(data_dir, "score_feature_table").dropna(
        subset="is_fraud"
    )
    assert result.num_rows == 2
    for row in result.to_pandas().itertuples():
        probability = scores[f"{row.model_kind}_probability"]
        roc_auc, pr_auc = by_hand.areas(probability, scores.is_fraud)
        assert (row.record_count, row.fraud_count) == (
            len(scores),
            scores.is_fraud.sum(),
        )
        assert min(500, probability.round(9).nunique()) <= row.curve_points <= 2000
        assert row.roc_auc == pytest.approx(roc_auc, abs=0.005)
        assert row.pr_auc == pytest.approx(pr_auc, abs=0.02)


@parametrize_datasets("calibrate_probabilities")
def test_calibration_matches_isotonic_regression(result, data_dir):
    scores = by_hand.query_reference_rows(data_dir, "score_feature_table").dropna(
        subset="is_fraud"
    )
    assert result.num_rows == 2 * len(scores)
    for kind, rows in result.to_pandas().merge(scores).groupby("model_kind"):
        assert np.allclose(
            rows.raw_probability, rows[f"{kind}_probability"], rtol=0, atol=1e-9
        )
        points = rows.groupby("raw_probability").is_fraud.agg(["sum", "count"])
        expected = dict(
            zip(points.index, pool_adjacent_violators(points["sum"], points["count"]))
        )
        assert np.allclose(
            rows.calibrated_probability, rows.raw_probability.map(expected)
        )


@parametrize_datasets("merchant_peer_groups")
def test_merchants_are_assigned_to_nearest_centroid(result, data_dir):
    profile = by_hand.query_reference_rows(data_dir, "merchant_risk_profile").dropna(
        subset="merchant_id"
    )
    rows = result.to_pandas().merge(profile).fillna(0)
    assert len(rows) == len(profile) == result.num_rows
    log_amount = np.log1p(rows.merchant_avg_amount.clip(lower=0))
    raw_features = np.c_[
        np.log(rows.tx_count_merchant), rows.merchant_fraud_rate, log_amount
    ]
    points = rows[COORDINATES].to_numpy()
    assert np.allclose(
        points, (raw_features - raw_features.mean(0)) / raw_features.std(0, ddof=1)
    )

    centroids = rows.groupby("peer_group")[COORDINATES].mean()
    assert list(centroids.index) == list(range(8))
    distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(2)
    assert (distances.argmin(1) == rows.peer_group).mean() >= 0.98


@pytest.mark.job("merchant_peer_groups", "sample_dir")
def test_peer_groups_have_low_within_cluster_variance(result):
    rows = result.to_pandas()
    residuals = rows[COORDINATES] - rows.groupby("peer_group")[COORDINATES].transform(
        "mean"
    )
    assert (residuals**2).sum().sum() <= 0.2 * (rows[COORDINATES] ** 2).sum().sum()


def test_identical_merchants_share_one_peer_group(spark, tmp_path):
    payments = [
        {"transaction_id": i, "merchant_id": i, "amount": 0.1} for i in range(3)
    ]
    data_dir = odd_tables.write_tables(tmp_path, payments=payments)
    groups = (
        unsupervised.merchant_peer_groups(spark, data_dir).drop("merchant_id").collect()
    )
    assert list(map(tuple, groups)) == [(0, 0, 0, 0)] * 3


@parametrize_datasets("unlabelled_anomaly_scores")
def test_every_new_payment_is_ranked_by_anomaly_score(result, data_dir):
    rows = result.to_pandas().sort_values("anomaly_rank")
    feed = by_hand.query_reference_rows(data_dir, "cleaned_feed")
    assert sorted(rows.transaction_id) == sorted(feed.transaction_id[feed.is_new])
    assert list(rows.anomaly_rank) == list(range(1, len(rows) + 1))
    assert (
        rows.anomaly_score.is_monotonic_decreasing
        and np.isfinite(rows.anomaly_score).all()
    )
    assert set(rows.top_signal) <= set(SIGNALS)


@pytest.mark.job("unlabelled_anomaly_scores", "sample_dir")
def test_anomaly_score_is_predictive_of_fraud(result, sample_dir):
    labelled = result.to_pandas().merge(
        by_hand.query_reference_rows(sample_dir, "winning_verdicts")
    )
    assert by_hand.compute_roc_auc(labelled.anomaly_score, labelled.verdict) >= 0.65


@pytest.mark.job("describe_feature_table", "odd_dir")
def test_describe_feature_table_reports_stats_for_every_column(result, odd_dir):
    conn = connect_duckdb(odd_dir)
    conn.execute(f"CREATE TABLE features AS {definitions.sql('build_feature_table')}")
    spark_types = {
        "BIGINT": "bigint",
        "INTEGER": "int",
        "DOUBLE": "double",
        "VARCHAR": "string",
    }
    expected = []
    for position, (name, dtype, *_) in enumerate(
        conn.sql("DESCRIBE features").fetchall()
    ):
        numeric = "NULL::DOUBLE" if dtype == "VARCHAR" else f"{name}::DOUBLE"
        distinct_count = "NULL" if dtype == "DOUBLE" else f"count(DISTINCT {name})"
        counts = f"count(*), count(*) - count({name}), {distinct_count}"
        query = f"SELECT {counts}, min({numeric}), max({numeric}), avg({numeric}) FROM features"
        expected.append(
            (name, position, spark_types[dtype], *conn.sql(query).fetchall()[0])
        )
    assert_same_rows(result, expected)
