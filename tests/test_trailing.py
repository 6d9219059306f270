import math
import random

import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import definitions
from txrisk.operators import skew
from txrisk.operators.arrivals import with_trailing_on_arrival
from txrisk.operators.features import RiskThresholds, feature_table
from txrisk.operators.novelty import with_novelty
from txrisk.operators.payments import clean_payments
from txrisk.operators.trailing import TrailingWindow, with_trailing_windows
from txrisk.schemas import RISK_FLAGS
from txrisk.sources.tables import read_table

SCHEMA = "id long, user long, shop string, event_time long, amount double"
CONTEXT_SCHEMA = SCHEMA.replace("user long", "user int")
WINDOWS = (
    TrailingWindow("short_count", "user", 3),
    TrailingWindow("long_count", "user", 40),
    TrailingWindow("mean", "user", 10, "mean", "amount"),
    TrailingWindow("sum", "user", 10, "sum", "amount"),
    TrailingWindow("max", "user", 25, "max", "amount"),
    TrailingWindow("shops", "user", 10, "distinct", "shop"),
    TrailingWindow("shop_count", "shop", 4),
)
STATISTICS = {
    "sum": math.fsum,
    "mean": lambda values: math.fsum(values) / len(values),
    "max": max,
}


def random_events(count):
    rng = random.Random(11)
    return [
        {
            "id": event_id,
            "user": rng.choice((1, 1, None, rng.randrange(30), rng.randrange(30))),
            "shop": rng.choice(("a", "a", "A", "", None, str(rng.randrange(20)))),
            "event_time": None if rng.random() < 0.05 else rng.randrange(-90, 120),
            "amount": (
                1e300
                if event_id == 5
                else rng.choice((None, -1.0, rng.randrange(10**5) / 100))
            ),
        }
        for event_id in range(count)
    ]


def brute_force_aggregate(row, events, window):
    def is_in_window(event):
        if None in (row["event_time"], event["event_time"]):
            return row["event_time"] == event["event_time"]
        return 0 <= row["event_time"] - event["event_time"] <= window.seconds

    window_events = [
        event
        for event in events
        if event[window.key] == row[window.key] and is_in_window(event)
    ]
    if window.statistic == "count":
        return len(window_events)
    values = [
        event[window.column]
        for event in window_events
        if event[window.column] is not None
    ]
    if window.statistic == "distinct":
        return len(set(values))
    return STATISTICS[window.statistic](values) if values else None


def assert_windows_match(spark, target_rows, context_rows, busy_rows):
    result_df = with_trailing_windows(
        spark.createDataFrame(target_rows, SCHEMA),
        WINDOWS,
        spark.createDataFrame(context_rows, CONTEXT_SCHEMA) if context_rows else None,
        busy_rows,
    )
    expected = [
        (
            *row.values(),
            *(
                brute_force_aggregate(row, target_rows + context_rows, window)
                for window in WINDOWS
            ),
        )
        for row in target_rows
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "busy_rows", [1, 20, None], ids=["all busy", "some busy", "none busy"]
)
@pytest.mark.parametrize("wanted", [600, 60], ids=["alone", "with context"])
def test_windows_match_brute_force(spark, busy_rows, wanted):
    events = random_events(600)
    assert_windows_match(spark, events[:wanted], events[wanted:], busy_rows)


def test_windows_match_brute_force_when_hot_keys_exceed_list_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 1)
    assert_windows_match(spark, random_events(300), [], busy_rows=20)


def test_hot_keys_are_detected_by_sampling(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    (hot_keys,) = skew.find_hot_keys(skewed_df, {("key",): 5_000})
    assert {
        key for (key,) in skewed_df.where(hot_keys.condition).distinct().collect()
    } == {-1, None}


BOUNDARY_SCHEMA = """
    id long, user_id long, merchant_id long, paid_at long, amount double, country string,
    device_type string, is_fraud int
"""
BOUNDARY_PAYMENTS = [
    (1, 1, 10, 0, 100.0, "US", "web", 0),
    (2, 1, 10, 0, 300.0, "US", "mobile", 0),
    (3, 1, 10, 3600, 3000.0, "OTHER", "mobile", 0),
    (4, 1, 20, 3600, 3200.0, "IN", "mobile", 1),
    (5, 1, 10, 3601, 2500.0, "OTHER", "web", 0),
    (6, 1, 20, 86400, 2900.0, "UK", "pos", 0),
    (7, 1, 10, 86401, 400.0, "US", "web", 0),
    (8, 2, None, 50, -1.0, "US", "web", 0),
    (9, 3, 30, 60, math.nan, "OTHER", "mobile", 1),
]


def test_features_at_window_boundaries_and_thresholds(spark):
    payments_df = spark.createDataFrame(BOUNDARY_PAYMENTS, BOUNDARY_SCHEMA)
    rows = feature_table(payments_df, time_column="paid_at").orderBy("id").collect()

    def get_column(name):
        return [row[name] for row in rows]

    assert get_column("tx_count_user_1h") == [2, 2, 4, 4, 3, 1, 2, 1, 1]
    assert get_column("avg_amount_user_24h") == [
        200,
        200,
        1650,
        1650,
        1820,
        2000,
        2400,
        -1,
        None,
    ]
    assert get_column("tx_count_merchant_1h") == [2, 2, 3, 1, 2, 1, 1, 1, 1]
    assert get_column("merchant_fraud_rate") == [0, 0, 0, 0.5, 0, 0.5, 0, None, 1]
    assert (
        get_column("amount_log")[7:]
        == get_column("amount_vs_user_avg_24h")[7:]
        == [None, None]
    )
    assert {name: [row["id"] for row in rows if row[name]] for name in RISK_FLAGS} == {
        "merchant_velocity_spike": [],
        "is_high_amount": [4],
        "foreign_high_amount": [3],
        "high_amount_mobile": [4],
        "repeat_user_fast": [3, 4],
        "merchant_risky_high_amount": [4],
    }


def test_feature_table_can_be_rebuilt_with_custom_thresholds(spark):
    payments_df = spark.createDataFrame(BOUNDARY_PAYMENTS, BOUNDARY_SCHEMA)
    features_df = feature_table(payments_df, time_column="paid_at")
    thresholds = RiskThresholds(
        foreign_countries=("UK", "IN"), merchant_payments_per_hour=2
    )
    rows = feature_table(features_df, thresholds, "paid_at").collect()
    assert sorted(rows[0].asDict()) == sorted(features_df.columns)
    assert {row["id"] for row in rows if row["foreign_high_amount"]} == {4, 6}
    assert {row["id"] for row in rows if row["merchant_velocity_spike"]} == {3}


def test_feature_table_error_lists_missing_columns(spark):
    payments_df = spark.createDataFrame(BOUNDARY_PAYMENTS, BOUNDARY_SCHEMA).drop(
        "country"
    )
    with pytest.raises(ValueError, match="country, tx_timestamp"):
        feature_table(payments_df)


@pytest.mark.parametrize("busy_rows", [20, 10_000], ids=["some busy", "none busy"])
def test_windows_on_arrival_match_brute_force(spark, busy_rows):
    events = random_events(600)
    windows = [*WINDOWS[:3], WINDOWS[-1]]
    context_rows = events[:200]
    feed = sorted(events[200:], key=lambda row: (row["id"] % 7, row["id"]))
    payments_df = spark.createDataFrame(feed, SCHEMA)
    payments_df = payments_df.selectExpr(
        "*", "id AS transaction_id", "id % 7 AS arrived_at"
    )
    result_df = with_trailing_on_arrival(
        payments_df, windows, spark.createDataFrame(context_rows, SCHEMA), busy_rows
    )
    expected = [
        (
            row["id"],
            *(
                brute_force_aggregate(row, context_rows + feed[: index + 1], window)
                for window in windows
            ),
        )
        for index, row in enumerate(feed)
    ]
    assert_same_rows(
        result_df.select("id", *(window.name for window in windows)), expected
    )


def test_novelty_matches_reference_for_hot_user_keys(spark, odd_dir):
    expected = connect_duckdb(odd_dir).sql(definitions.sql("user_novelty_features"))
    result_df = with_novelty(
        clean_payments(read_table(spark, odd_dir, "payments")), busy_rows=40
    )
    assert_same_rows(result_df.select(*expected.columns), expected)


def test_novelty_sorts_a_bounded_number_of_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr("txrisk.sources.tables.ROWS_PER_SORT", 500)
    row_count = 500 * max(24, 3 * spark.sparkContext.defaultParallelism)
    payments_df = spark.range(row_count).selectExpr(
        "id DIV 2 AS user_id",
        "id AS event_time",
        "1L AS merchant_id",
        "'US' AS country",
        "'web' AS device_type",
    )
    features = (
        with_novelty(payments_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert (
        len(features) == row_count
        and (features.prior_count == features.event_time % 2).all()
    )
    assert features.task.value_counts().max() < 750
