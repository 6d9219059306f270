"""Verify the physical plan properties that job scalability depends on."""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import definitions
from txrisk.models.releases import Registry
from txrisk.operators import trailing
from txrisk.operators.features import feature_table
from txrisk.operators.payments import clean_payments, filter_by_time_ranges
from txrisk.operators.profiles import merchant_profile, with_merchant_profile
from txrisk.operators.reach import Reach
from txrisk.plans import reports
from txrisk.sources.tables import read_table

MAX_COMPILED_METHOD_BYTES = 8000

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def create_session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def test_feature_table_shuffles_payments_twice(spark, tiny_dir, plan_of):
    plan = plan_of(feature_table(read_table(spark, tiny_dir, "payments")))
    assert plan.count("Window [") == 2
    assert (
        plan.count("Exchange hashpartitioning")
        == 2 + plan.count("partial_count(1)")
        == 3
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_skewed_keys_add_no_full_table_scan_or_join(
    spark, odd_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(trailing, "BUSY_ROWS_FOR_VALUES", 500)
    monkeypatch.setattr(trailing, "BUSY_ROWS_FOR_COUNTS", 40)
    features = feature_table(read_table(spark, odd_dir, "payments"))
    formatted_plan = plan_of(features, "formatted")
    plan = plan_of(features)
    assert len(re.findall(r"Location.*payments.parquet", formatted_plan)) == 2
    assert len(re.findall(r"Location.*busy-rows", formatted_plan)) == 3
    assert (
        len(re.findall(r"hashpartitioning\(merchant_id\S+, _block\S+, _shard#", plan))
        == 1
    )
    joins = re.findall(r"Join \[.*", plan)
    assert sorted("user_id" in join for join in joins) == [False, True]
    assert plan.count("Exchange hashpartitioning") == 6
    assert_same_rows(
        features, connect_duckdb(odd_dir).sql(definitions.sql("build_feature_table"))
    )


@pytest.mark.parametrize(
    "busy_rows", [40, 200_000], ids=["busy merchants", "none busy"]
)
def test_window_tasks_scale_with_row_count(
    spark, odd_dir, plan_of, monkeypatch, busy_rows
):
    payments = read_table(spark, odd_dir, "payments")
    min_tasks = max(16, 2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(trailing, "BUSY_ROWS_FOR_COUNTS", busy_rows)
    baseline = plan_of(feature_table(payments))
    monkeypatch.setattr(
        "txrisk.sources.tables.ROWS_PER_SORT", payments.count() // min_tasks
    )
    features = feature_table(payments)
    plan = plan_of(features)
    shuffles = re.findall(
        r"hashpartitioning\((\w+)#.*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert sorted(key for key, n in shuffles if int(n) >= min_tasks) == [
        "merchant_id",
        "user_id",
    ]
    assert plan.count("Exchange hashpartitioning") == baseline.count(
        "Exchange hashpartitioning"
    )
    assert_same_rows(
        features, connect_duckdb(odd_dir).sql(definitions.sql("build_feature_table"))
    )


def test_merchant_profile_scan_is_pruned_to_three_columns(spark, tiny_dir, plan_of):
    profile = merchant_profile(clean_payments(read_table(spark, tiny_dir, "payments")))
    assert "struct<merchant_id:bigint,amount:double,is_fraud:int>" in plan_of(
        profile, "formatted"
    )


def test_time_range_filter_is_pushed_down_to_scan(spark, tiny_dir, plan_of):
    ranges = Reach(((0, 59), (86_400, 90_000)), has_null=False)
    plan = plan_of(
        filter_by_time_ranges(read_table(spark, tiny_dir, "payments"), ranges),
        "formatted",
    )
    assert "GreaterThanOrEqual(tx_timestamp,1970-01-02 00:00:00)" in plan
    assert "LessThanOrEqual(tx_timestamp,1970-01-01 00:00:59)" in plan


def test_skew_join_is_used_when_profile_is_too_large_to_broadcast(spark, plan_of):
    session = create_session_with_conf(spark, LARGE_SCALE_CONF)
    payments = session.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id % 5000) AS merchant_id",
        "id * 0.37D AS amount",
        "0 AS is_fraud",
    )
    joined = with_merchant_profile(payments, merchant_profile(payments))
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1_000_000, True), (3, False)])
def test_profile_is_broadcast_unless_merchant_limit_is_exceeded(
    spark, odd_dir, plan_of, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("txrisk.operators.profiles.MAX_BROADCAST_MERCHANTS", limit)
    session = create_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    )
    features = feature_table(read_table(session, odd_dir, "payments"))
    (join_strategy,) = re.findall(
        r"(\w+Join) \[coalesce\(merchant_id", plan_of(features)
    )
    assert (join_strategy == "BroadcastHashJoin") == is_broadcast
    assert_same_rows(
        features, connect_duckdb(odd_dir).sql(definitions.sql("build_feature_table"))
    )


def test_top_merchants_are_limited_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(reports.top_risky_merchants(spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_scoring_avoids_shuffle_and_stays_under_jit_method_size_limit(
    spark, tiny_dir, plan_of
):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": "false"})
    records = read_table(session, tiny_dir, "feature_records")
    scored = Registry.in_data_dir(session, tiny_dir).newest().score(records)
    flagged = scored.where(col("gbt_probability") > 0.5)
    assert not re.search("Exchange|Python", plan_of(flagged))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(flagged, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
