"""User-merchant graph analysis: compromised merchants, fraud rings and risk propagation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from txrisk.functions.times import WEEK, time_bucket
from txrisk.functions.values import flag, is_fraud, is_labelled, zero_if_null
from txrisk.operators.graph import find_connected_components, smooth_over_neighbours
from txrisk.operators.payments import clean_timestamped_payments
from txrisk.operators.skew import join_lookup
from txrisk.sources.tables import materialize, read_table

EXPOSURE_SECONDS = WEEK
FRAUDS_PER_LINK = 2
PROPAGATION_STEPS = 10
OWN_RATE_WEIGHT = 0.5


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's users who had fraud elsewhere within a week after a legitimate payment.

    Time is bucketed by week to avoid a pairwise join of payments and frauds. A payment is followed
    by fraud if and only if the last fraud elsewhere in the same week comes after it, or the first
    one in the next week falls within the exposure window.
    """
    payments = clean_timestamped_payments(
        read_table(spark, data_dir, "payments"), "user_id", "merchant_id"
    )
    fraud_spans = _weekly_spans(payments.where(is_fraud()))
    last_frauds = _top_two_merchants(
        fraud_spans, "last_time", desc("last_time"), "this_week"
    )
    first_frauds = _top_two_merchants(
        fraud_spans, "first_time", asc("first_time"), "next_week"
    )
    fraud_lookup = last_frauds.join(
        first_frauds.withColumn("week", col("week") - 1), ["user_id", "week"], "full"
    )

    def get_fraud_time_elsewhere(struct_name: str) -> Column:
        is_same_merchant = col(f"{struct_name}.merchant_id") == col("merchant_id")
        return when(is_same_merchant, col(f"{struct_name}.runner_up_time")).otherwise(
            col(f"{struct_name}.time")
        )

    is_followed_by_fraud = (
        get_fraud_time_elsewhere("this_week") > col("first_time")
    ) | (get_fraud_time_elsewhere("next_week") <= col("last_time") + EXPOSURE_SECONDS)
    return (
        join_lookup(
            _weekly_spans(payments.where("is_fraud = 0")),
            fraud_lookup,
            ["user_id", "week"],
        )
        .groupBy("merchant_id", "user_id")
        .agg(F.max(flag(is_followed_by_fraud)).alias("is_victim"))
        .groupBy("merchant_id")
        .agg(
            count("*").alias("visitor_count"), F.sum("is_victim").alias("victim_count")
        )
        .withColumn("victim_share", col("victim_count") / col("visitor_count"))
    )


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and merchants linked by repeated fraud.

    Each component's ``ring_id`` is its smallest merchant id.
    """
    frauds = _read_user_merchant_payments(spark, data_dir).where(is_fraud())
    edges = frauds.groupBy("user_id", "merchant_id").agg(count("*").alias("frauds"))
    edges = materialize(edges.where(col("frauds") >= FRAUDS_PER_LINK), "fraud-links")

    # Project to a merchant-only graph by replacing each user with their smallest merchant id.
    users = edges.groupBy("user_id").agg(F.min("merchant_id").alias("node"))
    components = find_connected_components(
        join_lookup(edges, users, ["user_id"]).select("merchant_id", "node")
    )
    merchants = edges.groupBy("merchant_id").agg(F.sum("frauds").alias("frauds"))
    members = (
        merchants.select(lit("merchant"), "merchant_id", "merchant_id", "frauds")
        .toDF("entity_type", "entity_id", "node", "frauds")
        .union(users.select(lit("user"), "user_id", "node", lit(0)))
    )
    members = join_lookup(members, components, ["node"]).withColumn(
        "ring_id", coalesce("root", "node")
    )
    rings = members.groupBy("ring_id").agg(
        count_if(col("entity_type") == "user").alias("ring_users"),
        count_if(col("entity_type") == "merchant").alias("ring_merchants"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return join_lookup(
        members.select("entity_type", "entity_id", "ring_id"), rings, ["ring_id"]
    )


def propagate_fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each account's fraud rate over its neighbours for ``PROPAGATION_STEPS`` iterations."""
    pairs = (
        _read_user_merchant_payments(spark, data_dir)
        .groupBy("user_id", "merchant_id")
        .agg(
            count_if(is_labelled()).alias("labelled"),
            count_if(is_fraud()).alias("frauds"),
        )
    )

    def build_edge(is_user: bool, node_column: str, neighbour_column: str) -> Column:
        endpoints = col(node_column).alias("node"), col(neighbour_column).alias(
            "neighbour"
        )
        return struct(lit(is_user).alias("side"), *endpoints)

    directed_edges = array(
        build_edge(True, "user_id", "merchant_id"),
        build_edge(False, "merchant_id", "user_id"),
    )
    edges = materialize(pairs, "account-pairs").select(
        inline(directed_edges), "labelled", "frauds"
    )
    nodes = edges.groupBy("side", "node").agg(
        count("*").alias("degree"),
        zero_if_null(try_divide(F.sum("frauds"), F.sum("labelled"))).alias("own_value"),
    )
    risk_scores = smooth_over_neighbours(
        materialize(nodes, "accounts"),
        edges.drop("labelled", "frauds"),
        PROPAGATION_STEPS,
        OWN_RATE_WEIGHT,
    )
    return risk_scores.select(
        when(col("side"), "user").otherwise("merchant").alias("entity_type"),
        col("node").alias("entity_id"),
        col("degree").alias("neighbour_count"),
        col("own_value").alias("own_rate"),
        col("value").alias("risk_score"),
    )


def _read_user_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = read_table(spark, data_dir, "payments")
    return payments.where(isnotnull("user_id") & isnotnull("merchant_id"))


def _weekly_spans(payments: DataFrame) -> DataFrame:
    week = time_bucket("event_time", EXPOSURE_SECONDS).alias("week")
    return payments.groupBy("user_id", week, "merchant_id").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")
    )


def _top_two_merchants(
    spans: DataFrame, time_column: str, order_by: Column, struct_name: str
) -> DataFrame:
    """Return the top-ranked merchant, its time and the second-ranked time per user and week."""
    rank = row_number().over(
        Window.partitionBy("user_id", "week").orderBy(order_by, "merchant_id")
    )

    def get_value_at_rank(target_rank: int, column: str) -> Column:
        return F.max(when(col("place") == target_rank, col(column)))

    top_two_struct = struct(
        get_value_at_rank(1, "merchant_id").alias("merchant_id"),
        get_value_at_rank(1, time_column).alias("time"),
        get_value_at_rank(2, time_column).alias("runner_up_time"),
    )
    top_two = spans.withColumn("place", rank).where("place <= 2")
    return top_two.groupBy("user_id", "week").agg(top_two_struct.alias(struct_name))
