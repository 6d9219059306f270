"""Streaming jobs that track each user's trailing velocity, spend and bursts of rapid payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from txrisk.functions.times import MINUTE, time_bucket
from txrisk.functions.values import flag
from txrisk.incremental import BatchLog, UpsertTable
from txrisk.operators.features import DEFAULT_THRESHOLDS, USER_COUNT_1H, USER_WINDOWS
from txrisk.operators.sequences import with_session_bounds
from txrisk.operators.skew import join_lookup
from txrisk.operators.trailing import with_trailing_windows
from txrisk.streaming.replay import create_job, replay_feeds
from txrisk.streaming.settling import OrderedPaymentLog, OrderedPaymentsJob

BURST_GAP_SECONDS = 10 * MINUTE
PAYMENTS_BEFORE_BURST = 3


class UserVelocity(OrderedPaymentsJob):
    """Computes the batch feature table's user window features for each timely payment."""

    result_schema = """
        transaction_id bigint, user_id bigint, event_time bigint, tx_count_user_1h bigint,
        avg_amount_user_24h double, repeat_user_fast int
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        disorder_seconds: int = 0,
    ):
        super().__init__(spark, inbox_dir, output_dir, disorder_seconds)
        self.velocity = OrderedPaymentLog(spark, f"{output_dir}/velocity")

    def write_settled(
        self, payments_df: DataFrame, time_range: range, batch_id: int
    ) -> None:
        df = payments_df.where(isnotnull("user_id"))
        df = df.select("transaction_id", "user_id", "event_time", "amount")
        windowed_df = with_trailing_windows(
            df, USER_WINDOWS, self.velocity.context(time_range, batch_id)
        )
        is_high_velocity = flag(
            col(USER_COUNT_1H.name) > DEFAULT_THRESHOLDS.user_payments_per_hour
        )
        self.velocity.append_settled(
            windowed_df.withColumn("repeat_user_fast", is_high_velocity),
            time_range,
            batch_id,
        )

    def read_output(self) -> DataFrame:
        return self.velocity.read()


class UserBursts(OrderedPaymentsJob):
    """Sessionizes each user's payments into bursts and upserts one row per burst.

    Batches arrive in event-time order, so a burst only extends forward and its key is stable. Open
    bursts are carried between batches as one row per merchant to avoid an unbounded merchant set.
    """

    result_schema = """
        user_id bigint, start_time bigint, end_time bigint, payment_count bigint,
        merchant_count bigint
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        disorder_seconds: int = 0,
    ):
        super().__init__(spark, inbox_dir, output_dir, disorder_seconds)
        self.visits = BatchLog(spark, f"{output_dir}/burst_visits")
        self.bursts = UpsertTable(
            spark, f"{output_dir}/bursts", ["user_id", "start_time"]
        )

    def write_settled(
        self, payments_df: DataFrame, time_range: range, batch_id: int
    ) -> None:
        visits_df = payments_df.where(isnotnull("user_id")).select(
            "user_id",
            "merchant_id",
            col("event_time").alias("start_time"),
            col("event_time").alias("end_time"),
            lit(1).alias("payment_count"),
        )
        previous_batch_id = next(self.visits.newest_first(before=batch_id), None)
        if previous_batch_id is not None:
            is_open = col("end_time") >= time_range[0] - BURST_GAP_SECONDS
            visits_df = visits_df.unionByName(
                self.visits.read([previous_batch_id]).where(is_open)
            )
        self.visits.append(_merge_into_bursts(visits_df), batch_id)

        grouped_by_burst = self.visits.read([batch_id]).groupBy(
            "user_id", "start_time", "end_time"
        )
        bursts_df = grouped_by_burst.agg(
            F.sum("payment_count").alias("payment_count"),
            count("merchant_id").alias("merchant_count"),
        )
        self.bursts.upsert(
            bursts_df.where(col("payment_count") > PAYMENTS_BEFORE_BURST), batch_id
        )

    def read_output(self) -> DataFrame:
        return self.bursts.read()


def stream_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's trailing payment count and mean spend for each live payment.

    Results match the batch features even when payments arrive out of order.
    """
    return replay_feeds(create_job(spark, UserVelocity), data_dir)


def stream_user_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per burst of more than three rapid payments, avoiding per-payment alerts."""
    return replay_feeds(create_job(spark, UserBursts), data_dir)


def _merge_into_bursts(visits_df: DataFrame) -> DataFrame:
    """Aggregate to one row per burst and merchant, with the whole burst's start and end times."""
    bucketed_df = visits_df.withColumn(
        "period", time_bucket("end_time", BURST_GAP_SECONDS)
    )
    bucket_bounds_df = bucketed_df.groupBy("user_id", "period").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")
    )
    session_bounds_df = with_session_bounds(
        bucket_bounds_df, "user_id", BURST_GAP_SECONDS
    )
    return (
        join_lookup(
            bucketed_df.drop("start_time", "end_time"),
            session_bounds_df,
            ["user_id", "period"],
        )
        .groupBy("user_id", "merchant_id", "start_time", "end_time")
        .agg(F.sum("payment_count").alias("payment_count"))
    )
