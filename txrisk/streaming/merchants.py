"""Streaming jobs for merchant profiles and payment volume spike alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_seconds, when, window

from txrisk.functions.values import with_optimizer_barrier, zero_if_null
from txrisk.incremental import UpsertTable
from txrisk.operators.features import DEFAULT_THRESHOLDS
from txrisk.operators.payments import clean_payments
from txrisk.operators.profiles import merchant_profile
from txrisk.streaming.jobs import LABELLED_PAYMENTS, LIVE_PAYMENTS, Feed, StreamJob
from txrisk.streaming.replay import create_job, replay_feeds
from txrisk.streaming.settling import timely_event_time, compute_watermark_delay

SPIKE_WINDOW = "1 hour"
SPIKE_SLIDE = "15 minutes"


class MerchantProfiling(StreamJob):
    """Upserts the profile of each merchant in a micro-batch of labelled payments.

    There is no watermark, so late payments are never dropped. State is five totals per merchant.
    """

    feeds = (LABELLED_PAYMENTS,)
    output_mode = "update"
    result_schema = """
        merchant_id bigint, tx_count_merchant bigint, merchant_fraud_rate double,
        merchant_avg_amount double
    """

    def __init__(self, spark: SparkSession, inbox_dir: str, output_dir: str):
        super().__init__(spark, inbox_dir, output_dir)
        self.profile = UpsertTable(
            spark, f"{output_dir}/merchant_profile", ["merchant_id"]
        )

    def transform(self, payments: DataFrame) -> DataFrame:
        return merchant_profile(clean_payments(payments))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.profile.upsert(batch, batch_id)

    def read_output(self) -> DataFrame:
        return self.profile.read()


class MerchantSpikes(StreamJob):
    """Emits an alert once a merchant exceeds the hourly limit and updates it as payments arrive."""

    feeds = (LIVE_PAYMENTS,)
    output_mode = "update"
    result_schema = """
        merchant_id bigint, window_start bigint, payment_count bigint, amount_sum double
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        disorder_seconds: int = 0,
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.disorder_seconds = disorder_seconds
        self.alerts = UpsertTable(
            spark, f"{output_dir}/alerts", ["merchant_id", "window_start"]
        )

    def clock(self, feed: Feed) -> Column:
        return when(isnotnull("merchant_id"), timely_event_time())

    def transform(self, payments: DataFrame) -> DataFrame:
        return (
            clean_payments(payments)
            .withColumn("paid_at", with_optimizer_barrier(self.clock(LIVE_PAYMENTS)))
            .where(isnotnull("paid_at"))
            .select("transaction_id", "merchant_id", "amount", "paid_at")
            .withWatermark("paid_at", compute_watermark_delay(self.disorder_seconds))
            .dropDuplicates(["transaction_id", "paid_at"])
            .groupBy("merchant_id", window("paid_at", SPIKE_WINDOW, SPIKE_SLIDE))
            .agg(
                count("*").alias("payment_count"),
                zero_if_null(F.sum("amount")).alias("amount_sum"),
            )
            .where(col("payment_count") > DEFAULT_THRESHOLDS.merchant_payments_per_hour)
            .withColumn("window_start", unix_seconds("window.start"))
            .drop("window")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.upsert(batch, batch_id)

    def read_output(self) -> DataFrame:
        return self.alerts.read()


def stream_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant profile from a stream. The final result matches the batch profile."""
    return replay_feeds(create_job(spark, MerchantProfiling), data_dir)


def stream_merchant_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows in which a merchant had over 20 on-time live payments."""
    return replay_feeds(create_job(spark, MerchantSpikes), data_dir)
