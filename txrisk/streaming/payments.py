"""Streaming jobs that ingest live payments, score them and join them to fraud labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    least,
    lit,
    timestamp_seconds,
)

from txrisk.functions.times import DAY, fractional_epoch_seconds, utc_date
from txrisk.functions.values import is_labelled
from txrisk.history import HistoryWatcher
from txrisk.incremental import BatchLog, DatePartitionedLog
from txrisk.models.releases import Registry
from txrisk.operators.deliveries import deduplicate_new_rows, drop_existing_keys
from txrisk.operators.features import LONGEST_WINDOW, WINDOW_INPUTS, with_features
from txrisk.operators.payments import clean_payments
from txrisk.operators.reach import Reach
from txrisk.sources.tables import materialize, get_table_path
from txrisk.streaming.jobs import LIVE_PAYMENTS, VERDICTS, Feed, StreamJob
from txrisk.streaming.replay import create_job, replay_feeds
from txrisk.streaming.settling import OrderedPaymentLog, OrderedPaymentsJob

MAX_LABEL_DELAY_DAYS = 7

_ID_COLUMN = "transaction_id"


class PaymentLanding(StreamJob):
    """Deduplicates new payments, partitions them by date and quarantines invalid event times.

    A duplicate has the same date as the original, so checking that partition detects it no matter
    how late it arrives. This avoids keeping every ID in a state store.
    """

    feeds = (LIVE_PAYMENTS,)
    is_stateful = False
    result_schema = """
        transaction_id bigint, user_id bigint, merchant_id bigint, amount double, country string,
        device_type string, event_time bigint, tx_date date, delay_seconds bigint
    """

    def __init__(
        self, spark: SparkSession, inbox_dir: str, output_dir: str, history_path: str
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.history = HistoryWatcher(spark, history_path, f"{output_dir}/history")
        self.landed = DatePartitionedLog(spark, f"{output_dir}/payments", "tx_date")
        self.quarantine = DatePartitionedLog(
            spark, f"{output_dir}/quarantine", "arrival_date"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = floor(fractional_epoch_seconds("arrived_at")).cast("long") - col(
            "event_time"
        )
        return clean_payments(stream_df).withColumns(
            {
                "tx_date": utc_date("event_time"),
                "arrival_date": col("arrived_at").cast("date"),
                "delay_seconds": delay,
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.history.current().with_ids(Reach.of(batch_df, _ID_COLUMN))
        new_df = materialize(
            deduplicate_new_rows(batch_df, existing_df, _ID_COLUMN), "unknown-payments"
        )
        has_event_time = isnotnull("event_time")
        for table, condition in (
            (self.quarantine, ~has_event_time),
            (self.landed, has_event_time),
        ):
            table.append(
                table.unseen(new_df.where(condition), _ID_COLUMN, batch_id), batch_id
            )

    def read_output(self) -> DataFrame:
        return self.landed.read()


class PaymentScoring(OrderedPaymentsJob):
    """Computes all features for each timely payment and writes one final decision for it.

    The payment history seeds the trailing windows and provides the merchant profile. Payments
    already in the history are dropped. Each batch uses the current history and the latest model
    release, and records the model ID on its decisions.
    """

    result_schema = """
        transaction_id bigint, tx_count_user_1h bigint, tx_count_merchant_1h bigint,
        fraud_probability double, predicted_fraud int
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        history_path: str,
        model_path: str,
        disorder_seconds: int = 0,
    ):
        super().__init__(spark, inbox_dir, output_dir, disorder_seconds)
        self.history = HistoryWatcher(spark, history_path, f"{output_dir}/history")
        self.registry = Registry(spark, model_path)
        self.decisions = OrderedPaymentLog(spark, f"{output_dir}/decisions")

    def write_settled(
        self, payments_df: DataFrame, time_range: range, batch_id: int
    ) -> None:
        history = self.history.current()
        release = self.registry.newest()
        lookback_range = Reach(
            ((time_range[0] - LONGEST_WINDOW, time_range[-1]),), has_null=False
        )
        context_df = history.at_times(lookback_range).select(*WINDOW_INPUTS)
        if (previous_df := self.decisions.context(time_range, batch_id)) is not None:
            context_df = context_df.unionByName(previous_df.select(*WINDOW_INPUTS))

        existing_df = history.with_ids(Reach.of(payments_df, _ID_COLUMN))
        new_df = materialize(
            drop_existing_keys(payments_df, existing_df, _ID_COLUMN), "unknown-payments"
        )
        scored_df = release.decide(with_features(new_df, history.profile, context_df))
        scored_df = scored_df.withColumn("model_id", lit(release.model_id).cast("long"))
        self.decisions.append_settled(scored_df, time_range, batch_id)

    def read_output(self) -> DataFrame:
        return self.decisions.read()


class LabelMatching(StreamJob):
    """Left-joins each live payment to every fraud label reported within a week of its arrival.

    ``disorder_seconds`` is the watermark delay: how far out of order a feed's files can arrive
    before their rows are considered late.
    """

    feeds = (LIVE_PAYMENTS, VERDICTS)
    waits_for_clock = True
    result_schema = """
        transaction_id bigint, update_id bigint, merchant_id bigint, arrived_at timestamp_ntz,
        reported_at timestamp_ntz, is_fraud int
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        disorder_seconds: int = DAY,
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.disorder_seconds = disorder_seconds
        self.pairs = BatchLog(spark, f"{output_dir}/pairs")

    def clock(self, feed: Feed) -> Column:
        return timestamp_seconds(fractional_epoch_seconds(feed.arrival_column))

    def transform(self, payments_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        def deduplicate(df: DataFrame, feed: Feed, watermark_col: str) -> DataFrame:
            timestamped_df = df.withColumn(watermark_col, self.clock(feed))
            watermarked_df = timestamped_df.withWatermark(
                watermark_col, f"{self.disorder_seconds} seconds"
            )
            return watermarked_df.dropDuplicates([feed.key, watermark_col])

        payments_df = payments_df.select(_ID_COLUMN, "merchant_id", "arrived_at")
        updates_df = updates_df.drop("channel", "note").withColumnRenamed(
            _ID_COLUMN, "judged_id"
        )
        labels_df = deduplicate(updates_df, VERDICTS, "reported").where(is_labelled())
        # The range condition on the watermark columns lets Spark evict state. It has an extra day
        # because their interval arithmetic is affected by daylight saving time. The exact limit is
        # enforced on the original timestamp_ntz columns.
        max_delay = expr(f"INTERVAL {MAX_LABEL_DELAY_DAYS} DAYS")
        expiry = col("arrived") + expr(f"INTERVAL {MAX_LABEL_DELAY_DAYS + 1} DAYS")
        join_conditions = [
            col("judged_id") == col(_ID_COLUMN),
            col("reported").between(col("arrived"), expiry),
            least("reported_at", col("arrived_at") + max_delay) == col("reported_at"),
        ]
        joined_df = deduplicate(payments_df, LIVE_PAYMENTS, "arrived").join(
            labels_df, join_conditions, "left"
        )
        return joined_df.drop("judged_id", "arrived", "reported")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pairs.append(batch_df.where(isnotnull(_ID_COLUMN)), batch_id)

    def read_output(self) -> DataFrame:
        return self.pairs.read()


def stream_ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each new payment with a valid event time exactly once, adding its arrival delay."""
    job = create_job(
        spark, PaymentLanding, history_path=get_table_path(data_dir, "payments")
    )
    return replay_feeds(job, data_dir)


def stream_score_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of raw payments, computing features so callers need not supply them."""
    job = create_job(
        spark,
        PaymentScoring,
        history_path=get_table_path(data_dir, "payments"),
        model_path=get_table_path(data_dir, "saved_models"),
    )
    return replay_feeds(job, data_dir)


def stream_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join live payments to the fraud labels reported within a week of their arrival."""
    return replay_feeds(create_job(spark, LabelMatching), data_dir)
