"""Event-time ordering of the out-of-order payment feed, with bounded state."""

from abc import abstractmethod
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    timestamp_seconds,
    when,
)

from txrisk.functions.times import DAY, parse_time, fractional_epoch_seconds
from txrisk.functions.values import as_column
from txrisk.incremental import BatchLog
from txrisk.operators.features import LONGEST_WINDOW
from txrisk.operators.payments import clean_payments
from txrisk.sources.folders import read_text, write_text
from txrisk.streaming.jobs import LIVE_PAYMENTS, Feed, StreamJob

# A payment is timely if its event time is at most this many seconds before or after its arrival.
MAX_LATENESS_SECONDS = DAY


def compute_watermark_delay(disorder_seconds: int) -> str:
    """Return how far a timely payment can lag an earlier arrival, allowing for late files."""
    return f"{2 * MAX_LATENESS_SECONDS + 1 + disorder_seconds} seconds"


def is_timely(event_time: Column | str = "event_time") -> Column:
    """Return whether the event time is within ``MAX_LATENESS_SECONDS`` of arrival; never null."""
    time_diff = F.abs(as_column(event_time) - fractional_epoch_seconds("arrived_at"))
    return coalesce(time_diff <= MAX_LATENESS_SECONDS, lit(False))


def timely_event_time() -> Column:
    """Return a raw live payment's event time as a timestamp, or null if it is not timely."""
    event_time = fractional_epoch_seconds(parse_time("tx_timestamp"))
    return timestamp_seconds(when(is_timely(event_time), event_time))


def event_time_or_arrival_time() -> Column:
    """Return ``timely_event_time``, falling back to the arrival time floored to the second."""
    return coalesce(
        timely_event_time(),
        timestamp_seconds(floor(fractional_epoch_seconds("arrived_at"))),
    )


def buffer_and_deduplicate(
    stream_df: DataFrame, disorder_seconds: int = 0
) -> DataFrame:
    """Buffer each live payment until the watermark passes it, then emit it once.

    The watermarked aggregation acts as the buffer. It merges duplicates on the map side and groups
    by every column, so a hot user or merchant is spread across all state partitions. Untimely
    payments use their arrival time instead, so their event times cannot advance the watermark.
    """
    cleaned_df = clean_payments(stream_df).withColumn(
        "due", event_time_or_arrival_time()
    )
    watermarked_df = cleaned_df.withWatermark(
        "due", compute_watermark_delay(disorder_seconds)
    )
    return (
        watermarked_df.groupBy(*watermarked_df.columns)
        .agg(count("*").alias("deliveries"))
        .drop("due")
    )


class OrderedPaymentsJob(StreamJob):
    """Base job that processes each timely payment once, with batches in event-time order.

    Untimely payments are quarantined in the ``untimely`` table. ``disorder_seconds`` is how far
    files can be out of arrival order before any payment falls behind the watermark.
    """

    feeds = (LIVE_PAYMENTS,)
    waits_for_clock = True

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        disorder_seconds: int = 0,
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.disorder_seconds = disorder_seconds
        self.untimely = BatchLog(spark, f"{output_dir}/untimely")

    @abstractmethod
    def write_settled(
        self, payments_df: DataFrame, time_range: range, batch_id: int
    ) -> None:
        """Process the next batch of cleaned payments, whose event times span ``time_range``."""

    def clock(self, feed: Feed) -> Column:
        return event_time_or_arrival_time()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return buffer_and_deduplicate(stream_df, self.disorder_seconds)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        payments_df = batch_df.where(isnotnull("transaction_id"))
        self.untimely.append(payments_df.where(~is_timely()), batch_id)
        timely_df = payments_df.where(is_timely()).drop(
            "tx_timestamp", "arrived_at", "deliveries"
        )
        min_time, max_time = timely_df.agg(
            F.min("event_time"), F.max("event_time")
        ).first()
        if min_time is not None:
            self.write_settled(timely_df, range(min_time, max_time + 1), batch_id)


class OrderedPaymentLog(BatchLog):
    """A log of payment batches in event-time order that provides window context for later ones.

    Each batch's maximum event time is stored as metadata, so context lookups skip old batches.
    """

    def append_settled(self, df: DataFrame, time_range: range, batch_id: int) -> None:
        """Append a batch whose event times span ``time_range``, unless it already exists."""
        if not self.has(batch_id):
            write_text(self.spark, self._note(batch_id), str(time_range[-1]))
            self.append(df, batch_id)

    def context(self, time_range: range, batch_id: int) -> DataFrame | None:
        """Return earlier payments within the batch's lookback window, or None if there are none."""
        lookback_start = time_range[0] - LONGEST_WINDOW

        def overlaps_lookback(previous_batch_id: int) -> bool:
            return (
                int(read_text(self.spark, self._note(previous_batch_id)))
                >= lookback_start
            )

        recent_batch_ids = list(
            takewhile(overlaps_lookback, self.newest_first(before=batch_id))
        )
        return (
            self.read(recent_batch_ids).where(col("event_time") >= lookback_start)
            if recent_batch_ids
            else None
        )

    def _note(self, batch_id: int) -> str:
        return f"{self.path}/_last_event_times/{batch_id}"
