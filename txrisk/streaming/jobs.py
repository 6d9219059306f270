"""Base class and feed definitions for streaming jobs, with shared checkpoint and sink logic."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.incremental import BatchLog, NoBatchError
from txrisk.schemas import TABLES
from txrisk.session import overridden
from txrisk.sources import folders
from txrisk.sources.tables import create_single_partition_df

_MAX_EVENT_TIME = datetime(9999, 1, 1)

# The watermark only advances past the year 9000 when a feed is closed.
_CLOSED_WATERMARK_MS = (
    datetime(9000, 1, 1) - datetime(1970, 1, 1)
).total_seconds() * 1000


class FeedClosedError(RuntimeError):
    """Raised when rows arrive for a job whose feeds have been closed."""


@dataclass(frozen=True)
class Feed:
    """A streaming file source: its standard table name, key column and arrival order column."""

    table: str
    key: str
    arrival_column: str


LABELLED_PAYMENTS = Feed("payments", "transaction_id", "transaction_id")
LIVE_PAYMENTS = Feed("incoming_payments", "transaction_id", "arrived_at")
VERDICTS = Feed("label_updates", "update_id", "reported_at")
SCORING_REQUESTS = Feed("scoring_requests", "request_id", "received_at")


class StreamJob(ABC):
    """Base class for jobs that read feeds from ``inbox_dir/<table>`` and write to ``output_dir``.

    Batch writes are idempotent, so a job can be stopped at any point and resumed from its
    checkpoint without data loss or duplicates. If ``clock`` defines an event time, a watermark
    bounds the job's state and late rows are written to the ``overdue`` tables.
    """

    feeds: ClassVar[tuple[Feed, ...]]
    result_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    # Whether ``transform`` uses Spark's state store.
    is_stateful: ClassVar[bool] = True

    # Whether results are buffered until the feeds' event time advances past them.
    waits_for_clock: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, inbox_dir: str, output_dir: str):
        self.spark = spark
        self.inbox_dir = inbox_dir
        self.output_dir = output_dir

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per feed."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write a non-empty micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def read_output(self) -> DataFrame:
        """Read the job's main output table, which must include all ``result_schema`` columns."""

    def clock(self, feed: Feed) -> Column | None:
        """Return the event-time expression for a feed's raw rows, or None if it has no watermark."""
        return None

    def start(
        self,
        settings: Mapping[str, object] | None = None,
        max_batch_bytes: int = 0,
        **trigger,
    ) -> StreamingQuery:
        """Start or resume the job.

        ``settings`` apply only to this query; ``trigger`` is passed to ``DataStreamWriter.trigger``.
        ``max_batch_bytes`` limits the input per feed, splitting a backlog across micro-batches.
        """
        streams = [self._open(feed, max_batch_bytes) for feed in self.feeds]
        plan = self.transform(*streams)
        if self._clocked_feeds():
            plan = self._with_arrivals(plan, streams)
        writer = (
            plan.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with overridden(self.spark, settings or {}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self, settings: Mapping[str, object] | None = None, max_batch_bytes: int = 0
    ) -> None:
        """Process all available input, then stop."""
        query = self.start(settings, max_batch_bytes, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def result(self) -> DataFrame:
        """Return the current output, or an empty DataFrame if no batch has been written."""
        empty_df = create_single_partition_df(self.spark, [], self.result_schema)
        try:
            return self.read_output().select(*empty_df.columns)
        except NoBatchError:
            return empty_df

    def inbox(self, feed: Feed) -> str:
        """Return the input directory for a feed."""
        return f"{self.inbox_dir}/{feed.table}"

    def overdue(self, feed: Feed) -> BatchLog:
        """Return the log of a feed's rows that arrived behind the watermark, including redeliveries."""
        return BatchLog(self.spark, f"{self.output_dir}/overdue/{feed.table}")

    def deliver(self, feed: Feed, rows: DataFrame) -> None:
        """Append rows to an open feed's input directory."""
        if folders.exists(self.spark, self._closed_mark()):
            raise FeedClosedError(f"the feeds in {self.inbox_dir} are closed")
        rows.write.mode("append").parquet(self.inbox(feed))

    def heartbeat(self, now: datetime) -> None:
        """Signal that all feeds are complete up to ``now`` (UTC), if ``waits_for_clock`` is set.

        This advances the watermark so that an idle feed does not block buffered results.
        """
        for feed in self.feeds if self.waits_for_clock else ():
            heartbeat_row = {feed.arrival_column: now.isoformat()}
            self.deliver(
                feed,
                create_single_partition_df(
                    self.spark, [heartbeat_row], TABLES[feed.table]
                ),
            )

    def close(self) -> None:
        """Close the feeds permanently so that the next run flushes all buffered results.

        Any subsequent rows raise ``FeedClosedError`` when delivered or processed.
        """
        if not folders.exists(self.spark, self._closed_mark()):
            self.heartbeat(_MAX_EVENT_TIME)
            folders.write_text(self.spark, self._closed_mark(), "")

    def _closed_mark(self) -> str:
        return f"{self.output_dir}/closed"

    def _clocked_feeds(self) -> list[Feed]:
        return [feed for feed in self.feeds if self.clock(feed) is not None]

    def _open(self, feed: Feed, max_batch_bytes: int) -> DataFrame:
        folders.make_folder(self.spark, self.inbox(feed))
        options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
        reader = self.spark.readStream.schema(TABLES[feed.table]).options(**options)
        return reader.parquet(self.inbox(feed))

    def _with_arrivals(self, output: DataFrame, streams: list[DataFrame]) -> DataFrame:
        """Union raw input into the output to bypass stateful operators that silently drop late rows."""
        plan = output.select(struct("*").alias("output"))
        for feed, stream in zip(self.feeds, streams):
            raw_rows = stream.where(isnotnull(feed.key)).select(
                struct("*").alias(feed.table)
            )
            plan = plan.unionByName(raw_rows, allowMissingColumns=True)
        return plan

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with folders.temporary_work(self.spark):
            rows = self._staged(batch) if self.is_stateful else batch
            if self._clocked_feeds():
                self._keep_overdue(rows, batch_id)
                rows = rows.where(isnotnull("output")).select("output.*")
            if not rows.isEmpty():
                self.write_batch(rows, batch_id)

    def _keep_overdue(self, batch: DataFrame, batch_id: int) -> None:
        """Save late rows, using the previous batch's checkpointed watermark as Spark does."""
        watermark_ms = 0
        if batch_id:
            offset_log_path = f"{self.output_dir}/checkpoint/offsets/{batch_id - 1}"
            _, metadata, *_ = folders.read_text(
                self.spark, offset_log_path
            ).splitlines()
            watermark_ms = json.loads(metadata)["batchWatermarkMs"]
        for feed in self._clocked_feeds():
            raw_rows = batch.where(isnotnull(feed.table)).select(f"{feed.table}.*")
            late_rows = raw_rows.where(
                unix_micros(self.clock(feed)) <= watermark_ms * 1000
            )
            if not late_rows.isEmpty():
                self.overdue(feed).append(late_rows, batch_id)
                if watermark_ms > _CLOSED_WATERMARK_MS:
                    raise FeedClosedError(
                        f"{self.inbox(feed)} got rows after it was closed"
                    )

    def _staged(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch so that state is updated exactly once across multiple actions.

        It is read back in the job's own session because stateful queries disable AQE.
        """
        staging_dir = folders.new_work_folder(self.spark, "micro-batch")
        batch.write.parquet(staging_dir)
        return self.spark.read.schema(batch.schema.toDDL()).parquet(staging_dir)
