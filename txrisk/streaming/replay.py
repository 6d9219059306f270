"""Helpers for replaying stored tables through streaming jobs, e.g. for backfills or testing."""

import math

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.times import epoch_seconds
from txrisk.operators.deliveries import split_into_batches
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import read_table
from txrisk.streaming.jobs import Feed, StreamJob

NUM_REPLAY_BATCHES = 3

_MIN_ROWS_PER_STATE_PARTITION = 25_000
_MAX_ROWS_PER_STATE_PARTITION = 2_000_000


def create_job(spark: SparkSession, job_type: type[StreamJob], **options) -> StreamJob:
    """Create a job with its inbox and output in a new working directory."""
    work_dir = new_work_folder(spark, job_type.__name__)
    return job_type(spark, f"{work_dir}/inbox", f"{work_dir}/output", **options)


def split_feed_into_batches(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> list[DataFrame]:
    """Split a feed's stored table into batches in arrival order, keeping every row unchanged."""
    source_df = read_table(spark, data_dir, feed.table)
    arrival_time = epoch_seconds(
        feed.arrival_column, source_df.schema[feed.arrival_column].dataType
    )
    return split_into_batches(source_df, arrival_time, num_batches)


def replay_feeds(
    job: StreamJob, data_dir: str, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the stored tables through a job and return its final result.

    The job stops after each input batch and resumes from its checkpoint for the next one.
    """
    batches_by_feed = {
        feed: split_feed_into_batches(job.spark, data_dir, feed, num_batches)
        for feed in job.feeds
    }
    partition_config = (
        _get_state_partition_config(job, data_dir) if job.is_stateful else {}
    )
    for batch_index in range(num_batches):
        for feed in job.feeds:
            job.deliver(feed, batches_by_feed[feed][batch_index])
        should_flush = job.waits_for_clock and batch_index == num_batches - 1
        if should_flush:
            job.close()
        # Only the final flush needs a no-data micro-batch; until then, new input emits ready rows.
        job.catch_up(
            partition_config
            | {"spark.sql.streaming.noDataMicroBatches.enabled": should_flush}
        )
    return job.result()


def compute_state_partition_count(row_count: int, cores: int) -> int:
    """Return the state partition count: at most one per core, unless that exceeds the row limit.

    Spark never coalesces small state partitions, and each task reports a metric for every
    partition's state stores, so the metrics per batch grow quadratically with this count.
    """
    task_waves = max(1, math.ceil(row_count / cores / _MAX_ROWS_PER_STATE_PARTITION))
    return min(task_waves * cores, 1 + row_count // _MIN_ROWS_PER_STATE_PARTITION)


def _get_state_partition_config(job: StreamJob, data_dir: str) -> dict[str, int]:
    config_key = "spark.sql.shuffle.partitions"
    row_count = sum(
        read_table(job.spark, data_dir, feed.table).count() for feed in job.feeds
    )
    target_partitions = compute_state_partition_count(
        row_count, job.spark.sparkContext.defaultParallelism
    )
    return {config_key: min(int(job.spark.conf.get(config_key)), target_partitions)}
