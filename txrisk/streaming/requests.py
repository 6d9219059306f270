"""Streaming jobs that score incoming requests and track service metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide

from txrisk.functions.times import (
    HOUR,
    time_bucket,
    fractional_epoch_seconds,
    epoch_to_timestamp_ntz,
)
from txrisk.incremental import BatchLog, DatePartitionedLog, UpsertTable
from txrisk.models.releases import Registry
from txrisk.operators.requests import check_requests
from txrisk.plans.requests import score_checked_requests, get_rejected_requests
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import get_table_path
from txrisk.streaming.jobs import SCORING_REQUESTS, StreamJob
from txrisk.streaming.replay import create_job, replay_feeds, split_feed_into_batches


class RequestScoring(StreamJob):
    """Scores each request once in lenient mode, using the latest model release for each batch.

    A newly published release is picked up without a restart. Rejected requests get a response
    without a score and are quarantined. Requests are deduplicated against the responses in their
    date partition, so the job is stateless and detects duplicates no matter how late they arrive.
    """

    feeds = (SCORING_REQUESTS,)
    is_stateful = False
    result_schema = """
        request_id bigint, verdict string, fraud_probability double, predicted_fraud int,
        model_id bigint, received_at timestamp_ntz
    """

    def __init__(
        self, spark: SparkSession, inbox_dir: str, output_dir: str, model_path: str
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.registry = Registry(spark, model_path)
        self.responses = DatePartitionedLog(
            spark, f"{output_dir}/responses", "request_date"
        )
        self.quarantine = BatchLog(spark, f"{output_dir}/quarantine")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("request_date", col("received_at").cast("date"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        release = self.registry.newest()
        new_df = self.responses.unseen(batch_df, "request_id", batch_id)
        responses_df = score_checked_requests(
            release, check_requests(new_df), lenient=True
        )
        self.quarantine.append(get_rejected_requests(responses_df), batch_id)
        model_id = lit(release.model_id).cast("long")
        self.responses.append(
            responses_df.drop("payload").withColumn("model_id", model_id), batch_id
        )

    def read_output(self) -> DataFrame:
        return self.responses.read()


class MonitoredScoring(RequestScoring):
    """Scores requests and aggregates each batch's responses into hourly metrics per caller."""

    result_schema = """
        hour_start timestamp_ntz, caller string, request_count bigint, rejected_count bigint,
        flagged_count bigint, mean_probability double
    """

    def __init__(
        self, spark: SparkSession, inbox_dir: str, output_dir: str, model_path: str
    ):
        super().__init__(spark, inbox_dir, output_dir, model_path)
        self.hourly = UpsertTable(
            spark, f"{output_dir}/hourly", ["hour_start", "caller"]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        hour_start = epoch_to_timestamp_ntz(
            time_bucket(fractional_epoch_seconds("received_at"), HOUR) * HOUR
        )
        responses_df = self.responses.read_batch(batch_id, on_dates_of=batch_df)
        increments_df = responses_df.groupBy(
            hour_start.alias("hour_start"), "caller"
        ).agg(
            count("*").alias("request_count"),
            count_if(isnull("fraud_probability")).alias("rejected_count"),
            count_if(col("predicted_fraud") == 1).alias("flagged_count"),
            F.sum("fraud_probability").alias("probability_sum"),
        )
        self.hourly.accumulate(increments_df, batch_id)

    def read_output(self) -> DataFrame:
        mean = try_divide(
            "probability_sum", col("request_count") - col("rejected_count")
        )
        return self.hourly.read().withColumn("mean_probability", mean)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per streamed request, even after restarts or duplicate deliveries."""
    job = create_job(
        spark, RequestScoring, model_path=get_table_path(data_dir, "saved_models")
    )
    return replay_feeds(job, data_dir).drop("model_id", "received_at")


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track request, rejection and alert counts and mean score by hour and caller while scoring."""
    job = create_job(
        spark, MonitoredScoring, model_path=get_table_path(data_dir, "saved_models")
    )
    return replay_feeds(job, data_dir)


def stream_model_hot_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests while publishing each saved release in turn, without restarting the query.

    Each response includes the ID of the model that produced it.
    """
    releases = Registry.in_data_dir(spark, data_dir).releases()
    job = create_job(
        spark, RequestScoring, model_path=new_work_folder(spark, "live-registry")
    )
    batches = split_feed_into_batches(spark, data_dir, SCORING_REQUESTS, len(releases))
    query = job.start()
    try:
        for release, batch_df in zip(releases, batches):
            job.registry.publish(release)
            job.deliver(SCORING_REQUESTS, batch_df)
            query.processAllAvailable()
    finally:
        query.stop()
    return job.result()
