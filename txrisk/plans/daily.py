"""Daily pipeline: refresh the merchant profile, load the deployed model and score new payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from txrisk.concurrency import map_concurrently
from txrisk.models.releases import Registry, Release
from txrisk.operators.features import get_lookback_ranges, with_features
from txrisk.operators.skew import broadcast_guard
from txrisk.plans.maintenance import MerchantProfileTable
from txrisk.sources.folders import cleans_up, new_work_folder, partition_values
from txrisk.sources.tables import (
    is_stage_complete,
    mark_finished,
    materialize,
    overwrite_table,
    read_table,
    create_single_partition_df,
)

# Each day in progress holds its own broadcast tables, such as that day's merchant profile.
MAX_CONCURRENT_DAYS = 2

_ID = "transaction_id"
_DECISIONS_SCHEMA = """
    transaction_id bigint, run_date date, tx_count_user_1h bigint, tx_count_merchant_1h bigint,
    tx_count_merchant bigint, merchant_fraud_rate double, model_id bigint,
    fraud_probability double, predicted_fraud int
"""


class DailyScoringPipeline:
    """Scores each day's incoming payments with the profile and model as of the start of that day.

    Each day is one batch of the profile table, numbered by its date ordinal. Its payments and label
    updates must be complete on the first run; late-arriving data does not change its decisions.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_path: str):
        self.spark = spark
        self.incoming = _with_day(
            read_table(spark, data_dir, "incoming_payments"), "arrived_at"
        )
        self.updates = _with_day(
            read_table(spark, data_dir, "label_updates"), "reported_at"
        )
        self.deployments = read_table(spark, data_dir, "model_deployments")
        self.registry = Registry.in_data_dir(spark, data_dir)
        history = read_table(spark, data_dir, "payments")
        self.merchants = MerchantProfileTable(history, f"{work_path}/merchant_profile")
        self.path = f"{work_path}/decisions"

    def arrival_dates(self) -> list[date]:
        """Return the distinct payment arrival dates in ascending order."""
        return sorted(
            day for (day,) in self.incoming.select("day").distinct().collect()
        )

    def refresh(self, run_date: date, previous_date: date | None) -> None:
        """Apply label updates from the gap since ``previous_date``, then ingest ``run_date``."""
        gap_updates = self.updates.where(col("day") < run_date)
        if previous_date:
            gap_updates = gap_updates.where(col("day") > previous_date)
        previous_batch_no = run_date.toordinal() - 1
        if not self.merchants.table.has(run_date.toordinal()):
            if not self.merchants.table.has(previous_batch_no):
                self.merchants.refresh(
                    self.incoming.where(lit(False)), gap_updates, previous_batch_no
                )
            daily_inputs = (
                df.where(col("day") == run_date) for df in (self.incoming, self.updates)
            )
            self.merchants.refresh(*daily_inputs, run_date.toordinal())

    def deployed_release(self, run_date: date) -> Release:
        """Return the saved release most recently deployed as of the start of ``run_date``.

        Ties go to the highest deployment ID. Falls back to the oldest release if none was deployed.
        """
        model_ids = self.registry.table().select("model_id")
        is_deployed = col("deployed_at") <= lit(run_date).cast("timestamp_ntz")
        ranked = model_ids.join(
            self.deployments.where(is_deployed), "model_id", "left"
        ).orderBy(desc_nulls_last("deployed_at"), desc("deployment_id"), "model_id")
        return self.registry.release(ranked.first()["model_id"])

    def is_decided(self, run_date: date) -> bool:
        """Return whether the decisions for ``run_date`` are fully written."""
        return is_stage_complete(self.spark, self._folder(run_date))

    def decide(self, run_date: date) -> None:
        """Score an already ingested date and write or overwrite its decisions partition."""
        batch_no = run_date.toordinal()
        release = self.deployed_release(run_date)
        arrivals = self.incoming.where(col("day") == run_date).select(
            _ID, "country", "device_type"
        )
        guard_broadcast = broadcast_guard(arrivals)
        payments = self.merchants.added.read([batch_no]).join(
            guard_broadcast(arrivals.distinct()), _ID
        )
        payments = materialize(payments, "daily-payments")

        lookback_ranges = get_lookback_ranges(payments)
        is_context = (col("batch_no") < batch_no) & lookback_ranges.holds("event_time")
        prior_payments = (
            self.merchants.added.read(numbered=True).where(is_context).drop("batch_no")
        )
        context = self.merchants.history.at_times(lookback_ranges).unionByName(
            prior_payments
        )
        scored = release.decide(
            with_features(payments, self.merchants.profile(batch_no), context)
        )
        scored = scored.withColumn("model_id", lit(release.model_id).cast("long"))
        output_cols = self._no_decisions().drop("run_date").columns
        written = overwrite_table(scored.select(output_cols), self._folder(run_date))
        mark_finished(self.spark, self._folder(run_date), written.schema)

    def decisions(self) -> DataFrame:
        """Read the decisions from all completed partitions."""
        empty_df = self._no_decisions()
        completed_dates = filter(
            self.is_decided, partition_values(self.spark, self.path, "run_date")
        )
        paths = list(map(self._folder, completed_dates))
        reader = self.spark.read.schema(_DECISIONS_SCHEMA).option("basePath", self.path)
        return reader.parquet(*paths).select(empty_df.columns) if paths else empty_df

    def _no_decisions(self) -> DataFrame:
        return create_single_partition_df(self.spark, [], _DECISIONS_SCHEMA)

    def _folder(self, run_date: date | str) -> str:
        return f"{self.path}/run_date={run_date}"


@cleans_up
def run_daily_cycle(
    spark: SparkSession,
    data_dir: str,
    work_path: str,
    first_date: date = date.min,
    last_date: date = date.max,
    rerun: bool = False,
) -> DataFrame:
    """Score incoming payments for the unscored dates in a range, or all of them with ``rerun``."""
    pipeline = DailyScoringPipeline(spark, data_dir, work_path)
    dates = [day for day in pipeline.arrival_dates() if day <= last_date]
    for previous_date, run_date in zip([None, *dates], dates):
        pipeline.refresh(run_date, previous_date)
    pending_dates = [
        day
        for day in dates
        if day >= first_date and (rerun or not pipeline.is_decided(day))
    ]
    map_concurrently(spark, pipeline.decide, pending_dates, MAX_CONCURRENT_DAYS)
    return pipeline.decisions()


def daily_refresh_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new payment with the merchant profile and model as of its arrival date."""
    return run_daily_cycle(spark, data_dir, new_work_folder(spark, "daily-cycle"))


def _with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("day", col(timestamp_col).cast("date"))
