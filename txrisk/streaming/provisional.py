"""Provisional scoring of live payments on arrival, with rescoring to find changed decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, explode, struct

from txrisk.functions.times import utc_date
from txrisk.functions.values import flag, zero_if_null
from txrisk.history import HistoryWatcher
from txrisk.incremental import DatePartitionedLog, NoBatchError
from txrisk.models.releases import Registry
from txrisk.operators import features
from txrisk.operators.arrivals import with_trailing_on_arrival
from txrisk.operators.deliveries import drop_existing_keys
from txrisk.operators.features import WINDOW_COLUMNS, WINDOW_INPUTS, get_lookback_ranges
from txrisk.operators.payments import clean_payments
from txrisk.operators.reach import Reach
from txrisk.sources.folders import temporary_work
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    create_single_partition_df,
    get_table_path,
)
from txrisk.streaming.jobs import LIVE_PAYMENTS, StreamJob
from txrisk.streaming.replay import create_job, replay_feeds

_ID_COLUMN = "transaction_id"
_PAYMENT_COLUMNS = (
    _ID_COLUMN,
    *WINDOW_INPUTS,
    "country",
    "device_type",
    "arrived_at",
    "tx_date",
)
_PROVISIONAL_COLUMNS = (*WINDOW_COLUMNS, "provisional_probability", "provisional_fraud")
_FINAL_SCHEMA = "final_probability double, final_fraud int, decision_changed int"


class ProvisionalScoring(StreamJob):
    """Scores each new payment in the micro-batch it arrives in, based on earlier arrivals.

    The job is stateless and never drops late payments. Its decisions table, partitioned by event
    date, also provides the window context for later payments and is used for deduplication.
    """

    feeds = (LIVE_PAYMENTS,)
    is_stateful = False
    result_schema = """
        transaction_id bigint, tx_count_user_1h bigint, avg_amount_user_24h double,
        tx_count_merchant_1h bigint, provisional_probability double, provisional_fraud int
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        output_dir: str,
        history_path: str,
        model_path: str,
    ):
        super().__init__(spark, inbox_dir, output_dir)
        self.history = HistoryWatcher(spark, history_path, f"{output_dir}/history")
        self.registry = Registry(spark, model_path)
        self.decisions = DatePartitionedLog(spark, f"{output_dir}/decisions", "tx_date")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Payments with no event time only share windows with each other, so any fixed date works.
        tx_date = utc_date(zero_if_null("event_time"))
        return (
            clean_payments(stream_df)
            .withColumn("tx_date", tx_date)
            .select(*_PAYMENT_COLUMNS)
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self.history.current()
        existing_df = history.with_ids(Reach.of(batch_df, _ID_COLUMN))
        new_df = drop_existing_keys(
            self.decisions.unseen(batch_df, _ID_COLUMN, batch_id),
            existing_df,
            _ID_COLUMN,
            batch_df,
        )
        new_df = materialize(new_df, "new-payments")

        lookback_ranges = get_lookback_ranges(new_df)
        context_df = history.at_times(lookback_ranges)
        if (scored_df := self._decided_near(new_df)) is not None:
            scored_df = scored_df.where(lookback_ranges.holds("event_time")).select(
                *context_df.columns
            )
            context_df = context_df.union(
                drop_existing_keys(scored_df, context_df, _ID_COLUMN)
            )
        windowed_df = with_trailing_on_arrival(
            new_df, features.FEATURE_WINDOWS, context_df
        )
        features_df = features.with_profile_features(windowed_df, history.profile)
        scored_df = self._decide(features_df, "provisional").select(
            *_PAYMENT_COLUMNS, *_PROVISIONAL_COLUMNS
        )
        self.decisions.append(scored_df, batch_id)

    def read_output(self) -> DataFrame:
        return self.decisions.read()

    def review(self) -> DataFrame:
        """Rescore with all data received so far and overwrite ``reviewed`` and ``overturned``."""
        with temporary_work(self.spark):
            reviewed_df = overwrite_table(
                self._with_final_decisions(), f"{self.output_dir}/reviewed"
            )
        overwrite_table(
            reviewed_df.where("decision_changed = 1"), f"{self.output_dir}/overturned"
        )
        return reviewed_df

    def _with_final_decisions(self) -> DataFrame:
        try:
            provisional_df = self.decisions.read().select(
                *_PAYMENT_COLUMNS, struct(*_PROVISIONAL_COLUMNS).alias("first")
            )
        except NoBatchError:
            return create_single_partition_df(
                self.spark, [], f"{self.result_schema}, {_FINAL_SCHEMA}"
            )
        history = self.history.current()
        context_df = history.at_times(get_lookback_ranges(provisional_df)).join(
            provisional_df, _ID_COLUMN, "left_anti"
        )
        final_df = self._decide(
            features.with_features(provisional_df, history.profile, context_df), "final"
        )
        comparison_df = final_df.select(
            _ID_COLUMN, "first.*", "final_probability", "final_fraud"
        )
        decision_changed = flag(col("final_fraud") != col("provisional_fraud"))
        return comparison_df.withColumn("decision_changed", decision_changed)

    def _decide(self, features_df: DataFrame, stage: str) -> DataFrame:
        renames = {
            "fraud_probability": f"{stage}_probability",
            "predicted_fraud": f"{stage}_fraud",
        }
        return self.registry.newest().decide(features_df).withColumnsRenamed(renames)

    def _decided_near(self, payments_df: DataFrame) -> DataFrame | None:
        """Read decisions for each payment's date and the day before; None if nothing is stored."""
        dates = explode(array("tx_date", date_sub("tx_date", 1))).alias("tx_date")
        try:
            return self.decisions.read(on_dates_of=payments_df.select(dates))
        except NoBatchError:
            return None


def run_decision_review(
    spark: SparkSession, output_dir: str, history_path: str, model_path: str
) -> DataFrame:
    """Rescore a ``ProvisionalScoring``'s output and flag decisions changed by later arrivals."""
    return ProvisionalScoring(spark, "", output_dir, history_path, model_path).review()


def stream_provisional_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live payment's provisional decision and its final one based on the full feed."""
    job = create_job(
        spark,
        ProvisionalScoring,
        history_path=get_table_path(data_dir, "payments"),
        model_path=get_table_path(data_dir, "saved_models"),
    )
    replay_feeds(job, data_dir)
    return job.review()
