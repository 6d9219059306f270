"""Tables bootstrapped from the payment history and updated incrementally from incoming batches.

Batch 0 is the history. New batch numbers must increase, and replaying a batch is a no-op.
The jobs assign batch numbers: new input gets the next one, and previously seen input is a replay.
"""

from abc import ABC, abstractmethod
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, isnotnull, struct, when

from txrisk.functions.values import flag, zero_if_null
from txrisk.history import PaymentHistory
from txrisk.incremental import BatchLog, UpsertTable
from txrisk.operators import features
from txrisk.operators.deliveries import deduplicate_new_rows
from txrisk.operators.features import (
    LONGEST_WINDOW,
    MERCHANT_COUNT_1H,
    USER_COUNT_1H,
    USER_MEAN_24H,
)
from txrisk.operators.payments import (
    VERDICT_COLUMNS,
    clean_payments,
    filter_timestamped,
    winning_verdicts,
)
from txrisk.operators.profiles import aggregate_merchant_totals, profile_columns
from txrisk.operators.reach import Reach
from txrisk.operators.skew import broadcast_guard, join_lookup
from txrisk.operators.trailing import (
    TrailingWindow,
    prune_to_window_range,
    with_trailing_windows,
)
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import materialize, read_payments, get_table_paths

_ID = "transaction_id"
_PAYMENT_COLUMNS = (_ID, *features.WINDOW_INPUTS)
_USER_COUNT_24H = TrailingWindow("tx_count_user_24h", "user_id", USER_MEAN_24H.seconds)


class IncrementalTable(ABC):
    """Base class for a table with one row per ``key``, stored with a log of ingested payments."""

    key: ClassVar[str]
    sort_by: ClassVar[tuple[str, ...]] = ()

    def __init__(self, history: DataFrame, path: str):
        spark = history.sparkSession
        self.history = PaymentHistory(history, f"{path}/history")
        self.table = UpsertTable(
            spark, f"{path}/table", [self.key], sort_by=self.sort_by
        )
        self.added = BatchLog(spark, f"{path}/added_payments")

    @abstractmethod
    def initial_rows(self) -> DataFrame:
        """Compute the table's initial rows from the payment history."""

    def take_in(self, incoming: DataFrame, batch_no: int) -> DataFrame:
        """Initialize the table if needed, then log and return the new, deduplicated payments."""
        logged_batches = list(self.added.newest_first())
        last_batch_no = max(logged_batches, default=0)
        if batch_no <= last_batch_no and batch_no not in logged_batches:
            raise ValueError(f"a new batch needs a number above {last_batch_no}")
        if batch_no > last_batch_no > 0 and not self.table.has(last_batch_no):
            raise ValueError(
                f"batch {last_batch_no} was stopped midway and has to be run again first"
            )
        if not self.table.has(0):
            self.table.upsert(self.initial_rows(), 0)

        id_filter = Reach.of(incoming, _ID)
        existing_ids = self.history.with_ids(id_filter).select(_ID)
        if prior_batches := [n for n in logged_batches if n < batch_no]:
            existing_ids = existing_ids.union(
                self.added.read(prior_batches).where(id_filter.holds(_ID)).select(_ID)
            )
        cleaned = clean_payments(incoming).select(*_PAYMENT_COLUMNS)
        self.added.append(deduplicate_new_rows(cleaned, existing_ids, _ID), batch_no)
        return self.added.read([batch_no])


class MerchantProfileTable(IncrementalTable):
    """The merchant profile, stored as totals so that it can be corrected without a rebuild."""

    key = "merchant_id"

    def __init__(self, history: DataFrame, path: str):
        super().__init__(history, path)
        self.verdicts = BatchLog(history.sparkSession, f"{path}/verdicts")

    def initial_rows(self) -> DataFrame:
        totals = aggregate_merchant_totals(
            self.history.cleaned.where(isnotnull(self.key))
        )
        return totals.withColumn("initial_count", col("row_count"))

    def refresh(self, incoming: DataFrame, updates: DataFrame, batch_no: int) -> None:
        """Add new payments to the totals and apply label corrections from newer verdicts."""
        new_payments = self.take_in(incoming, batch_no)
        self.verdicts.append(winning_verdicts(updates), batch_no)
        affected_ids = new_payments.select(_ID).union(
            self.verdicts.read([batch_no]).select(_ID)
        )
        id_filter = Reach.of(affected_ids, _ID)
        apply_broadcast_guard = broadcast_guard(affected_ids)

        verdict = struct(*VERDICT_COLUMNS)
        is_prior_batch = col("batch_no") < batch_no
        labels = (
            self.verdicts.read(numbered=True)
            .where(id_filter.holds(_ID))
            .join(apply_broadcast_guard(affected_ids), _ID, "left_semi")
            .groupBy(_ID)
            .agg(
                F.max(verdict)["is_fraud"].alias("verdict"),
                F.max(when(is_prior_batch, verdict))["is_fraud"].alias(
                    "previous_verdict"
                ),
            )
        )
        labels = materialize(labels, "touched-labels")
        labels = labels.transform(broadcast_guard(labels))
        labelled = new_payments.join(labels, _ID, "left").withColumnRenamed(
            "verdict", "is_fraud"
        )

        previously_added = self.added.read(numbered=True).where(
            is_prior_batch & id_filter.holds(_ID)
        )
        existing_payments = self.history.with_ids(id_filter).unionByName(
            previously_added, allowMissingColumns=True
        )
        previous_label = coalesce("previous_verdict", "is_fraud")
        corrections = (
            existing_payments.join(
                labels.where("verdict IS DISTINCT FROM previous_verdict"), _ID
            )
            .groupBy(self.key)
            .agg(
                count_if(previous_label.isNull()).alias("label_count"),
                F.sum(col("verdict") - zero_if_null(previous_label)).alias("label_sum"),
            )
        )
        increments = aggregate_merchant_totals(labelled).unionByName(
            corrections, allowMissingColumns=True
        )
        increments = materialize(
            increments.where(isnotnull(self.key)), "profile-increments"
        )
        self.table.accumulate(increments, batch_no)

    def profile(self, before: int | None = None) -> DataFrame:
        """Return the current profile, or its state before the given batch.

        ``is_new`` flags merchants that are not in the initial history.
        """
        is_new = flag(col("initial_count").isNull())
        return self.table.read(before).select(
            self.key, *profile_columns(), is_new.alias("is_new")
        )


class WindowTable(IncrementalTable):
    """Window features for historical payments, recomputed as late payments arrive."""

    key = _ID
    sort_by = ("event_time", _ID)

    # For change detection, maps each window to a count that increases when a payment enters it.
    _WITNESSES: ClassVar[dict[TrailingWindow, TrailingWindow]] = {
        USER_COUNT_1H: _USER_COUNT_24H,
        USER_MEAN_24H: _USER_COUNT_24H,
        _USER_COUNT_24H: _USER_COUNT_24H,
        MERCHANT_COUNT_1H: MERCHANT_COUNT_1H,
    }

    def initial_rows(self) -> DataFrame:
        payments = self.history.cleaned.select(*_PAYMENT_COLUMNS)
        return with_trailing_windows(payments, list(self._WITNESSES))

    def repair(self, incoming: DataFrame, batch_no: int) -> None:
        """Recompute and upsert the rows whose windows contain a new payment.

        Only rows close in time to a new payment are recomputed. A window truncated by this pruning
        contains no new payment, so its change-detection count cannot have increased and its stored
        value is kept.
        """
        windows = list(self._WITNESSES)
        late_payments = self.take_in(incoming, batch_no)
        time_filter = Reach.of(late_payments, "event_time").widened(
            LONGEST_WINDOW, LONGEST_WINDOW
        )
        stored = self.table.read(before=batch_no).where(time_filter.holds("event_time"))
        candidates = prune_to_window_range(
            stored, late_payments, windows, also_after=True
        ).select(
            *_PAYMENT_COLUMNS,
            struct(*(window.name for window in windows)).alias("stored"),
        )
        candidates = materialize(candidates, "repair-candidates")
        stale_conditions = {
            window.name: col(count_window.name) > col("stored")[count_window.name]
            for window, count_window in self._WITNESSES.items()
        }
        merged_values = {
            name: when(is_stale, col(name)).otherwise(col("stored")[name])
            for name, is_stale in stale_conditions.items()
        }
        added_payments = self.added.read().where(time_filter.holds("event_time"))
        recomputed = with_trailing_windows(candidates, windows, added_payments)
        repaired = recomputed.where(reduce(or_, stale_conditions.values())).withColumns(
            merged_values
        )
        self.table.upsert(repaired.drop("stored"), batch_no)

    def repairs(self, batch_no: int) -> DataFrame:
        """Return the rows repaired by a batch, with their old and new window values."""
        old_columns = [
            col(name).alias(f"old_{name}") for name in features.WINDOW_COLUMNS
        ]
        repaired = self.table.changed_in(batch_no).select(_ID, *features.WINDOW_COLUMNS)
        return (
            self.table.read(before=batch_no)
            .select(_ID, *old_columns)
            .join(repaired, _ID)
        )


class UserSnapshotTable(IncrementalTable):
    """One row per user, with window features as of the user's latest payment."""

    key = "user_id"

    def initial_rows(self) -> DataFrame:
        payments = filter_timestamped(self.history.cleaned, self.key)
        return self._snapshot(self._totalled(self._activity(payments)), payments)

    def refresh(self, incoming: DataFrame, batch_no: int) -> None:
        """Upsert the snapshot rows of users with new payments."""
        new_activity = self._activity(
            filter_timestamped(self.take_in(incoming, batch_no), self.key)
        )
        stored = self.table.read(before=batch_no).select(*new_activity.columns)
        prior_activity = stored.join(
            new_activity.select(self.key).distinct(), self.key, "left_semi"
        )
        user_totals = materialize(
            self._totalled(prior_activity.union(new_activity)), "touched-users"
        )
        time_filter = Reach.of(user_totals, "last_event_time").widened(LONGEST_WINDOW)
        added_payments = self.added.read().where(time_filter.holds("event_time"))
        payments = self.history.at_times(time_filter).unionByName(added_payments)
        self.table.upsert(self._snapshot(user_totals, payments), batch_no)

    def _activity(self, payments: DataFrame) -> DataFrame:
        return payments.selectExpr(
            self.key, "event_time AS last_event_time", "1 AS payment_count"
        )

    def _totalled(self, activity: DataFrame) -> DataFrame:
        return activity.groupBy(self.key).agg(
            F.max("last_event_time").alias("last_event_time"),
            F.sum("payment_count").alias("total"),
        )

    def _snapshot(self, user_totals: DataFrame, payments: DataFrame) -> DataFrame:
        """Aggregate payments into window features as of each user's latest event time."""
        age = col("last_event_time") - col("event_time")
        return (
            join_lookup(payments, user_totals, [self.key], "inner")
            .where(age <= USER_MEAN_24H.seconds)
            .groupBy(self.key, "last_event_time")
            .agg(
                F.max(when(age == 0, col(_ID))).alias("last_transaction_id"),
                F.max("total").alias("payment_count"),
                count_if(age <= USER_COUNT_1H.seconds).alias(USER_COUNT_1H.name),
                avg("amount").alias(USER_MEAN_24H.name),
            )
        )


@cleans_up
def run_profile_refresh(
    spark: SparkSession,
    history_path: str,
    incoming_path: str,
    updates_path: str,
    output_path: str,
) -> DataFrame:
    """Update the stored merchant profile with one batch of incoming payments and verdicts."""
    profile = MerchantProfileTable(read_payments(spark, history_path), output_path)
    inputs = read_payments(spark, incoming_path), spark.read.parquet(updates_path)
    profile.refresh(*inputs, profile.table.batch_for(*inputs))
    return profile.profile()


@cleans_up
def run_window_repair(
    spark: SparkSession, history_path: str, incoming_path: str, output_path: str
) -> DataFrame:
    """Repair window features made stale by a batch of incoming payments and return the changes."""
    window_table = WindowTable(read_payments(spark, history_path), output_path)
    incoming = read_payments(spark, incoming_path)
    batch_no = window_table.table.batch_for(incoming)
    window_table.repair(incoming, batch_no)
    return window_table.repairs(batch_no)


@cleans_up
def run_snapshot_refresh(
    spark: SparkSession, history_path: str, incoming_path: str, output_path: str
) -> DataFrame:
    """Update the stored user snapshot with one batch of incoming payments."""
    snapshot = UserSnapshotTable(read_payments(spark, history_path), output_path)
    incoming = read_payments(spark, incoming_path)
    snapshot.refresh(incoming, snapshot.table.batch_for(incoming))
    return snapshot.table.read()


def refresh_merchant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new payments and labels to the merchant profile; the result matches a full rebuild."""
    input_paths = get_table_paths(
        data_dir, "payments", "incoming_payments", "label_updates"
    )
    return run_profile_refresh(
        spark, *input_paths, new_work_folder(spark, "refreshed-profile")
    )


def repair_windows_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new window values of each stored payment affected by late arrivals."""
    input_paths = get_table_paths(data_dir, "payments", "incoming_payments")
    return run_window_repair(
        spark, *input_paths, new_work_folder(spark, "window-features")
    )


def user_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest features, which callers can use to populate scoring requests."""
    input_paths = get_table_paths(data_dir, "payments", "incoming_payments")
    return run_snapshot_refresh(
        spark, *input_paths, new_work_folder(spark, "user-snapshot")
    )
