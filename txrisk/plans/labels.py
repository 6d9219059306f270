"""Jobs that merge late and corrected fraud verdicts into the history and measure their delay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from txrisk.functions.times import DAY, time_bucket, fractional_epoch_seconds
from txrisk.functions.values import is_fraud, is_labelled
from txrisk.incremental import BatchLog, UpsertTable
from txrisk.operators.deliveries import deduplicate_new_rows, split_into_batches
from txrisk.operators.payments import (
    VERDICT_COLUMNS,
    clean_timestamped_payments,
    winning_verdicts,
)
from txrisk.operators.reach import Reach
from txrisk.operators.skew import join_lookup
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import cached, read_payments, read_table

MERGE_BATCHES = 2


class LabelledHistory:
    """Persisted payment history that tracks the source verdict of each updated label.

    A verdict replaces a label only if it is newer than the stored one, so merges are idempotent
    and independent of how updates are batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, f"{path}/payments", ["transaction_id"])
        self.unmatched = BatchLog(spark, f"{path}/unmatched_updates")

    def create(self, payments: DataFrame) -> None:
        """Write the history as batch 0, unless that batch already exists."""
        provenance = {
            "previous_is_fraud": col("is_fraud"),
            "reported_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("long"),
        }
        self.table.upsert(payments.withColumns(provenance), batch_no=0)

    def merge(self, updates: DataFrame, batch_no: int) -> None:
        """Upsert a batch of label updates, logging those for unknown payments in ``unmatched``."""
        id_filter = Reach.of(updates.dropna(subset="transaction_id"), "transaction_id")
        stored = self.table.read(before=batch_no).where(
            id_filter.holds("transaction_id")
        )
        verdict = struct(*VERDICT_COLUMNS)
        latest_verdicts = winning_verdicts(updates).select(
            "transaction_id", verdict.alias("offered")
        )
        affected_ids = updates.select("transaction_id").distinct()
        with cached(
            stored.join(affected_ids, "transaction_id", "left_semi")
        ) as matched:
            unmatched = join_lookup(updates, matched, ["transaction_id"], "left_anti")
            self.unmatched.append(unmatched.dropDuplicates(["update_id"]), batch_no)
            outdated = matched.join(latest_verdicts, "transaction_id").where(
                col("update_id").isNull() | (col("offered") > verdict)
            )
            relabelled = (
                outdated.drop(*VERDICT_COLUMNS).select("*", "offered.*").drop("offered")
            )
            self.table.upsert(relabelled, batch_no)


@cleans_up
def run_label_merge(
    spark: SparkSession, history_path: str, updates_path: str, output_path: str
) -> DataFrame:
    """Merge a batch of verdicts into the stored history, creating it on first use.

    Replaying an already merged batch is a no-op.
    """
    history = LabelledHistory(spark, output_path)
    updates = spark.read.parquet(updates_path)
    history.create(read_payments(spark, history_path))
    history.merge(updates, history.table.batch_for(updates))
    return history.table.read()


def merge_label_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all verdicts in batches and return each payment's original and final label."""
    history = LabelledHistory(spark, new_work_folder(spark, "labelled-history"))
    history.create(read_table(spark, data_dir, "payments"))
    updates = read_table(spark, data_dir, "label_updates")
    batches = split_into_batches(
        updates, fractional_epoch_seconds("reported_at"), MERGE_BATCHES
    )
    for batch_no, batch in enumerate(batches, start=1):
        history.merge(batch, batch_no)
    merged = history.table.read()
    return merged.select("transaction_id", "previous_is_fraud", "is_fraud", "update_id")


def verdict_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting delay distribution of conclusive verdicts per channel, in whole days.

    ``share_reported`` is the cumulative fraction of a channel's verdicts reported by that day. It
    indicates how long labels need to mature before they can be used for training.
    """
    history = read_table(spark, data_dir, "payments")
    incoming = read_table(spark, data_dir, "incoming_payments")
    payments = history.unionByName(
        deduplicate_new_rows(incoming, history, "transaction_id"),
        allowMissingColumns=True,
    )
    verdicts = read_table(spark, data_dir, "label_updates").where(is_labelled())
    verdicts = verdicts.dropDuplicates(["update_id"])
    payment_times = clean_timestamped_payments(payments).select(
        "transaction_id", "event_time"
    )

    delay = time_bucket(
        fractional_epoch_seconds("reported_at") - col("event_time"), DAY
    ).cast("long")
    window = Window.partitionBy("channel")
    verdict_sum = F.sum("verdict_count")
    share_reported = verdict_sum.over(window.orderBy("delay_days")) / verdict_sum.over(
        window
    )
    return (
        join_lookup(verdicts, payment_times, ["transaction_id"], "inner")
        .groupBy("channel", delay.alias("delay_days"))
        .agg(
            count("*").alias("verdict_count"), count_if(is_fraud()).alias("fraud_count")
        )
        .withColumn("share_reported", share_reported)
    )
