"""Synthetic payments and rule-based labels, for load tests and for training without real labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators import labelling
from txrisk.operators.synthetic import long_tailed_payments, uniform_payments
from txrisk.sources.csv_files import read_written_drop, write_drop
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import overwrite_table, read_table

DEFAULT_ANCHOR = datetime(2025, 3, 31)
DEFAULT_DROP_START = datetime(2024, 1, 1)


def run_synthesis(
    spark: SparkSession,
    row_count: int,
    output_path: str,
    seed: int = DEFAULT_SEED,
    anchor: datetime = DEFAULT_ANCHOR,
) -> DataFrame:
    """Write a Parquet table of rule-labelled payments for the 30 days ending at ``anchor`` (UTC)."""
    return overwrite_table(
        uniform_payments(spark, row_count, anchor, seed), output_path
    )


def run_drop_synthesis(
    spark: SparkSession,
    row_count: int,
    output_path: str,
    seed: int = DEFAULT_SEED,
    start: datetime = DEFAULT_DROP_START,
) -> DataFrame:
    """Write a CSV file drop of payments with string keys and long-tailed amounts, and read it back."""
    write_drop(long_tailed_payments(spark, row_count, start, seed), output_path)
    return read_written_drop(spark, output_path, key_type="string")


def synthesize_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a rule-labelled synthetic table with the same row count as the payment history."""
    row_count = read_table(spark, data_dir, "payments").count()
    return run_synthesis(spark, row_count, new_work_folder(spark, "synthetic-payments"))


def label_by_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each payment using the ordered fraud rules, ignoring its ground-truth label."""
    payments = read_table(spark, data_dir, "payments")
    return labelling.with_rule_label(payments, labelling.fraud_rules()).select(
        "transaction_id", "rules_matched", "fraud_chance", "fired_rule", "rule_label"
    )


def label_by_additive_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's fraud probability (base risk plus rule increments) and sample a label."""
    payments = read_table(spark, data_dir, "payments")
    return labelling.with_risk_label(payments, labelling.risk_increments()).select(
        "transaction_id", "fraud_chance", "risk_label"
    )
