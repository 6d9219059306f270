"""CSV ingestion, CSV export and data quality checks for payments."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from txrisk.functions.times import parse_time
from txrisk.functions.values import finite_or_null, flag
from txrisk.operators import csv_records
from txrisk.schemas import KNOWN_COUNTRIES, KNOWN_DEVICES
from txrisk.sources import csv_files
from txrisk.sources.folders import cleans_up, new_work_folder
from txrisk.sources.tables import (
    materialize,
    overwrite_table,
    preview_table,
    read_payments,
    read_table,
    get_table_path,
)


@cleans_up
def run_csv_ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    input_format: str = "csv",
) -> DataFrame:
    """Ingest CSV files into a typed Parquet table, quarantining malformed lines with a reason."""
    lines = csv_files.read_drop_lines(spark, input_path, input_format)
    parsed = materialize(csv_records.parse_lines(lines), "checked-lines")
    overwrite_table(csv_records.rejected_lines(parsed), quarantine_path)
    table = overwrite_table(csv_records.accepted_payments(parsed), output_path)
    preview_table(table, f"ingested {input_path} into {output_path}")
    return table


def run_csv_inspection(spark: SparkSession, input_path: str) -> DataFrame:
    """Read CSV files with schema inference, and print the schema and sample rows."""
    df = csv_files.read_csv_with_inferred_schema(spark, input_path)
    preview_table(df, input_path)
    return df


def run_csv_export(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Export Parquet payments as CSV files in the ingestion format, and read the files back."""
    payments = read_payments(spark, input_path)
    csv_files.write_drop(payments, output_path)
    key_type = payments.schema["user_id"].dataType.simpleString()
    return csv_files.read_written_drop(spark, output_path, key_type)


def ingest_csv_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived CSV files into typed payments, keeping duplicate lines and ids."""
    work_dir = new_work_folder(spark, "csv-ingest")
    lines_path = get_table_path(data_dir, "csv_lines")
    return run_csv_ingest(
        spark, lines_path, f"{work_dir}/payments", f"{work_dir}/quarantine", "parquet"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per CSV file to identify files that deviate from the expected schema."""
    lines = csv_files.read_drop_lines(
        spark, get_table_path(data_dir, "csv_lines"), "parquet"
    )
    return csv_records.infer_column_types(lines)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the payment history through a CSV export, preserving all string values."""
    output_path = new_work_folder(spark, "csv-export")
    return run_csv_export(spark, get_table_path(data_dir, "payments"), output_path)


def payment_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quality violations that distort features, for historical and incoming payments."""
    audits = [
        count_quality_violations(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("payments", "incoming_payments")
    ]
    return reduce(DataFrame.unionByName, audits)


def count_quality_violations(payments: DataFrame) -> DataFrame:
    """Count the raw payments that fail each quality check. A payment may fail several checks."""
    violations = {
        "missing_user": col("user_id").isNull(),
        "missing_merchant": col("merchant_id").isNull(),
        "bad_amount": finite_or_null("amount").isNull(),
        "negative_amount": finite_or_null("amount") < 0,
        "bad_time": parse_time("tx_timestamp").isNull(),
        "unknown_country": flag(col("country").isin(*KNOWN_COUNTRIES)) == 0,
        "unknown_device": flag(col("device_type").isin(*KNOWN_DEVICES)) == 0,
    }
    row_checks = payments.agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    # Aggregate separately so that the distinct count shuffles only the id column.
    id_check = payments.agg(
        count("*").alias("row_count"),
        (count("*") - count_distinct("transaction_id")).alias("repeated_id"),
    )
    checks = [
        counts.unpivot("row_count", None, "check_name", "failed_count")
        for counts in (row_checks, id_check)
    ]
    return reduce(DataFrame.unionByName, checks).select(
        "check_name", "row_count", "failed_count"
    )
