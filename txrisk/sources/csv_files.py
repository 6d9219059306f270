"""Read and write CSV file drops in the payment processors' format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    nullif,
    posexplode,
    rtrim,
    split,
    when,
)

from txrisk.functions.times import parse_time
from txrisk.functions.values import finite_or_null
from txrisk.sources.tables import ensure_min_partitions

# Column names as they appear in the header of a CSV file drop.
DROP_COLUMNS = (
    "transaction_id",
    "user_id",
    "merchant_id",
    "amount",
    "country",
    "device_type",
    "timestamp",
    "is_fraud",
)

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_ROWS_PER_FILE = 250_000

_EXPORT_SCHEMA = """
    transaction_id bigint, user_id {key_type}, merchant_id {key_type}, amount double,
    country string, device_type string, timestamp string, is_fraud int
"""

# Enough decimal places to round-trip any double.
_MAX_DECIMALS = 325

# RFC 4180 quoting, preserving whitespace and line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_drop_lines(
    spark: SparkSession, path: str, input_format: str, numbered: bool = False
) -> DataFrame:
    """Read ``file_name`` and ``raw_line`` from ``csv`` files or a ``parquet`` archive of lines.

    Setting ``numbered`` guarantees the ``line_no`` and ``line_id`` columns, which requires reading
    each CSV file as a single record.
    """
    if input_format == "parquet":
        return ensure_min_partitions(spark.read.parquet(path))
    if input_format != "csv":
        raise ValueError(f"drops cannot be read from {input_format} files")
    file_name = col("_metadata.file_path").alias("file_name")
    if not numbered:
        return spark.read.text(path).select(file_name, col("value").alias("raw_line"))
    lines = posexplode(split("value", r"\r\n?|\n")).alias("line_id", "raw_line")
    files = spark.read.text(path, wholetext=True)
    return files.select(file_name, lines).withColumn("line_no", col("line_id") + 1)


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, taking column names from the header and inferring types from the data."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def write_drop(payments: DataFrame, path: str) -> None:
    """Overwrite ``path`` with payments as CSV, leaving invalid timestamps and amounts empty."""
    cleaned = payments.withColumns(
        {
            "amount": _format_plain_decimal(finite_or_null("amount")),
            "country": nullif("country", lit("")),
            "device_type": nullif("device_type", lit("")),
            "timestamp": parse_time(col("tx_timestamp").cast("string")).cast("string"),
        }
    )
    writer = cleaned.select(*DROP_COLUMNS).write.mode("overwrite")
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(path)


def read_written_drop(
    spark: SparkSession, path: str, key_type: str = "bigint"
) -> DataFrame:
    """Read CSV files written by ``write_drop``, which may contain multiline quoted fields."""
    reader = spark.read.schema(_EXPORT_SCHEMA.format(key_type=key_type)).options(
        **_CSV_OPTIONS
    )
    raw_payments = reader.csv(path, multiLine=True, mode="FAILFAST")
    payments = raw_payments.withColumn("timestamp", parse_time("timestamp"))
    return payments.withColumnRenamed("timestamp", "tx_timestamp")


def _format_plain_decimal(number: Column) -> Column:
    """Format a double at full precision without scientific notation, as the file format requires."""
    default_text = number.cast("string")
    fixed_point_text = format_string(f"%.{_MAX_DECIMALS}f", number)
    trimmed_text = rtrim(rtrim(fixed_point_text, lit("0")), lit("."))
    return when(default_text.contains("E"), trimmed_text).otherwise(default_text)
