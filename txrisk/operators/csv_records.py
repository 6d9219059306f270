"""Parse lines from CSV drops into typed payments. Each line is validated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    when,
)

from txrisk.functions import csv_text
from txrisk.functions.times import parse_time
from txrisk.functions.values import with_optimizer_barrier
from txrisk.sources.csv_files import DROP_COLUMNS

_PARSERS = {
    "transaction_id": csv_text.parse_integer,
    "amount": csv_text.parse_decimal,
    "timestamp": parse_time,
    "is_fraud": csv_text.parse_label,
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into either a typed ``payment`` or a ``reject_reason``.

    Empty lines and header lines are dropped. The transaction id is the only required value, and
    only rejected lines keep their ``raw_line``.
    """
    fields = col("_fields")
    payment = col("payment")
    is_rejected = isnotnull("reject_reason")
    raw_cols = {
        name: nullif(get(fields, i), lit("")) for i, name in enumerate(DROP_COLUMNS)
    }
    typed_cols = raw_cols | {
        name: parse(raw_cols[name]) for name, parse in _PARSERS.items()
    }
    payment_struct = struct(*(value.alias(name) for name, value in typed_cols.items()))

    reason = (
        when(fields.isNull(), "bad_quoting")
        .when(size(fields) != len(DROP_COLUMNS), "wrong_field_count")
        .when(raw_cols["transaction_id"].isNull(), "missing_transaction_id")
    )
    for name in _PARSERS:
        reason = reason.when(
            raw_cols[name].isNotNull() & payment[name].isNull(), f"bad_{name}"
        )
    return (
        _with_split_fields(lines_df)
        .withColumn("payment", with_optimizer_barrier(payment_struct))
        .withColumn("reject_reason", reason)
        .withColumn("raw_line", when(is_rejected, col("raw_line")))
        .withColumn("payment", when(~is_rejected, payment))
        .drop("_fields")
    )


def accepted_payments(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the valid payments from the output of ``parse_lines``, followed by ``keep_cols``."""
    payments_df = parsed_df.where(isnull("reject_reason")).select(
        "payment.*", *keep_cols
    )
    return payments_df.withColumnRenamed("timestamp", "tx_timestamp")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from the output of ``parse_lines``."""
    return parsed_df.where(isnotnull("reject_reason")).drop("payment")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits all values in well-formed lines."""
    types = csv_text.FIELD_TYPES
    narrowest = F.min("type_no")
    widest = F.max("type_no")
    has_common_type = (widest <= types.index("double")) | (narrowest == widest)
    common_type = when(has_common_type, lit(list(types))[widest]).otherwise("string")
    return (
        _with_split_fields(lines_df)
        .where(size("_fields") == len(DROP_COLUMNS))
        .select("file_name", posexplode("_fields").alias("column_no", "field"))
        .withColumn("type_no", csv_text.infer_field_type(col("field")))
        .groupBy("file_name", "column_no")
        .agg(
            lit(list(DROP_COLUMNS))[col("column_no")].alias("column_name"),
            common_type.alias("inferred_type"),
            count("type_no").alias("value_count"),
            count_if(col("type_no").isNull()).alias("null_count"),
        )
        .drop("column_no")
    )


def _with_split_fields(lines_df: DataFrame) -> DataFrame:
    line = col("raw_line")
    records_df = lines_df.where(~line.isin("", ",".join(DROP_COLUMNS)))
    return records_df.withColumn(
        "_fields", with_optimizer_barrier(csv_text.split_fields(line))
    )
