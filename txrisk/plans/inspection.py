"""Table profiling: schema, sample rows and per-column statistics."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructField

from txrisk.functions.values import quoted
from txrisk.plans.features import run_feature_build
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import (
    preview_table,
    create_single_partition_df,
    get_table_path,
)


def run_table_description(spark: SparkSession, input_path: str) -> DataFrame:
    """Print a Parquet table's schema and five rows, and return summary statistics per column.

    Distinct counts are exact, and are skipped for float, double and decimal columns.
    """
    table = spark.read.parquet(input_path)
    preview_table(table, input_path)
    fields = list(enumerate(table.schema))
    stats = table.agg(
        array(*(_column_stats(*field) for field in fields)).alias("columns")
    )

    countable_indices = [
        i for i, field in fields if not isinstance(field.dataType, FractionalType)
    ]
    empty_df = create_single_partition_df(
        spark, [], "column_no int, distinct_count bigint"
    )
    distinct_counts = reduce(
        DataFrame.union,
        (_count_distinct_values(table, *fields[i]) for i in countable_indices),
        empty_df,
    )
    return (
        stats.select(inline("columns"))
        .join(distinct_counts, "column_no", "left")
        .select(
            "column_name",
            "column_no",
            "data_type",
            "row_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            "mean_value",
        )
    )


def describe_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table and return summary statistics per column."""
    path = new_work_folder(spark, "features")
    run_feature_build(spark, get_table_path(data_dir, "payments"), path)
    return run_table_description(spark, path)


def _count_distinct_values(
    table: DataFrame, column_no: int, field: StructField
) -> DataFrame:
    """Count a column's distinct values in a separate scan, so tasks hold only that column."""
    column = col(quoted(field.name))
    value = (
        column if isinstance(field.dataType, IntegralType) else column.cast("string")
    )
    return table.agg(lit(column_no), count_distinct(value))


def _column_stats(column_no: int, field: StructField) -> Column:
    column = col(quoted(field.name))
    numeric_value = (
        column if isinstance(field.dataType, NumericType) else lit(None)
    ).cast("double")
    return struct(
        lit(field.name).alias("column_name"),
        lit(column_no).alias("column_no"),
        lit(field.dataType.simpleString()).alias("data_type"),
        count("*").alias("row_count"),
        (count("*") - count(column)).alias("null_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        avg(numeric_value).alias("mean_value"),
    )
