"""Parquet helpers for reading standard tables, writing results and truncating lineage."""

import json
import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from txrisk.functions.values import literal, quoted
from txrisk.schemas import FEATURES, COLUMN_ALIASES, TABLES
from txrisk.sources import folders

PREVIEW_ROWS = 5
ROWS_PER_SORT = 400_000

_SCHEMA_FILE = "_schema.json"
_COMPLETION_MARKER_FILE = "_finished"

logger = logging.getLogger(__name__)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def get_table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of the given standard tables under ``data_dir``."""
    return [get_table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(data_dir, name))


def resolve_column_name(rows: DataFrame, standard_name: str) -> str:
    """Return the name a payment table uses for a column in ``COLUMN_ALIASES``."""
    alias = COLUMN_ALIASES[standard_name]
    uses_alias = standard_name not in rows.columns and alias in rows.columns
    return alias if uses_alias else standard_name


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from Parquet and rename aliased columns to their standard names."""
    payments = spark.read.parquet(path)
    return payments.withColumnsRenamed(
        {resolve_column_name(payments, name): name for name in COLUMN_ALIASES}
    )


def read_feature_records(
    spark: SparkSession, path: str, file_format: str, key: str
) -> DataFrame:
    """Read records with the 13 model features from ``parquet`` or line-delimited ``json``."""
    if file_format == "parquet":
        return spark.read.parquet(path)
    if file_format == "json":
        feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
        return spark.read.json(
            path, f"{key} bigint, {feature_ddl}, is_fraud int", mode="FAILFAST"
        )
    raise ValueError(f"feature records cannot be read from {file_format} files")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a scan with fewer partitions than cores before expensive per-row processing.

    Large tables already have enough partitions and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if df.rdd.getNumPartitions() < cores else df


def repartition_for_window(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition a large table by its window keys, targeting ``ROWS_PER_SORT`` rows per task.

    Spark sizes tasks by compressed bytes, but sorting the rows takes many times more memory.
    Tables with at most ``ROWS_PER_SORT`` rows per core are returned unchanged.
    """
    tasks = math.ceil(row_count / ROWS_PER_SORT)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(math.ceil(tasks / cores) * cores, *keys)
        if tasks > cores
        else rows
    )


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads the new files."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return _scan(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage so it is computed once and survives executor loss."""
    return overwrite_table(rows, folders.new_work_folder(rows.sparkSession, prefix))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, preserving its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def mark_finished(spark: SparkSession, path: str, schema: StructType) -> None:
    """Write the table's schema and a completion marker to distinguish it from a partial write."""
    folders.write_text(spark, f"{path}/{_SCHEMA_FILE}", schema.json())
    folders.write_text(spark, f"{path}/{_COMPLETION_MARKER_FILE}", "")


def is_stage_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the completion marker from ``mark_finished`` exists under ``path``."""
    return folders.exists(spark, f"{path}/{_COMPLETION_MARKER_FILE}")


def read_stage_schema(spark: SparkSession, path: str) -> StructType:
    """Read a completed stage's saved schema, which is available even if the table is empty."""
    return StructType.fromJson(
        json.loads(folders.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )


def get_or_build_stage(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stage's output table, building and writing it only if the stage is incomplete."""
    if not is_stage_complete(spark, path):
        logger.info("building %s", path)
        mark_finished(spark, path, overwrite_table(build(), path).schema)
    return _scan(spark, path, read_stage_schema(spark, path))


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model coefficients."""
    rows_literal = literal(list(rows), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def preview_table(rows: DataFrame, title: str) -> None:
    """Print a table's schema and five of its rows."""
    print(title)
    rows.printSchema()
    rows.show(PREVIEW_ROWS)


def _scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))
