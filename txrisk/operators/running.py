"""Running aggregates within ordered groups of any size.

A large group is range-partitioned into slices. Each slice gets one carry-in row with the aggregate
of all preceding slices, so it can be processed as a separate window partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from txrisk.functions.values import as_column
from txrisk.operators.skew import find_hot_keys
from txrisk.sources.tables import materialize

# Slice IDs increase with the sort order. Null means the group is not split.
SLICE = "_slice"

HOT_KEY_ROWS = 50_000


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over a group: ``through`` the current row, ``before`` it, or ``all`` rows.

    ``fold`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    """

    value: Column | str
    rows: Literal["through", "before", "all"] = "through"
    fold: Callable[[str], Column] = F.sum


def slice_evenly(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence
) -> DataFrame:
    """Range-partition all groups into slices of roughly equal size.

    Range boundaries are sampled, so the result is materialized to give every reader the same slices.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()), "slices")


def slice_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Slice only the groups that are too large for a single task."""
    (hot_keys,) = find_hot_keys(df, {tuple(group_cols): busy_rows})
    unsliced_df = df.where(~hot_keys.condition).withColumn(SLICE, lit(None).cast("int"))
    if not hot_keys:
        return unsliced_df
    return unsliced_df.unionByName(
        slice_evenly(df.where(hot_keys.condition), group_cols, order_cols)
    )


def with_running(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates to a DataFrame with a ``SLICE`` column. ``order_cols`` must have no ties."""
    values_df = sliced_df.withColumns(
        {name: as_column(agg.value) for name, agg in columns.items()}
    )

    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_in_exprs = {
        name: agg.fold(name).over(all_slices if agg.rows == "all" else prior_slices)
        for name, agg in columns.items()
    }
    carry_in_df = (
        values_df.where(col(SLICE).isNotNull())
        .groupBy(*group_cols, SLICE)
        .agg(*(agg.fold(name).alias(name) for name, agg in columns.items()))
        .withColumns(carry_in_exprs | {"_is_row": lit(False)})
    )

    # Avoid double counting: for "all" aggregates, the carry-in row already includes its own slice.
    masked_values = {
        name: when(col(SLICE).isNull(), col(name))
        for name, agg in columns.items()
        if agg.rows == "all"
    }
    row_window = Window.partitionBy(*group_cols, SLICE).orderBy("_is_row", *order_cols)
    frame_ends = {
        "before": -1,
        "through": Window.currentRow,
        "all": Window.unboundedFollowing,
    }
    running_exprs = {
        name: agg.fold(name).over(
            row_window.rowsBetween(Window.unboundedPreceding, frame_ends[agg.rows])
        )
        for name, agg in columns.items()
    }
    return (
        values_df.withColumns(masked_values | {"_is_row": lit(True)})
        .unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(running_exprs)
        .where("_is_row")
        .drop("_is_row")
    )
