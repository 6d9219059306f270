"""Point-in-time trailing window aggregates, as of each payment's arrival.

Each window is bounded by both event time and arrival order. For regular keys, the small window
frames are collected and filtered. For hot keys, a window is decomposed into a few aligned cells of
1, 2, 4, ... seconds (dyadic intervals), each with running totals in arrival order, so the cost is
logarithmic in the window length and independent of its row count. Totals are never subtracted,
which avoids precision loss. A payment touches dozens of cells, so it is first shuffled to the one
or two time blocks containing them and only then exploded. Blocks too large for a single task have
their cells distributed across partitions.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    stack,
    struct,
    try_divide,
    when,
)

from txrisk.operators.running import RunningAggregate, slice_skewed_groups, with_running
from txrisk.operators.skew import find_hot_keys
from txrisk.operators.trailing import TIME, TrailingWindow, prune_to_window_range
from txrisk.sources.tables import repartition_for_window, materialize

HOT_KEY_ROWS = 2_000
CROWDED_BLOCK_ROWS = 100_000

_ID = "transaction_id"
_TOTALS = ("rows", "amounts", "amount_sum")


def with_trailing_on_arrival(
    payments: DataFrame,
    windows: Sequence[TrailingWindow],
    context: DataFrame,
    busy_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add trailing counts and mean amounts over ``context``, each payment and earlier arrivals.

    Arrival order is ``arrived_at``, with ties broken by the unique id. The hot key threshold
    ``busy_rows`` affects only the query plan, never the result.
    """
    windows_by_key = {
        key: list(group)
        for key, group in groupby(sorted(windows, key=_window_key), _window_key)
    }
    input_cols = [*windows_by_key, TIME, "amount"]
    arrivals_df = payments.select(*input_cols, struct("arrived_at", _ID).alias("turn"))
    history_df = prune_to_window_range(context.select(input_cols), payments, windows)
    events_df = materialize(
        arrivals_df.unionByName(history_df, allowMissingColumns=True), "arrivals"
    )

    hot_key_sets = find_hot_keys(
        events_df, {(key,): busy_rows for key in windows_by_key}
    )
    for group, hot_keys in zip(windows_by_key.values(), hot_key_sets):
        aggregates_df = _aggregate_with_frames(
            events_df.where(~hot_keys.condition), group
        )
        if hot_keys:
            aggregates_df = aggregates_df.unionByName(
                _aggregate_with_cells(events_df.where(hot_keys.condition), group)
            )
        payments = payments.join(aggregates_df, _ID)
    return payments


def _window_key(window: TrailingWindow) -> str:
    return window.key


def _aggregate_with_frames(
    events_df: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    window_spec = Window.partitionBy(windows[0].key).orderBy(TIME)
    arrival_order = col("turn")

    def collect_frame(window: TrailingWindow) -> Column:
        frame_spec = window_spec.rangeBetween(-window.seconds, 0)
        return collect_list(struct(arrival_order, "amount")).over(frame_spec)

    def compute_statistic(window: TrailingWindow) -> Column:
        arrived_events = F.filter(
            window.name,
            lambda event: event["turn"].isNull() | (event["turn"] <= arrival_order),
        )
        if window.statistic == "count":
            return size(arrived_events).cast("long")
        amounts = array_compact(arrived_events["amount"])
        total = aggregate(amounts, lit(0.0), lambda acc, amount: acc + amount)
        return try_divide(total, size(amounts))

    frames_df = events_df.withColumns(
        {window.name: collect_frame(window) for window in windows}
    )
    stat_cols = (compute_statistic(window).alias(window.name) for window in windows)
    return frames_df.where(arrival_order.isNotNull()).select(
        arrival_order[_ID].alias(_ID), *stat_cols
    )


def _aggregate_with_cells(
    events_df: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    num_levels = (max(window.seconds for window in windows) + 1).bit_length()
    block_cols = (windows[0].key, "block")
    order_cols = ["turn", "reader"]
    cell_cols = [*block_cols, "level", "cell"]

    blocks_df = materialize(
        _assign_time_blocks(events_df, windows, num_levels), "arrival-blocks"
    )
    (hot_blocks,) = find_hot_keys(blocks_df, {block_cols: CROWDED_BLOCK_ROWS})
    regular_df = blocks_df.where(~hot_blocks.condition).repartition(*block_cols)
    partitioned_df = repartition_for_window(
        regular_df, blocks_df.count() * num_levels, *block_cols
    )
    running_spec = (
        Window.partitionBy(*cell_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {name: F.sum(name).over(running_spec) for name in _TOTALS}
    totals_df = _explode_to_cells(partitioned_df, windows, num_levels).withColumns(
        running_sums
    )
    if hot_blocks:
        hot_cells_df = _explode_to_cells(
            blocks_df.where(hot_blocks.condition), windows, num_levels
        )
        sliced_df = slice_skewed_groups(hot_cells_df, cell_cols, order_cols)
        running_df = with_running(
            sliced_df,
            cell_cols,
            order_cols,
            **{name: RunningAggregate(name) for name in _TOTALS},
        )
        totals_df = totals_df.unionByName(running_df.select(*totals_df.columns))

    def compute_statistic(window_index: int, window: TrailingWindow) -> Column:
        matches_window = col("reader") == window_index
        row_count, amount_count, amount_sum = (
            F.sum(when(matches_window, col(name))) for name in _TOTALS
        )
        return (
            row_count
            if window.statistic == "count"
            else try_divide(amount_sum, amount_count)
        )

    lookups_by_id = totals_df.where(isnotnull("reader")).groupBy(
        col("turn")[_ID].alias(_ID)
    )
    return lookups_by_id.agg(
        *(compute_statistic(i, w).alias(w.name) for i, w in enumerate(windows))
    )


def _assign_time_blocks(
    events_df: DataFrame, windows: Sequence[TrailingWindow], num_levels: int
) -> DataFrame:
    """Compute ``_TOTALS`` per arrival and per second of context, and assign each a time ``block``.

    A block is longer than any window. Arrivals are replicated to the block where their windows start.
    """
    key = windows[0].key
    is_arrival = isnotnull("turn")
    context_by_second = events_df.where(~is_arrival).groupBy(key, TIME, "turn")
    context_df = context_by_second.agg(count("*"), count("amount"), F.sum("amount"))
    arrival_totals = lit(1), isnotnull("amount").cast("int"), "amount"
    arrivals_df = events_df.where(is_arrival).select(key, TIME, "turn", *arrival_totals)
    lookback = when(is_arrival, max(window.seconds for window in windows)).otherwise(0)
    blocks = array(
        shiftright(TIME, num_levels), shiftright(col(TIME) - lookback, num_levels)
    )
    totals_df = context_df.union(arrivals_df).toDF(key, TIME, "turn", *_TOTALS)
    return totals_df.withColumn("block", explode(array_distinct(blocks)))


def _explode_to_cells(
    blocks_df: DataFrame, windows: Sequence[TrailingWindow], num_levels: int
) -> DataFrame:
    """Explode each row into one row per ``cell`` in its block that it updates or its windows read.

    Lookup rows have the window index in ``reader``; only update rows (null ``reader``) keep totals.
    """
    time = col(TIME)
    level = col("level")
    is_arrival = isnotnull("turn")

    def to_cell_index(second: Column) -> Column:
        return call_function("shiftright", second, level)

    def build_stack_row(
        cell: Column, should_emit: Column, window_index: int | None
    ) -> list[Column]:
        return [cell, should_emit, lit(window_index).cast("int")]

    stack_args = build_stack_row(to_cell_index(time), lit(True), None)
    for i, window in enumerate(windows):
        # Within a window, only the boundary cells can be left uncovered by the next level up.
        start, stop = to_cell_index(time - window.seconds - 1) + 1, to_cell_index(
            time + 1
        )
        reads_start, reads_end = (
            (start < stop) & (bound % 2 != 0) for bound in (start, stop)
        )
        stack_args += build_stack_row(
            start, is_arrival & (time.isNull() | reads_start), i
        )
        stack_args += build_stack_row(stop - 1, is_arrival & reads_end, i)

    max_level = when(time.isNull(), 0).otherwise(num_levels - 1)
    stack_expr = stack(lit(1 + 2 * len(windows)), *stack_args).alias(
        "cell", "is_made", "reader"
    )
    cell_block = call_function("shiftright", col("cell"), num_levels - level)
    return (
        blocks_df.withColumn("level", explode(sequence(lit(0), max_level)))
        .select("*", stack_expr)
        .where(col("is_made") & cell_block.eqNullSafe(col("block")))
        .withColumns({name: when(isnull("reader"), col(name)) for name in _TOTALS})
        .drop(TIME, "is_made")
    )
