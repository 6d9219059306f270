"""Skew-tolerant aggregations over each row's trailing time window.

A window of ``w`` seconds contains the rows with the same key whose ``event_time`` is in
``[t - w, t]``, including the current row and its ties. Null keys form one group, and a key's rows
with a null timestamp are aggregated only with each other.

Regular keys use window functions directly, with one shuffle and one sort. That would send a hot
key to a single task, so hot-key rows are materialized once and pre-aggregated to one row per
second. The size of a time block is then bounded by its duration, however many rows the key has.

- For counts, the rows of a hot block are salted across shards, and the block's per-second counts
  are replicated to each shard. They share the regular rows' shuffle, so no join is needed.
- Other statistics cost O(rows * frame width) when computed directly. They are computed from the
  per-second aggregates instead, and joined back to the hot-key rows only.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from txrisk.functions.times import time_bucket
from txrisk.functions.values import with_optimizer_barrier, zero_if_null, quoted
from txrisk.operators.skew import HotKeys, find_hot_keys, join_lookup
from txrisk.sources.tables import repartition_for_window, materialize

TIME = "event_time"

# Maximum window partition size before skew handling applies. Counts take linear time; other
# statistics are recomputed whenever the frame moves, so they need a much lower threshold.
BUSY_ROWS_FOR_COUNTS = 200_000
BUSY_ROWS_FOR_VALUES = 2_000

# Block length for counts, in windows. Only one row in twelve is replicated to the next block.
_WINDOWS_PER_COUNT_BLOCK = 12

# Size, in 64-bit words, of the bitmap used to prune rows.
NEAR_WORDS = 1 << 18

_FRAME_AGGREGATES = {"sum": F.sum, "mean": avg, "max": F.max}


@dataclass(frozen=True)
class TrailingWindow:
    """Spec for output column ``name``: a statistic of ``column`` over the key's last ``seconds``.

    ``count`` counts rows and needs no column. The other statistics ignore nulls.
    """

    name: str
    key: str
    seconds: int
    statistic: Literal["count", "sum", "mean", "max", "distinct"] = "count"
    column: str | None = None


def with_trailing_windows(
    df: DataFrame,
    windows: Sequence[TrailingWindow],
    context: DataFrame | None = None,
    busy_rows: int | None = None,
) -> DataFrame:
    """Add or replace one column per window in ``df``.

    Rows in ``context`` contribute to the windows but are not returned. ``busy_rows`` overrides the
    hot-key row threshold; it affects only the query plan, never the result.
    """
    df = df.drop(*(window.name for window in windows))
    windows_by_key = _by_key(windows)
    input_cols = sorted(
        {TIME, *windows_by_key, *(window.column for window in windows if window.column)}
    )
    events = df.withColumn("_wanted", lit(True))
    if context is not None:
        # The context is often the full history. Materialize the pruned rows to scan it only once.
        context = materialize(
            prune_to_window_range(context.select(input_cols), df, windows),
            "window-context",
        )
        events = events.unionByName(context, allowMissingColumns=True)

    hot_keys, hot_blocks = _find_hot_keys_and_blocks(events, windows_by_key, busy_rows)
    if hot_keys:
        has_hot_key = reduce(or_, (hot.condition for hot in hot_keys.values()))
        all_hot_events = materialize(events.where(has_hot_key), "busy-rows")

    result, row_count = events, events.count()
    for key, key_windows in windows_by_key.items():
        if key not in hot_keys:
            result = _aggregate_with_frames(result, key_windows, row_count)
            continue
        is_hot = hot_keys[key].condition
        if key in hot_blocks:
            hot_events = all_hot_events.where(is_hot)
            result = _count_with_sharding(
                result, hot_events, key_windows, hot_blocks[key], row_count
            )
            continue
        if result is not events:
            # Materialize before splitting, or the previous keys' windows would be computed twice.
            result = materialize(result, "windows")
        hot_events = (all_hot_events if result is events else result).where(is_hot)
        hot_result = join_lookup(
            hot_events,
            aggregate_trailing_by_second(hot_events, key_windows),
            [TIME, key],
        )
        result = _aggregate_with_frames(
            result.where(~is_hot), key_windows, row_count
        ).unionByName(hot_result)
    return result.where("_wanted").select(
        *df.columns, *(window.name for window in windows)
    )


def aggregate_trailing_by_second(
    events: DataFrame, windows: Sequence[TrailingWindow], **extra_aggs: Column
) -> DataFrame:
    """Compute trailing aggregates for each key and second that has events.

    All windows must share one key. ``extra_aggs`` are named aggregates over that second alone.
    """
    (key,) = {window.key for window in windows}
    count_windows = [window for window in windows if window.statistic == "count"]
    value_windows = [
        window for window in windows if window.statistic in _FRAME_AGGREGATES
    ]
    per_second = events.groupBy(key, TIME).agg(
        count("*").alias("_rows"),
        *(_partial_state(window).alias(window.name) for window in value_windows),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    # One pass per window length; each count uses the first pass whose blocks are long enough.
    for width in sorted({window.seconds for window in value_windows}):
        pass_windows = [window for window in value_windows if window.seconds == width]
        pass_windows += [window for window in count_windows if window.seconds <= width]
        count_windows = [window for window in count_windows if window.seconds > width]
        per_second = _aggregate_by_block(per_second, pass_windows, width)
    if count_windows:
        per_second = _aggregate_by_block(
            per_second, count_windows, _count_block_seconds(count_windows)
        )
    for window in windows:
        if window.statistic == "distinct":
            per_second = join_lookup(
                per_second, _count_distinct_by_second(events, window), [TIME, key]
            )
    return per_second.select(
        key, TIME, *(window.name for window in windows), *extra_aggs
    )


def prune_to_window_range(
    df: DataFrame,
    target_df: DataFrame,
    windows: Sequence[TrailingWindow],
    also_after: bool = False,
) -> DataFrame:
    """Filter ``df`` to rows that may fall within a window of a row in ``target_df``.

    Rows are matched on a hash of key and time bucket, which allows false positives but no false
    negatives. The hashes are stored in a bounded bitmap that can be broadcast regardless of the
    size of ``target_df``. ``also_after`` extends the range forward by the same duration.
    """
    bucket_offsets = (-1, 0, 1) if also_after else (-1, 0)
    word_index = pmod(shiftright("_cell", 6), lit(NEAR_WORDS))
    bit_mask = expr("shiftleft(1L, int(_cell & 63))")
    flagged = df.withColumn(TIME, with_optimizer_barrier(col(TIME))).withColumn(
        "_near", lit(False)
    )
    for key, key_windows in _by_key(windows).items():
        # Cast to a common type, since equal values of different types can hash differently.
        key_value = col(key).cast(
            df.select(key).union(target_df.select(key)).schema[0].dataType
        )
        bucket = time_bucket(TIME, _max_window_seconds(key_windows))
        bucket_hash = explode(
            array(*(xxhash64(key_value, bucket + offset) for offset in bucket_offsets))
        )
        target_hashes = target_df.select(bucket_hash.alias("_cell"))
        bitmap = target_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        flagged = (
            flagged.withColumn("_cell", xxhash64(key_value, bucket))
            .join(broadcast(bitmap), word_index == col("_word"), "left")
            .withColumn(
                "_near", col("_near") | (col("_bits").bitwiseAND(bit_mask) != 0)
            )
            .drop("_word", "_bits")
        )
    return flagged.where("_near").select(*df.columns)


def _by_key(windows: Sequence[TrailingWindow]) -> dict[str, list[TrailingWindow]]:
    windows_by_key = defaultdict(list)
    for window in windows:
        windows_by_key[window.key].append(window)
    return windows_by_key


def _max_window_seconds(windows: Sequence[TrailingWindow]) -> int:
    return max(window.seconds for window in windows)


def _only_counts(windows: Sequence[TrailingWindow]) -> bool:
    return all(window.statistic == "count" for window in windows)


def _count_block_seconds(windows: Sequence[TrailingWindow]) -> int:
    return _max_window_seconds(windows) * _WINDOWS_PER_COUNT_BLOCK


def _find_hot_keys_and_blocks(
    events: DataFrame,
    windows_by_key: dict[str, list[TrailingWindow]],
    busy_rows: int | None,
) -> tuple[dict[str, HotKeys], dict[str, HotKeys]]:
    """Find the keys and, for counts, the time blocks too large for ``_aggregate_with_frames``.

    Both results are keyed by column. The second omits columns with too many hot blocks to list.
    """
    thresholds = {}
    for key, key_windows in windows_by_key.items():
        default_threshold = (
            BUSY_ROWS_FOR_COUNTS if _only_counts(key_windows) else BUSY_ROWS_FOR_VALUES
        )
        thresholds[(key,)] = busy_rows or default_threshold
        if _only_counts(key_windows):
            block_col = f"_block_of_{key}"
            events = events.withColumn(
                block_col, time_bucket(TIME, _count_block_seconds(key_windows))
            )
            thresholds[key, block_col] = thresholds[(key,)]
    detected = find_hot_keys(events, thresholds)
    hot_keys, hot_blocks = (
        {hot.columns[0]: hot for hot in detected if len(hot.columns) == n}
        for n in (1, 2)
    )
    return (
        {
            key: hot
            for key, hot in hot_keys.items()
            if hot and hot_blocks.get(key, True)
        },
        {key: hot for key, hot in hot_blocks.items() if hot.hashes},
    )


def _aggregate_with_frames(
    df: DataFrame, windows: Sequence[TrailingWindow], row_count: int
) -> DataFrame:
    if _only_counts(windows):
        return _aggregate_by_block(
            df, windows, _count_block_seconds(windows), lit(1), row_count
        )
    window_spec = Window.partitionBy(windows[0].key).orderBy(TIME)
    partitioned = repartition_for_window(df, row_count, windows[0].key)
    return partitioned.withColumns(
        {window.name: _aggregate_over_frame(window, window_spec) for window in windows}
    )


def _count_with_sharding(
    df: DataFrame,
    hot_events: DataFrame,
    windows: Sequence[TrailingWindow],
    hot_blocks: HotKeys,
    row_count: int,
) -> DataFrame:
    """Compute trailing counts, salting hot blocks across shards.

    Rows in a sharded block have zero weight; replicated per-second counts supply the totals.
    """
    key, num_shards = windows[0].key, col("_shards")

    def with_blocks_and_shard_counts(events: DataFrame) -> DataFrame:
        # Each block also contains the overlap from the previous block.
        current_shards, previous_shards = (
            hot_blocks.shards_of(quoted(key), f"_block - {lag}") for lag in (0, 1)
        )
        blocks = _assign_time_blocks(
            events, _count_block_seconds(windows), _max_window_seconds(windows)
        )
        return blocks.withColumn("_shards", greatest(current_shards, previous_shards))

    per_second_counts = (
        with_blocks_and_shard_counts(hot_events)
        .where(num_shards > 1)
        .groupBy(key, "_block", "_shards", TIME)
        .agg(count("*").alias("_rows"))
        .withColumn("_shard", explode(sequence(lit(0), num_shards - 1)))
    )
    # Floating-point sums can change on task retry, so exclude them from the shard hash.
    hash_cols = [
        quoted(name)
        for name, data_type in df.dtypes
        if data_type in ("bigint", "int", "string")
    ]
    shard = when(num_shards > 1, pmod(F.hash(*hash_cols), num_shards)).otherwise(0)
    sharded = with_blocks_and_shard_counts(df).withColumns(
        {"_shard": shard, "_rows": (num_shards == 1).cast("long")}
    )

    window_spec = Window.partitionBy(key, "_block", "_shard").orderBy(TIME)
    count_exprs = {
        w.name: _count_by_difference("_rows", window_spec, w.seconds) for w in windows
    }
    weighted = sharded.unionByName(per_second_counts, allowMissingColumns=True)
    counted = repartition_for_window(
        weighted, row_count, key, "_block", "_shard"
    ).withColumns(count_exprs)
    return counted.where(~col("_carried")).select(*df.columns, *count_exprs)


def _aggregate_over_frame(window: TrailingWindow, window_spec: WindowSpec) -> Column:
    if window.statistic == "count":
        return _count_by_difference(lit(1), window_spec, window.seconds)
    frame = window_spec.rangeBetween(-window.seconds, 0)
    if window.statistic == "distinct":
        return size(collect_set(window.column).over(frame)).cast("long")
    return _FRAME_AGGREGATES[window.statistic](window.column).over(frame)


def _count_by_difference(
    weight: Column | str, window_spec: WindowSpec, seconds: int
) -> Column:
    """Compute a trailing count in linear time as the difference of two cumulative sums."""
    running_count = F.sum(weight).over(
        window_spec.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum(weight).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -seconds - 1)
    )
    return running_count - zero_if_null(when(col(TIME).isNotNull(), expired_count))


def _assign_time_blocks(
    df: DataFrame, block_seconds: int, overlap_seconds: int
) -> DataFrame:
    """Assign each row a ``_block``, and copy overlap rows to the next block as ``_carried``."""
    in_overlap = pmod(TIME, lit(block_seconds)) >= block_seconds - overlap_seconds
    carried_flags = when(in_overlap, lit([False, True])).otherwise(lit([False]))
    block = time_bucket(TIME, block_seconds) + col("_carried").cast("int")
    return df.withColumn("_carried", explode(carried_flags)).withColumn("_block", block)


def _aggregate_by_block(
    df: DataFrame,
    windows: Sequence[TrailingWindow],
    block_seconds: int,
    weight: Column | str = "_rows",
    row_count: int = 0,
) -> DataFrame:
    """Compute windows per time block. Non-count windows must be exactly one block long."""
    block = Window.partitionBy(windows[0].key, "_block")
    agg_exprs = {
        window.name: (
            _count_by_difference(weight, block.orderBy(TIME), window.seconds)
            if window.statistic == "count"
            else _merge_partial_states(window, block)
        )
        for window in windows
    }
    blocks = _assign_time_blocks(df, block_seconds, _max_window_seconds(windows))
    blocks = repartition_for_window(blocks, row_count, windows[0].key, "_block")
    aggregated = blocks.withColumn(
        "_offset", pmod(TIME, lit(block_seconds))
    ).withColumns(agg_exprs)
    return aggregated.where(~col("_carried")).drop("_block", "_carried", "_offset")


def _partial_state(window: TrailingWindow) -> Column:
    agg_func = F.max if window.statistic == "max" else F.sum
    return struct(
        agg_func(window.column).alias("value"), count(window.column).alias("weight")
    )


def _merge_partial_states(window: TrailingWindow, block: WindowSpec) -> Column:
    """Merge the per-second ``_partial_state`` values in ``window.name`` into the final statistic.

    With blocks one window long, every window is a suffix of one block plus a prefix of the next
    (van Herk, 1992). Both are running aggregates. Nothing is subtracted, so this works for maxima,
    and a large value leaves no residual rounding error after it exits the window.
    """
    state = col(window.name)
    is_carried = col("_carried")

    def aggregate_prefix_and_suffix(
        agg_func: Callable[[Column], Column], field: str
    ) -> tuple[Column, Column]:
        return (
            agg_func(when(~is_carried, state[field])).over(block.orderBy(TIME)),
            agg_func(when(is_carried, state[field])).over(
                block.orderBy(desc("_offset"))
            ),
        )

    def sum_field(field: str) -> Column:
        prefix, suffix = aggregate_prefix_and_suffix(F.sum, field)
        return coalesce(prefix + suffix, prefix, suffix)

    if window.statistic == "max":
        return greatest(*aggregate_prefix_and_suffix(F.max, "value"))
    if window.statistic == "sum":
        return sum_field("value")
    return try_divide(sum_field("value"), sum_field("weight"))


def _count_distinct_by_second(events: DataFrame, window: TrailingWindow) -> DataFrame:
    """Compute exact distinct counts as a running sum of values entering and leaving the window.

    Within a block one window long, a value is counted until its last occurrence in the previous
    block expires, and again from its first occurrence in the current block.
    """
    key = window.key
    event_time = col(TIME)
    is_carried = col("_carried")
    non_null_events = events.where(col(window.column).isNotNull())
    intervals = (
        _assign_time_blocks(non_null_events, window.seconds, window.seconds)
        .groupBy(key, "_block", window.column)
        .agg(
            F.min(when(~is_carried, event_time)).alias("_enters"),
            F.max(when(is_carried, event_time + window.seconds + 1)).alias("_expires"),
            F.max((~is_carried).cast("int")).alias("_seen_here"),
            F.max(is_carried.cast("int")).alias("_seen_before"),
        )
    )

    def make_delta(timestamp: Column, delta: Column) -> Column:
        return struct(timestamp.alias(TIME), delta.alias("_change"))

    delta_array = array(
        make_delta(col("_block") * window.seconds, col("_seen_before")),
        make_delta(least("_expires", "_enters"), -col("_seen_before")),
        make_delta(col("_enters"), col("_seen_here")),
    )
    deltas = intervals.select(key, "_block", inline(delta_array)).where(
        col("_change") != 0
    )
    query_points = events.select(key, time_bucket(TIME, window.seconds), TIME, lit(0))
    distinct_count = F.sum("_change").over(
        Window.partitionBy(key, "_block").orderBy(TIME)
    )
    return (
        deltas.union(query_points)
        .groupBy(key, "_block", TIME)
        .agg(
            F.sum("_change").alias("_change"),
            bool_or(col("_change") == 0).alias("_read"),
        )
        .withColumn(window.name, distinct_count)
        .where("_read")
        .select(key, TIME, window.name)
    )
