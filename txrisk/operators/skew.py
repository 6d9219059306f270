"""Utilities for detecting hot keys and handling data skew."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when, xxhash64

from txrisk.functions.values import quoted

MAX_LISTED_KEYS = 20_000
MAX_BROADCAST_ROWS = 200_000

# Minimum expected sample count for a key exactly at the hot-key threshold. A key with three times
# as many rows is missed with probability below 1e-9.
_SAMPLE_HITS = 20


@dataclass(frozen=True)
class HotKeys:
    """Key values with too many rows for a single window partition.

    Keys are stored as hashes; ``hashes`` is None if there are too many to list, in which case every
    key is treated as hot. Callers compute the same result for hot and regular keys, so the list
    affects only performance. ``shards`` holds each key's shard count: its size relative to the
    hot-key threshold, rounded to a power of two.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] | None
    shards: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return self.hashes != ()

    @property
    def condition(self) -> Column:
        """A non-null predicate that matches rows with a hot key."""
        if not self.hashes:
            return lit(self.hashes is None)
        return _is_key_in_hashes(map(quoted, self.columns), self.hashes)

    def shards_of(self, *key_sql: str) -> Column:
        """Return the shard count for the key given as SQL expressions, or 1 if it is not listed."""
        shard_count = lit(1)
        for count in sorted(set(self.shards) - {1}):
            hashes = [
                key_hash
                for key_hash, key_shards in zip(self.hashes, self.shards)
                if key_shards == count
            ]
            shard_count = when(_is_key_in_hashes(key_sql, hashes), count).otherwise(
                shard_count
            )
        return shard_count


def find_hot_keys(
    df: DataFrame, busy_rows: Mapping[tuple[str, ...], int]
) -> list[HotKeys]:
    """For each tuple of key columns, find the values whose estimated row count meets its threshold.

    All keys are checked in a single scan, and only a sample of the rows is shuffled.
    """
    fraction = min(1.0, _SAMPLE_HITS / min(busy_rows.values()))
    hashes = array(*(xxhash64(*columns) for columns in busy_rows))
    min_sample_count = lit([threshold * fraction for threshold in busy_rows.values()])[
        col("key_no")
    ]
    hot_key_counts = (
        df.sample(fraction, seed=0)
        .select(posexplode(hashes).alias("key_no", "hash"))
        .groupBy("key_no", "hash")
        .count()
        .where(col("count") >= min_sample_count)
        .orderBy("key_no", "hash")
        .take(MAX_LISTED_KEYS + 1)
    )
    first_truncated_index = (
        len(busy_rows)
        if len(hot_key_counts) <= MAX_LISTED_KEYS
        else hot_key_counts[-1]["key_no"]
    )

    def build_hot_keys(key_index: int, columns: tuple[str, ...]) -> HotKeys:
        if key_index >= first_truncated_index:
            return HotKeys(columns, None)
        key_rows = [row for row in hot_key_counts if row["key_no"] == key_index]
        size_ratios = (
            max(round(row["count"] / fraction / busy_rows[columns]), 1)
            for row in key_rows
        )
        shards = tuple(1 << ratio.bit_length() - 1 for ratio in size_ratios)
        return HotKeys(columns, tuple(row["hash"] for row in key_rows), shards)

    return [
        build_hot_keys(key_index, columns)
        for key_index, columns in enumerate(busy_rows)
    ]


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, which is not the case when ``lookup_df`` was just aggregated on the join key. Null-safe
    keys hash differently from plain ones, forcing a separate shuffle of ``lookup_df``. Spark then
    knows its actual size, and either broadcasts it if small or splits the hot keys of ``df``.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_guard(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds a sort-merge join hint if ``df`` has too many rows to broadcast.

    Apply it to join inputs with no more rows than ``df``. Spark decides whether to broadcast by
    compressed size. Keys compress so well that millions fit under the threshold, and their hash
    table then takes hundreds of megabytes in every process.
    """
    is_too_large = df.count() > MAX_BROADCAST_ROWS
    return lambda join_df: join_df.hint("merge") if is_too_large else join_df


def _is_key_in_hashes(key_sql: Iterable[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return expr(f"xxhash64({', '.join(key_sql)}) IN ({hash_literals})")
