"""Parquet tables written incrementally in numbered batches, resumable after an interruption.

A batch is visible only once it is committed. Rewriting a committed batch is a no-op, which makes
replaying a micro-batch or merge idempotent. Each table supports one writer at a time.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, takewhile

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from txrisk.operators.deliveries import deduplicate_new_rows
from txrisk.operators.skew import broadcast_guard, join_lookup
from txrisk.sources.folders import exists, partition_values, read_text, write_text
from txrisk.sources.tables import (
    get_or_build_stage,
    is_stage_complete,
    mark_finished,
    overwrite_partitions,
    overwrite_table,
    read_stage_schema,
)

_BATCH_COLUMN = "batch_no"

NOTED_BATCHES = 64

# Compaction tiers: how many batches in a date partition have their keys merged into one sorted copy.
MERGED_BATCHES = (256, 16)


class NoBatchError(LookupError):
    """Raised with the table path when a table is read before its first batch is committed."""


class BatchLog:
    """An append-only table with one directory per batch.

    A manifest records the latest batch numbers, so directories are listed only for older batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has(self, batch_no: int) -> bool:
        """Check whether the batch is committed."""
        return is_stage_complete(self.spark, self._folder(batch_no))

    def newest_first(self, before: int | None = None) -> Iterator[int]:
        """Yield committed batch numbers in descending order, optionally only below ``before``."""
        return (
            n for n in self._numbers() if (before is None or n < before) and self.has(n)
        )

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append the rows as the given batch, unless that batch is already committed."""
        if not self.has(batch_no):
            overwrite_table(df, self._folder(batch_no))
            self.mark_finished(batch_no, df.schema)

    def mark_finished(self, batch_no: int, schema: StructType) -> None:
        """Update the manifest and commit a fully written batch."""
        latest = sorted(
            {batch_no, *islice(self._numbers(), NOTED_BATCHES)}, reverse=True
        )
        write_text(
            self.spark, f"{self.path}/_newest", json.dumps(latest[:NOTED_BATCHES])
        )
        mark_finished(self.spark, self._folder(batch_no), schema)

    def schema(self, batch_no: int) -> StructType:
        """Return the schema of a committed batch."""
        return read_stage_schema(self.spark, self._folder(batch_no))

    def read(
        self, batches: Sequence[int] | None = None, numbered: bool = False
    ) -> DataFrame:
        """Read the given batches (all by default); ``numbered`` adds the ``batch_no`` column."""
        batches = list(self.newest_first()) if batches is None else batches
        if not batches:
            raise NoBatchError(self.path)
        schema = self.schema(max(batches))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, batches))
        return df.select(*schema.names, *([_BATCH_COLUMN] if numbered else []))

    def _numbers(self) -> Iterator[int]:
        """Yield batch numbers in descending order, ignoring a missing or corrupt manifest.

        The result covers every committed batch and may also include uncommitted ones.
        """
        manifest = f"{self.path}/_newest"
        try:
            recent = (
                json.loads(read_text(self.spark, manifest))
                if exists(self.spark, manifest)
                else []
            )
        except (json.JSONDecodeError, Py4JJavaError):
            recent = []
        yield from recent
        listed = map(int, partition_values(self.spark, self.path, _BATCH_COLUMN))
        yield from sorted(
            (n for n in listed if not recent or n < recent[-1]), reverse=True
        )

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_no}"


class DatePartitionedLog:
    """An append-only table partitioned by a non-null date column, then by batch number."""

    def __init__(self, spark: SparkSession, path: str, date_column: str):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        self._marks = BatchLog(spark, f"{path}/_batches")

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append the rows as the given batch, unless that batch is already committed."""
        if not self._marks.has(batch_no):
            batch_df = df.hint("rebalance", self.date_column).withColumn(
                _BATCH_COLUMN, lit(batch_no)
            )
            overwrite_partitions(batch_df, self.path, [self.date_column, _BATCH_COLUMN])
            self._marks.mark_finished(batch_no, df.schema)

    def read(self, on_dates_of: DataFrame | None = None) -> DataFrame:
        """Read committed rows with their ``batch_no``, limited to dates in ``on_dates_of`` if given.

        Other date partitions are pruned before file listing, however large the table grows.
        """
        last_batch = next(self._marks.newest_first(), None)
        if last_batch is None:
            raise NoBatchError(self.path)
        schema = self._marks.schema(last_batch)
        if on_dates_of is None:
            return self._scan([self.path], schema, last_batch)
        days = self._stored_days(on_dates_of, count("*"))
        return self._scan([self._folder(day) for day, _ in days], schema, last_batch)

    def read_batch(self, batch_no: int, on_dates_of: DataFrame) -> DataFrame:
        """Read one committed batch for dates in ``on_dates_of`` without listing other batches."""
        days = self._stored_days(on_dates_of, count("*"))
        paths = [self._batch_folder(day, batch_no) for day, _ in days]
        existing_paths = [path for path in paths if exists(self.spark, path)]
        return self._scan(existing_paths, self._marks.schema(batch_no), batch_no)

    def unseen(self, df: DataFrame, key: str, batch_no: int) -> DataFrame:
        """Deduplicate by key, dropping keys that an earlier batch stored under the same date.

        Only the key column is read, and only from row groups that overlap the incoming key range.
        Keys of older batches come from a few compacted copies, however many batches a date has.
        """
        key_ranges = self._stored_days(df.where(isnotnull(key)), F.min(key), F.max(key))
        if not key_ranges:
            return df.dropDuplicates([key])
        days, min_keys, max_keys = zip(*key_ranges)
        schema = df.select(key).schema
        paths = [
            path for day in days for path in self._key_folders(day, schema, batch_no)
        ]
        existing_keys_df = self.spark.read.schema(schema).parquet(*paths)
        return deduplicate_new_rows(
            df,
            existing_keys_df.where(col(key).between(min(min_keys), max(max_keys))),
            key,
        )

    def _key_folders(self, day: str, schema: StructType, before: int) -> Iterator[str]:
        """Yield the paths containing keys from a date's earlier batches, compacting as needed."""
        (key,) = schema.names

        def compact_keys(chunk: list[int]) -> DataFrame:
            paths = (self._batch_folder(day, n) for n in chunk)
            keys_df = self.spark.read.schema(schema).parquet(*paths)
            return keys_df.repartitionByRange(key).sortWithinPartitions(key)

        stored_batches = map(
            int, partition_values(self.spark, self._folder(day), _BATCH_COLUMN)
        )
        batches = sorted(n for n in stored_batches if n < before)
        for chunk_size in MERGED_BATCHES:
            while len(batches) >= chunk_size:
                chunk, batches = batches[:chunk_size], batches[chunk_size:]
                path = f"{self.path}/_keys/{key}/{day}/{chunk[0]}-{chunk[-1]}"
                get_or_build_stage(self.spark, path, partial(compact_keys, chunk))
                yield path
        yield from (self._batch_folder(day, n) for n in batches)

    def _stored_days(self, df: DataFrame, *aggregates: Column) -> list[Row]:
        """Aggregate ``df`` by date and collect the results for dates with an existing partition."""
        stored_dates = partition_values(self.spark, self.path, self.date_column)
        if not stored_dates:
            return []
        daily_df = df.groupBy(col(self.date_column).cast("string").alias("day")).agg(
            *aggregates
        )
        return daily_df.where(
            f"day IN ({', '.join(map(repr, stored_dates))})"
        ).collect()

    def _folder(self, day: str) -> str:
        return f"{self.path}/{self.date_column}={day}"

    def _batch_folder(self, day: str, batch_no: int) -> str:
        return f"{self._folder(day)}/{_BATCH_COLUMN}={batch_no}"

    def _scan(
        self, paths: Sequence[str], schema: StructType, last_batch: int
    ) -> DataFrame:
        schema = StructType([*schema]).add(_BATCH_COLUMN, "long")
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.where(col(_BATCH_COLUMN) <= last_batch).select(*schema.names)


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a full snapshot plus later changes.

    An upsert writes only the changed rows. Every ``snapshot_every`` upserts, the changes are
    compacted into a new snapshot, so a read never merges more than that many batches. Snapshots
    can be sorted by the ``sort_by`` columns, so that a filter on the leading column skips most of
    the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.sort_by = list(sort_by)
        self._snapshots = BatchLog(spark, f"{path}/snapshots")
        self._changes = BatchLog(spark, f"{path}/changes")

    def has(self, batch_no: int) -> bool:
        """Check whether the batch has been applied."""
        return self._changes.has(batch_no) or self._snapshots.has(batch_no)

    def batch_for(self, *inputs: DataFrame) -> int:
        """Return the batch number assigned to these inputs, or allocate the next (starting at 1).

        Inputs are identified by a content fingerprint, independent of location and row order.
        """
        checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38, 0)"))
        fingerprint = [tuple(df.agg(count("*"), checksum).first()) for df in inputs]
        marker_path = f"{self.path}/inputs/{hashlib.sha256(repr(fingerprint).encode()).hexdigest()}"
        counter_path = f"{self.path}/inputs/last"

        def read_batch_no(path: str) -> int:
            return (
                int(read_text(self.spark, path) or 0) if exists(self.spark, path) else 0
            )

        snapshot, deltas = self._layers(None)
        batch_no = read_batch_no(marker_path)
        last_applied = max([0, *snapshot, *deltas])
        if not batch_no or (batch_no < last_applied and not self.has(batch_no)):
            batch_no = max(read_batch_no(counter_path), last_applied) + 1
            for path in (counter_path, marker_path):
                write_text(self.spark, path, str(batch_no))
        return batch_no

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just before batch ``before``."""
        snapshot, deltas = self._layers(before)
        snapshot_df = self._snapshots.read(snapshot)
        if not deltas:
            return snapshot_df
        changes_df = self._changes.read(deltas, numbered=True)
        guard = broadcast_guard(changes_df)
        unchanged_df = join_lookup(
            snapshot_df, guard(changes_df.select(self.keys)), self.keys, "left_anti"
        )
        if len(deltas) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.keys).orderBy(desc(_BATCH_COLUMN))
            )
            changes_df = changes_df.withColumn("_age", row_num).where("_age = 1")
        return unchanged_df.unionByName(changes_df.select(*snapshot_df.columns))

    def changed_in(self, batch_no: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        log = self._changes if self._changes.has(batch_no) else self._snapshots
        return log.read([batch_no])

    def upsert(self, df: DataFrame, batch_no: int) -> None:
        """Upsert rows by key. Batch numbers must increase; replaying a batch is a no-op."""
        if self.has(batch_no):
            return
        snapshot, deltas = self._layers(None)
        if not snapshot:
            self._write_snapshot(df, batch_no)
            return
        if batch_no < max(snapshot + deltas):
            raise ValueError(
                f"batch {batch_no} is older than batch {max(snapshot + deltas)}"
            )
        self._changes.append(df, batch_no)
        if len(deltas) + 1 >= self.snapshot_every:
            self._write_snapshot(self.read(), batch_no)

    def accumulate(self, increments_df: DataFrame, batch_no: int) -> None:
        """Add increments to the stored values of every non-key column."""
        snapshot, _ = self._layers(batch_no)
        df = increments_df
        if snapshot:
            guard = broadcast_guard(increments_df)
            keys_df = guard(increments_df.select(self.keys))
            matched_df = join_lookup(
                self.read(before=batch_no), keys_df, self.keys, "left_semi"
            )
            df = matched_df.unionByName(increments_df, allowMissingColumns=True)
        sums = [F.sum(name).alias(name) for name in df.columns if name not in self.keys]
        self.upsert(df.groupBy(*self.keys).agg(*sums), batch_no)

    def _write_snapshot(self, df: DataFrame, batch_no: int) -> None:
        if self.sort_by:
            df = df.repartitionByRange(*self.sort_by).sortWithinPartitions(
                *self.sort_by
            )
        self._snapshots.append(df, batch_no)

    def _layers(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest snapshot, if any, and of the changes after it."""
        snapshot = next(self._snapshots.newest_first(before), None)
        if snapshot is None:
            return [], []
        deltas = takewhile(lambda n: n > snapshot, self._changes.newest_first(before))
        return [snapshot], list(deltas)
