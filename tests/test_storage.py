from datetime import date
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from txrisk import incremental
from txrisk.concurrency import map_concurrently
from txrisk.history import PaymentHistory
from txrisk.incremental import BatchLog, DatePartitionedLog, NoBatchError, UpsertTable
from txrisk.operators.deliveries import split_into_batches
from txrisk.operators.reach import MAX_RANGES, Reach
from txrisk.session import overridden
from txrisk.sources import folders
from txrisk.sources.tables import (
    get_or_build_stage,
    materialize,
    read_table,
    create_single_partition_df,
)


@pytest.fixture
def counts(spark):
    def make_counts_df(*pairs):
        return create_single_partition_df(
            spark, [{"key": k, "n": n} for k, n in pairs], "key string, n long"
        )

    return make_counts_df


def test_work_folders_are_created_under_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={folders.CHECKPOINT_SETTING: "hdfs:///shared/"},
        sparkContext=SimpleNamespace(),
    )
    first, second = (folders.new_work_folder(cluster_session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/txrisk/job-") and first != second


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.new_work_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "job"
        )


def test_temporary_work_removes_only_files_created_in_scope(spark):
    def materialize_file(_):
        return materialize(spark.range(5), "test").inputFiles()[0]

    existing_file = materialize_file(None)
    with folders.temporary_work(spark):
        temp_files = map_concurrently(spark, materialize_file, range(2))
        assert all(folders.exists(spark, file) for file in temp_files)
    assert folders.exists(spark, existing_file)
    assert not any(folders.exists(spark, file) for file in temp_files)


def test_stage_is_reused_only_if_complete(spark, counts, tmp_path):
    path = str(tmp_path / "stage")
    counts(("half", 0)).write.parquet(path)
    assert_same_rows(
        get_or_build_stage(spark, path, lambda: counts(("a", 1))), [("a", 1)]
    )
    assert_same_rows(get_or_build_stage(spark, path, pytest.fail), [("a", 1)])


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, counts, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(NoBatchError):
        log.read()
    log.append(counts(("a", 1)), 0)
    log.append(counts(("replayed", 1)), 0)
    counts(("half", 0)).write.parquet(str(tmp_path / "batch_no=1"))
    assert_same_rows(log.read(), [("a", 1)])
    log.append(counts(("b", 2)), 1)
    assert_same_rows(log.read(), [("a", 1), ("b", 2)])


def test_batch_log_finds_latest_batches_without_listing_partitions(
    spark, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "NOTED_BATCHES", 3)
    log = BatchLog(spark, str(tmp_path))
    for batch_no in (1, 2, 5, 9, 7, 0):
        log.mark_finished(batch_no, counts().schema)
    assert list(log.newest_first()) == [9, 7, 5, 2, 1, 0]
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "partition_values", None)
        log.mark_finished(10, counts().schema)
        assert next(log.newest_first(before=9)) == 7

    # Simulate a latest-batch index file truncated by a crash.
    folders.write_text(spark, str(tmp_path / "_newest"), "[11, 1")
    assert list(log.newest_first()) == [10, 9, 7, 5, 2, 1, 0]


def test_partitioned_log_deduplicates_against_compacted_history(
    spark, tmp_path, monkeypatch
):
    def make_batch(*keys):
        rows = [{"key": key, "day": date(2025, 3, 1)} for key in keys]
        return create_single_partition_df(spark, rows, "key long, day date")

    monkeypatch.setattr(incremental, "MERGED_BATCHES", (4, 2))
    log = DatePartitionedLog(spark, str(tmp_path), "day")
    for batch_no in range(7):
        log.append(
            log.unseen(make_batch(batch_no, batch_no // 2), "key", batch_no), batch_no
        )
    unseen_df = log.unseen(make_batch(*range(9)), "key", 7)
    assert {file.split("/")[-2] for file in unseen_df.inputFiles()} == {
        "0-3",
        "4-5",
        "batch_no=6",
    }
    assert_same_rows(unseen_df.select("key"), [(7,), (8,)])
    assert_same_rows(log.unseen(make_batch(2, 3), "key", 3).select("key"), [(3,)])
    assert_same_rows(log.read().select("key", "batch_no"), [(i, i) for i in range(7)])

    log.append(make_batch(), 7)
    assert log.read_batch(7, on_dates_of=unseen_df).isEmpty()
    assert_same_rows(
        log.read_batch(5, on_dates_of=unseen_df), [(5, date(2025, 3, 1), 5)]
    )


def test_partitioned_log_scans_only_matching_dates_for_duplicates(spark, tmp_path):
    def make_batch(*pairs):
        rows = [{"key": key, "day": date(2025, 3, day)} for key, day in pairs]
        return create_single_partition_df(spark, rows, "key string, day date")

    log = DatePartitionedLog(spark, str(tmp_path), "day")
    log.append(make_batch(("a", 1), ("b", 2)), 0)
    batch_df = make_batch(("b", 2), ("c", 2), ("c", 2), ("d", 3))
    assert all(
        "day=2025-03-02" in file for file in log.read(on_dates_of=batch_df).inputFiles()
    )
    for _ in range(2):
        log.append(log.unseen(batch_df, "key", 1), 1)
    log.append(log.unseen(make_batch(("e", 9)), "key", 2), 2)
    expected = [("a", 0), ("b", 0), ("c", 1), ("d", 1), ("e", 2)]
    assert_same_rows(log.read().select("key", "batch_no"), expected)


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_upsert_keeps_latest_row_per_key(spark, counts, tmp_path, snapshot_every):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every)
    table.upsert(counts(("a", 0), ("b", 0), (None, 0)), 0)
    table.upsert(counts(("a", 1), (None, 1)), 2)
    table.upsert(counts(("a", 2), ("c", 2)), 9)
    table.upsert(counts(("c", 3)), 10)
    table.upsert(counts(("a", -1)), 2)
    assert_same_rows(table.read(), [("a", 2), ("b", 0), ("c", 3), (None, 1)])
    assert_same_rows(table.read(before=9), [("a", 1), ("b", 0), (None, 1)])
    assert_same_rows(table.changed_in(9), [("a", 2), ("c", 2)])
    with pytest.raises(ValueError, match="older"):
        table.upsert(counts(("a", -1)), 5)


def test_accumulate_is_idempotent_for_replayed_batches(spark, counts, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    for batch_no in (0, 0, 1, 1, 2):
        table.accumulate(counts((None, 1), (f"only {batch_no}", 5)), batch_no)
    assert_same_rows(
        table.read(), [(None, 3), ("only 0", 5), ("only 1", 5), ("only 2", 5)]
    )


def test_split_into_batches_preserves_order_and_row_count(spark):
    events_df = spark.range(300).selectExpr("id DIV 7 AS at")
    batches = [
        [at for (at,) in batch_df.collect()]
        for batch_df in split_into_batches(events_df, events_df["at"], 3)
    ]
    assert sum(map(len, batches)) == 300
    assert max(batches[0]) < min(batches[1]) and max(batches[1]) < min(batches[2])


def test_reach_covers_all_values_within_max_ranges(spark):
    for step in (1, 2**47):
        values_df = spark.range(-20_000, 20_000).selectExpr(
            f"nullif(id, 7) * {step} AS value"
        )
        reach = Reach.of(values_df, "value")
        assert reach.has_null and len(reach.ranges) <= MAX_RANGES
        assert values_df.where(reach.holds("value")).count() == 40_000
    assert Reach.of(spark.range(0), "id") == Reach((), has_null=False)


def test_history_skips_files_outside_requested_ranges(spark, odd_dir, tmp_path):
    history = PaymentHistory(read_table(spark, odd_dir, "payments"), str(tmp_path))
    id_ranges = Reach(((-50, -40), (8_990, 99_999)), has_null=False)
    time_ranges = Reach(((1_741_000_000, 1_741_003_600),), has_null=True)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        pruned_dfs = history.with_ids(id_ranges), history.at_times(time_ranges)
    for pruned_df, reach, column in zip(
        pruned_dfs, (id_ranges, time_ranges), ("transaction_id", "event_time")
    ):
        assert len(list(tmp_path.glob(f"by_{column}/rows/part*"))) == 8
        assert len(pruned_df.inputFiles()) == 2
        assert_same_rows(
            pruned_df,
            history.cleaned.where(reach.holds(column)).select(pruned_df.columns),
        )
    assert history.with_ids(Reach(((10**9, 10**10),), False)).isEmpty()
