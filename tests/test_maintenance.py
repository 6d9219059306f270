"""Verify that persisted tables stay correct when updates are reordered, replayed or resumed."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import definitions
from txrisk.concurrency import map_concurrently
from txrisk.operators.features import WINDOW_COLUMNS
from txrisk.plans import corrections, daily, labels, maintenance, scoring
from txrisk.plans.backfill import run_backfill
from txrisk.sources.csv_files import DROP_COLUMNS
from txrisk.sources.folders import new_work_folder
from txrisk.sources.tables import read_table, get_table_path, get_table_paths


def query_reference_rows(data_dir, name):
    return connect_duckdb(data_dir).sql(definitions.sql(name))


@pytest.fixture
def history(spark, odd_dir):
    return read_table(spark, odd_dir, "payments")


@pytest.fixture
def feed_batches(spark, odd_dir):
    """Return three batches: a subset of the feed, the full feed, and a replay of the full feed."""
    feed = read_table(spark, odd_dir, "incoming_payments")
    return [(feed.where("transaction_id % 2 = 0"), 1), (feed, 2), (feed, 2)]


def test_incremental_profile_refresh_matches_rebuild(
    spark, odd_dir, history, feed_batches, tmp_path
):
    updates = read_table(spark, odd_dir, "label_updates")
    table = maintenance.MerchantProfileTable(history, str(tmp_path))
    for incoming, batch_no in feed_batches:
        table.refresh(
            incoming, updates.where(f"update_id % 2 = {batch_no - 1}"), batch_no
        )
    assert_same_rows(
        table.profile(), query_reference_rows(odd_dir, "refresh_merchant_profile")
    )


def test_incremental_window_repair_matches_rebuild(
    odd_dir, history, feed_batches, tmp_path
):
    windows = maintenance.WindowTable(history, str(tmp_path))
    for incoming, batch_no in feed_batches:
        windows.repair(incoming, batch_no)
    columns = ["transaction_id", *WINDOW_COLUMNS]
    rebuilt = connect_duckdb(odd_dir).sql(
        f"WITH subjects AS ({definitions.sql('all_payments')}) "
        f"SELECT {', '.join(columns)} FROM ({definitions.sql('trailing_windows')}) WHERE NOT is_new"
    )
    assert_same_rows(windows.table.read().select(columns), rebuilt)


def test_incremental_snapshot_refresh_matches_rebuild(
    odd_dir, history, feed_batches, tmp_path
):
    snapshot = maintenance.UserSnapshotTable(history, str(tmp_path))
    for incoming, batch_no in feed_batches:
        snapshot.refresh(incoming, batch_no)
    assert_same_rows(
        snapshot.table.read(), query_reference_rows(odd_dir, "user_feature_snapshot")
    )


def test_interrupted_batch_cannot_be_skipped(odd_dir, history, feed_batches, tmp_path):
    feed, _ = feed_batches[-1]
    snapshot = maintenance.UserSnapshotTable(history, str(tmp_path))
    snapshot.take_in(feed, 2)
    with pytest.raises(ValueError, match="run again"):
        snapshot.refresh(feed, 3)
    with pytest.raises(ValueError, match="above 2"):
        snapshot.refresh(feed, 1)
    snapshot.refresh(feed, 2)
    assert_same_rows(
        snapshot.table.read(), query_reference_rows(odd_dir, "user_feature_snapshot")
    )


def test_payment_scoring_is_idempotent(spark, tiny_dir, tmp_path):
    inputs = get_table_paths(tiny_dir, "payments", "incoming_payments", "saved_models")
    scoring.run_payment_scoring(spark, *inputs, str(tmp_path))
    decisions = scoring.run_payment_scoring(spark, *inputs, str(tmp_path))
    assert_same_rows(
        decisions, query_reference_rows(tiny_dir, "score_incoming_payments")
    )


def test_label_merge_handles_out_of_order_and_replayed_updates(
    spark, odd_dir, tmp_path
):
    payments = read_table(spark, odd_dir, "payments")
    updates = read_table(spark, odd_dir, "label_updates")
    is_late = updates["reported_at"] > "2025-03-15"
    history = labels.LabelledHistory(spark, str(tmp_path))
    history.create(payments)
    for batch_no, predicate in ((1, is_late), (2, ~is_late), (2, ~is_late)):
        history.merge(updates.where(predicate), batch_no)
    unmatched = updates.join(payments, "transaction_id", "left_anti").select(
        *updates.columns
    )
    assert_same_rows(history.unmatched.read(), unmatched.distinct())

    inputs = get_table_paths(odd_dir, "payments", "label_updates")
    merged = labels.run_label_merge(spark, *inputs, str(tmp_path))
    expected = query_reference_rows(odd_dir, "merge_label_updates")
    assert_same_rows(merged.select(*expected.columns), expected)
    without_label = payments.drop("is_fraud")
    assert merged.select(*without_label.columns).exceptAll(without_label).isEmpty()


def test_backfill_resumes_and_reruns_single_partition(spark, odd_dir, tmp_path):
    def backfill(*dates, **options):
        history_path = get_table_path(odd_dir, "payments")
        summary = run_backfill(spark, history_path, str(tmp_path), *dates, **options)
        return summary.toArrow(), set(tmp_path.glob("*/*.parquet"))

    first_summary, first_files = backfill(date(2025, 3, 2), date(2025, 3, 4))
    assert first_summary.num_rows == 3
    _, all_files = backfill()
    assert first_files < all_files

    summary, files = backfill(date(2025, 3, 3), date(2025, 3, 3), rerun=True)
    assert {file.parent.name for file in files ^ all_files} == {"tx_date=2025-03-03"}
    assert_same_rows(summary, query_reference_rows(odd_dir, "backfill_daily_features"))


def test_jobs_ingest_new_batches_ignore_replays_and_remove_temp_dirs(
    spark, odd_dir, tmp_path
):
    keys = {"incoming_payments": "transaction_id", "label_updates": "update_id"}
    for name, key in keys.items():
        for batch in (0, 1):
            df = read_table(spark, odd_dir, name).where(f"pmod({key}, 2) = {batch}")
            df.write.parquet(f"{tmp_path}/{name}-{batch}")
    jobs = {
        "merge_label_updates": (labels.run_label_merge, ["label_updates"]),
        "refresh_merchant_profile": (maintenance.run_profile_refresh, list(keys)),
        "user_feature_snapshot": (
            maintenance.run_snapshot_refresh,
            ["incoming_payments"],
        ),
        "repair_windows_after_late_rows": (
            maintenance.run_window_repair,
            ["incoming_payments"],
        ),
    }

    def run_batches(name):
        (job, tables), history_path = jobs[name], get_table_path(odd_dir, "payments")
        for batch in (0, 1, 0):
            inputs = (f"{tmp_path}/{table}-{batch}" for table in tables)
            result = job(spark, history_path, *inputs, f"{tmp_path}/{name}")
        return result

    temp_root = Path(urlparse(new_work_folder(spark, "unused")).path).parent
    dirs_before = set(temp_root.glob("*"))
    results = dict(zip(jobs, map_concurrently(spark, run_batches, jobs)))
    assert set(temp_root.glob("*")) == dirs_before

    history = read_table(spark, odd_dir, "payments")
    repair_job = "repair_windows_after_late_rows"
    results[repair_job] = maintenance.WindowTable(
        history, f"{tmp_path}/{repair_job}"
    ).table.read()
    stale_ids = [row[0] for row in query_reference_rows(odd_dir, repair_job).fetchall()]
    results[repair_job] = results[repair_job].where(
        f"transaction_id IN {tuple(stale_ids)}"
    )
    for name, result in results.items():
        columns = [
            column
            for column in query_reference_rows(odd_dir, name).columns
            if column in result.columns
        ]
        assert_same_rows(
            result.select(columns), query_reference_rows(odd_dir, name).select(*columns)
        )


def test_daily_cycle_resumes_and_reruns_single_day(spark, odd_dir, tmp_path):
    def run_cycle(first_day, last_day, **options):
        date_range = date(2025, 3, first_day), date(2025, 3, last_day)
        decisions = daily.run_daily_cycle(
            spark, odd_dir, str(tmp_path), *date_range, **options
        )
        return decisions.toArrow(), set(tmp_path.glob("decisions/*/*.parquet"))

    _, first_files = run_cycle(8, 8)
    _, all_files = run_cycle(1, 9)
    decisions, files = run_cycle(8, 8, rerun=True)
    assert first_files < all_files and all_files - files == first_files
    expected = query_reference_rows(odd_dir, "daily_refresh_and_score").filter(
        "run_date <= '2025-03-09'"
    )
    assert_same_rows(decisions, expected)


def test_csv_merge_handles_out_of_order_files_and_interruption(
    spark, tmp_path, monkeypatch
):
    def write_and_merge(name, *lines):
        (tmp_path / "drops" / name).write_text(
            "\r\n".join([",".join(DROP_COLUMNS), *lines, ""])
        )
        merged = corrections.run_csv_merge(
            spark, f"{tmp_path}/drops", f"{tmp_path}/out"
        )
        return merged.select(
            "amount", "line_no", "line_count", "version_count", "first_amount"
        )

    def interrupt(*_):
        raise InterruptedError

    (tmp_path / "drops").mkdir()
    merged = write_and_merge(
        "b.csv", "7,u,m,2.0,,,,", "007,u,m,2,,,,", "7,u,m,oops,,,,"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corrections, "_latest_versions", interrupt)
        write_and_merge("a.csv", "7,u,m,,,,,")
    assert_same_rows(merged, [(2.0, 3, 2, 1, 2.0)])
    for _ in range(2):
        merged = write_and_merge("c.csv", "7,u,m,-0.0,,,,", "7,u,m,0,,,,")
        assert_same_rows(merged, [(0.0, 3, 5, 3, None)])
