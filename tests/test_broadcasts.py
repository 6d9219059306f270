"""Tests that broadcast size stays bounded regardless of batch size or the number of days in a run."""

import time
from datetime import date

import pytest

from txrisk.incremental import UpsertTable
from txrisk.operators import skew, trailing
from txrisk.operators.deliveries import deduplicate_new_rows
from txrisk.plans import daily


@pytest.mark.parametrize(("count", "is_broadcast"), [(1_000, True), (250_000, False)])
def test_only_small_batches_are_broadcast(spark, capsys, count, is_broadcast):
    new_df = deduplicate_new_rows(spark.range(count), spark.range(2, 300_000), "id")
    assert sorted(row["id"] for row in new_df.collect()) == [0, 1]
    new_df.explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_upserted_keys_above_threshold_are_not_broadcast(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(20), 0)
    table.upsert(spark.range(10, 30), 1)
    result_df = table.read()
    assert sorted(row["id"] for row in result_df.collect()) == list(range(30))
    result_df.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out


def test_undersized_bitmap_filter_keeps_all_rows_in_window_range(spark, monkeypatch):
    monkeypatch.setattr(trailing, "NEAR_WORDS", 8)
    history_df = spark.range(2_000).selectExpr(
        "int(nullif(id, 0)) AS user", "95L AS event_time"
    )
    batch_df = spark.range(100).selectExpr(
        "nullif(id, 0) AS user", "100L AS event_time"
    )
    actual = trailing.prune_to_window_range(
        history_df, batch_df, [trailing.TrailingWindow("count", "user", 10)]
    ).collect()
    assert {None, *range(1, 100)} <= {row["user"] for row in actual}
    assert len(set(actual)) == len(actual) < 1_000


def test_daily_cycle_scores_at_most_two_days_concurrently(
    spark, empty_dir, tmp_path, monkeypatch
):
    days = [date(2025, 3, day) for day in range(1, 9)]
    running = set()
    concurrency_samples = []

    def fake_decide(_, day):
        running.add(day)
        time.sleep(0.1)
        concurrency_samples.append(len(running))
        running.remove(day)

    monkeypatch.setattr(daily.DailyScoringPipeline, "arrival_dates", lambda _: days)
    monkeypatch.setattr(daily.DailyScoringPipeline, "refresh", lambda *_: None)
    monkeypatch.setattr(daily.DailyScoringPipeline, "decide", fake_decide)
    daily.run_daily_cycle(spark, empty_dir, str(tmp_path))
    assert len(concurrency_samples) == len(days) and max(concurrency_samples) <= 2
