"""Tests for trailing windows computed on arrival for hot keys: shuffle plan and oversized blocks."""

import re

from tests.comparison import assert_same_rows
from tests.test_trailing import SCHEMA, WINDOWS, brute_force_aggregate, random_events
from txrisk.operators import arrivals


def compute_windows_on_arrival(spark, events, windows):
    history_df, feed_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in (events[:200], events[200:])
    )
    payments_df = feed_df.selectExpr(
        "*", "id AS transaction_id", "id DIV 3 AS arrived_at"
    )
    return arrivals.with_trailing_on_arrival(
        payments_df, windows, history_df, busy_rows=20
    )


def test_payments_are_shuffled_before_exploding_into_cells(spark, capsys):
    compute_windows_on_arrival(spark, random_events(600), WINDOWS[:3]).explain()
    shuffles = re.findall(r"Exchange \w+partitioning.*", capsys.readouterr().out)
    assert any("block#" in shuffle for shuffle in shuffles)
    assert not any("cell#" in shuffle for shuffle in shuffles)


def test_windows_across_oversized_and_normal_blocks_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(arrivals, "CROWDED_BLOCK_ROWS", 70)
    events, windows = random_events(600), WINDOWS[:3]
    result_df = compute_windows_on_arrival(spark, events, windows)
    expected = [
        (
            row["id"],
            *(
                brute_force_aggregate(row, events[: row["id"] + 1], window)
                for window in windows
            ),
        )
        for row in events[200:]
    ]
    assert_same_rows(
        result_df.select("id", *(window.name for window in windows)), expected
    )
