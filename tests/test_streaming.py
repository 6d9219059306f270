from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.comparison import assert_same_rows, connect_duckdb
from txrisk import definitions
from txrisk.models.releases import Registry
from txrisk.schemas import INCOMING_PAYMENTS, LABEL_UPDATES, PAYMENTS
from txrisk.sources.tables import read_table, create_single_partition_df, get_table_path
from txrisk.streaming import merchants, payments, provisional, requests, users
from txrisk.streaming.jobs import (
    LABELLED_PAYMENTS,
    LIVE_PAYMENTS,
    SCORING_REQUESTS,
    VERDICTS,
    FeedClosedError,
)
from txrisk.streaming.replay import (
    create_job,
    compute_state_partition_count,
    split_feed_into_batches,
)

START = datetime(2025, 4, 1)
START_SECONDS = 1743465600
HOUR, DAY = 3_600, 86_400

SINGLE_STATE_PARTITION_CONF = {"spark.sql.shuffle.partitions": 1}


def defined(data_dir, name):
    return connect_duckdb(data_dir).sql(definitions.sql(name))


def make_incoming_payments(spark, *timings):
    """Build one user's payments from (id, event time, arrival time), in seconds since START."""
    rows = [
        {
            "transaction_id": transaction_id,
            "user_id": 1,
            "merchant_id": transaction_id % 3,
            "amount": 10.0,
            "tx_timestamp": START + timedelta(seconds=event_seconds),
            "arrived_at": (START + timedelta(seconds=arrival_seconds)).isoformat(),
        }
        for transaction_id, event_seconds, arrival_seconds in timings
    ]
    return create_single_partition_df(spark, rows, INCOMING_PAYMENTS)


def catch_up_and_count_state_rows(job):
    query = job.start(availableNow=True)
    query.awaitTermination()
    return [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ]


def inject_crash_after_write(job, monkeypatch):
    """Fail the next batch after it is written to the job's tables, before the checkpoint commit."""
    write_batch = job.write_batch

    def write_and_crash(batch_df, batch_no):
        write_batch(batch_df, batch_no)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "write_batch", write_and_crash)
        job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (merchants.MerchantProfiling, "stream_merchant_profile"),
        (users.UserBursts, "stream_user_bursts"),
    ],
)
def test_recovers_from_crash_between_write_and_commit(
    spark, odd_dir, monkeypatch, job_type, definition
):
    job = create_job(spark, job_type)
    (feed,) = job.feeds
    first_batch, second_batch = split_feed_into_batches(spark, odd_dir, feed, 2)
    job.deliver(feed, first_batch)
    job.catch_up()
    job.deliver(feed, second_batch)
    job.close()
    inject_crash_after_write(job, monkeypatch)
    job.catch_up()
    assert_same_rows(job.result(), defined(odd_dir, definition))


def test_redelivered_requests_are_deduplicated_after_crash(spark, odd_dir, monkeypatch):
    job = create_job(
        spark,
        requests.MonitoredScoring,
        model_path=get_table_path(odd_dir, "saved_models"),
    )
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    job.deliver(SCORING_REQUESTS, requests_df.where("request_id % 2 = 0"))
    job.catch_up()
    job.deliver(SCORING_REQUESTS, requests_df)
    inject_crash_after_write(job, monkeypatch)
    job.catch_up()
    assert_same_rows(job.result(), defined(odd_dir, "stream_score_monitor"))
    checked_requests = by_hand.query_reference_rows(odd_dir, "checked_requests")
    assert job.quarantine.read().count() == (~checked_requests.is_accepted).sum()


def test_redelivered_payments_are_deduplicated_regardless_of_delay(spark, odd_dir):
    job = create_job(
        spark, payments.PaymentLanding, history_path=get_table_path(odd_dir, "payments")
    )
    feed_df = read_table(spark, odd_dir, "incoming_payments")
    for batch_df in (feed_df.where("transaction_id % 2 = 0"), feed_df):
        job.deliver(LIVE_PAYMENTS, batch_df)
        job.catch_up()
    assert_same_rows(job.result(), defined(odd_dir, "stream_ingest_payments"))
    cleaned_feed = by_hand.query_reference_rows(odd_dir, "cleaned_feed")
    assert (
        job.quarantine.read().count()
        == (cleaned_feed.is_new & cleaned_feed.event_time.isna()).sum()
    )


def test_merchant_profile_is_updated_after_each_batch(spark, odd_dir):
    job = create_job(spark, merchants.MerchantProfiling)
    batch_df = read_table(spark, odd_dir, "payments").where("transaction_id > 8000")
    job.deliver(LABELLED_PAYMENTS, batch_df)
    job.catch_up()
    counts_df = job.result().select("merchant_id", "tx_count_merchant")
    assert_same_rows(counts_df, batch_df.groupBy("merchant_id").count())


def test_late_payment_merges_two_bursts(spark):
    job = create_job(spark, users.UserBursts)
    event_times = [0, 1, 2, 3, 1203, 1204, 1205, 1206]
    job.deliver(
        LIVE_PAYMENTS,
        make_incoming_payments(
            spark, *((tx_id, t, t) for tx_id, t in enumerate(event_times))
        ),
    )
    job.catch_up()
    job.deliver(
        LIVE_PAYMENTS,
        make_incoming_payments(spark, (8, 603, 603 + 86400), (9, 604, 605 + 86400)),
    )
    job.close()
    job.catch_up()
    assert_same_rows(job.result(), [(1, START_SECONDS, START_SECONDS + 1206, 9, 3)])
    assert_same_rows(job.untimely.read().select("transaction_id"), [(9,)])


def test_finalised_payments_are_evicted_from_state(spark):
    job = create_job(spark, users.UserVelocity)
    hourly_timings = [(hour, hour * 3600, hour * 3600) for hour in range(24 * 20)]
    job.deliver(LIVE_PAYMENTS, make_incoming_payments(spark, *hourly_timings))
    (state_row_count,) = catch_up_and_count_state_rows(job)
    assert state_row_count == 49
    assert job.result().count() == len(hourly_timings) - state_row_count


def test_matches_label_updates_that_arrive_before_their_payments(spark):
    job = create_job(spark, payments.LabelMatching)
    updates = [
        {
            "update_id": day,
            "transaction_id": 1,
            "is_fraud": 1,
            "reported_at": (START + timedelta(days=day)).isoformat(),
        }
        for day in (0, 7, 8, 60)
    ]
    job.deliver(VERDICTS, create_single_partition_df(spark, updates, LABEL_UPDATES))
    job.catch_up()
    job.deliver(LIVE_PAYMENTS, make_incoming_payments(spark, (1, 0, 0), (2, 0, 0)))
    job.heartbeat(START + timedelta(days=90))
    state_row_counts = catch_up_and_count_state_rows(job)
    joined_df = job.result().select("transaction_id", "update_id")
    assert_same_rows(joined_df, [(1, 0), (1, 7), (2, None)])
    assert state_row_counts == [
        1,
        1,
        1,
    ], "each operator should hold nothing but a heartbeat"


@pytest.mark.job("stream_model_hot_swap", "odd_dir")
def test_each_response_is_scored_by_its_reported_release(result, odd_dir):
    responses = result.to_pandas().sort_values("received_at")
    checked_requests = by_hand.query_reference_rows(odd_dir, "checked_requests")
    assert sorted(responses.request_id) == sorted(checked_requests.request_id)
    assert (
        responses.model_id.is_monotonic_increasing and responses.model_id.nunique() == 2
    )

    reference_scores = connect_duckdb(odd_dir).sql(
        f"WITH models AS (FROM saved_models), inputs AS ({definitions.sql('checked_requests')}) "
        f"FROM ({definitions.sql('tree_scores')})"
    )
    expected = {
        (model_id, request_id): score
        for model_id, request_id, score, _ in reference_scores.fetchall()
    }
    scored = responses.dropna(subset="fraud_probability")
    assert len(scored) == checked_requests.is_accepted.sum()
    keys = zip(scored.model_id, scored.request_id)
    assert np.allclose(scored.fraud_probability, [expected[key] for key in keys])


def deliver_and_catch_up(job, *timings):
    job.deliver(LIVE_PAYMENTS, make_incoming_payments(job.spark, *timings))
    job.catch_up(SINGLE_STATE_PARTITION_CONF)


def collect_transaction_ids(df):
    return sorted(row["transaction_id"] for row in df.collect())


@pytest.mark.parametrize("job_type", [users.UserVelocity, payments.LabelMatching])
def test_every_late_payment_is_written_to_result_or_overdue_table(spark, job_type):
    job, now = create_job(spark, job_type), 10 * DAY
    job.heartbeat(START + timedelta(seconds=now))
    deliver_and_catch_up(job, (1, now, now))
    late_cutoff = now - (DAY if job_type is payments.LabelMatching else 2 * DAY + 1)
    event_times = {
        2: now - 2 * HOUR,
        3: now - 3 * DAY,
        4: late_cutoff,
        5: late_cutoff + 1,
    }
    job.heartbeat(START + timedelta(days=11))
    deliver_and_catch_up(
        job, *((tx_id, time, time) for tx_id, time in event_times.items())
    )
    job.deliver(
        LIVE_PAYMENTS, make_incoming_payments(spark, (6, 11 * DAY, 11 * DAY + 5))
    )
    job.close()
    job.catch_up()
    result_ids = collect_transaction_ids(job.result())
    overdue_ids = collect_transaction_ids(job.overdue(LIVE_PAYMENTS).read())
    assert (result_ids, overdue_ids) == ([1, 2, 5, 6], [3, 4])

    post_close_df = make_incoming_payments(spark, (7, 12 * DAY, 12 * DAY))
    with pytest.raises(FeedClosedError):
        job.deliver(LIVE_PAYMENTS, post_close_df)
    post_close_df.write.mode("append").parquet(job.inbox(LIVE_PAYMENTS))
    with pytest.raises(StreamingQueryException, match="after it was closed"):
        job.catch_up()
    assert collect_transaction_ids(job.overdue(LIVE_PAYMENTS).read()) == [3, 4, 7]


def test_spike_job_writes_late_payments_to_overdue_table(spark):
    job = create_job(spark, merchants.MerchantSpikes, disorder_seconds=2 * DAY)
    deliver_and_catch_up(job, (1, 10 * DAY, 10 * DAY))
    deliver_and_catch_up(
        job, (2, 5 * DAY, 5 * DAY), *((3 * n, 7 * DAY, 7 * DAY) for n in range(21))
    )
    assert collect_transaction_ids(job.overdue(LIVE_PAYMENTS).read()) == [2]
    assert {row["payment_count"] for row in job.result().collect()} == {21}


def test_live_scoring_picks_up_new_release_and_appended_history(
    spark, odd_dir, tmp_path
):
    release = Registry.in_data_dir(spark, odd_dir).newest()
    paths = {"history_path": f"{tmp_path}/history", "model_path": f"{tmp_path}/models"}
    job = create_job(spark, payments.PaymentScoring, **paths)
    query = job.start(SINGLE_STATE_PARTITION_CONF)
    try:
        for step in (1, 2):
            history_row = {
                "transaction_id": -step,
                "merchant_id": 0,
                "is_fraud": step - 1,
            }
            create_single_partition_df(spark, [history_row], PAYMENTS).write.mode(
                "append"
            ).parquet(paths["history_path"])
            job.registry.publish_next(release)
            now = 10 * DAY * step
            job.deliver(
                LIVE_PAYMENTS, make_incoming_payments(spark, (3 * step, now, now))
            )
            job.heartbeat(START + timedelta(days=3, seconds=now))
            query.processAllAvailable()
    finally:
        query.stop()
    decisions_df = job.decisions.read().select(
        "transaction_id", "model_id", "merchant_fraud_rate"
    )
    assert_same_rows(decisions_df, [(3, 1, 0.0), (6, 2, 0.5)])


def test_provisional_decisions_are_unaffected_by_duplicates_and_crash(
    spark, odd_dir, monkeypatch
):
    history_path = get_table_path(odd_dir, "payments")
    model_path = get_table_path(odd_dir, "saved_models")
    job = create_job(
        spark,
        provisional.ProvisionalScoring,
        history_path=history_path,
        model_path=model_path,
    )
    first_batch, second_batch = split_feed_into_batches(
        spark, odd_dir, LIVE_PAYMENTS, 2
    )
    job.deliver(LIVE_PAYMENTS, first_batch)
    inject_crash_after_write(job, monkeypatch)
    job.deliver(LIVE_PAYMENTS, first_batch.union(second_batch))
    job.catch_up()
    reviewed_df = provisional.run_decision_review(
        spark, job.output_dir, history_path, model_path
    )
    expected = defined(odd_dir, "stream_provisional_decisions").fetchall()
    assert_same_rows(reviewed_df, expected)
    overturned_df = spark.read.parquet(f"{job.output_dir}/overturned")
    assert_same_rows(overturned_df, [row for row in expected if row[-1]])


def test_replay_state_partition_count_exceeds_cores_only_for_large_inputs():
    row_counts = 0, 100_000, 1_000_000, 10_000_000, 60_000_000
    assert [
        compute_state_partition_count(row_count, cores=12) for row_count in row_counts
    ] == [1, 5, 12, 12, 36]
