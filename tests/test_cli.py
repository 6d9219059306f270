import shlex

import pytest

from tests import by_hand
from txrisk import catalog, cli
from txrisk.sources.tables import read_table


def run(command):
    cli.main(shlex.split(command))


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    help_text = capsys.readouterr().out
    for name in catalog.standard_jobs() | catalog.path_jobs():
        assert name.replace("_", "-") in help_text


def test_rejects_same_input_and_output_path(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"run-feature-build --input-path {tmp_path} --output-path {tmp_path}/")
    assert "same path" in capsys.readouterr().err


def test_scores_synthetic_payments_end_to_end(spark, tmp_path, capsys):
    raw_dir, features_dir, models_dir, scores_dir = (
        tmp_path / name for name in ("raw", "features", "m", "scores")
    )
    run(
        f"run-synthesis --row-count 3000 --anchor 2025-06-01T12:00 --seed 1 --output-path {raw_dir}"
    )
    run(f"run-feature-build --input-path {raw_dir} --output-path {features_dir}")
    common_args = (
        f"--input-path {features_dir} --model-path {models_dir} --key transaction_id"
    )
    run(f"run-training {common_args}")
    assert "roc_auc" in capsys.readouterr().out
    run(f"run-table-scoring {common_args} --output-path {scores_dir}")
    assert (
        spark.read.parquet(str(scores_dir))
        .where("gbt_probability BETWEEN 0 AND 1")
        .count()
        == 3000
    )


def test_save_to_writes_report(spark, tiny_dir, tmp_path):
    run(f"risk-flag-lift --data-dir {tiny_dir} --save-to {tmp_path}/lift")
    assert spark.read.parquet(f"{tmp_path}/lift").count() == 6


def test_stream_once_processes_available_input(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "payments").write.parquet(f"{tmp_path}/in/payments")
    run(
        f"live-merchant-profiling --inbox-dir {tmp_path}/in --output-dir {tmp_path}/out --once"
    )
    job = catalog.stream_jobs()["MerchantProfiling"](
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert job.result().count() > 0


def test_stream_supports_heartbeat_and_close(spark, tiny_dir, tmp_path):
    feed_df = read_table(spark, tiny_dir, "incoming_payments")
    feed_df.write.parquet(f"{tmp_path}/in/incoming_payments")
    command = (
        f"live-user-velocity --inbox-dir {tmp_path}/in --output-dir {tmp_path}/out"
    )
    run(f"{command} --heartbeat 2025-04-30T12:00")
    assert (
        spark.read.parquet(f"{tmp_path}/in/incoming_payments").count()
        == feed_df.count() + 1
    )
    run(f"{command} --close --max-batch-bytes 1000000")
    job = catalog.stream_jobs()["UserVelocity"](
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert job.result().count() == len(
        by_hand.query_reference_rows(tiny_dir, "stream_user_velocity")
    )
