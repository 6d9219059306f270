"""Ingestion tests using synthetic CSV lines and payloads, many intentionally malformed."""

import json

from tests import odd_tables
from tests.comparison import assert_same_rows
from txrisk.operators.requests import check_requests
from txrisk.plans import ingestion
from txrisk.plans.requests import run_request_scoring
from txrisk.plans.scoring import run_table_scoring
from txrisk.schemas import FEATURES
from txrisk.sources.csv_files import DROP_COLUMNS
from txrisk.sources.tables import read_table, get_table_path, get_table_paths

HEADER = ",".join(DROP_COLUMNS)


def test_every_csv_line_is_skipped_accepted_or_quarantined(spark, tmp_path, capsys):
    input_dir = tmp_path / "drops"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(
        "\r\n".join([HEADER, "", *odd_tables.CSV_LINES, HEADER])
    )
    (input_dir / "empty.csv").write_text("")
    df = ingestion.run_csv_ingest(
        spark, str(input_dir), f"{tmp_path}/out", f"{tmp_path}/bad"
    )

    rejected = [
        (line, reason) for line, reason in odd_tables.CSV_LINES.items() if reason
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/bad")
    assert_same_rows(quarantine.select("raw_line", "reject_reason"), rejected)
    assert df.count() + len(rejected) == len(odd_tables.CSV_LINES)
    quoted = df.where("transaction_id = -2").first()
    assert (quoted.amount, quoted.country, quoted.device_type) == (
        -0.25,
        None,
        'pos, "lane 4"',
    )
    assert "tx_timestamp: timestamp_ntz" in capsys.readouterr().out


def test_csv_inspection_infers_unknown_schema(spark, tmp_path):
    (tmp_path / "other.csv").write_text("id,price,note\n1,2.5,x\n")
    df = ingestion.run_csv_inspection(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("price", "double"), ("note", "string")]


def test_csv_export_round_trips_edge_case_strings_and_amounts(spark, tmp_path):
    texts = [
        '"',
        '""',
        " ",
        "\t",
        "\n",
        "\r",
        "a\rb",
        "\r\n",
        '\\"',
        "#",
        "a\0b",
        "\ufeff",
        "null",
    ]
    texts += [HEADER, f"\n{HEADER}\n", ' "a" ', "😀," * 30_000]
    amounts = (0.1 + 0.2, 5e-324, -1.7976931348623157e308)
    payments = [
        {
            "transaction_id": i,
            "amount": amounts[i % 3],
            "country": text,
            "device_type": text * 2,
        }
        for i, text in enumerate(texts)
    ]
    data_dir = odd_tables.write_tables(tmp_path, payments=payments)
    exported = ingestion.run_csv_export(
        spark, get_table_path(data_dir, "payments"), f"{tmp_path}/csv"
    )
    rows = exported.select(*payments[0]).orderBy("transaction_id").collect()
    assert [row.asDict() for row in rows] == payments
    assert all(
        file.read_text().startswith(HEADER) for file in tmp_path.glob("csv/*.csv")
    )


def test_check_requests_classifies_edge_case_payloads(spark):
    requests = spark.createDataFrame(
        [(text,) for text in odd_tables.PAYLOADS], "payload string"
    )
    validated = check_requests(requests.selectExpr("payload AS sent", "payload"))
    assert dict(validated.select("sent", "verdict").collect()) == odd_tables.PAYLOADS


def test_missing_and_invalid_fields_are_listed_in_feature_order(spark):
    fields = dict.fromkeys(reversed(FEATURES[2:]), 1) | {
        FEATURES[9]: None,
        FEATURES[4]: "x",
    }
    row = check_requests(
        spark.createDataFrame([(json.dumps(fields),)], "payload string")
    ).first()
    assert row.absent_fields == list(FEATURES[:2])
    assert row.invalid_fields == [FEATURES[4], FEATURES[9]]


def test_json_requests_are_scored_or_quarantined(spark, odd_dir, tmp_path):
    payloads = [
        "{}",
        json.dumps(dict.fromkeys(FEATURES, 0)),
        '{"amount_log": "x"}',
        "{",
    ]
    lines = [
        json.dumps({"request_id": i, "payload": text})
        for i, text in enumerate(payloads)
    ]
    (tmp_path / "log.json").write_text("\n".join(lines * 2))

    def score_requests(lenient):
        paths = (
            f"{tmp_path}/log.json",
            get_table_path(odd_dir, "saved_models"),
            f"{tmp_path}/out",
        )
        responses = run_request_scoring(
            spark, *paths, f"{tmp_path}/bad", lenient, "json"
        )
        quarantine = spark.read.parquet(f"{tmp_path}/bad").select("payload", "verdict")
        return responses.orderBy("request_id").collect(), dict(quarantine.collect())

    (defaulted, explicit_zeros), lenient_rejected = score_requests(lenient=True)
    assert (defaulted.defaulted_count, explicit_zeros.defaulted_count) == (13, 0)
    assert defaulted.fraud_probability == explicit_zeros.fraud_probability
    assert lenient_rejected == {payloads[2]: "invalid", "{": "malformed"}

    (complete,), strict_rejected = score_requests(lenient=False)
    assert complete.request_id == 1
    assert strict_rejected == lenient_rejected | {"{}": "incomplete"}


def test_json_and_parquet_inputs_produce_same_scores(spark, odd_dir, tmp_path):
    records, models = get_table_paths(odd_dir, "feature_records", "saved_models")
    spark.read.parquet(records).write.json(f"{tmp_path}/json")
    assert_same_rows(
        run_table_scoring(
            spark, f"{tmp_path}/json", models, f"{tmp_path}/a", input_format="json"
        ),
        run_table_scoring(spark, records, models, f"{tmp_path}/b"),
    )


def test_csv_export_and_ingest_preserve_amount_precision(spark, tmp_path):
    amounts = [
        12_500_000.0,
        0.0005,
        1e22,
        -1.2345678901234567e-9,
        5e-324,
        1.7976931348623157e308,
    ]
    payments = [
        {"transaction_id": i, "amount": amount} for i, amount in enumerate(amounts)
    ]
    data_dir = odd_tables.write_tables(tmp_path, payments=payments)
    ingestion.run_csv_export(
        spark, get_table_path(data_dir, "payments"), f"{tmp_path}/csv"
    )
    df = ingestion.run_csv_ingest(
        spark, f"{tmp_path}/csv", f"{tmp_path}/out", f"{tmp_path}/bad"
    )
    assert [row.amount for row in df.orderBy("transaction_id").collect()] == amounts


def test_csv_ingest_reads_parquet_archive_and_previews_five_rows(
    spark, odd_dir, tmp_path, capsys
):
    read_table(spark, odd_dir, "csv_lines").write.parquet(f"{tmp_path}/archive")
    paths = (f"{tmp_path}/{name}" for name in ("archive", "out", "bad"))
    assert ingestion.run_csv_ingest(spark, *paths, input_format="parquet").count() > 5
    header, *rows = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert "transaction_id" in header and len(rows) == 5


def test_check_requests_classifies_payloads_exceeding_parser_limits(spark):
    make_payload = odd_tables.payload
    digits = "3" * 1_200
    nested = '[{"a": ' * 550 + "1" + "}]" * 550
    expected = {
        make_payload(f"0.{digits}"): "complete",
        make_payload(extra=f', "{"k" * 60_000}" : "[{digits}"'): "complete",
        make_payload(extra=f', "more": {nested}'): "complete",
        f'{{"more": {nested}}}': "incomplete",
        make_payload(nested): "invalid",
        make_payload(digits): "invalid",
        make_payload(f"0{digits}"): "malformed",
        make_payload(extra=f", {digits}: 1"): "malformed",
        make_payload(extra=f', "{"k" * 60_000}\\q": 1'): "malformed",
        make_payload(extra=f', "more": {nested.replace("1", "1,")}'): "malformed",
        make_payload(extra=f', "more": {nested[:-1]}'): "malformed",
        make_payload(extra=f', "more": {nested[:-1]}}}'): "malformed",
        make_payload(f"0.{digits}") + " {}": "malformed",
        nested: "malformed",
    }
    requests = spark.createDataFrame(
        list(enumerate(expected)), "request_id long, payload string"
    )
    validated = check_requests(requests).orderBy("request_id").collect()
    assert [row.verdict for row in validated] == list(expected.values())
    assert validated[0].feature_values[0] == 1 / 3


def test_csv_export_respects_max_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("txrisk.sources.csv_files.MAX_ROWS_PER_FILE", 4)
    payments = [{"transaction_id": i} for i in range(10)]
    data_dir = odd_tables.write_tables(tmp_path, payments=payments)
    exported = ingestion.run_csv_export(
        spark, get_table_path(data_dir, "payments"), f"{tmp_path}/csv"
    )
    files = [path.read_text().splitlines() for path in tmp_path.glob("csv/*.csv")]
    assert sorted(len(lines) - 1 for lines in files) == [2, 4, 4]
    assert all(lines[0].startswith("transaction_id,user_id,") for lines in files)
    assert sorted(row["transaction_id"] for row in exported.collect()) == list(
        range(10)
    )
