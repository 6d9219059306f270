"""Small tables of edge-case rows. All values are synthetic test data.

The keys are skewed: one user and one merchant each account for a third of the payments. Timestamps
are coarse-grained, so ties and events exactly on a window boundary are common.
"""

import json
import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from txrisk.schemas import FEATURES, RISK_FLAGS
from txrisk.sources.csv_files import DROP_COLUMNS
from txrisk.sources.tables import get_table_path

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIMESTAMP = pa.timestamp("us")

_PAYMENT_FIELDS = {
    "transaction_id": LONG,
    "user_id": LONG,
    "merchant_id": LONG,
    "amount": DOUBLE,
    "country": TEXT,
    "device_type": TEXT,
}
_NODE_FIELDS = {
    "node_no": INT,
    "feature": TEXT,
    "threshold": DOUBLE,
    "left_no": INT,
    "right_no": INT,
    "node_value": DOUBLE,
}
_FEATURE_TYPES = {
    name: INT if name in RISK_FLAGS else LONG if name.startswith("tx_count") else DOUBLE
    for name in FEATURES
}
SCHEMAS = {
    "model_deployments": {
        "deployment_id": pa.int64(),
        "model_id": pa.int64(),
        "deployed_at": TIMESTAMP,
    },
    "payments": _PAYMENT_FIELDS
    | {
        "is_risky_user": INT,
        "is_risky_merchant": INT,
        "is_fraud": INT,
        "tx_timestamp": TEXT,
    },
    "incoming_payments": _PAYMENT_FIELDS
    | {"tx_timestamp": TEXT, "arrived_at": TIMESTAMP},
    "label_updates": {
        "update_id": LONG,
        "transaction_id": LONG,
        "is_fraud": INT,
        "channel": TEXT,
        "reported_at": TIMESTAMP,
        "note": TEXT,
    },
    "csv_lines": {"line_id": LONG, "file_name": TEXT, "line_no": INT, "raw_line": TEXT},
    "feature_records": {"record_id": LONG, **_FEATURE_TYPES, "is_fraud": INT},
    "scoring_requests": {
        "request_id": LONG,
        "received_at": TIMESTAMP,
        "caller": TEXT,
        "payload": TEXT,
    },
    "saved_models": {
        "model_id": LONG,
        "saved_at": TIMESTAMP,
        "scaler_json": TEXT,
        "lr_intercept": DOUBLE,
        "lr_coefficients": pa.list_(
            pa.struct({"feature": TEXT, "coefficient": DOUBLE})
        ),
        "trees": pa.list_(
            pa.struct(
                {"tree_weight": DOUBLE, "nodes": pa.list_(pa.struct(_NODE_FIELDS))}
            )
        ),
    },
}

HISTORY_START = datetime(2025, 2, 28)
FEED_START = datetime(2025, 3, 8)

EDGE_CASE_AMOUNTS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -1.0,
    -250.5,
    2500.0,
    3000.0,
    1e15,
    1e-7,
)
EDGE_CASE_TEXTS = (
    None,
    "",
    "us",
    " US",
    "US ",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é里",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "2025-03-09",
    "2025-02-30 10:00:00",
    "2025-03-09T10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 23:59:60",
    "2025-03-09 10:00:00\n",
    " 2025-03-09 10:00:00",
    "2025-3-9 10:00:00.5",
    "0000-00-00 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:30:00",
    "1970-01-01 00:10:00",
    "2025-03-09 02:30:00",
    "2045-03-09 10:00:00",
    "9999-12-31 23:59:59",
)

_SAMPLE_TIMESTAMP = "2025-03-09 02:30:00"

# Maps each CSV line to its expected rejection reason, or None if it is valid.
CSV_LINES = {
    f"1,U1,M1,10.5,IN,web,{_SAMPLE_TIMESTAMP},0": None,
    f"1,u1,M1,3500,OTHER,mobile,{_SAMPLE_TIMESTAMP},1": None,
    f'"-2","U1","M1","-0.25","","pos, ""lane 4""","{_SAMPLE_TIMESTAMP}","0"': None,
    f"9223372036854775807, U1,M1 ,007.50,é里,back\\,{_SAMPLE_TIMESTAMP},1": None,
    '3,"""",",",,,,,': None,
    "4,,,,,,,": None,
    f'5,U"1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0': "bad_quoting",
    f'5,"U1"x,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0': "bad_quoting",
    f'5,"U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0': "bad_quoting",
    " ": "wrong_field_count",
    "6,U1,M1,1,IN": "wrong_field_count",
    f"6,U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0,": "wrong_field_count",
    f",U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0": "missing_transaction_id",
    f"+7,U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_transaction_id",
    f"9223372036854775808,U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_transaction_id",
    f"8,U1,M1,1e3,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_amount",
    f"8,U1,M1,NaN,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_amount",
    f"8,U1,M1,1.,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_amount",
    f"8,U1,M1, 1,IN,web,{_SAMPLE_TIMESTAMP},0": "bad_amount",
    f"8,U1,M1,{'9' * 400},IN,web,{_SAMPLE_TIMESTAMP},0": "bad_amount",
    "9,U1,M1,1,IN,web,2025-02-30 00:00:00,0": "bad_timestamp",
    f"10,U1,M1,1,IN,web,{_SAMPLE_TIMESTAMP},01": "bad_is_fraud",
}


def payload(first_value="1", extra=""):
    """Build a JSON object of all features, inserting `first_value` verbatim for the first one."""
    other_fields = ", ".join(
        f'"{name}": {i / 4}' for i, name in enumerate(FEATURES[1:])
    )
    return f'{{"{FEATURES[0]}": {first_value}, {other_fields}{extra}}}'


# Maps each payload to its expected validation status.
PAYLOADS = {
    payload(): "complete",
    payload('"2.5e0"'): "complete",
    payload("-0"): "complete",
    payload("123456789012345678901234567890"): "complete",
    f" \n{payload()}\r\n\t".replace(",", " ,\n"): "complete",
    payload(extra=', "more": {"amount_log": "x}"}, "_unparsed": 1'): "complete",
    payload("null", f', "{FEATURES[0]}": 7'): "complete",
    payload("[1]", f', "{FEATURES[0]}": 7'): "complete",
    payload("1", f', "{FEATURES[0]}": 7'): "complete",
    payload().replace("amount_log", "amount\\u005flog"): "complete",
    "{}": "incomplete",
    '{"nested": {"amount_log": 1}}': "incomplete",
    payload().replace("amount_log", "AMOUNT_LOG"): "incomplete",
    payload("1", f', "{FEATURES[0]}": null'): "invalid",
    payload("1", f', "{FEATURES[0]}": "x"'): "invalid",
    '{"amount_log": null}': "invalid",
    **{
        payload(value): "invalid"
        for value in (
            "null",
            "true",
            "[1]",
            "{}",
            "1e999",
            '"NaN"',
            '""',
            '" 1"',
            '"01"',
            '"1d"',
        )
    },
    **{
        payload(value): "malformed"
        for value in ("NaN", "-Infinity", "01", "+1", "1.", "[NaN]")
    },
    **{payload() + suffix: "malformed" for suffix in ("x", "}", "{}", " 1", ",")},
    **dict.fromkeys(
        (None, "", " ", "null", "1", '"{}"', "[]", "{", "}", "{} {}"), "malformed"
    ),
    f"[{payload()}]": "malformed",
    payload()[:-1]: "malformed",
    payload(extra=","): "malformed",
    payload(extra=', "more": NaN'): "malformed",
    payload(extra=', "more": "bad \\x escape"'): "malformed",
    payload(extra=', "more": "raw\nbreak"'): "malformed",
    payload().replace('"', "'"): "malformed",
}


def write_tables(folder, **rows_by_table):
    """Write all standard tables, empty unless rows are given as dicts, and return the folder."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(schema))
        pq.write_table(table, get_table_path(folder, name))
    return str(folder)


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    history = [
        _make_payment(rng, i, _random_timestamp(rng, HISTORY_START, 10))
        for i in range(-50, 9000)
    ]
    feed = [_make_incoming_payment(rng, i) for i in range(8980, 10500)]
    label_candidates = feed[:200] + [
        payment for payment in feed[200:] if payment["is_fraud"]
    ]
    return {
        "payments": history,
        "incoming_payments": _with_duplicates(rng, feed),
        "label_updates": _with_duplicates(
            rng, [_make_label_update(rng, i, label_candidates) for i in range(1500)]
        ),
        "csv_lines": _make_csv_lines(rng),
        "feature_records": [_make_feature_record(rng, i) for i in range(-20, 2400)],
        "scoring_requests": _with_duplicates(rng, _make_requests(rng)),
        "saved_models": saved_models(),
        "model_deployments": _make_deployments(),
    }


def saved_models():
    """Build two model releases with shuffled feature and node order and splits on a constant feature."""
    rng = random.Random(3)
    return [_make_model_release(rng, model_id) for model_id in (12, 5)]


def _make_deployments():
    """Build deployments covering a late first rollout, a tie at midnight, invalid model IDs and a rollback."""
    schedule = [
        (12, 1.5),
        (12, 4),
        (5, 4),
        (None, 4.5),
        (99, 5),
        (12, 6 + 1e-9),
        (5, 90),
    ]
    return [
        {
            "deployment_id": i,
            "model_id": model_id,
            "deployed_at": FEED_START + timedelta(days),
        }
        for i, (model_id, days) in enumerate(schedule)
    ]


def _maybe_edge_case(rng, edge_cases, default, probability=0.08):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng, start, days):
    offset = rng.randrange(days * 144) * 600 + rng.choice((0, 0, 0, 1, 60, 61))
    return start + timedelta(seconds=offset)


def _make_payment(rng, transaction_id, paid_at, accounts=200):
    def random_account_id():
        return _maybe_edge_case(
            rng, [None], 1 if rng.random() < 0.36 else rng.randrange(accounts), 0.03
        )

    amount = rng.choice((20.0, 20.0, 3100.25, round(rng.expovariate(1 / 1500), 2)))
    country = rng.choice(("US", "IN", "OTHER"))
    device = rng.choice(("mobile", "web"))
    fraud_prob = (
        0.9 if amount > 3000 and (country, device) == ("OTHER", "mobile") else 0.01
    )
    return {
        "transaction_id": transaction_id,
        "user_id": random_account_id(),
        "merchant_id": random_account_id(),
        "amount": _maybe_edge_case(rng, EDGE_CASE_AMOUNTS, amount, 0.02),
        "country": _maybe_edge_case(rng, EDGE_CASE_TEXTS, country),
        "device_type": _maybe_edge_case(rng, EDGE_CASE_TEXTS, device),
        "is_risky_user": rng.choice((None, 0, 0, 1)),
        "is_risky_merchant": rng.choice((None, 0, 0, 1)),
        "is_fraud": _maybe_edge_case(rng, [None], int(rng.random() < fraud_prob)),
        "tx_timestamp": _maybe_edge_case(rng, EDGE_CASE_TIMESTAMPS, str(paid_at)),
    }


def _make_incoming_payment(rng, transaction_id):
    paid_at = _random_timestamp(rng, FEED_START, 8)
    edge_case_delays = (-86401, -86400, -86399.5, 86400, 86400.5, 86401, 400_000)
    delay = timedelta(
        seconds=_maybe_edge_case(rng, edge_case_delays, rng.randrange(30), 0.2)
    )
    if transaction_id % 20 == 0:
        paid_at = FEED_START + timedelta(days=3, seconds=rng.randrange(8) * 450)
    return _make_payment(rng, transaction_id, paid_at, accounts=220) | {
        "arrived_at": paid_at + delay
    }


def _make_label_update(rng, update_id, payments):
    payment = rng.choice(payments)
    delay_seconds = rng.choice(
        (-1e-6, 0, 3600, 3600, 7 * 86400, 7 * 86400 + 1e-6, 20 * 86400)
    )
    edge_case_ids = (None, 99_999, 5, rng.randrange(300))
    return {
        "update_id": update_id,
        "transaction_id": _maybe_edge_case(
            rng, edge_case_ids, payment["transaction_id"], 0.5
        ),
        "is_fraud": _maybe_edge_case(rng, (None, 0, 1), payment["is_fraud"], 0.3),
        "channel": rng.choice((None, "analyst", "chargeback")),
        "reported_at": payment["arrived_at"] + timedelta(seconds=delay_seconds),
    }


def _with_duplicates(rng, rows):
    all_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * (len(rows) // 2)
    )
    return rng.sample(all_rows, len(all_rows))


def _make_csv_lines(rng):
    texts = [",".join(DROP_COLUMNS), "", *CSV_LINES]
    files = [[text] for text in texts] + [rng.choices(texts, k=4) for _ in range(40)]
    lines = [
        {"file_name": f"drop-{file_no}.csv", "line_no": line_no, "raw_line": text}
        for file_no, file in enumerate(files)
        for line_no, text in enumerate(file, start=1)
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _random_feature_value(rng, name):
    if _FEATURE_TYPES[name] == DOUBLE:
        return round(rng.gauss(1, 1), 1)
    return rng.randrange(2 if name in RISK_FLAGS else 4)


def _make_feature_record(rng, record_id):
    feature_rng = random.Random(0) if record_id % 3 == 0 else rng
    record = {"record_id": record_id}
    for name in FEATURES:
        invalid_values = (
            (None, math.nan, -math.inf) if _FEATURE_TYPES[name] == DOUBLE else [None]
        )
        record[name] = _maybe_edge_case(
            feature_rng, invalid_values, _random_feature_value(feature_rng, name)
        )
    fraud_prob = (
        0.9 if record["is_high_amount"] and record["foreign_high_amount"] else 0.03
    )
    label = _maybe_edge_case(rng, [None], int(rng.random() < fraud_prob))
    return record | {"merchant_fraud_rate": 0.1, "is_fraud": label}


def _make_requests(rng):
    def random_payload():
        present_features = [name for name in FEATURES if rng.random() < 0.97]
        return json.dumps(
            {name: _random_feature_value(rng, name) for name in present_features}
        )

    return [
        {
            "request_id": request_id,
            "received_at": _random_timestamp(
                rng, datetime(2025, 3, 8, 23, 59, 59, 999_999), 1
            ),
            "caller": rng.choice((None, "shop", "shop", "Shop")),
            "payload": text,
        }
        for request_id, text in enumerate(
            [*PAYLOADS, *(random_payload() for _ in range(300))]
        )
    ]


def _make_model_release(rng, model_id):
    feature_order = rng.sample(FEATURES, len(FEATURES))
    scaler = {
        "feature_order": feature_order,
        "mean": [rng.choice((0, 0.5, 1)) for _ in feature_order],
        "std": [
            0 if name == "repeat_user_fast" else rng.choice((0.5, 1, 2))
            for name in feature_order
        ],
    }
    return {
        "model_id": model_id,
        "saved_at": HISTORY_START - timedelta(days=model_id),
        "scaler_json": json.dumps(scaler),
        "lr_intercept": -0.5,
        "lr_coefficients": [
            {"feature": name, "coefficient": rng.gauss(0, 0.3)}
            for name in feature_order
        ],
        "trees": [
            _make_tree(rng, weight, depth)
            for weight, depth in ((1, 3), (0.5, 0), (0.25, 4))
        ],
    }


def _make_tree(rng, weight, depth):
    nodes = []
    for node_no in range(2 ** (depth + 1) - 1):
        node = {"node_no": node_no * 10, "node_value": round(rng.gauss(0, 0.7), 4)}
        if node_no < 2**depth - 1:
            node["feature"] = (
                "repeat_user_fast" if node_no == 1 else rng.choice(FEATURES)
            )
            node["threshold"] = rng.choice((-0.25, 0.0, 0.5))
            node["left_no"], node["right_no"] = node_no * 20 + 10, node_no * 20 + 20
        nodes.append(node)
    return {"tree_weight": weight, "nodes": rng.sample(nodes, len(nodes))}
