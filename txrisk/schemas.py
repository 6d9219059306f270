"""Names and schemas of the standard tables."""

# Model input columns, in feature vector order.
FEATURES = (
    "tx_count_user_1h",
    "amount_vs_user_avg_24h",
    "avg_amount_user_24h",
    "amount_vs_merchant_avg",
    "tx_count_merchant_1h",
    "merchant_velocity_spike",
    "merchant_fraud_rate",
    "amount_log",
    "is_high_amount",
    "foreign_high_amount",
    "high_amount_mobile",
    "repeat_user_fast",
    "merchant_risky_high_amount",
)

# Binary (0/1) features produced by risk rules.
RISK_FLAGS = (
    "merchant_velocity_spike",
    "is_high_amount",
    "foreign_high_amount",
    "high_amount_mobile",
    "repeat_user_fast",
    "merchant_risky_high_amount",
)

# Categorical values expected from the payment gateway.
KNOWN_COUNTRIES = ("US", "IN", "UK", "OTHER")
KNOWN_DEVICES = ("mobile", "web", "pos")

# Maps standard column names to the aliases accepted in payment tables.
COLUMN_ALIASES = {"transaction_id": "id", "tx_timestamp": "timestamp"}

PAYMENTS = """
    transaction_id bigint, user_id bigint, merchant_id bigint, amount double, country string,
    device_type string, is_risky_user int, is_risky_merchant int, is_fraud int, tx_timestamp string
"""

INCOMING_PAYMENTS = """
    transaction_id bigint, user_id bigint, merchant_id bigint, amount double, country string,
    device_type string, tx_timestamp string, arrived_at timestamp_ntz
"""

LABEL_UPDATES = """
    update_id bigint, transaction_id bigint, is_fraud int, channel string,
    reported_at timestamp_ntz, note string
"""

CSV_LINES = "line_id bigint, file_name string, line_no int, raw_line string"

FEATURE_RECORDS = """
    record_id bigint, tx_count_user_1h bigint, amount_vs_user_avg_24h double,
    avg_amount_user_24h double, amount_vs_merchant_avg double, tx_count_merchant_1h bigint,
    merchant_velocity_spike int, merchant_fraud_rate double, amount_log double,
    is_high_amount int, foreign_high_amount int, high_amount_mobile int, repeat_user_fast int,
    merchant_risky_high_amount int, is_fraud int
"""

SCORING_REQUESTS = (
    "request_id bigint, received_at timestamp_ntz, caller string, payload string"
)

SAVED_MODELS = """
    model_id bigint, saved_at timestamp_ntz, scaler_json string, lr_intercept double,
    lr_coefficients array<struct<feature: string, coefficient: double>>,
    trees array<struct<tree_weight: double, nodes: array<struct<
        node_no: int, feature: string, threshold: double,
        left_no: int, right_no: int, node_value: double>>>>
"""

MODEL_DEPLOYMENTS = "deployment_id bigint, model_id bigint, deployed_at timestamp_ntz"

TABLES = {
    "payments": PAYMENTS,
    "incoming_payments": INCOMING_PAYMENTS,
    "label_updates": LABEL_UPDATES,
    "csv_lines": CSV_LINES,
    "feature_records": FEATURE_RECORDS,
    "scoring_requests": SCORING_REQUESTS,
    "saved_models": SAVED_MODELS,
    "model_deployments": MODEL_DEPLOYMENTS,
}
