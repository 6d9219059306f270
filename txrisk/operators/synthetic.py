"""Generate labelled synthetic payments at any scale, deterministic regardless of partitioning."""

import math
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, log1p

from txrisk.functions.draws import DEFAULT_SEED, draw, uniform_to_int, weighted_choice
from txrisk.functions.times import DAY, epoch_to_timestamp_ntz
from txrisk.functions.values import flag
from txrisk.operators import labelling

SPAN_SECONDS = 30 * DAY

# Distribution parameters for the uniform profile.
UNIFORM_USERS = 100_000
UNIFORM_MERCHANTS = 5_000
UNIFORM_MAX_AMOUNT = 5_000
UNIFORM_COUNTRIES = {"US": 0.2, "IN": 0.32, "UK": 0.288, "OTHER": 0.192}
UNIFORM_DEVICES = {"mobile": 0.3, "web": 0.7}
RISKY_USER_SHARE = 0.02
RISKY_MERCHANT_SHARE = 0.015

# Distribution parameters for the long-tailed profile.
LONG_TAILED_USERS = 2_000
LONG_TAILED_MERCHANTS = 300
LONG_TAILED_MEAN_AMOUNT = 500
LONG_TAILED_COUNTRIES = ("IN", "US", "UK", "SG", "AE")
LONG_TAILED_DEVICES = ("mobile", "web", "pos")

_ROWS_PER_TASK = 4_000_000


def uniform_payments(
    spark: SparkSession,
    row_count: int,
    end_time: datetime,
    seed: int = DEFAULT_SEED,
    watch_whole_accounts: bool = False,
) -> DataFrame:
    """Generate payments with numeric keys and uniform amounts over the 30 days up to ``end_time``.

    Labels come from the standard fraud rules. Watchlist flags are sampled per payment, or once per
    user and merchant if ``watch_whole_accounts`` is set.
    """
    draw_uniform = partial(draw, "transaction_id", seed=seed)

    def draw_watchlist_flag(account_col: str, probability: float) -> Column:
        key = account_col if watch_whole_accounts else "transaction_id"
        return flag(draw(key, f"watched {account_col}", seed) < probability)

    payments = _generate_transaction_ids(spark, 0, row_count).withColumns(
        {
            "user_id": uniform_to_int(draw_uniform("user"), UNIFORM_USERS).cast("int"),
            "merchant_id": uniform_to_int(
                draw_uniform("merchant"), UNIFORM_MERCHANTS
            ).cast("int"),
            "amount": draw_uniform("amount") * UNIFORM_MAX_AMOUNT,
            "country": weighted_choice(draw_uniform("country"), UNIFORM_COUNTRIES),
            "device_type": weighted_choice(draw_uniform("device"), UNIFORM_DEVICES),
        }
    )
    payments = payments.withColumns(
        {
            "is_risky_user": draw_watchlist_flag("user_id", RISKY_USER_SHARE),
            "is_risky_merchant": draw_watchlist_flag(
                "merchant_id", RISKY_MERCHANT_SHARE
            ),
        }
    )
    return labelling.with_rule_label(
        payments, labelling.fraud_rules(), seed=seed
    ).select(
        *payments.columns,
        col("rule_label").alias("is_fraud"),
        _format_timestamp(
            end_time, -uniform_to_int(draw_uniform("age"), SPAN_SECONDS)
        ).alias("tx_timestamp"),
    )


def long_tailed_payments(
    spark: SparkSession, row_count: int, start_time: datetime, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate payments with string keys and exponential amounts over the 30 days from ``start_time``.

    Labels come from the standard additive risk model.
    """
    draw_uniform = partial(draw, "transaction_id", seed=seed)
    user_index = uniform_to_int(draw_uniform("user"), LONG_TAILED_USERS)
    merchant_index = uniform_to_int(draw_uniform("merchant"), LONG_TAILED_MERCHANTS)
    country_weights = dict.fromkeys(LONG_TAILED_COUNTRIES, 1)
    device_weights = dict.fromkeys(LONG_TAILED_DEVICES, 1)
    payments = _generate_transaction_ids(spark, 1, row_count).withColumns(
        {
            "user_id": format_string("U%05d", user_index),
            "merchant_id": format_string("M%04d", merchant_index),
            "amount": F.round(
                -LONG_TAILED_MEAN_AMOUNT * log1p(-draw_uniform("amount")), 2
            ),
            "country": weighted_choice(draw_uniform("country"), country_weights),
            "device_type": weighted_choice(draw_uniform("device"), device_weights),
            "tx_timestamp": _format_timestamp(
                start_time, uniform_to_int(draw_uniform("age"), SPAN_SECONDS + 1)
            ),
        }
    )
    labelled_df = labelling.with_risk_label(
        payments, labelling.risk_increments(), seed=seed
    )
    return labelled_df.select(*payments.columns, col("risk_label").alias("is_fraud"))


def _generate_transaction_ids(
    spark: SparkSession, first_id: int, row_count: int
) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )
    return spark.range(
        first_id, first_id + row_count, numPartitions=num_partitions
    ).toDF("transaction_id")


def _format_timestamp(base_time: datetime, offset_seconds: Column) -> Column:
    tz_aware_time = (
        base_time if base_time.tzinfo else base_time.replace(tzinfo=timezone.utc)
    )
    return epoch_to_timestamp_ntz(
        offset_seconds + math.floor(tz_aware_time.timestamp())
    ).cast("string")
