import calendar
import hashlib
import math
from collections import Counter
from datetime import date, datetime
from itertools import combinations, product

import pytest
from pyspark.sql.types import DoubleType, StringType

from tests.odd_tables import EDGE_CASE_TIMESTAMPS
from txrisk.functions.draws import draw, hash_uniform, weighted_choice
from txrisk.functions.times import epoch_seconds, utc_date, epoch_to_timestamp_ntz
from txrisk.functions.values import finite_or_null, flag


def evaluate_expression(spark, inputs, data_type, expression):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def strict_epoch(text):
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None
    return calendar.timegm(parsed.timetuple()) if str(parsed) == text else None


def test_epoch_seconds_parses_only_valid_canonical_timestamps(spark):
    texts = [*EDGE_CASE_TIMESTAMPS, "0000-01-01 00:00:00", "2024-02-29 23:59:59"]
    parsed = evaluate_expression(
        spark, texts, "string", epoch_seconds("x", StringType())
    )
    assert parsed == list(map(strict_epoch, texts))


def test_epoch_seconds_matches_strict_parser_on_mutated_timestamps(spark):
    # Synthetic inputs: every one- or two-character substitution in a valid timestamp.
    valid = "2024-02-19 13:05:59"
    characters = "0139-+:. TZ\t"
    texts = [
        f"{valid[:i]}{char_i}{valid[i + 1 : j]}{char_j}{valid[j + 1 :]}"
        for i, j in combinations(range(len(valid)), 2)
        for char_i, char_j in product(characters + valid[i], characters + valid[j])
    ]
    parsed = evaluate_expression(
        spark, texts, "string", epoch_seconds("x", StringType())
    )
    assert [
        text for text, seconds in zip(texts, parsed) if seconds != strict_epoch(text)
    ] == []


@pytest.mark.parametrize(
    ("literal", "seconds"),
    [
        ("TIMESTAMP_NTZ '2025-03-09 02:30:00.9'", 1741487400),
        ("TIMESTAMP_NTZ '1969-12-31 23:59:59.5'", -1),
        ("TIMESTAMP '2025-03-09 03:30:00.9+01:00'", 1741487400),
        ("1741487400", 1741487400),
    ],
)
def test_epoch_seconds_floors_typed_timestamps_to_utc_seconds(spark, literal, seconds):
    df = spark.sql(f"SELECT {literal} AS x")
    assert df.select(epoch_seconds("x", df.schema["x"].dataType)).first()[0] == seconds


def test_epoch_seconds_rejects_unsupported_types():
    with pytest.raises(TypeError, match="double"):
        epoch_seconds(None, DoubleType())


def test_date_and_timestamp_conversions_use_utc(spark):
    seconds = [-1, 0, 1741487400, None]
    dates = [date(1969, 12, 31), date(1970, 1, 1), date(2025, 3, 9), None]
    assert evaluate_expression(spark, seconds, "long", utc_date("x")) == dates
    assert evaluate_expression(spark, seconds, "long", epoch_to_timestamp_ntz("x"))[
        2
    ] == datetime(2025, 3, 9, 2, 30)


def test_non_finite_amounts_are_not_flagged(spark):
    amounts = [3000.0, 3000.01, math.nan, math.inf, None]
    assert evaluate_expression(
        spark, amounts, "double", flag(finite_or_null("x") > 3000)
    ) == [0, 1, 0, 0, 0]


def test_hash_uniform_is_reproducible_without_spark(spark):
    keys = [-5, 0, 7, 2**63 - 1]
    digests = [hashlib.md5(f"42:split:{key}".encode()).hexdigest() for key in keys]
    expected = [int(digest[:13], 16) / 2**52 for digest in digests]
    assert (
        evaluate_expression(spark, keys, "long", hash_uniform("x", "split")) == expected
    )


def test_draws_with_different_salts_are_independent(spark):
    num_rows = 100_000
    weights = {"a": 0.1, "b": 0.3, "c": 0.6}
    choices = [
        weighted_choice(draw("id", salt), weights) for salt in ("first", "second")
    ]
    counts = Counter(map(tuple, spark.range(num_rows).select(choices).collect()))
    assert len(counts) == 9
    for (first, second), count in counts.items():
        expected = num_rows * weights[first] * weights[second]
        assert abs(count - expected) < 5 * math.sqrt(expected)
