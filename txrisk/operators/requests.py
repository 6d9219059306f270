"""Validation of scoring requests, whose payload should be a JSON object of the 13 features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    expr,
    from_json,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    size,
    substring_index,
    transform,
    when,
)

from txrisk.functions.json_text import (
    JSON_NUMBER_PATTERN,
    STRICT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    fit_to_parser_limits,
)
from txrisk.functions.values import with_optimizer_barrier, finite_or_null
from txrisk.schemas import FEATURES

COMPLETE = "complete"
INCOMPLETE = "incomplete"
INVALID = "invalid"
MALFORMED = "malformed"

_TRAILING_BRACE_PATTERN = r"\}[ \t\r\n]*+\z"


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate each request independently. Supports batch and streaming DataFrames.

    Adds ``verdict`` and three arrays that are null for malformed requests: ``absent_fields``,
    ``invalid_fields``, and ``feature_values`` (in feature order, with nulls for missing or invalid
    fields). The payload is retained only when the verdict is not ``COMPLETE``.
    """
    values = col("feature_values")
    unusable_fields = col("_unusable")
    null_fields = F.filter(lit(list(FEATURES)), lambda _, i: values[i].isNull())
    missing_keys = array_except(unusable_fields, json_object_keys("_unsettled"))
    absent_fields = when(size(unusable_fields) > 0, missing_keys).otherwise(
        unusable_fields
    )
    verdict = (
        when(values.isNull(), MALFORMED)
        .when(size(unusable_fields) > size("absent_fields"), INVALID)
        .when(size(unusable_fields) > 0, INCOMPLETE)
        .otherwise(COMPLETE)
    )
    return (
        _with_feature_values(requests)
        .withColumn(
            "_unusable", with_optimizer_barrier(when(values.isNotNull(), null_fields))
        )
        .withColumn("absent_fields", with_optimizer_barrier(absent_fields))
        .withColumn("invalid_fields", array_except(unusable_fields, "absent_fields"))
        .withColumn("verdict", verdict)
        .withColumn("payload", when(col("verdict") != COMPLETE, col("payload")))
        .drop("_unusable", "_unsettled")
    )


def check_and_deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, then apply ``check_requests``."""
    return check_requests(requests.dropDuplicates(["request_id"]))


def is_accepted(lenient: bool) -> Column:
    """Build a predicate for validated requests that can be scored; ``lenient`` allows missing features."""
    return col("verdict").isin([COMPLETE, INCOMPLETE] if lenient else [COMPLETE])


def with_feature_columns(validated_df: DataFrame) -> DataFrame:
    """Expand ``feature_values`` into one column per feature, filling missing values with 0."""
    columns = {
        name: expr(f"coalesce(feature_values[{i}], 0D)")
        for i, name in enumerate(FEATURES)
    }
    return validated_df.withColumns(columns).drop("feature_values")


def _with_feature_values(requests: DataFrame) -> DataFrame:
    """Parse payloads into ``feature_values``, with a fast path for the usual 13 unquoted numbers.

    Other payloads are reparsed with a string schema, because a numeric schema cannot distinguish
    "1.5" or a non-numeric string from null.
    """
    payload = col("payload")
    numeric_fields = col("_numbers")
    string_fields = col("_texts")
    fallback_payload = col("_unsettled")

    # Spark stops parsing at the end of the first object. If the payload still parses without its
    # final brace, there is trailing content after that object.
    has_trailing_content = _parsed_cleanly(
        _parse_payload(
            regexp_replace(fallback_payload, _TRAILING_BRACE_PATTERN, ""), "string"
        )
    )

    feature_sum = expr(" + ".join(f"_numbers.{name}" for name in FEATURES))
    is_fast_path = (
        _parsed_cleanly(numeric_fields)
        & _is_flat_json(payload)
        & finite_or_null(feature_sum).isNotNull()
    )
    values = when(col("_is_settled"), _to_feature_array("_numbers")).when(
        _parsed_cleanly(string_fields)
        & (_is_flat_json(fallback_payload) | ~has_trailing_content),
        transform(_to_feature_array("_texts"), _parse_number),
    )
    payload_to_reparse = when(~col("_is_settled"), fit_to_parser_limits(payload))
    return (
        requests.withColumn(
            "_numbers", with_optimizer_barrier(_parse_payload(payload, "double"))
        )
        .withColumn("_is_settled", with_optimizer_barrier(is_fast_path))
        .withColumn("_unsettled", with_optimizer_barrier(payload_to_reparse))
        .withColumn(
            "_texts", with_optimizer_barrier(_parse_payload(fallback_payload, "string"))
        )
        .select(
            *requests.columns,
            fallback_payload,
            with_optimizer_barrier(values).alias("feature_values"),
        )
    )


def _is_flat_json(text: Column) -> Column:
    """Check that the text ends at its first closing brace, which rules out trailing content."""
    return octet_length(substring_index(text, "}", 1)) == octet_length(text) - 1


def _parse_payload(text: Column, value_type: str) -> Column:
    fields = [
        *(f"{name} {value_type}" for name in FEATURES),
        f"{CORRUPT_RECORD_COLUMN} string",
    ]
    return from_json(text, ", ".join(fields), STRICT_JSON_OPTIONS)


def _parsed_cleanly(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def _to_feature_array(struct_col: str) -> Column:
    return array(*(f"{struct_col}.{name}" for name in FEATURES))


def _parse_number(text: Column) -> Column:
    return when(text.rlike(JSON_NUMBER_PATTERN), finite_or_null(text))
