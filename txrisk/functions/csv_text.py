"""Strict CSV parsing and type inference.

Spark's CSV reader silently repairs bad quoting and trims numbers. Malformed lines must be
quarantined instead, so lines are split and validated with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from txrisk.functions.times import parse_time
from txrisk.functions.values import finite_or_null

# Ordered from narrowest to widest. The first three support numeric type widening.
FIELD_TYPES = ("int", "bigint", "double", "timestamp", "string")

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?\d+\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
_DOUBLE_PATTERN = r"\A(?:-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), transform(raw_fields, _unquote)
    )


def parse_integer(field: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer; return null if invalid."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a finite number without an exponent as a double; return null if invalid."""
    return when(field.rlike(_PLAIN_DECIMAL_PATTERN), finite_or_null(field))


def parse_label(field: Column) -> Column:
    """Parse a binary label; return null unless the field is exactly "0" or "1"."""
    return when(field == "0", 0).when(field == "1", 1)


def infer_field_type(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the first matching type, or null for an empty field."""
    is_integer = field.rlike(_INTEGER_PATTERN)
    return (
        when(is_integer & field.try_cast("int").isNotNull(), FIELD_TYPES.index("int"))
        .when(
            is_integer & field.try_cast("bigint").isNotNull(),
            FIELD_TYPES.index("bigint"),
        )
        .when(field.rlike(_DOUBLE_PATTERN), FIELD_TYPES.index("double"))
        .when(parse_time(field).isNotNull(), FIELD_TYPES.index("timestamp"))
        .when(field != "", FIELD_TYPES.index("string"))
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
