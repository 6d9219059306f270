"""Column helpers for amounts, flags and labels."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    from_json,
    lit,
    when,
)
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal, sent to the JVM as one JSON string rather than element by element."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def with_optimizer_barrier(value: Column) -> Column:
    """Return the value unchanged, in its own plan node; pass it directly to ``withColumn``.

    Catalyst inlines a regular column's expression into every filter that references it, and
    compiles adjacent projections into one method. It does neither across a generator.
    """
    return explode(array(value))


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, returning null for NaN or infinity (Spark orders NaN above infinity)."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum the value over rows matching the condition, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def sigmoid(value: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-value))


def is_labelled() -> Column:
    """Check whether the row is labelled as either fraudulent or legitimate."""
    return col("is_fraud").isin(0, 1)


def is_fraud() -> Column:
    """Check whether the row is labelled as fraudulent."""
    return col("is_fraud") == 1
