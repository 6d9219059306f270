"""Preprocessing for valid JSON that exceeds the limits of Spark's parser.

The parser rejects numbers longer than 1,000 characters, keys longer than 50,000 characters and
nesting deeper than 1,000 levels.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    from_json,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    reverse,
    size,
    transform,
    translate,
    when,
)

# The corrupt record column that captures parse failures, and the options that restrict
# ``from_json`` to standard JSON.
CORRUPT_RECORD_COLUMN = "_unparsed"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"

_SAFE_SIZE = 900
_SAFE_KEY_SIZE = 49_000

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_COLON_PATTERN = r"[ \t\r\n]*+:"
_SCALAR_TOKEN_PATTERN = (
    rf'(?:{_STRING_PATTERN}|[-+.\deE]++)(?:{_COLON_PATTERN})?|[^-+.\deE"]++|"(?s:.*)'
)
_BRACKET_TOKEN_PATTERN = rf'(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)++|"(?s:.*)|[\[\]{{}}]'


def fit_to_parser_limits(text: Column) -> Column:
    """Return a string that Spark can parse if and only if the input is valid JSON.

    Almost all inputs are unchanged. In those that may exceed the limits, long numbers are quoted,
    long keys become empty strings, and nested arrays and objects become null.
    """
    max_depth = length(text) - length(translate(text, "[{", ""))
    has_long_digits = text.rlike(rf"(?<!\d)\d{{{_SAFE_SIZE // 3}}}")
    may_exceed_limits = (
        (octet_length(text) > _SAFE_KEY_SIZE)
        | (max_depth > _SAFE_SIZE)
        | has_long_digits
    )
    needs_rewriting = (octet_length(text) > _SAFE_SIZE) & may_exceed_limits
    return when(
        needs_rewriting, _flatten_nested_json(_shorten_long_tokens(text))
    ).otherwise(text)


def _shorten_long_tokens(text: Column) -> Column:
    def shorten(token: Column) -> Column:
        return (
            when(octet_length(token) <= _SAFE_SIZE, token)
            .when(token.rlike(JSON_NUMBER_PATTERN), concat(lit('"'), token, lit('"')))
            .when(token.rlike(rf"\A{_STRING_PATTERN}{_COLON_PATTERN}\z"), '"":')
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(_SCALAR_TOKEN_PATTERN), 0)
    return array_join(transform(tokens, shorten), "")


def _flatten_nested_json(text: Column) -> Column:
    """Validate nested arrays and objects using a stack, replacing each valid one with null."""

    def consume_token(stack: Column, token: Column) -> Column:
        def pop_and_push(top: Column, pop_count: int) -> Column:
            return concat(array(top), F.slice(stack, pop_count + 1, size(stack)))

        wrapped = concat(lit('{"inner":'), stack[0], token, lit("}"))
        parsed = from_json(
            wrapped,
            f"inner string, {CORRUPT_RECORD_COLUMN} string",
            STRICT_JSON_OPTIONS,
        )
        placeholder = when(parsed[CORRUPT_RECORD_COLUMN].isNull(), " null ").otherwise(
            " ? "
        )
        closes_nested = token.isin("]", "}") & (size(stack) > 2)
        return (
            when(token.isin("[", "{"), pop_and_push(token, 0))
            .when(closes_nested, pop_and_push(concat(stack[1], placeholder), 2))
            .otherwise(pop_and_push(concat(stack[0], token), 1))
        )

    tokens = regexp_extract_all(text, lit(_BRACKET_TOKEN_PATTERN), 0)
    return array_join(
        reverse(aggregate(tokens, lit([""]).cast("array<string>"), consume_token)), ""
    )
