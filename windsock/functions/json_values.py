"""Strict JSON parsing on top of `from_json`.

By default, `from_json` ignores content after the first value, coerces any value into a string
field, and cannot distinguish a missing key from a null. Variants preserve these distinctions but
are slower, so callers parse into plain types first and use variants only for ambiguous rows.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    forall,
    from_json,
    get,
    is_variant_null,
    lit,
    rint,
    schema_of_variant,
    transform,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_NUMBER_PATTERN = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_INT_RANGE = (-(2**31), 2**31 - 1)
# Randomized so that producers cannot forge this key in a payload.
_SENTINEL = f"seal_{token_hex(8)}"


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct; null unless it is a single JSON object matching `fields_ddl`.

    The text is wrapped as the first element of a two-element array, so trailing content causes a
    syntax error or an extra element. The array and its second element use a random sentinel key,
    which prevents the input from closing the array early or injecting a replacement.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL}: boolean>>, unparsed string"
    parsed = from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    def unwrap_object(result: Column) -> Column:
        items = result[_SENTINEL]
        is_valid = result["unparsed"].isNull() & get(items, 1)[_SENTINEL]
        return when(is_valid, get(items, 0).dropFields(_SENTINEL))

    return get(transform(array(parsed), unwrap_object), 0)


def maybe_not_string(text: Column) -> Column:
    """Return whether a string may have been coerced from a JSON number, boolean, array or object."""
    return text.rlike(rf'^([\[{{]|(true|false|"?-?Infinity"?|{_NUMBER_PATTERN})\z)')


def is_string(token: Column) -> Column:
    """Return whether a variant is a JSON string."""
    return schema_of_variant(token) == "STRING"


def all_strings_or_null(texts: Column, tokens: Column) -> Column:
    """Return whether every element of a JSON array is a string or null.

    `texts` and `tokens` are the same array parsed as strings and as variants. `tokens` is
    evaluated only when `texts` is ambiguous.
    """
    is_ambiguous = exists(texts, lambda text: text.isNotNull() & maybe_not_string(text))
    all_tokens_valid = forall(
        tokens, lambda token: token.isNull() | is_variant_null(token) | is_string(token)
    )
    return when(is_ambiguous, all_tokens_valid).otherwise(True)


def string_value(token: Column) -> Column:
    """Extract a JSON string from a variant; null for any other type."""
    return when(is_string(token), token.cast("string"))


def number_value(token: Column) -> Column:
    """Extract a double from a variant holding a JSON number or numeric string; otherwise null."""
    text = token.cast("string")
    return when(text.rlike(rf"^{_NUMBER_PATTERN}\z"), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def is_whole(number: Column) -> Column:
    """Return whether a double is an integer of any size."""
    return is_finite(number) & (rint(number) == number)


def fits_int(number: Column) -> Column:
    """Return whether a double is an integer in the signed 32-bit range."""
    return number.between(*_INT_RANGE) & (rint(number) == number)
