"""Coercions of raw JSON values to the warehouse's decimal and integer types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.functions.json_values import as_string, json_type

PRICE_TYPE = "decimal(12,4)"

# A decimal number written as text: optional outer white space, sign and exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer written as text: optional outer white space and sign, ASCII digits.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def quantize_price(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """A JSON number or decimal string rounded half away from zero to 4 places.

    Null for JSON null, booleans, other text, NaN and values that do not fit
    decimal(12,4) after rounding.  ``kind`` and ``text`` may be passed when the
    value's JSON type and text are already computed.
    """
    kind = json_type(value) if kind is None else kind
    text = as_string(value) if text is None else text
    ok = (kind == "number") | ((kind == "string") & text.rlike(_DECIMAL_TEXT))
    return F.when(ok, F.trim(text).try_cast(PRICE_TYPE))


def quantize_text(text: Column) -> Column:
    """A price given as the text of a JSON scalar (strings unquoted, numbers as
    written or as their shortest double form) rounded half away from zero to 4
    places; null for null, booleans, other text, NaN and values too large."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(PRICE_TYPE))


def coerce_integer(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """A JSON value coerced to a 64-bit integer the way the record contracts do.

    Integers as they are, fractional numbers truncated toward zero, strings of
    an optional sign and ASCII digits (outer white space and leading zeros
    allowed), booleans as 1 and 0.  Anything else, or a value outside 64 bits,
    gives null.
    """
    kind = json_type(value) if kind is None else kind
    text = as_string(value) if text is None else text
    from_number = F.try_variant_get(value, "$", "bigint")
    from_text = F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast("bigint"))
    return (
        F.when(kind == "number", from_number)
        .when(kind == "string", from_text)
        .when(kind == "boolean", F.when(text == "true", F.lit(1).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    )
