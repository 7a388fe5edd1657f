"""Typed access to fields of JSON text, evaluated as JVM column expressions.

Vendor documents follow Python's JSON reading rules: a bare ``NaN`` or ``Infinity`` is
accepted where a number may stand, a repeated key keeps its last value, and anything else that
is not JSON (single quotes, raw control characters, text behind the value) is refused.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

READER = {"allowSingleQuotes": "false"}

# Key of the object put behind a text to see where its value ends; a Unicode noncharacter.
END_KEY = "\ufdd0"

# Field that holds the text of an object which could not be read in full.
UNREAD = "\ufdd1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text, fields: Mapping[str, str]) -> Column:
    """The named fields (name to type) of a text that is exactly one JSON object, else null.

    A ``string`` field holds the content of a JSON string or the text of any other value, and null
    for JSON null; a ``variant`` field keeps JSON null apart from an absent key.

    Spark's reader stops after the first value.  The text is therefore read as the first of two
    array elements: text behind the object breaks the array or moves the second element.
    """
    schema = ", ".join(f"`{name}`: {kind}" for name, kind in {**fields, END_KEY: "string"}.items())
    pair = F.from_json(F.concat(F.lit("["), _col(text), F.lit(f',{{"{END_KEY}":"1"}}]')), f"array<struct<{schema}>>", READER)
    # The lambda variable lets three uses share one parse.
    whole = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & F.get(p, 1)[END_KEY].isNotNull(), F.get(p, 0)))
    return F.get(whole, 0)


def flat_object(text, fields: Mapping[str, str]) -> Column:
    """The named fields of a text that is one JSON object without braces inside, else null.

    Much faster than :func:`json_object`, but only to be trusted where the field ``UNREAD`` is null: it is
    set when the text is not JSON or a value does not have its field's type.
    """
    text, schema = _col(text), ", ".join(f"`{name}`: {kind}" for name, kind in {**fields, UNREAD: "string"}.items())
    # A text whose only braces are its first and last character can hold one object and nothing behind it.
    inside = F.substring(text, F.lit(2), F.length(text) - 2)
    flat = text.startswith("{") & text.endswith("}") & ~inside.contains("{") & ~inside.contains("}")
    return F.when(flat, F.from_json(text, f"struct<{schema}>", {**READER, "columnNameOfCorruptRecord": UNREAD}))


def object_keys(text) -> Column:
    """Top-level keys of a JSON object."""
    return F.map_keys(F.from_json(_col(text), "map<string,string>", READER))


def one_json_value(text) -> Column:
    """The text if it holds exactly one JSON value, else null.

    Spark's parsers stop after the first value; with a mark behind it inside one array,
    anything that follows the value breaks the array.
    """
    marked = F.concat(F.lit("["), _col(text), F.lit(',"#end"]'))
    whole = (F.json_array_length(marked) == 2) & (F.get_json_object(marked, "$[1]") == "#end")
    return F.when(whole, _col(text))


def json_text(value: Column) -> Column:
    """Compact JSON text of a VARIANT value; a non-finite number is written bare, as it was read."""
    text = F.to_json(value)
    return F.when(F.schema_of_variant(value) == "DOUBLE", F.regexp_replace(text, '"', "")).otherwise(text)


# JSON type by the first character of a value's JSON text; anything else is a number.
_TYPE_BY_HEAD = {'"': "string", "t": "boolean", "f": "boolean", "n": "null", "{": "object", "[": "array"}


def json_type(value: Column) -> Column:
    """One of string, number, boolean, null, object, array (SQL NULL when absent).

    The value is serialised once and its first character looked up, so the
    type costs one small ``to_json`` per value.
    """
    head = F.substring(F.to_json(value), 1, 1)
    lookup = F.create_map(*[F.lit(x) for pair in _TYPE_BY_HEAD.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(lookup[head], F.lit("number")))


def as_string(value: Column) -> Column:
    """String content of a JSON string, the text of a scalar; null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def string_value(value: Column) -> Column:
    """The content when ``value`` is a JSON string, else null."""
    return F.when(json_type(value) == "string", as_string(value))
