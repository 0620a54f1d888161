"""Column expressions for sensor message payloads.

A payload is clean when it is valid UTF-8 holding exactly one JSON object and
nothing after it, the six required keys are present and not null, and each of
the four measures converts to a double. Parsing happens once per message on the
JVM with ``from_json``; every key is read as text so that the number rule can be
applied afterwards.

Two details of Spark's JSON reader shape the expressions below:

- ``from_json`` ignores what follows the first complete value. The text is
  therefore parsed as the first element of an array whose last element holds a
  hash of the text; anything between the two, or a bracket that closes the array
  early, shows in the elements.
- A text field keeps non-string JSON values as their JSON text, so the boolean
  ``true`` and the string ``"true"`` look alike, and numbers are written anew.
  The few such values are read once more with the type in question. NaN and
  infinity tokens come back quoted and are unquoted here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uvlake.functions.numbers import text_to_double
from uvlake.sources.schemas import MEASURE_FIELDS, PAYLOAD_FIELDS, PAYLOAD_TEXT, REQUIRED_FIELDS

# JSON reader options: single quotes are not JSON; NaN and Infinity tokens are.
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true",
                     "mode": "PERMISSIVE"}

# Reasons a message is rejected, in the order they are checked.
NOT_UTF8 = "not_utf8"
NOT_JSON_OBJECT = "not_json_object"
MISSING_FIELD = "missing_field"
NOT_NUMERIC = "not_numeric"
REJECT_REASONS = [NOT_UTF8, NOT_JSON_OBJECT, MISSING_FIELD, NOT_NUMERIC]

_OBJECT_START = r"^[ \t\n\r]*\{"
_OBJECT_END = r"\}[ \t\n\r]*$"
_QUOTED_SPECIAL = ['"NaN"', '"Infinity"', '"-Infinity"']


def decode_payload(payload: Column) -> Column:
    """Payload bytes as text; null when they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_payload_array(text: Column) -> Column:
    """Parse ``text`` and a closing mark as payload objects with every key as text."""
    wrapped = F.concat(F.lit("["), text, F.lit(',{"sensor_id":"'), _mark(text), F.lit('"}]'))
    return F.from_json(wrapped, T.ArrayType(PAYLOAD_TEXT), JSON_READ_OPTIONS)


def is_single_object(text: Column, parsed_array: Column) -> Column:
    """True when the text is exactly one JSON object, white space aside."""
    first = F.try_element_at(parsed_array, F.lit(1))
    # A plus sign before a number is not JSON, though the reader takes it.
    signed = F.lit(False)
    for key in PAYLOAD_FIELDS:
        signed = signed | (first[key].eqNullSafe(F.lit('"Infinity"'))
                           & text.rlike(_token_pattern(key, r"\+")))
    # Nearly all texts begin and end with the bracket itself, which costs less to see.
    return (
        (text.startswith("{") | text.rlike(_OBJECT_START))
        & (text.endswith("}") | text.rlike(_OBJECT_END))
        & (F.size(parsed_array) == 2)
        & F.try_element_at(parsed_array, F.lit(2))["sensor_id"].eqNullSafe(_mark(text))
        & first.isNotNull() & ~signed
    )


def _typed(text: Column, key: str, kind: str) -> Column:
    """The top-level value of ``key`` if its JSON type is ``kind``, else null."""
    return F.from_json(text, f"{key} {kind}", JSON_READ_OPTIONS)[key]


def json_text(text: Column, value: Column, key: str) -> Column:
    """A text field's value; numbers exactly as the message writes them."""
    # Times begin with a digit too; only what could be a number as a whole is read again.
    number = F.when(value.rlike("^-?[0-9][0-9.eE+-]*$"), _typed(text, key, "double"))
    tokens = F.regexp_extract_all(text, F.lit(_token_pattern(key, "(-?[0-9][0-9.eE+-]*)")), F.lit(1))
    # Without a lambda function, which would keep Spark from compiling the whole parse.
    written = F.get(tokens, F.array_position(tokens.try_cast("array<double>"), number).cast("int") - 1)
    return F.coalesce(F.when(number.isNotNull(), written), unquote_special(value))


def _token_pattern(key: str, token: str) -> str:
    return '"' + key + r'"[ \t\n\r]*:[ \t\n\r]*' + token


def unquote_special(value: Column) -> Column:
    """NaN and infinity tokens come back from the JSON reader quoted; unquote them."""
    return F.when(value.isin(*_QUOTED_SPECIAL), F.replace(value, F.lit('"'), F.lit(""))) \
        .otherwise(value)


def measure_to_double(text: Column, value: Column, key: str) -> Column:
    """Convert one measure read as text; null when it does not convert.

    JSON numbers (NaN and infinities included) and the booleans true and false
    convert; strings convert by the shared number rule.
    """
    return (
        F.when(value.isin("true", "false"), _typed(text, key, "boolean").cast("double"))
        .otherwise(text_to_double(unquote_special(value)))
    )


def is_text_value(text: Column, value: Column, key: str) -> Column:
    """True when the key's JSON value was a string (not a number, boolean or list)."""
    looks_non_string = value.rlike(
        r'^(?:-?[0-9]|true$|false$|\[|\{|"NaN"$|"[+-]?Infinity"$)')
    return F.when(value.isNull(), F.lit(False)).when(
        looks_non_string, text.rlike(_token_pattern(key, '"'))).otherwise(F.lit(True))


def reject_reason(text: Column, single_object: Column, fields: dict[str, Column],
                  measures: dict[str, Column]) -> Column:
    """The first reason a message fails, or null when it is clean."""
    missing = F.lit(False)
    for key in REQUIRED_FIELDS:
        missing = missing | fields[key].isNull()
    not_numeric = F.lit(False)
    for key in MEASURE_FIELDS:
        not_numeric = not_numeric | measures[key].isNull()
    return (
        F.when(text.isNull(), F.lit(NOT_UTF8))
        .when(~single_object, F.lit(NOT_JSON_OBJECT))
        .when(missing, F.lit(MISSING_FIELD))
        .when(not_numeric, F.lit(NOT_NUMERIC))
    )


def encode_reading(reading: dict[str, Column]) -> Column:
    """Serialise a reading as UTF-8 JSON bytes with all seven keys.

    Nulls are written as null; NaN and infinities as the bare tokens NaN,
    Infinity and -Infinity, which JSON readers of sensor messages accept.
    """
    body = F.to_json(F.struct(*[reading[k].alias(k) for k in PAYLOAD_FIELDS]),
                     {"ignoreNullFields": "false"})
    bare = F.regexp_replace(
        body, '"(uv_index|latitude|longitude|temperature)":"(NaN|Infinity|-Infinity)"',
        '"$1":$2')
    return F.encode(bare, "UTF-8")
