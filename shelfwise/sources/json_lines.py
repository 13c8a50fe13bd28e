"""Strict parsing of one-JSON-object-per-line text with a declared schema.

Lines are parsed with ``from_json`` and a schema whose top-level fields are
all strings: a string field accepts any JSON token (non-strings come back as
their JSON text), so a wrongly typed field can never make a well-formed line
look corrupt.  Nested fields that need types are parsed again from that text
by the consumer.  Lenient Jackson features (single quotes, NaN, unquoted
names, comments, leading zeros) stay off.

The parser stops at the end of the first value, so each line is read as the
first of two elements of a list.  Anything after the value breaks the list or
adds to it.  A name given twice keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_ASIN = "no_asin"

_OPENS_OBJECT = r"^[ \t\r\n]*\{"

#: Marks the element after the line's own value.
_END = "_end"

#: How the JSON text of anything but a string begins.
_OTHER_TYPE = r"^(-?[0-9]|true$|false$|[\[{])"


def string_fields(*names: str) -> T.StructType:
    """A schema of string fields."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def parsed_once(value: Column, fields: T.StructType) -> Column:
    """The line's object with the given fields, or null if it is not exactly one object.

    Catalyst inlines a projected ``from_json`` into every filter and
    projection that reads one of its fields; producing the record from a
    one-element ``explode`` makes it an attribute the optimizer cannot
    substitute, so the JSON text is tokenized exactly once per line.
    """
    element = T.StructType([*fields.fields, T.StructField(_END, T.StringType())])
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(element), STRICT_JSON)
    return F.explode(F.transform(F.array(pair), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, 1)[_END] == "1"), F.get(found, 0))))


def _is_json(value: Column) -> Column:
    """Whether the text is exactly one JSON value of any kind."""
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(',"1"]')), T.ArrayType(T.StringType()), STRICT_JSON)
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, 1) == "1"), F.lit(False))


def reject_reason(value: Column, record: Column, key: str = "asin") -> Column:
    """Why a line is unusable: not_json, not_object, no_asin; null when valid.

    A valid line is exactly one JSON object whose ``key`` field is present and
    not null.
    """
    other_json = ~value.rlike(_OPENS_OBJECT) & _is_json(value)
    return (F.when(record.isNull(), F.when(other_json, F.lit(NOT_OBJECT)).otherwise(F.lit(NOT_JSON)))
            .when(record[key].isNull(), F.lit(NO_ASIN)))


def is_quoted(value: Column, name: str) -> Column:
    """Whether the line gives its top-level field ``name`` as a JSON string.

    The raw line tells, unless the name stands in it more than once: then one
    may be nested, and the type comes from the parsed value.
    """
    parsed = F.from_json(value, T.StructType([T.StructField(name, T.VariantType())]), STRICT_JSON)
    return (F.when(F.regexp_count(value, F.lit(f'"{name}"')) == 1, value.rlike(f'"{name}"\\s*:\\s*"'))
            .otherwise(F.coalesce(F.schema_of_variant(parsed[name]) == "STRING", F.lit(False))))


def string_value(value: Column, record: Column, name: str) -> Column:
    """The field when it is a JSON string, else null."""
    text = record[name]
    return F.when(~text.rlike(_OTHER_TYPE) | is_quoted(value, name), text)
