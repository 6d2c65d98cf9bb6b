"""Strict JSON payload parsing with Spark's built-in parser."""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from lotledger.functions.text import ColumnOrName
from lotledger.schema import string_fields

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_SENTINEL_FIELD = "frame mark"
# Generated per process so that messages cannot forge it. It never appears in the output.
_NONCE = secrets.token_hex(16)
_JSON_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Prefix added to every string in a tagged payload, including field names.
STRING_TAG = "$"

# Maps the first character of a tagged value to its JSON type. Any other character means a number.
_TYPE_BY_FIRST_CHAR = {
    STRING_TAG: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_fields(text: ColumnOrName, field_names: Iterable[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of strings.

    Return NULL unless the text is exactly one valid JSON object. Non-string values become compact
    JSON, and duplicate keys keep the last value. Both null and absent fields become NULL.
    """
    return _parse_single_value(
        text,
        StructType(string_fields([*field_names, _SENTINEL_FIELD])),
        finish=lambda fields: fields,
    )


def parse_object(text: ColumnOrName) -> Column:
    """Parse like :func:`parse_json_fields`, but return a map of all top-level fields."""
    return _parse_single_value(
        text, MapType(StringType(), StringType()), finish=_deduplicate_fields
    )


def tag_strings(text: ColumnOrName) -> Column:
    """Prefix each JSON string with a tag so that "7" and 7 remain distinct after parsing."""
    return regexp_replace(text, _JSON_STRING, rf'"\{STRING_TAG}$1')


def untag_string(value: Column) -> Column:
    """Strip the tag from a tagged string. Return NULL if the value was not a string."""
    return when(value.startswith(STRING_TAG), substr(value, lit(2)))


def json_type(value: Column) -> Column:
    """Return the original JSON type name of a value from a tagged payload."""
    type_expr = when(value.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(value.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def _parse_single_value(
    text: ColumnOrName, data_type: DataType, finish: Callable[[Column], Column]
) -> Column:
    """Parse the text as exactly one JSON value and apply ``finish``. Return NULL if invalid.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an envelope that must parse cleanly and hold exactly one value between two sentinels. Input
    that escapes the envelope separates the sentinels and cannot forge them.
    """
    sentinel = f'{{"{_SENTINEL_FIELD}":"{_NONCE}"}}'
    envelope = concat(lit(f'{{"values":[{sentinel},'), text, lit(f",{sentinel}]}}"))
    envelope_schema = StructType(string_fields(["damage"])).add(
        "values", ArrayType(data_type)
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["values"]
        has_start_sentinel, has_end_sentinel = (
            get(values, index)[_SENTINEL_FIELD] == _NONCE for index in (0, 2)
        )
        is_single_value = (
            (array_size(values) == 3) & has_start_sentinel & has_end_sentinel
        )
        return when(parsed["damage"].isNull() & is_single_value, finish(get(values, 1)))

    # Bind the envelope to a lambda variable via a one-element array so it is parsed only once.
    return get(
        transform(
            array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def _deduplicate_fields(fields: Column) -> Column:
    keys = map_keys(fields)
    last_entries = F.filter(
        reverse(map_entries(fields)),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(fields)
