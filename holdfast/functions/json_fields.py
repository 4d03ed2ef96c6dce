"""Strict parsing of JSON objects with ``from_json``, which on its own is lenient about both syntax and types."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_ITEMS = "_wrapped_items"
_SEAL = "_wrapped_seal"
_CORRUPT = "_wrapped_corrupt"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the string form of a float, an overflowing number, an array or an object.
_NESTED_OR_FLOAT_PATTERN = r'\A(?:[\[{]|-?\d++[.eE]|"?-?Infinity)'

# Captures everything before the next string that is not a key, then matches that string.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)


def parse_object_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct of strings, or null unless the payload is exactly one object.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the payload is wrapped in
    an array followed by a sentinel holding the payload's hash: any trailing content fails the checksum comparison.
    """
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(
        lit(f'{{"{_ITEMS}":['), payload, lit(f',{{"{_SEAL}":"'), checksum, lit('"}]}')
    )
    schema = StructType().add(_ITEMS, ArrayType(_string_schema([*field_names, _SEAL])))
    parsed = from_json(
        wrapped,
        schema.add(_CORRUPT, StringType()),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT},
    )

    def unwrap(wrapper: Column) -> Column:
        items = wrapper[_ITEMS]
        return when(
            wrapper[_CORRUPT].isNull() & (get(items, 1)[_SEAL] == checksum),
            get(items, 0),
        )

    return get(transform(array(parsed), unwrap), 0)


def may_be_compound_or_fraction(text: Column) -> Column:
    """Check whether a value from :func:`parse_object_fields` could be an array, object or float, not a string."""
    return text.rlike(_NESTED_OR_FLOAT_PATTERN)


def parse_non_string_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse a known-valid payload like :func:`parse_object_fields`, but with null for every string value."""
    return from_json(
        regexp_replace(payload, _NEXT_STRING_VALUE_PATTERN, "$1null"),
        _string_schema(field_names),
    )


def parse_category(text: Column, non_string: Column) -> Column:
    """Return a JSON string, integer or boolean as text, and null for other values.

    ``non_string`` is the same field from :func:`parse_non_string_fields`. It matters only when the text is ambiguous.
    """
    return when(non_string.isNull() | ~may_be_compound_or_fraction(text), text)


def _string_schema(field_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])
