"""Column helpers for extracting many substrings from one long text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, substr, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often a lambda inside ``body`` references it."""
    return transform(array(value), body)[0]


def slice_by_byte_offsets(utf8_bytes: Column, start: Column, end: Column) -> Column:
    """Return the text between two UTF-8 byte offsets. Unlike slicing by character, this does not scan the prefix."""
    return substr(utf8_bytes, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )
