"""Strict parsing of CSV lines.

``from_csv`` repairs stray quotes and pads short lines. Ingestion must detect malformed lines to quarantine them,
so each line is matched against the CSV grammar instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Markers that export tools use for missing values.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields. Return null if a quote neither encloses a field nor is doubled inside one."""
    terminated = concat(line, lit(","))
    raw_fields = regexp_extract_all(terminated, lit(_CSV_FIELD_PATTERN))
    has_valid_quoting = terminated.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})++\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def null_if_spelled_missing(text: Column) -> Column:
    """Replace exact matches of ``NULL_VALUES`` with null. A single space is not treated as missing."""
    return when(~text.isin(*NULL_VALUES), text)


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
