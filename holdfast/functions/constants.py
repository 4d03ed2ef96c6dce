"""Embed a model's arrays and mappings in the query plan as literals, so that applying them needs no join."""

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    crc32,
    from_json,
    get,
    lit,
    nvl2,
    try_element_at,
)

_BUCKET_SIZE = 8


def constant_array(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal that is sent to the JVM in one call, whereas ``lit`` makes several per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup(
    category: Column, mapping: Mapping[str | None, float], default: float
) -> Column:
    """Look up a category in ``mapping``, falling back to ``default``. The key ``None`` matches null.

    Spark map lookups are linear scans, so a large mapping is hashed by CRC32 into small buckets.
    """
    value_type = "int" if isinstance(default, int) else "double"
    keys = [key for key in mapping if key is not None]
    if len(keys) <= _BUCKET_SIZE:
        position = coalesce(
            array_position(constant_array(keys, "string"), category), lit(len(keys) + 1)
        )
        values = constant_array(
            [default, *map(mapping.get, keys), mapping.get(None, default)], value_type
        )
        return coalesce(get(values, position.cast("int")), lit(default))
    buckets = [{} for _ in range(1 + len(mapping) // _BUCKET_SIZE)]
    for key, value in mapping.items():
        if key is not None:
            buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_maps = constant_array(buckets, f"map<string, {value_type}>")
    bucket = get(
        bucket_maps, (crc32(category.cast("binary")) % len(buckets)).cast("int")
    )
    result = coalesce(try_element_at(bucket, category), lit(default))
    return nvl2(category, result, lit(mapping[None])) if None in mapping else result
