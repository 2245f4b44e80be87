"""Array helpers that Spark's built-in functions lack."""

import json
import sys
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    crc32,
    from_json,
    get,
    lit,
    reverse,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def bucketed_map_literal(mapping: Mapping[str, object], value_type: str) -> Column:
    """Build a hash-bucketed map literal for lookups with :func:`value_in`.

    Spark map lookups are linear scans, so entries are distributed over many small buckets by the
    CRC32 of the key. This makes the lookup cost independent of the mapping's size.
    """
    buckets = [{} for _ in range(len(mapping) // 2 + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return nested_literal(buckets, f"array<map<string, {value_type}>>")


def value_in(maps: Column, key: Column) -> Column:
    """Look up ``key`` in a :func:`bucketed_map_literal`, returning null if it is missing."""
    return maps[crc32(key.cast("binary")) % size(maps)][key]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return get(transform(array(value), func), 0)


def total(values: Column) -> Column:
    """Return the sum of an array as a double, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_normalize(values: Column) -> Column:
    """Scale a vector to unit L2 norm. An epsilon avoids division by zero for zero vectors."""

    def normalize(vector: Column) -> Column:
        return aggregate(
            vector,
            lit(sys.float_info.min),
            lambda sum_squares, x: sum_squares + x * x,
            lambda sum_squares: transform(vector, lambda x: x / sqrt(sum_squares)),
        )

    return bind(values, normalize)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def last_elements(items: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(items), 1, count))


def element_counts(items: Column) -> Column:
    """Count distinct elements, returning ``(item, n)`` structs in ascending ``item`` order.

    Run-length encodes the sorted array, so the cost is O(n log n).
    """

    def run_length_encode(sorted_items: Column) -> Column:
        def to_counts(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_index: struct(
                    sorted_items[end].alias("item"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias("n"),
                ),
            )

        run_ends = transform(
            sorted_items,
            lambda item, i: when(~item.eqNullSafe(get(sorted_items, i + 1)), i),
        )
        return bind(array_compact(run_ends), to_counts)

    return bind(sort_array(items), run_length_encode)
