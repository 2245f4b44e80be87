"""Key-value lookup tables that column expressions can query for each word of a text.

Used for slang, compounds, vocabularies and model weights. The strategy depends on table size:
small tables are inlined in the query plan and larger ones are broadcast. Both avoid a shuffle and
support streaming. Only tables above the broadcast limit in :mod:`threadwarden.execution` are
joined. All three strategies return the same result.
"""

from collections.abc import Callable, Mapping
from functools import cached_property, partial
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    map_from_entries,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType

from threadwarden.execution import (
    MAX_BROADCAST_BYTES,
    MAX_SMALL_ROWS,
    WorkerCachedBroadcast,
    reliable_checkpoint,
    collect_if_small,
    skew_join,
    estimate_size_bytes,
    get_size_limit,
    with_column_once,
)
from threadwarden.functions.arrays import bind, bucketed_map_literal, value_in
from threadwarden.functions.patterns import longest_match_pattern

# Maps a key to its value, or to null if the key is missing.
Getter = Callable[[Column], Column]

_MAX_PATTERN_CHARS = 50_000


class Lookup(Protocol):
    """A lookup table with unique, non-null string keys."""

    key_pattern: str | None
    """A regex matching the keys, or None if there are too many to search a text for directly."""

    def with_column(
        self,
        df: DataFrame,
        output_col: str,
        keys: Column,
        value_fn: Callable[[Getter], Column],
    ) -> DataFrame:
        """Add or replace ``output_col`` using ``value_fn``, which may look up any key in ``keys``."""


def build_lookup(
    df: DataFrame, key_col: Column | str, value_col: Column | str
) -> Lookup:
    """Build a lookup suited to the table's size. Keys must be unique; null keys are ignored."""
    spark = df.sparkSession
    entries = (
        df.select(key_col, value_col).toDF("key", "value").where("key IS NOT NULL")
    )
    collected = collect_if_small(entries)
    if collected is None or len(collected) > get_size_limit(spark, MAX_SMALL_ROWS):
        if estimate_size_bytes(entries) > get_size_limit(spark, MAX_BROADCAST_BYTES):
            return JoinedLookup(reliable_checkpoint(entries))
        return BroadcastLookup(entries)
    mapping = dict(zip(collected["key"].to_pylist(), collected["value"].to_pylist()))
    return InlineLookup(mapping, entries.schema["value"].dataType.simpleString())


def with_lookup_values(
    df: DataFrame, output_col: str, keys: Column, lookup: Lookup
) -> DataFrame:
    """Add an array column with the value of each key in ``keys``, or null for missing keys."""
    return lookup.with_column(df, output_col, keys, lambda get: transform(keys, get))


class InlineLookup:
    """A small lookup table inlined in the query plan as a literal."""

    def __init__(self, mapping: Mapping[str, object], value_type: str):
        self.mapping = mapping
        self._maps = bucketed_map_literal(mapping, value_type)

    @cached_property
    def key_pattern(self) -> str | None:
        # Spark compares a pattern with its compiled copy on every row, so long patterns are slow.
        return (
            longest_match_pattern(self.mapping)
            if sum(map(len, self.mapping)) <= _MAX_PATTERN_CHARS
            else None
        )

    def with_column(
        self,
        df: DataFrame,
        output_col: str,
        keys: Column,
        value_fn: Callable[[Getter], Column],
    ) -> DataFrame:
        # Bind the literal to a variable so it appears in the plan once, however often it is used.
        return df.withColumn(
            output_col, bind(self._maps, lambda maps: value_fn(partial(value_in, maps)))
        )


class KeyIndex:
    """Arrow keys and values with a hash index, built lazily and cached where it is first used."""

    def __init__(self, keys: pa.ChunkedArray, values: pa.ChunkedArray):
        self.keys = keys.combine_chunks()
        self.values = values.combine_chunks()

    def find(self, key_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent list index and the position in this index of each matched key."""
        encoded_keys = key_lists.flatten().dictionary_encode(null_encoding="encode")
        positions = self._places.get_indexer(
            encoded_keys.dictionary.to_numpy(zero_copy_only=False)
        )
        positions = positions[encoded_keys.indices.to_numpy()]
        return (
            pc.list_parent_indices(key_lists).to_numpy()[positions >= 0],
            positions[positions >= 0],
        )

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.keys.to_numpy(zero_copy_only=False), dtype=object)


def group_into_lists(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class BroadcastLookup:
    """A lookup table broadcast to every worker. An Arrow UDF fetches each row's matching entries."""

    key_pattern = None

    def __init__(self, entries: DataFrame):
        broadcast_index = WorkerCachedBroadcast(
            entries.sparkSession, KeyIndex(*entries.toArrow().columns)
        )

        @arrow_udf(ArrayType(entries.schema.toNullable()))
        def get_entries(keys: pa.Array) -> pa.Array:
            index = broadcast_index.value
            parent_indices, positions = index.find(keys)
            fields = [index.keys.take(positions), index.values.take(positions)]
            return group_into_lists(
                pa.StructArray.from_arrays(fields, ["key", "value"]),
                parent_indices,
                len(keys),
            )

        self._entries_of = get_entries

    def with_column(
        self,
        df: DataFrame,
        output_col: str,
        keys: Column,
        value_fn: Callable[[Getter], Column],
    ) -> DataFrame:
        df = with_column_once(df, "_found", array_distinct(keys))
        df = with_column_once(
            df, "_found", map_from_entries(self._entries_of("_found"))
        )
        return df.withColumn(output_col, value_fn(lambda key: col("_found")[key])).drop(
            "_found"
        )


class JoinedLookup:
    """A lookup table of any size. A join fetches each row's matching entries.

    Entries are aggregated per row, so group size is bounded by one text. Hot keys are salted.
    """

    key_pattern = None

    def __init__(self, entries: DataFrame):
        self._entries = entries

    def with_column(
        self,
        df: DataFrame,
        output_col: str,
        keys: Column,
        value_fn: Callable[[Getter], Column],
    ) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                f"raise {MAX_BROADCAST_BYTES}, or look up inside foreachBatch"
            )
        # Checkpoint to keep row IDs stable: a recomputed partition could assign different ones.
        df = reliable_checkpoint(df.withColumn("_row", monotonically_increasing_id()))
        exploded_keys = df.select("_row", explode(array_distinct(keys)).alias("key"))
        partition_id = shiftright("_row", 33)
        matched_entries = (
            skew_join(exploded_keys, self._entries, "key", salt=partition_id)
            .groupBy("_row")
            .agg(map_from_entries(collect_list(struct("key", "value"))).alias("_found"))
        )
        return (
            df.join(matched_entries, "_row", "left")
            .withColumn(output_col, value_fn(lambda key: col("_found")[key]))
            .drop("_row", "_found")
        )
