"""Global row numbering and time slicing without a single-partition window."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from threadwarden.execution import reliable_checkpoint
from threadwarden.functions.arrays import nested_literal


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers, sorted by ``order_by`` and beginning at ``start``.

    Rows are range-partitioned and numbered within each partition; only one summary row per
    partition is collected to compute the offsets. End ``order_by`` with a unique column to break
    ties and let rows with a skewed sort key spread across partitions.
    """
    sorted_df = reliable_checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_row_number = start
    for partition_id, min_row_id, n_rows in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += n_rows
    row_number = col("_serial") + get(
        nested_literal(offsets, "array<bigint>"), "_range"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_serial")


def with_row_number_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Like :func:`with_row_number`, but from 1 per non-null ``group_col``, for any group size."""
    numbered_df = with_row_number(df, [group_col, *order_by], output_col)
    group_starts_df = numbered_df.groupBy(group_col).agg(
        F.min(output_col).alias("_first")
    )
    return (
        numbered_df.join(group_starts_df, group_col)
        .withColumn(output_col, col(output_col) - col("_first") + 1)
        .drop("_first")
    )


def time_slice_predicates(df: DataFrame, time_col: str, n_slices: int) -> list[Column]:
    """Return pushdown-friendly predicates that split the time range into equal intervals."""
    micros = unix_micros(time_col)
    min_micros, max_micros = df.agg(
        zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
    ).first()
    width = (max_micros - min_micros) // n_slices + 1
    bounds = (
        timestamp_micros(lit(min_micros + i * width)) for i in range(n_slices + 1)
    )
    return [
        (col(time_col) >= start) & (col(time_col) < end)
        for start, end in pairwise(bounds)
    ]
