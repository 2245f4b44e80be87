"""Per-key aggregates and running totals for tables with heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, zeroifnull


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``groupBy(keys).agg(aggregates)`` in a form that can be joined back to skewed rows.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. Returning the keys as aggregates hides their partitioning from the optimizer, which
    forces a shuffle on this side.
    """
    grouped = df.groupBy(*(col(key).alias(f"_by_{key}") for key in keys))
    agg_exprs = {key: F.max(key) for key in keys} | aggregates
    return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items())).select(
        *agg_exprs
    )


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group: str,
    section: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows in each group. The group key may be null.

    ``section`` splits a group into contiguous ranges and must be non-decreasing in ``order``.
    Running totals are computed within each section, so the group-wide window processes only one
    subtotal per section.
    """
    df = df.withColumns(
        {"_stretch": struct(group, section.alias("no")), "_amount": amount}
    )
    preceding = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(col("_stretch")[group]).orderBy("_stretch.no")
    section_offsets = (
        df.groupBy("_stretch")
        .agg(F.sum("_amount").alias("_total"))
        .select(
            "_stretch",
            F.sum("_total").over(group_window.rowsBetween(*preceding)).alias("_base"),
        )
    )
    section_window = (
        Window.partitionBy("_stretch").orderBy(*order).rowsBetween(*preceding)
    )
    total = zeroifnull("_base") + zeroifnull(F.sum("_amount").over(section_window))
    return (
        df.join(section_offsets, "_stretch")
        .withColumn(output_col, total)
        .drop("_stretch", "_amount", "_base")
    )
