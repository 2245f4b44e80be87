"""Reports that compare consecutive messages in a topic.

A plain ``lag`` would send a whole topic, or a third of it, to a single task. Both reports instead
aggregate blocks of bounded size, then compare adjacent blocks at their boundaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    unix_micros,
    when,
)

from threadwarden.execution import reliable_checkpoint
from threadwarden.functions.times import DAY, MINUTE, period_index, period_start

# Offsets are unique, so a level that drops k of their 64 bits has at most 2**k rows in a block.
_OFFSET_BITS_PER_LEVEL = (13, 17, 17, 17)


def latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest count, peak count and number of decreases for each sentiment.

    Counts are running totals ordered by ``msg_offset``. They decrease when the producer loses state.
    """
    blocks = counts.selectExpr(
        "sentiment",
        "msg_offset AS block",
        "count AS first_count",
        "count AS latest_count",
        "msg_offset AS last_offset",
        "count AS peak_count",
        "1 AS n_updates",
        "0 AS n_drops",
    )
    block_window = Window.partitionBy("sentiment", "block").orderBy("last_offset")
    drops_at_boundary = col("first_count") < lag("latest_count").over(block_window)
    parent_block_ids = [
        shiftright("block", bits) for bits in _OFFSET_BITS_PER_LEVEL[:-1]
    ]
    for parent_block_id in (*parent_block_ids, lit(0)):
        blocks = (
            blocks.withColumn("block", parent_block_id)
            .withColumn("seam_drops", drops_at_boundary)
            .groupBy("sentiment", "block")
            .agg(
                min_by("first_count", "last_offset").alias("first_count"),
                max_by("latest_count", "last_offset").alias("latest_count"),
                F.max("last_offset").alias("last_offset"),
                F.max("peak_count").alias("peak_count"),
                F.sum("n_updates").alias("n_updates"),
                (F.sum("n_drops") + count_if("seam_drops")).alias("n_drops"),
            )
        )
    return blocks.drop("block", "first_count")


def arrival_throughput(arrivals: DataFrame) -> DataFrame:
    """Return the arrival count, running total and longest gap per UTC minute of ``arrived_at``."""
    timestamp_stats = (
        arrivals.groupBy(col("arrived_at").alias("earliest"))
        .count()
        .selectExpr(
            "earliest",
            "earliest AS latest",
            "count AS n",
            "if(count > 1, 0, NULL) AS gap",
        )
    )
    second_stats = _merge_periods(timestamp_stats, block=1, period=1)
    minute_stats = reliable_checkpoint(
        _merge_periods(second_stats, block=DAY, period=MINUTE)
    )

    # This unpartitioned window has only one row per calendar day, regardless of message volume.
    prior_days_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_stats = (
        minute_stats.groupBy("block")
        .agg(F.sum("n").alias("n"), F.max("latest").alias("latest"))
        .select(
            "block",
            coalesce(F.sum("n").over(prior_days_window), lit(0)).alias("n_before"),
            F.max("latest").over(prior_days_window).alias("day_before"),
        )
    )
    day_window = Window.partitionBy("block").orderBy("earliest")
    day_boundary_gap = when(
        row_number().over(day_window) == 1,
        unix_micros("earliest") - unix_micros("day_before"),
    )
    return minute_stats.join(day_stats, "block").select(
        period_start(col("earliest"), MINUTE).alias("minute_start"),
        col("n").alias("n_details"),
        (col("n_before") + F.sum("n").over(day_window)).alias("n_so_far"),
        greatest("gap", day_boundary_gap).alias("longest_gap_us"),
    )


def _merge_periods(summaries: DataFrame, block: int, period: int) -> DataFrame:
    """Roll up to one summary per period, including gaps between summaries in the same block."""
    earliest = col("earliest")
    prev_latest = lag("latest").over(Window.partitionBy("block").orderBy(earliest))
    return (
        summaries.withColumn("block", period_index(earliest, block))
        .withColumn(
            "gap", greatest("gap", unix_micros(earliest) - unix_micros(prev_latest))
        )
        .groupBy("block", period_index(earliest, period).alias("period"))
        .agg(
            F.min(earliest).alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("n").alias("n"),
            F.max("gap").alias("gap"),
        )
    )
