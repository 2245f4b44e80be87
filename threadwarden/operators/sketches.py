"""Approximate reports. Each reads its input once and shuffles only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from threadwarden.execution import reliable_checkpoint
from threadwarden.functions.labels import is_flagged
from threadwarden.functions.times import utc_day

ALL_TIME = "all"

# 2**14 registers give distinct counts with a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def daily_offenders(scored_df: DataFrame) -> DataFrame:
    """Estimate distinct users and offenders per UTC arrival date and for :data:`ALL_TIME`."""
    # Hash the names first because the sketch would skip empty strings.
    user_hash = xxhash64("user_name")
    offender_hash = when(is_flagged(col("label")), user_hash)
    daily_df = reliable_checkpoint(
        scored_df.filter("user_name IS NOT NULL")
        .groupBy(utc_day(col("arrived_at")).alias("day"))
        .agg(
            count("*").alias("n_messages"),
            hll_sketch_agg(user_hash, _HLL_BITS).alias("users"),
            hll_sketch_agg(offender_hash, _HLL_BITS).alias("offenders"),
        )
    )
    all_time_df = daily_df.agg(
        lit(None),
        coalesce(F.sum("n_messages"), lit(0)),
        hll_union_agg("users"),
        hll_union_agg("offenders"),
    )
    return daily_df.union(all_time_df).select(
        coalesce(col("day").cast("string"), lit(ALL_TIME)).alias("day_name"),
        "n_messages",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate("offenders").alias("n_offenders"),
    )


def frequent_offenders(scored_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users with at least ``min_share`` of all flagged comments, via a frequent-items sketch.

    There are no false negatives, and no user below half that share is returned. The count error is
    under a tenth of that share, and the sketch does not grow with the number of users.
    """
    cutoff = 0.75 * min_share
    sketch_args = (lit(math.ceil(1 / cutoff)), lit(math.ceil(35 / min_share)))
    return (
        scored_df.filter(is_flagged(col("label")) & col("user_name").isNotNull())
        .agg(
            call_function("approx_top_k", "user_name", *sketch_args).alias("top"),
            count("*").alias("total_flagged"),
        )
        .select(inline("top").alias("user_name", "n_flagged"), "total_flagged")
        .filter(col("n_flagged") >= cutoff * col("total_flagged"))
    )


def approx_quantiles(
    df: DataFrame, value: Column, percentiles: Sequence[int], *by: str
) -> DataFrame:
    """Estimate ``value`` at each percentile ``pct`` per group, with the non-null count ``n``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        df.groupBy(*by)
        .agg(
            percentile_approx(value, probabilities, _QUANTILE_ACCURACY).alias("value"),
            count(value).alias("n"),
        )
        .select(
            *by, inline(arrays_zip(lit(list(percentiles)).alias("pct"), "value")), "n"
        )
    )
