"""Deduplicate comment snapshots, stored once per fetch, to the latest version of each comment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from threadwarden.execution import repartition_small_scan
from threadwarden.functions.times import parse_event_time

# A comment's latest version is the maximum row by these columns, with nulls sorting lowest. The
# first two define recency; the rest are tie-breakers that make the result deterministic.
VERSION_COLUMNS = (
    "updated_time",
    "fetched_at",
    "comment_text",
    "video_id",
    "author",
    "author_url",
)
SCHEMA = (
    "comment_id bigint, updated_time timestamp, fetched_at timestamp, comment_text string, "
    "video_id string, author string, author_url string"
)


def with_updated_time(snapshots_df: DataFrame) -> DataFrame:
    """Replace the ``updated_at`` string with the parsed timestamp ``updated_time``."""
    parsed_df = snapshots_df.withColumn(
        "updated_time", parse_event_time(col("updated_at"))
    )
    return parsed_df.drop("updated_at")


def latest_versions(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per ``comment_id`` with the :data:`VERSION_COLUMNS` of its latest version."""
    return aggregate_latest_versions(with_updated_time(snapshots_df))


def current_texts(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest versions that have text, repartitioned for expensive per-row processing."""
    return repartition_small_scan(
        latest_versions(snapshots_df).filter("comment_text IS NOT NULL"), snapshots_df
    )


def aggregate_latest_versions(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Reduce rows of :data:`SCHEMA` to each comment's latest version, plus any aggregates.

    Uses an aggregation rather than a window so that duplicates are combined before the shuffle.
    """
    return (
        df.groupBy("comment_id")
        .agg(F.max(struct(*VERSION_COLUMNS)).alias("version"), *aggregates)
        .select("*", "version.*")
        .drop("version")
    )


def recent_comments(snapshots_df: DataFrame, max_per_video: int = 20) -> DataFrame:
    """Return the most recent comments for each video, with a 1-based ``recency`` rank.

    Spark applies the limit on both sides of the shuffle, so a popular video shuffles only
    ``max_per_video`` rows from each partition.
    """
    recency_window = Window.partitionBy("video_id").orderBy(
        desc("updated_time"), "comment_id"
    )
    return (
        latest_versions(snapshots_df)
        .filter("video_id IS NOT NULL")
        .select(
            "video_id",
            row_number().over(recency_window).alias("recency"),
            "comment_id",
            "updated_time",
            "author",
            "author_url",
            "comment_text",
        )
        .filter(col("recency") <= max_per_video)
    )
