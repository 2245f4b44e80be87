"""Queries that flatten raw pages and deduplicate repeated fetches into current comment tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadwarden.execution import repartition_small_scan
from threadwarden.functions.links import video_id
from threadwarden.jobs.scoring import check_pages
from threadwarden.jobs.store import CommentStore
from threadwarden.operators import listings, pages, versions
from threadwarden.operators.ordering import time_slice_predicates
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table

_LOADS = 3


def video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the video ID from each page's video URL."""
    return _read_pages(spark, data_dir).select(
        "page_id", video_id(col("video_url")).alias("video_id")
    )


def validate_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by status and quarantine malformed pages and error responses."""
    return check_pages(
        _read_pages(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested pages into a table of top-level comments."""
    return pages.flatten_comments(
        pages.parse_pages(repartition_small_scan(_read_pages(spark, data_dir)))
    )


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each video's pages by following page tokens, and flag incomplete pagination."""
    return listings.number_pages(_read_pages(spark, data_dir))


def recent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent comments for each video."""
    return versions.recent_comments(read_table(spark, data_dir, "video_comments"))


def upsert_comment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a store in batches, keeping the latest version of each comment."""
    archive_df = read_table(spark, data_dir, "video_comments")
    store = CommentStore(spark, new_scratch_path(spark, "comment-store"))
    for batch_predicate in time_slice_predicates(archive_df, "fetched_at", _LOADS):
        store.merge_load(archive_df.filter(batch_predicate))
    return store.read()


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_pages")
