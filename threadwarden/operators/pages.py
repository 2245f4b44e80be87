"""Parsing of raw comment API responses: one JSON ``body`` per page of a video's comments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)

from threadwarden.execution import with_column_once
from threadwarden.functions.arrays import bind
from threadwarden.functions.links import video_id
from threadwarden.functions.payloads import (
    json_string,
    parse_json_fields,
    validate_json_object,
)
from threadwarden.operators.messages import with_json_object

UNREADABLE = "unreadable"
ERROR = "error"
EMPTY = "empty"
OK = "ok"
NO_TEXT = "no_text"

REJECTS_SCHEMA = "page_id bigint, item_index int, reason string, body string"

_FAILED_STATUSES = (UNREADABLE, ERROR)
_HEADER_SCHEMA = "error string, nextPageToken variant"
_COMMENT_SCHEMA = (
    "struct<authorDisplayName string, authorChannelUrl string, textDisplay string, "
    "updatedAt string>"
)
_ITEM_SCHEMA = (
    f"struct<snippet struct<topLevelComment struct<snippet {_COMMENT_SCHEMA}>>>"
)


def filter_pages_by_video(pages_df: DataFrame, video_url: str) -> DataFrame:
    """Return the pages with the same video ID as ``video_url``, regardless of URL format."""
    return pages_df.filter(video_id(col("video_url")) == video_id(lit(video_url)))


def with_next_token(pages_df: DataFrame) -> DataFrame:
    """Add the next page token, for jobs that need nothing else from the body."""
    parsed_df = with_json_object(
        pages_df, "body", "next_token", "nextPageToken variant"
    )
    return parsed_df.withColumn(
        "next_token", json_string(col("next_token.nextPageToken"))
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each body and add ``status``, ``next_token`` and ``comments``.

    ``comments`` has one element per item, null where the item has no comment. Only failed pages
    keep their ``body``. Items are parsed as a single variant, which cannot hold an object with
    duplicate keys, so the few bodies that fail fall back to per-item parsing.
    """
    body, page = col("body"), col("_page")

    def build_page_struct(header: Column, items: Column) -> Column:
        token = json_string(header.nextPageToken).alias("next_token")
        comments = items.snippet.topLevelComment.snippet.alias("comments")
        return when(
            header.isNotNull(), struct(header.error.alias("error"), token, comments)
        )

    def parse_per_item(header: Column) -> Column:
        raw_items = from_json(body, "items array<string>")["items"]
        items = transform(raw_items, lambda raw_item: from_json(raw_item, _ITEM_SCHEMA))
        return build_page_struct(validate_json_object(body, header), items)

    variant_page = build_page_struct(
        page, try_variant_get(page["items"], "$", f"array<{_ITEM_SCHEMA}>")
    )
    parsed_page = coalesce(
        variant_page, bind(parse_json_fields(body, _HEADER_SCHEMA), parse_per_item)
    )
    status = (
        when(page.isNull(), UNREADABLE)
        .when(page.error.isNotNull(), ERROR)
        .when(size(page.comments) > 0, OK)
        .otherwise(EMPTY)
    )
    parsed_df = with_json_object(
        pages_df, "body", "_page", f"{_HEADER_SCHEMA}, items variant"
    )
    return (
        with_column_once(parsed_df, "_page", parsed_page)
        .withColumns(
            {
                "comments": coalesce(page.comments, array()),
                "status": status,
                "next_token": page.next_token,
                "body": when(status.isin(*_FAILED_STATUSES), body),
            }
        )
        .drop("_page")
    )


def page_report(parsed_df: DataFrame) -> DataFrame:
    """Report each page's status, with counts for :data:`OK` pages and ``body`` for failed ones."""
    ok_comments = when(col("status") == OK, col("comments")).otherwise(array())
    return parsed_df.withColumn("comments", ok_comments).select(
        "page_id",
        "status",
        "next_token",
        size("comments").alias("n_items"),
        size(array_compact("comments")).alias("n_comments"),
        size(array_compact("comments.textDisplay")).alias("n_texts"),
        "body",
    )


def flatten_comments(parsed_df: DataFrame) -> DataFrame:
    """Return one row per top-level comment, keyed by ``page_id`` and ``item_index``."""
    return (
        _explode_items(parsed_df)
        .filter("comment IS NOT NULL")
        .select(
            "page_id",
            "item_index",
            col("comment.updatedAt").alias("updated_at"),
            col("comment.authorDisplayName").alias("author"),
            col("comment.authorChannelUrl").alias("author_url"),
            col("comment.textDisplay").alias("comment_text"),
        )
    )


def get_failed_pages(parsed_df: DataFrame) -> DataFrame:
    """Return malformed and error responses with their bodies, in :data:`REJECTS_SCHEMA`."""
    return parsed_df.filter(col("status").isin(*_FAILED_STATUSES)).select(
        "page_id",
        lit(None).cast("int").alias("item_index"),
        col("status").alias("reason"),
        "body",
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that cannot be scored: failed pages and items without text."""
    missing_text_df = (
        _explode_items(parsed_df)
        .filter("comment.textDisplay IS NULL")
        .select("page_id", "item_index", lit(NO_TEXT), to_json("comment"))
    )
    return get_failed_pages(parsed_df).union(missing_text_df)


def _explode_items(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        "page_id", posexplode("comments").alias("item_index", "comment")
    )
