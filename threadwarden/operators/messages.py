"""Encoders and decoders for the JSON messages exchanged between pipeline stages.

The scorer publishes *scored* messages. The monitor turns them into *details*, one per comment, and
running *counts*, and publishes both to one mixed topic without a type tag. All decoders preserve
the columns other than ``payload`` and support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    json_object_keys,
    length,
    lit,
    size,
    when,
)

from threadwarden.execution import with_column_once
from threadwarden.functions.labels import normalize_sentiment, label_name
from threadwarden.functions.payloads import (
    truncate_string_field,
    json_integer,
    json_string,
    parse_json_fields,
    to_payload,
    validate_json_object,
)
from threadwarden.functions.times import (
    ISO_SECONDS_LENGTH,
    parse_event_time,
    shown_time,
)

DETAIL = "detail"
COUNT = "count"
OFFENDER = "offender"
IGNORED, UNREADABLE = "ignored", "unreadable"

DETAIL_FIELDS = ("user", "timestamp", "raw_comment", "clean_comment", "label")

_SCORED_SCHEMA = "author string, datetime string, raw_comment string, clean_comment string, label variant"
_MIXED_TOPIC_SCHEMA = (
    "user string, timestamp variant, raw_comment string, clean_comment string, label variant, "
    "sentiment variant, count variant, most_hate_speech variant"
)


def with_json_object(
    df: DataFrame, input_col: str, output_col: str, schema: str
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``, null unless it is a single JSON object."""
    payload = col(input_col)
    parsed_df = with_column_once(df, "_parsed", parse_json_fields(payload, schema))
    return with_column_once(
        parsed_df, output_col, validate_json_object(payload, col("_parsed"))
    ).drop("_parsed")


def encode_scored() -> Column:
    """Serialize a comment as a scored message. All five fields are always present."""
    datetime = col("updated_at").alias("datetime")
    return to_payload(
        "author", datetime, "raw_comment", "clean_comment", "label", keep_nulls=True
    )


def decode_scored(messages_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with the typed fields of a scored message.

    An invalid label or timestamp nulls only that field. If the payload is not a single JSON object,
    ``readable`` is false and all decoded fields are null.
    """
    fields = col("payload")
    decoded_df = with_json_object(
        messages_df, "payload", "payload", _SCORED_SCHEMA
    ).withColumns(
        {
            "readable": fields.isNotNull(),
            "user_name": fields.author,
            "time_text": fields.datetime,
            "event_time": parse_event_time(fields.datetime),
            "raw_comment": fields.raw_comment,
            "clean_comment": fields.clean_comment,
        }
    )
    labelled_df = with_column_once(
        decoded_df, "label", json_integer(fields.label, "int")
    )
    return labelled_df.withColumn("sentiment", label_name(col("label"))).drop("payload")


def encode_detail() -> Column:
    """Serialize a decoded scored message as a detail message, omitting null fields."""
    columns = ("user_name", "event_time", "raw_comment", "clean_comment", "label")
    return to_payload(
        *(col(column).alias(field) for column, field in zip(columns, DETAIL_FIELDS))
    )


def encode_count() -> Column:
    """Serialize ``sentiment`` and ``n`` as a count message."""
    return to_payload("sentiment", col("n").alias("count"))


def encode_offender() -> Column:
    """Serialize ``user_name`` and ``n_flagged`` as a leaderboard message."""
    user = col("user_name")
    n_flagged = col("n_flagged")
    return to_payload(user.alias("user"), n_flagged.alias("most_hate_speech"))


def route_messages(messages_df: DataFrame) -> DataFrame:
    """Decode the mixed topic and classify each message by key count and by key names.

    Dashboards use ``kind_by_count``: more than three keys means a detail and exactly two a count.
    Unlike ``kind_by_name``, it misclassifies details whose null fields were omitted.
    ``sentiment`` holds a detail's label name or a count's sentiment, and ``count`` is set only for
    a well-formed count message.
    """
    fields = col("_fields")
    keys = col("field_names")
    n_keys = col("n_keys")
    unreadable = when(fields.isNull(), UNREADABLE)
    kind_by_count = (
        unreadable.when(n_keys > 3, DETAIL).when(n_keys == 2, COUNT).otherwise(IGNORED)
    )
    kind_by_name = (
        unreadable.when(
            size(array_intersect(keys, lit(["sentiment", "count"]))) == 2, COUNT
        )
        .when(array_contains(keys, "most_hate_speech"), OFFENDER)
        .when(arrays_overlap(keys, lit(list(DETAIL_FIELDS))), DETAIL)
        .otherwise(IGNORED)
    )
    label = json_integer(fields.label)
    count_sentiment = when(
        n_keys == 2, normalize_sentiment(json_string(fields.sentiment))
    )
    parsed_df = with_json_object(messages_df, "payload", "_fields", _MIXED_TOPIC_SCHEMA)
    field_names = when(fields.isNotNull(), array_distinct(json_object_keys("payload")))
    return (
        with_column_once(parsed_df, "field_names", field_names)
        .withColumn("n_keys", array_size(keys))
        .withColumns(
            {
                "kind_by_count": kind_by_count,
                "kind_by_name": kind_by_name,
                "user_name": fields.user,
                "time_text": json_string(fields.timestamp),
                "raw_comment": fields.raw_comment,
                "clean_comment": fields.clean_comment,
                "label": label,
                "sentiment": coalesce(count_sentiment, label_name(label)),
                "count": when(
                    count_sentiment.isNotNull(), json_integer(fields["count"])
                ),
                "most_hate_speech": json_integer(fields.most_hate_speech),
            }
        )
        .withColumn("shown_time", shown_time(col("time_text")))
        .drop("_fields")
    )


def filter_detail_messages(routed_df: DataFrame) -> DataFrame:
    """Return the routed messages that dashboards treat as details."""
    return routed_df.filter(col("kind_by_count") == DETAIL)


def filter_count_messages(routed_df: DataFrame) -> DataFrame:
    """Return the routed messages with exactly a string ``sentiment`` and an integer ``count``."""
    return routed_df.filter(col("count").isNotNull())


def with_short_timestamps(routed_df: DataFrame) -> DataFrame:
    """Return the readable messages with their payload timestamp truncated to ``shown_time``."""
    payload = col("payload")
    is_long = length("time_text") > ISO_SECONDS_LENGTH
    truncated = when(
        is_long, truncate_string_field(payload, "timestamp", ISO_SECONDS_LENGTH)
    )
    return routed_df.filter("n_keys IS NOT NULL").withColumn(
        "payload", truncated.otherwise(payload)
    )
