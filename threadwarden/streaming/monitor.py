"""Publish detail messages, running counts and a leaderboard from a stream of scored messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from threadwarden.operators import messages, reports
from threadwarden.sources.batches import Batch, UpsertTable
from threadwarden.sources.topics import FolderTopic, Topic, message_key, stream_folder
from threadwarden.streaming.running import (
    SMALL_STATE_CONF,
    LARGE_STATE_CONF,
    Progress,
    await_all,
    start,
)

# Producer names used by the monitor's queries.
DETAILS = "details"
COUNTS = "counts"
OFFENDERS = "offenders"


class Monitor:
    """Publishes to a single topic from separate streaming queries, each with its own checkpoint.

    No state is keyed by time, so there is no watermark and late messages are always counted.
    """

    def __init__(self, output: Topic):
        self._output = output

    def start(self, scored_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start the detail and count queries that feed the dashboard."""
        return self.start_details(scored_df, progress) + self.start_counts(
            scored_df, progress
        )

    def start_details(
        self, scored_df: DataFrame, progress: Progress
    ) -> list[StreamingQuery]:
        """Publish a detail message for each input message. Malformed ones become empty objects."""
        details_df = messages.decode_scored(scored_df).select(
            "msg_offset",
            message_key(scored_df),
            messages.encode_detail().alias("payload"),
        )

        def publish_details(batch_df: DataFrame, batch: Batch) -> None:
            self._output.publish(batch_df, DETAILS, batch)

        return [start(details_df, publish_details, progress.of(DETAILS))]

    def start_counts(
        self, scored_df: DataFrame, progress: Progress
    ) -> list[StreamingQuery]:
        """Publish the cumulative count for every sentiment after each micro-batch."""
        counts = reports.sentiment_counts(messages.decode_scored(scored_df))

        def publish_counts(snapshot_df: DataFrame, batch: Batch) -> None:
            columns = _message_columns(
                lit(batch.number), col("sentiment"), messages.encode_count()
            )
            self._output.publish(snapshot_df.select(*columns), COUNTS, batch)

        return [
            start(
                counts,
                publish_counts,
                progress.of(COUNTS),
                "complete",
                SMALL_STATE_CONF,
            )
        ]

    def start_leaderboard(
        self, scored_df: DataFrame, progress: Progress, interval: str = "1 minute"
    ) -> list[StreamingQuery]:
        """Publish the full offender leaderboard, with messages keyed by rank.

        One query upserts the user counts updated by each micro-batch. A second ranks all users when
        counts change: at most once per ``interval``, or after counting finishes in drain mode.
        """
        spark = scored_df.sparkSession
        progress = progress.of(OFFENDERS)
        counts = reports.offender_counts(messages.decode_scored(scored_df))[
            "user_name", "n_flagged"
        ]
        table = UpsertTable(
            spark,
            f"{progress.checkpoint}/table",
            counts.schema.toDDL(),
            _max_counts_by_user,
        )
        counts_query = start(
            counts, table.upsert, progress.of("counting"), "update", LARGE_STATE_CONF
        )
        if progress.drain:
            await_all([counts_query])

        def publish_leaderboard(_: DataFrame, batch: Batch) -> None:
            ranked_df = reports.rank_offenders(table.read())
            columns = _message_columns(
                lit(batch.number), col("place"), messages.encode_offender()
            )
            self._output.publish(ranked_df.select(*columns), OFFENDERS, batch)

        changes = stream_folder(spark, table.changes.path, counts.schema)
        return [
            counts_query,
            start(
                changes, publish_leaderboard, progress.of("ranking"), interval=interval
            ),
        ]


def _max_counts_by_user(counts: DataFrame) -> DataFrame:
    return counts.groupBy("user_name").agg(F.max("n_flagged").alias("n_flagged"))


def _message_columns(offset: Column, key: Column, payload: Column) -> list[Column]:
    return [
        offset.cast("bigint").alias("msg_offset"),
        key.cast("string").alias("msg_key"),
        payload.alias("payload"),
    ]


def read_published_details(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read and decode all detail messages published by the monitor."""
    return messages.route_messages(topic.sent_by(spark, DETAILS).read())


def read_published_counts(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the latest snapshot of the counts published by the monitor."""
    decoded_df = messages.route_messages(topic.sent_by(spark, COUNTS).read_latest())
    return decoded_df.select("sentiment", col("count").alias("n"))


def read_published_leaderboard(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the latest leaderboard published by the monitor."""
    decoded_df = messages.route_messages(topic.sent_by(spark, OFFENDERS).read_latest())
    rank = col("msg_key").cast("bigint").alias("place")
    return decoded_df.select(rank, "user_name", "most_hate_speech")
