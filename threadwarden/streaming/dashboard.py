"""Consumers of the mixed topic: the dashboard tables, and the relay with its arrival log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when
from pyspark.sql.streaming import StreamingQuery

from threadwarden.execution import cached, run_concurrently
from threadwarden.operators import messages, reports
from threadwarden.sources.batches import Batch, BatchTable, UpsertTable
from threadwarden.sources.topics import Topic, message_key
from threadwarden.streaming.running import Progress, start

RELAY = "relay"

_FEED_SCHEMA = "msg_offset bigint, user_name string, shown_time string, raw_comment string, sentiment string"
_FLAGGED_SCHEMA = (
    "msg_offset bigint, user_name string, clean_comment string, sentiment string"
)
_COUNTERS_SCHEMA = (
    "sentiment string, last_offset bigint, latest_count bigint, n_details bigint"
)


class Dashboard:
    """Maintains the dashboard tables: a ``feed`` of all comments, ``flagged`` ones and counters.

    Detail messages are identified by key count, matching the dashboard page. With ``by_name`` they
    are identified by key names, which also retains those missing both author and timestamp.
    """

    def __init__(self, spark: SparkSession, base_path: str, by_name: bool = False):
        self.feed = BatchTable(spark, f"{base_path}/feed", _FEED_SCHEMA)
        self.flagged = BatchTable(spark, f"{base_path}/flagged", _FLAGGED_SCHEMA)
        self._counters = UpsertTable(
            spark, f"{base_path}/counters", _COUNTERS_SCHEMA, _merge_counters
        )
        self._kind = "kind_by_name" if by_name else "kind_by_count"

    def start(self, mixed_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start a query that updates all three tables, parsing each message only once."""
        routed_df = messages.route_messages(mixed_df).select(
            (col(self._kind) == messages.DETAIL).alias("is_detail"),
            "msg_offset",
            "user_name",
            "shown_time",
            "raw_comment",
            "clean_comment",
            "label",
            "sentiment",
            "count",
        )
        return [start(routed_df, self._update, progress)]

    def summary(self) -> DataFrame:
        """Return each sentiment's latest count, share and detail count, plus the total detail count."""
        return reports.sentiment_table(
            self._counters.read(),
            lambda matches_sentiment: {
                name: F.sum(when(matches_sentiment, col(name)))
                for name in ("latest_count", "n_details")
            },
            total_comments=F.sum("n_details"),
            share_of="latest_count",
        ).select(
            "sentiment", "latest_count", "count_share", "n_details", "total_comments"
        )

    def _update(self, routed_df: DataFrame, batch: Batch) -> None:
        with cached(routed_df):
            details_df = routed_df.filter("is_detail")
            counters = routed_df.selectExpr(
                "sentiment",
                "if(count IS NULL, NULL, msg_offset) AS last_offset",
                "count AS latest_count",
                "CAST(is_detail AS bigint) AS n_details",
            )
            run_concurrently(
                routed_df.sparkSession,
                lambda: self.feed.append(reports.feed_entries(details_df), batch),
                lambda: self.flagged.append(
                    reports.flagged_comments(details_df), batch
                ),
                lambda: self._counters.upsert(_merge_counters(counters), batch),
            )


def _merge_counters(counters: DataFrame) -> DataFrame:
    """Keep the latest count per sentiment, as it is a running total, and sum the detail counts."""
    return counters.groupBy("sentiment").agg(
        F.max("last_offset").alias("last_offset"),
        max_by("latest_count", "last_offset").alias("latest_count"),
        F.sum("n_details").alias("n_details"),
    )


class Relay:
    """Forwards parseable messages with short timestamps and logs detail message arrival times.

    The ``arrival_log`` is a CSV table, with ``time`` in Unix epoch seconds.
    """

    def __init__(self, spark: SparkSession, output: Topic, log_path: str):
        self._output = output
        self.arrival_log = BatchTable(
            spark, log_path, "msg_offset bigint, time double", "csv", {"header": "true"}
        )

    def start(self, mixed_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start the relay query on a stream of the mixed topic."""
        outgoing_df = messages.with_short_timestamps(
            messages.route_messages(mixed_df)
        ).select(
            "msg_offset",
            message_key(mixed_df),
            "payload",
            "kind_by_count",
            col("arrived_at").cast("decimal(20, 6)").alias("time"),
        )
        return [start(outgoing_df, self._forward, progress)]

    def _forward(self, outgoing_df: DataFrame, batch: Batch) -> None:
        with cached(outgoing_df):
            arrivals_df = messages.filter_detail_messages(outgoing_df).select(
                "msg_offset", "time"
            )
            run_concurrently(
                outgoing_df.sparkSession,
                lambda: self._output.publish(outgoing_df, RELAY, batch),
                lambda: self.arrival_log.append(arrivals_df, batch),
            )
