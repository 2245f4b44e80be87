"""Streaming label counts over scored messages, persisted to tables."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from threadwarden.functions.payloads import to_payload
from threadwarden.functions.times import HOUR, period_start
from threadwarden.operators import messages, reports
from threadwarden.sources.batches import Batch, UpsertTable
from threadwarden.streaming.running import LARGE_STATE_CONF, Progress, start


class HourlyCounts:
    """Counts messages by sentiment and event-time hour (UTC).

    No watermark is set because comments can arrive weeks late. State grows by three counters per
    hour, regardless of message volume.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        schema = "hour_start timestamp, sentiment string, n bigint"
        self.table = UpsertTable(spark, table_path, schema, self._newest)

    def start(self, scored_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start a query that upserts the hourly counts updated by each micro-batch."""
        timestamped_df = messages.decode_scored(scored_df).filter(
            "event_time IS NOT NULL"
        )
        hour_start = period_start(col("event_time"), HOUR).alias("hour_start")
        counts = reports.sentiment_counts(timestamped_df, hour_start)
        return [start(counts, self.table.upsert, progress, "update", LARGE_STATE_CONF)]

    @staticmethod
    def _newest(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour_start", "sentiment").agg(F.max("n").alias("n"))


class DeduplicatedCounts:
    """Counts distinct comments, regardless of how often or how late messages are redelivered.

    The state store holds a digest of every comment. Each task deduplicates locally before the
    shuffle, so a heavily duplicated message does not cause skew.
    """

    def __init__(self, spark: SparkSession, table_path: str):
        schema = "sentiment string, n_comments bigint, n_messages bigint"
        self._table = UpsertTable(spark, table_path, schema, _sum_counts_by_sentiment)

    def start(self, scored_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start a query that adds each micro-batch's message and new-comment counts to the table."""
        dedup_key = to_payload("user_name", "time_text", "raw_comment", "label")
        labelled_df = messages.decode_scored(scored_df).filter("label IS NOT NULL")
        digests_df = labelled_df.select(
            "sentiment", unhex(sha2(dedup_key, 256)).alias("digest")
        )
        deduplicated_df = digests_df.mapInArrow(
            _deduplicate_batches, digests_df.schema
        ).dropDuplicates(["digest"])
        increments_df = deduplicated_df.selectExpr(
            "sentiment", "1L AS n_comments", "0L AS n_messages"
        ).union(labelled_df.selectExpr("sentiment", "0L", "1L"))

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._table.upsert(_sum_counts_by_sentiment(batch_df), batch)

        return [start(increments_df, upsert_batch, progress, state=LARGE_STATE_CONF)]

    def read(self) -> DataFrame:
        """Return the number of distinct comments and duplicate messages per sentiment."""
        n_replays = (col("n_messages") - col("n_comments")).alias("n_replays")
        return self._table.read().select("sentiment", "n_comments", n_replays)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()


def _sum_counts_by_sentiment(counts: DataFrame) -> DataFrame:
    return counts.groupBy("sentiment").agg(
        F.sum("n_comments").alias("n_comments"), F.sum("n_messages").alias("n_messages")
    )
