"""Score comments as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from threadwarden.execution import reliable_checkpoint, run_concurrently
from threadwarden.jobs.scoring import Scorer, publish_scored_pages
from threadwarden.sources.batches import Batch, UpsertTable
from threadwarden.sources.topics import Topic
from threadwarden.streaming.edits import build_version_changelog
from threadwarden.streaming.running import LARGE_STATE_CONF, Progress, start

_LABELS_SCHEMA = "comment_id bigint, video_id string, sentiment string, batch_no bigint"
_COUNTS_SCHEMA = "video_id string, sentiment string, n bigint"


class PageScoring:
    """Publishes a scored message for every comment on the ingested pages."""

    def __init__(self, scorer: Scorer, output: Topic, quarantine: str):
        self._scorer = scorer
        self._output = output
        self._quarantine = quarantine

    def start(self, pages_df: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start the scoring query on a stream of ingested pages."""
        return [start(pages_df, self._publish, progress)]

    def _publish(self, pages_df: DataFrame, batch: Batch) -> None:
        publish_scored_pages(
            pages_df, self._scorer, self._output, self._quarantine, batch
        )


class VideoCounts:
    """Incrementally maintains label counts per video as comments are refetched and edited.

    Spark's keyed state holds each comment's current version, so a micro-batch looks up only its own
    comments, without a table scan. A newer version increments its label's count and decrements that
    of the version it replaces. ``scorer`` labels both, so a new model requires a new checkpoint.
    """

    def __init__(self, spark: SparkSession, scorer: Scorer, base_path: str):
        self._scorer = scorer
        self.labels = UpsertTable(
            spark, f"{base_path}/labels", _LABELS_SCHEMA, _get_latest_labels
        )
        self.counts = UpsertTable(
            spark, f"{base_path}/counts", _COUNTS_SCHEMA, _sum_count_deltas
        )

    def start(self, sightings: DataFrame, progress: Progress) -> list[StreamingQuery]:
        """Start a query that updates labels and counts from a stream of fetched comments."""
        return [
            start(
                build_version_changelog(sightings),
                self._update,
                progress,
                "update",
                LARGE_STATE_CONF,
            )
        ]

    def _update(self, changes: DataFrame, batch: Batch) -> None:
        scored_df = self._scorer.score(changes).select(
            "comment_id", "video_id", "sentiment", "n"
        )
        scored_df = reliable_checkpoint(scored_df)
        current_df = scored_df.filter("n > 0").withColumn(
            "batch_no", lit(batch.number).cast("bigint")
        )
        run_concurrently(
            changes.sparkSession,
            lambda: self.counts.upsert(_sum_count_deltas(scored_df.dropna()), batch),
            lambda: self.labels.upsert(current_df.drop("n"), batch),
        )


def _get_latest_labels(rows: DataFrame) -> DataFrame:
    latest = max_by(struct("video_id", "sentiment", "batch_no"), "batch_no")
    return (
        rows.groupBy("comment_id")
        .agg(latest.alias("latest"))
        .select("comment_id", "latest.*")
    )


def _sum_count_deltas(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy("video_id", "sentiment")
        .agg(F.sum("n").alias("n"))
        .filter("n <> 0")
    )
