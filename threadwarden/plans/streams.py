"""Replay stored pages, comments and topics through the streaming jobs.

Each job is stopped and restarted during the replay. Results are read back from the job's sink.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from threadwarden.jobs.scoring import Scorer, read_published_comments
from threadwarden.operators import messages
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import FolderTopic
from threadwarden.streaming import monitor
from threadwarden.streaming.application import ModerationPipeline
from threadwarden.streaming.counts import DeduplicatedCounts, HourlyCounts
from threadwarden.streaming.dashboard import RELAY, Dashboard, Relay
from threadwarden.streaming.monitor import Monitor
from threadwarden.streaming.replay import Job, replay
from threadwarden.streaming.scoring import PageScoring, VideoCounts


def stream_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and publish comments as their pages arrive."""
    topic = _create_temp_topic(spark)
    job = PageScoring(
        Scorer.load(spark, data_dir), topic, new_scratch_path(spark, "quarantine")
    )
    _replay_table(spark, data_dir, "comment_pages", job.start)
    return read_published_comments(spark, topic)


def stream_video_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming comments and maintain per-video label counts, accounting for edits."""
    job = VideoCounts(
        spark, Scorer.load(spark, data_dir), new_scratch_path(spark, "video-counts")
    )
    _replay_table(spark, data_dir, "video_comments", job.start)
    return job.counts.read()


def stream_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each scored message as a detail message in the dashboard's JSON format."""
    topic = _create_temp_topic(spark)
    _replay_table(spark, data_dir, "scored_messages", Monitor(topic).start_details)
    return monitor.read_published_details(spark, topic).select(
        "msg_offset",
        col("payload").alias("message"),
        array_join("field_names", ",").alias("field_names"),
        "time_text",
    )


def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain cumulative counts of clean, offensive and hateful comments across restarts."""
    topic = _create_temp_topic(spark)
    _replay_table(
        spark, data_dir, "scored_messages", Monitor(topic).start_counts, n_portions=3
    )
    return monitor.read_published_counts(spark, topic)


def stream_top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the users with the most offensive and hateful comments."""
    topic = _create_temp_topic(spark)
    _replay_table(spark, data_dir, "scored_messages", Monitor(topic).start_leaderboard)
    return monitor.read_published_leaderboard(spark, topic)


def monitor_scored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-comment detail messages and running counts to a single topic."""
    topic = _create_temp_topic(spark)
    _replay_table(spark, data_dir, "scored_messages", Monitor(topic).start)
    details = monitor.read_published_details(spark, topic).select(
        lit(messages.DETAIL).alias("kind"),
        "msg_key",
        "user_name",
        col("time_text").cast("timestamp").alias("event_time"),
        "raw_comment",
        "clean_comment",
        col("label").cast("int"),
    )
    counts = monitor.read_published_counts(spark, topic).select(
        lit(messages.COUNT).alias("kind"), col("sentiment").alias("msg_key"), "n"
    )
    return details.unionByName(counts, allowMissingColumns=True)


def stream_hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly label counts by event time to show spikes in abuse."""
    job = HourlyCounts(spark, new_scratch_path(spark, "hourly-counts"))
    _replay_table(spark, data_dir, "scored_messages", job.start)
    return job.table.read()


def stream_counts_without_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain label counts, deduplicating messages resent by the scorer."""
    job = DeduplicatedCounts(spark, new_scratch_path(spark, "distinct-counts"))
    _replay_table(spark, data_dir, "scored_messages", job.start)
    return job.read()


def stream_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the dashboard's total, counters, shares and two feeds from the mixed topic."""
    job = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    _replay_table(spark, data_dir, "monitor_messages", job.start)
    return job.summary()


def relay_with_arrival_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward dashboard messages with truncated timestamps and log each comment's arrival time."""
    topic = _create_temp_topic(spark)
    job = Relay(spark, topic, new_scratch_path(spark, "arrival-log"))
    _replay_table(spark, data_dir, "monitor_messages", job.start)
    return (
        messages.route_messages(topic.sent_by(spark, RELAY).read())
        .join(job.arrival_log.read(), "msg_offset", "left")
        .select(
            "msg_offset", "n_keys", "shown_time", col("time").alias("arrival_seconds")
        )
    )


def moderate_pages_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: score pages, monitor the scores and update the dashboard."""
    job = ModerationPipeline(
        spark, Scorer.load(spark, data_dir), new_scratch_path(spark, "moderation")
    )
    _replay_table(spark, data_dir, "comment_pages", job.start)
    return job.summary()


def _create_temp_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(new_scratch_path(spark, "topic"))


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, job: Job, n_portions: int = 2
) -> None:
    events = read_table(spark, data_dir, table)
    timestamp_col = "arrived_at" if "arrived_at" in events.columns else "fetched_at"
    replay(events, timestamp_col, job, new_scratch_path(spark, "replay"), n_portions)
