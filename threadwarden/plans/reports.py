"""Exact and approximate moderation reports over the stored topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from threadwarden.functions.text import token_count
from threadwarden.functions.times import utc_day
from threadwarden.operators import history, messages, reports, sketches
from threadwarden.sources.tables import read_table


def decode_scored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scored messages into typed rows, with event time and label name."""
    return _scored(spark, data_dir).drop("arrived_at", "time_text")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored messages per raw label, including labels outside the three known classes."""
    return reports.label_counts(_scored(spark, data_dir))


def label_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the comment count and the proportions of clean, offensive and hateful comments."""
    return reports.label_shares(_scored(spark, data_dir))


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by their number of offensive and hateful comments."""
    return reports.rank_offenders(reports.offender_counts(_scored(spark, data_dir)))


def flagged_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every comment with a non-clean label and its author, for moderator review."""
    return reports.flagged_comments(_scored(spark, data_dir))


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify mixed-topic messages as detail, count or other, by key count and by key names."""
    return _mixed(spark, data_dir).select(
        "msg_offset", "n_keys", "kind_by_count", "kind_by_name"
    )


def comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all comments in the mixed topic in reverse arrival order."""
    details_df = messages.filter_detail_messages(_mixed(spark, data_dir))
    return reports.comment_feed(reports.feed_entries(details_df))


def latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's latest value from the count messages and how often it decreased."""
    return history.latest_counts(
        messages.filter_count_messages(_mixed(spark, data_dir))
    )


def arrival_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dashboard's comment throughput and longest inter-arrival gap per minute."""
    return history.arrival_throughput(
        messages.filter_detail_messages(_mixed(spark, data_dir))
    )


def approx_daily_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenter and offender counts, per day and overall."""
    return sketches.daily_offenders(_scored(spark, data_dir))


def approx_frequent_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among offenders without maintaining a counter for every user."""
    return sketches.frequent_offenders(_scored(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of comment length in tokens, to assess the models' input lengths."""
    comments_df = read_table(spark, data_dir, "video_comments")
    quantiles_df = sketches.approx_quantiles(
        comments_df, token_count(col("comment_text")), (25, 50, 75, 90, 95, 99)
    )
    return quantiles_df.toDF("pct", "n_tokens", "n_rows")


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of scoring latency, measured from event time to arrival time."""
    scored_df = _scored(spark, data_dir).withColumn(
        "arrival_day", utc_day(col("arrived_at"))
    )
    delay_seconds = unix_seconds("arrived_at") - unix_seconds("event_time")
    quantiles_df = sketches.approx_quantiles(
        scored_df, delay_seconds, (50, 90, 99), "arrival_day"
    )
    return quantiles_df.toDF("arrival_day", "pct", "delay_seconds", "n_messages")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode_scored(read_table(spark, data_dir, "scored_messages"))


def _mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.route_messages(read_table(spark, data_dir, "monitor_messages"))
