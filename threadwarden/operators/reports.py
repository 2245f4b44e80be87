"""Moderation reports over labelled comments: counts, shares, offenders and feeds.

Unless noted otherwise, functions take the output of :func:`messages.decode_scored`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from threadwarden.execution import reliable_checkpoint
from threadwarden.functions.arrays import total
from threadwarden.functions.labels import HATE, OFFENSIVE, SENTIMENTS, is_flagged, ratio
from threadwarden.operators.ordering import with_row_number


def label_counts(scored_df: DataFrame) -> DataFrame:
    """Count comments per raw label, including labels outside the three known classes."""
    return (
        scored_df.filter("label IS NOT NULL")
        .groupBy("label", "sentiment")
        .agg(_row_count())
    )


def sentiment_counts(scored_df: DataFrame, *by: Column | str) -> DataFrame:
    """Count labelled comments per sentiment and any additional grouping columns."""
    return (
        scored_df.filter("sentiment IS NOT NULL")
        .groupBy(*by, "sentiment")
        .agg(_row_count())
    )


def sentiment_table(
    df: DataFrame,
    build_measures: Callable[[Column], dict[str, Column]],
    total_comments: Column,
    share_of: str,
) -> DataFrame:
    """Return a row for each of the three sentiments in one aggregation, even for empty input.

    ``build_measures`` takes a predicate matching one sentiment and returns named aggregates.
    ``count_share`` is each sentiment's fraction of the total of the ``share_of`` measure.
    """

    def build_sentiment_row(sentiment: str) -> Column:
        measures = build_measures(col("sentiment") == sentiment)
        values = (
            coalesce(value, lit(0)).alias(name) for name, value in measures.items()
        )
        return struct(lit(sentiment).alias("sentiment"), *values)

    return (
        df.agg(
            array(*map(build_sentiment_row, SENTIMENTS)).alias("entries"),
            coalesce(total_comments, lit(0)).alias("total_comments"),
        )
        .select(
            inline("entries"), total(col("entries")[share_of]).alias("count_share"), "*"
        )
        .withColumn("count_share", ratio(col(share_of), col("count_share")))
        .drop("entries")
    )


def label_shares(scored_df: DataFrame) -> DataFrame:
    """Return each sentiment's count and share of labelled comments, plus the overall total."""
    return sentiment_table(
        scored_df,
        lambda has_sentiment: {"n": count_if(has_sentiment)},
        count_if("readable"),
        share_of="n",
    )


def offender_counts(scored_df: DataFrame) -> DataFrame:
    """Count flagged comments per user. Comments without an author are grouped under a null user."""
    return (
        scored_df.filter(is_flagged(col("label")))
        .groupBy("user_name")
        .agg(
            count("*").alias("n_flagged"),
            count_if(col("sentiment") == OFFENSIVE).alias("n_offensive"),
            count_if(col("sentiment") == HATE).alias("n_hate"),
        )
    )


def rank_offenders(counts_df: DataFrame) -> DataFrame:
    """Prepend the rank ``place`` to :func:`offender_counts`: most flagged first, then by name."""
    order_by = [desc("n_flagged"), asc_nulls_last("user_name")]
    return with_row_number(counts_df, order_by, "place").select(
        "place", *counts_df.columns
    )


def flagged_comments(scored_df: DataFrame) -> DataFrame:
    """Return the comments classified as anything other than clean, with their authors."""
    return scored_df.filter(is_flagged(col("label"))).select(
        "msg_offset", "user_name", "clean_comment", "sentiment"
    )


def feed_entries(details_df: DataFrame) -> DataFrame:
    """Select the dashboard feed columns from routed detail messages."""
    return details_df.select(
        "msg_offset", "user_name", "shown_time", "raw_comment", "sentiment"
    )


def comment_feed(entries_df: DataFrame) -> DataFrame:
    """Add row numbers to :func:`feed_entries`, latest offset first."""
    # A sort reads its input twice, first to sample it. Checkpoint to avoid parsing it again.
    numbered_df = with_row_number(
        reliable_checkpoint(entries_df), [desc("msg_offset")], "place"
    )
    return numbered_df.select(
        "msg_offset", "place", *entries_df.drop("msg_offset").columns
    )


def sentiment_changes(df: DataFrame) -> DataFrame:
    """Count rows for all nine (``old_sentiment``, ``new_sentiment``) pairs, including zeros."""
    cells = (
        struct(
            lit(old).alias("old_sentiment"),
            lit(new).alias("new_sentiment"),
            count_if(
                expr(f"old_sentiment = '{old}' AND new_sentiment = '{new}'")
            ).alias("n"),
        )
        for old in SENTIMENTS
        for new in SENTIMENTS
    )
    return df.agg(array(*cells).alias("cells")).select(inline("cells"))


def video_report(labelled_df: DataFrame) -> DataFrame:
    """Report label counts, the flagged share and the top offender per ``video_id``.

    Pre-aggregating by ``author`` mitigates skew from popular videos.
    """
    count_cols = [f"n_{sentiment.lower()}" for sentiment in SENTIMENTS]
    n_flagged = col("n_offensive") + col("n_hate")
    is_offender = col("author").isNotNull() & (n_flagged > 0)
    return (
        labelled_df.groupBy("video_id", "author")
        .agg(
            *(
                count_if(col("label") == i).alias(name)
                for i, name in enumerate(count_cols)
            )
        )
        .groupBy("video_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            ratio(F.sum(n_flagged), F.sum(n_flagged + col("n_clean"))).alias(
                "flagged_share"
            ),
            count_if(is_offender).alias("n_offenders"),
            F.min(when(is_offender, struct(-n_flagged, "author"))).author.alias(
                "top_offender"
            ),
        )
    )


def _row_count() -> Column:
    return count("*").alias("n")
