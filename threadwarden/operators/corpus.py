"""Profiling and vocabulary building for the annotated corpus and the comment archive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    posexplode,
    row_number,
    size,
    split,
)

from threadwarden.functions import text
from threadwarden.functions.labels import N_LABELS, SENTIMENTS
from threadwarden.operators.ordering import with_row_number

TRAIN, DEV, TEST = "train", "dev", "test"


def filter_splits(corpus: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits."""
    return corpus.filter(col("split_name").isin(*split_names))


def filter_valid_rows(corpus: DataFrame) -> DataFrame:
    """Return the rows usable for training or evaluation: non-null text with a valid label."""
    return corpus.filter(
        col("free_text").isNotNull() & col("label_id").between(0, N_LABELS - 1)
    )


def split_sizes(corpus: DataFrame) -> DataFrame:
    """Count the rows in each split: in total, by label and with null text."""
    label = col("label_id")
    return corpus.groupBy("split_name").agg(
        count("*").alias("n_rows"),
        *(
            count_if(label == i).alias(f"n_{name.lower()}")
            for i, name in enumerate(SENTIMENTS)
        ),
        (count("*") - count_if(label.between(0, N_LABELS - 1))).alias("n_other"),
        count_if(col("free_text").isNull()).alias("n_without_text"),
    )


def token_length_histogram(
    corpus: DataFrame,
    tokenize: Callable[[Column], Column] = text.tokens,
    top_n: int = 100,
) -> DataFrame:
    """Return the ``top_n`` most common text lengths in tokens, breaking ties by lowest ``row_id``."""
    sort_keys = (desc("n_rows"), "first_row")
    return (
        corpus.filter("free_text IS NOT NULL")
        .groupBy(size(tokenize(col("free_text"))).alias("n_tokens"))
        .agg(count("*").alias("n_rows"), F.min("row_id").alias("first_row"))
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(
            "n_tokens",
            "n_rows",
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
        )
    )


def token_counts(df: DataFrame, tokens: Column) -> DataFrame:
    """Return the total count (``n_uses``) and document frequency (``n_rows``) of each ``token``."""
    # Append each row's distinct tokens to its full token array to get both counts in one pass.
    exploded = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "place", "token"
    )
    is_occurrence = col("place") < col("n_tokens")
    return (
        df.select(tokens.alias("tokens"))
        .withColumn("n_tokens", size("tokens"))
        .select("n_tokens", exploded)
        .groupBy("token")
        .agg(
            count_if(is_occurrence).alias("n_uses"),
            count_if(~is_occurrence).alias("n_rows"),
        )
    )


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Assign each word a ``token_id`` from 1 by descending frequency. 0 is reserved for padding."""
    counts = token_counts(df, text.words(col(column)))
    ranked = with_row_number(counts, [desc("n_uses"), "token"], "token_id")
    return ranked.select("token", "token_id", "n_uses", "n_rows")


def unknown_words(cleaned_comments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count occurrences, comments and videos for each out-of-vocabulary word in ``clean_text``."""
    words = array_remove(split("clean_text", " "), "")
    return (
        cleaned_comments.select("comment_id", "video_id", explode(words).alias("word"))
        .join(vocabulary.select(col("token").alias("word")), "word", "left_anti")
        .groupBy("word")
        .agg(
            count("*").alias("n_uses"),
            count_distinct("comment_id").alias("n_comments"),
            count_distinct("video_id").alias("n_videos"),
        )
    )
