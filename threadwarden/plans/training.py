"""Train the comment classifiers and the word vectors they use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadwarden.execution import repartition_small_scan
from threadwarden.functions.labels import to_label_columns
from threadwarden.jobs.training import retrain_and_score, train_and_evaluate
from threadwarden.models import cooccurrence, pooled, serving
from threadwarden.models.classifier import (
    SubwordAttentionArchitecture,
    BagOfWordsArchitecture,
)
from threadwarden.models.vectors import WordVectors
from threadwarden.operators import versions
from threadwarden.operators.cleaning import Cleaner
from threadwarden.operators.corpus import TRAIN, filter_splits, filter_valid_rows
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table


def train_evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bag-of-words model, pick the best epoch by dev macro-F1 and score the test split."""
    model_dir = new_scratch_path(spark, "classifier")
    return train_and_evaluate(
        _read_labeled_comments(spark, data_dir), model_dir, BagOfWordsArchitecture()
    )


def fine_tune_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly train a subword encoder and the convolutional head, then score the test split."""
    model_dir = new_scratch_path(spark, "encoder")
    return train_and_evaluate(
        _read_labeled_comments(spark, data_dir),
        model_dir,
        SubwordAttentionArchitecture(),
    )


def train_conv_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the serving model's convolutional head and return weights the scoring jobs can load."""
    model_dir = new_scratch_path(spark, "conv-head")
    comments = repartition_small_scan(
        filter_valid_rows(_read_labeled_comments(spark, data_dir))
    )
    serving.train_conv_head(
        comments, read_table(spark, data_dir, "token_vectors"), model_dir
    )
    return read_table(spark, model_dir, "conv_weights")


def fit_pooled_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear baseline on mean-pooled word vectors and return class probabilities per row."""
    model_dir = new_scratch_path(spark, "pooled")
    comments = repartition_small_scan(
        filter_valid_rows(_read_labeled_comments(spark, data_dir))
    )
    vectors = WordVectors(read_table(spark, data_dir, "token_vectors"))
    comments = pooled.with_mean_vector(comments, "free_text", vectors)
    pooled.fit_pooled_classifier(filter_splits(comments, TRAIN), model_dir)
    comments = comments.withColumn(
        "p", pooled.pooled_probabilities(spark, model_dir, col("features"))
    )
    return comments.select(
        "row_id", "split_name", "label_id", *to_label_columns(col("p"), "p")
    )


def retrain_and_score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on cleaned text, then score the test split and archive with the same preprocessing."""
    test_predictions, archive_predictions = retrain_and_score(
        _read_labeled_comments(spark, data_dir),
        read_table(spark, data_dir, "video_comments"),
        Cleaner.load(spark, data_dir),
        new_scratch_path(spark, "retrained"),
        BagOfWordsArchitecture(),
    )
    predictions = test_predictions.select(lit("test"), "*").union(
        archive_predictions.select(lit("archive"), "*")
    )
    return predictions.toDF("source_name", "source_id", "clean_text", "predicted")


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word vectors on the cleaned archive so the vocabulary covers new slang."""
    latest_comments = versions.current_texts(
        read_table(spark, data_dir, "video_comments")
    )
    cleaned = Cleaner.load(spark, data_dir).clean(latest_comments, "comment_text")
    return cooccurrence.train_word_vectors(cleaned, "clean_text")


def _read_labeled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_comments")
