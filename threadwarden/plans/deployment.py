"""End-to-end workflows that import user-supplied files and labels, then train and serve a model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadwarden.execution import run_concurrently
from threadwarden.jobs import importing, training
from threadwarden.jobs.scoring import publish_scored_pages, read_published_comments
from threadwarden.models.classifier import BagOfWordsArchitecture
from threadwarden.operators.cleaning import Cleaner
from threadwarden.sources import csv_files
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import FolderTopic
from threadwarden.streaming.application import ModerationPipeline
from threadwarden.streaming.replay import replay


def import_cleaning_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import dictionaries, word lists and examples from CSV into one directory and list them."""
    scratch_dir = new_scratch_path(spark, "import")

    def round_trip_csv(table: str) -> DataFrame:
        csv_files.write_csv_partitions(
            read_table(spark, data_dir, table), table, f"{scratch_dir}/{table}"
        )
        return csv_files.read_csv_partitions(spark, table, f"{scratch_dir}/{table}")

    csv_dfs = run_concurrently(
        spark, *(partial(round_trip_csv, table) for table in importing.SHEET_TABLES)
    )
    weights_df = read_table(spark, data_dir, "expansion_weights")
    importing.import_assets(*csv_dfs, weights_df, f"{scratch_dir}/assets")
    return importing.list_assets(spark, f"{scratch_dir}/assets")


def train_serving_model_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train embeddings and a classifier head on cleaned text, then score pages and test rows."""
    scratch_dir = new_scratch_path(spark, "own-model")
    load_table = partial(read_table, spark, data_dir)
    corpus_df = load_table("labeled_comments")
    topic = FolderTopic(f"{scratch_dir}/scored")
    cleaner = Cleaner.load(spark, data_dir)
    archive_df = load_table("video_comments")
    scorer = training.build_serving_model(
        archive_df, corpus_df, cleaner, f"{scratch_dir}/model"
    )
    _, test_df = run_concurrently(
        spark,
        lambda: publish_scored_pages(
            load_table("comment_pages"), scorer, topic, f"{scratch_dir}/quarantine"
        ),
        lambda: training.evaluate_scorer(
            corpus_df, scorer, f"{scratch_dir}/evaluation"
        ),
    )
    return _union_pages_and_test(read_published_comments(spark, topic), test_df).drop(
        "raw_comment"
    )


def serve_trained_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on cleaned text and use it to run the moderation pipeline on the pages."""
    scratch_dir = new_scratch_path(spark, "served")
    load_table = partial(read_table, spark, data_dir)
    corpus_df = load_table("labeled_comments")
    topic = FolderTopic(f"{scratch_dir}/scored")
    cleaner = Cleaner.load(spark, data_dir)
    scorer = training.load_or_train_scorer(
        corpus_df, cleaner, f"{scratch_dir}/model", BagOfWordsArchitecture()
    )
    pipeline = ModerationPipeline(spark, scorer, scratch_dir, scored=topic)
    replay(
        load_table("comment_pages"),
        "fetched_at",
        pipeline.start,
        f"{scratch_dir}/replay",
    )
    test_df = training.evaluate_scorer(corpus_df, scorer, f"{scratch_dir}/evaluation")
    return _union_pages_and_test(read_published_comments(spark, topic), test_df)


def _union_pages_and_test(published_df: DataFrame, test_df: DataFrame) -> DataFrame:
    comment_cols = ("raw_comment", "clean_comment", "label")
    page_results_df = published_df.select(
        lit("page"), "page_id", "item_index", *comment_cols
    )
    test_results_df = test_df.select(
        lit("test"), "row_id", lit(0), "free_text", "clean_text", "label"
    )
    return page_results_df.union(test_results_df).toDF(
        "source_name", "source_id", "item_index", *comment_cols
    )
