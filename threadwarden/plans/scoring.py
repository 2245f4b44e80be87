"""Score comments with the serving model and report on the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadwarden.execution import repartition_small_scan
from threadwarden.functions.labels import label_name, to_label_columns
from threadwarden.jobs import scoring
from threadwarden.jobs.scoring import Scorer
from threadwarden.models.serving import ServingModel, save_serving_model
from threadwarden.operators import corpus, messages, metrics, reports, versions
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table
from threadwarden.sources.topics import FolderTopic


def conv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the convolutional model for serving, then reload it and score the corpus."""
    model_dir = new_scratch_path(spark, "serving-model")
    tables = (
        read_table(spark, data_dir, name) for name in ("token_vectors", "conv_weights")
    )
    save_serving_model(*tables, model_dir)
    comments = read_table(spark, data_dir, "labeled_comments").filter(
        "free_text IS NOT NULL"
    )
    scored = ServingModel.load(spark, model_dir).score(
        repartition_small_scan(comments), "free_text"
    )
    return scored.select("row_id", *to_label_columns(col("logits"), "logit"), "label")


def score_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and publish every comment in the landed pages, then read the messages back."""
    output_dir = new_scratch_path(spark, "scored-pages")
    topic = FolderTopic(f"{output_dir}/topic")
    pages = read_table(spark, data_dir, "comment_pages")
    scorer = Scorer.load(spark, data_dir)
    scoring.publish_scored_pages(pages, scorer, topic, f"{output_dir}/quarantine")
    return scoring.read_published_comments(spark, topic)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and score the full comment archive, and save the result as a table."""
    archive = read_table(spark, data_dir, "video_comments")
    output_dir = new_scratch_path(spark, "scored")
    return scoring.score_archive(archive, Scorer.load(spark, data_dir), output_dir)


def video_moderation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the abusive comment count and top offender for each video."""
    latest_comments = versions.current_texts(
        read_table(spark, data_dir, "video_comments")
    )
    comments_with_video = latest_comments.filter("video_id IS NOT NULL")
    return reports.video_report(Scorer.load(spark, data_dir).score(comments_with_video))


def evaluate_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the serving model on raw and cleaned text to measure the effect of cleaning."""
    scorer = Scorer.load(spark, data_dir)
    comments = repartition_small_scan(
        corpus.filter_valid_rows(read_table(spark, data_dir, "labeled_comments"))
    )
    variants = scorer.cleaner.clean(comments, "free_text").selectExpr(
        "split_name",
        "label_id",
        "stack(2, 'raw', free_text, 'cleaned', clean_text) AS (variant, text)",
    )
    predictions = scorer.model.score(variants, "text").withColumnRenamed(
        "label", "predicted"
    )
    return metrics.model_quality(predictions, ["variant", "split_name"])


def rescore_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore published messages and count the transitions from old to new labels."""
    published = messages.decode_scored(
        repartition_small_scan(read_table(spark, data_dir, "scored_messages"))
    )
    labeled = published.select(
        col("sentiment").alias("old_sentiment"), "clean_comment"
    ).dropna()
    rescored = ServingModel.load(spark, data_dir).score(labeled, "clean_comment")
    comparison = rescored.withColumn("new_sentiment", label_name(col("label")))
    return reports.sentiment_changes(comparison)
