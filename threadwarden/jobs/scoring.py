"""Clean and score comments, from raw pages to a topic or from the archive to a table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, split

from threadwarden.execution import (
    rebalance_partitions,
    cached,
    reliable_checkpoint,
    run_concurrently,
    repartition_small_scan,
)
from threadwarden.functions.labels import label_name
from threadwarden.models.classifier import TextClassifier
from threadwarden.models.serving import ServingModel
from threadwarden.operators import messages, pages
from threadwarden.operators.cleaning import Cleaner
from threadwarden.sources.batches import Batch, BatchTable
from threadwarden.sources.tables import has_table, replace_table
from threadwarden.sources.topics import FolderTopic, Topic

SCORER = "scorer"


@dataclass(frozen=True)
class Scorer:
    """A text cleaning pipeline and the model that scores its output."""

    cleaner: Cleaner
    model: ServingModel | TextClassifier

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        model: str | None = None,
        expansion_model: str | None = None,
    ) -> "Scorer":
        """Load the dictionaries and both models from ``folder``, unless a model path overrides it.

        The scoring model may be a convolutional serving model or a trained text classifier.
        """
        model = model or folder
        model_cls = (
            TextClassifier if has_table(spark, model, "design") else ServingModel
        )
        return cls(
            *run_concurrently(
                spark,
                lambda: Cleaner.load(spark, folder, expansion_model),
                lambda: model_cls.load(spark, model),
            )
        )

    def score(self, df: DataFrame, column: str = "comment_text") -> DataFrame:
        """Add ``clean_text``, ``label`` and ``sentiment``, which are null if the text is null."""
        scored = self.model.score(self.cleaner.clean(df, column), "clean_text").drop(
            "logits"
        )
        return scored.withColumn("sentiment", label_name(col("label")))


def publish_scored_pages(
    raw_pages: DataFrame,
    scorer: Scorer,
    topic: Topic,
    quarantine_path: str,
    batch: Batch | None = None,
) -> None:
    """Publish a scored message for every comment, and quarantine records that cannot be scored.

    Messages are keyed by ``<page_id>:<item_index>`` so that consumers can deduplicate them.
    """
    spark = raw_pages.sparkSession
    parsed = pages.parse_pages(rebalance_partitions(raw_pages)).select(
        "page_id", "status", "comments", "body"
    )
    with cached(parsed):
        comments = pages.flatten_comments(parsed).filter("comment_text IS NOT NULL")
        scored = scorer.score(comments).withColumnsRenamed(
            {"comment_text": "raw_comment", "clean_text": "clean_comment"}
        )
        output_messages = scored.select(
            col("page_id").alias("msg_offset"),
            concat_ws(":", "page_id", "item_index").alias("msg_key"),
            messages.encode_scored().alias("payload"),
        )
        run_concurrently(
            spark,
            lambda: topic.publish(output_messages, SCORER, batch),
            lambda: quarantine_table(spark, quarantine_path).append(
                pages.get_rejected_records(parsed), batch
            ),
        )


def read_published_comments(spark: SparkSession, topic: FolderTopic) -> DataFrame:
    """Read the comments published by :func:`publish_scored_pages`."""
    key_parts = split("msg_key", ":")
    return messages.decode_scored(topic.sent_by(spark, SCORER).read()).select(
        key_parts[0].cast("bigint").alias("page_id"),
        key_parts[1].cast("int").alias("item_index"),
        col("user_name").alias("author"),
        col("time_text").alias("updated_at"),
        "raw_comment",
        "clean_comment",
        "label",
    )


def check_pages(raw_pages: DataFrame, quarantine_path: str) -> DataFrame:
    """Return a per-page validation report, and quarantine failed pages with their bodies."""
    report = reliable_checkpoint(
        pages.page_report(pages.parse_pages(repartition_small_scan(raw_pages)))
    )
    quarantine_table(raw_pages.sparkSession, quarantine_path).append(
        pages.get_failed_pages(report)
    )
    return report.drop("body")


def quarantine_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table of quarantined pages and items, with their rejection reasons."""
    return BatchTable(spark, folder, pages.REJECTS_SCHEMA)


def score_archive(comments: DataFrame, scorer: Scorer, path: str) -> DataFrame:
    """Score every archived comment and overwrite the Parquet table at ``path``."""
    projected = comments.select(
        "comment_id", "video_id", "author", "fetched_at", "comment_text"
    )
    return replace_table(
        scorer.score(repartition_small_scan(projected)).drop("comment_text"), path
    )
