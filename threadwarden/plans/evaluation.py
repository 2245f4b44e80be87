"""Evaluation metrics computed from the logits logged by training runs."""

from pyspark.sql import DataFrame, SparkSession

from threadwarden.operators import metrics
from threadwarden.sources.tables import read_table

_PASS = ("run_id", "epoch", "split_name")


def argmax_with_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted label and cross-entropy loss for each row of logged logits."""
    is_correct = metrics.is_correct().alias("correct")
    predictions_df = _read_predictions(spark, data_dir)
    return predictions_df.select(
        "run_id", "epoch", "row_id", "predicted", is_correct, "loss"
    )


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and accuracy for every run, epoch and split."""
    return metrics.epoch_metrics(_read_predictions(spark, data_dir), _PASS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every run, epoch and split."""
    return metrics.confusion_matrix(_read_predictions(spark, data_dir), _PASS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1, per class and averaged, for every run, epoch and split."""
    return metrics.classification_report(_read_predictions(spark, data_dir), _PASS)


def classification_report_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with labels and predictions swapped, to match legacy training logs."""
    return metrics.classification_report(
        _read_predictions(spark, data_dir), _PASS, compat=True
    )


def select_best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the epochs that reached a new best dev macro F1, and the best epoch of each run."""
    return metrics.select_best_model(_read_predictions(spark, data_dir))


def best_epoch_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test comments misclassified by each run's best model, with their text."""
    corpus_df = read_table(spark, data_dir, "labeled_comments")
    return metrics.best_model_errors(_read_predictions(spark, data_dir), corpus_df)


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.predictions_from_logits(read_table(spark, data_dir, "epoch_logits"))
