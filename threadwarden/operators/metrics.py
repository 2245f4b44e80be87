"""Classification metrics.

Predictions are rows with ``label_id`` and ``predicted``. Every metric takes grouping columns, so
one pass covers all runs, epochs and splits, and shuffles only a few counters per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    inline,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zip_with,
)

from threadwarden.functions.arrays import argmax, total
from threadwarden.functions.labels import (
    N_LABELS,
    cross_entropy,
    is_flagged,
    ratio,
    softmax,
)

# Macro-F1 values that are equal when rounded to this many decimals count as a tie.
F1_DECIMALS = 9

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def predictions_from_logits(
    logits_df: DataFrame, n_classes: int = N_LABELS
) -> DataFrame:
    """Convert logged ``logits`` to ``predicted``, ``confidence`` and ``loss``.

    Rows without a finite logit for each class or without a known label are dropped. The rest are
    deduplicated by run, epoch, split and row ID.
    """
    logits, label = col("logits"), col("label_id")
    is_valid = (
        label.between(0, n_classes - 1)
        & (size(logits) == n_classes)
        & forall(logits, lambda logit: F.abs(logit) < float("inf"))
    )
    prediction_cols = {
        "predicted": argmax(logits),
        "confidence": array_max(softmax(logits)),
        "loss": cross_entropy(logits, label),
    }
    valid_df = logits_df.filter(is_valid).withColumns(prediction_cols).drop("logits")
    return valid_df.dropDuplicates(["run_id", "epoch", "split_name", "row_id"])


def is_correct() -> Column:
    """Return whether the prediction matches the label."""
    return col("predicted") == col("label_id")


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return avg(is_correct().cast("double"))


def macro_f1(n_classes: int = N_LABELS) -> Column:
    """Return an aggregate for the mean F1 over classes present in the labels or predictions."""
    scores = [
        try_divide(2 * n_correct, n_true + n_predicted)
        for n_true, n_predicted, n_correct in map(_class_counts, range(n_classes))
    ]
    non_null_scores = array_compact(array(*scores))
    return try_divide(total(non_null_scores), size(non_null_scores))


def _class_counts(label: int) -> tuple[Column, Column, Column]:
    """Return aggregates for a class's support, predicted count and true positives."""
    is_label = col("label_id") == label
    is_predicted = col("predicted") == label
    return count_if(is_label), count_if(is_predicted), count_if(is_label & is_predicted)


def model_quality(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Report correct predictions, abuse predicted as clean, accuracy and macro-F1 per group."""
    is_false_negative = is_flagged(col("label_id")) & ~is_flagged(col("predicted"))
    return predictions_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count_if(is_correct()).alias("n_correct"),
        count_if(is_false_negative).alias("n_missed"),
        accuracy().alias("accuracy"),
        macro_f1().alias("macro_f1"),
    )


def epoch_metrics(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and ``loss`` per group, averaged both over rows and over batches.

    The batch average is what training loops print. It overweights a short final batch.
    """
    n = col("n")
    n_correct = col("n_right")
    loss = col("summed_loss")
    return (
        predictions_df.groupBy(*by, "batch_no")
        .agg(
            count("*").alias("n"),
            count_if(is_correct()).alias("n_right"),
            F.sum("loss").alias("summed_loss"),
        )
        .groupBy(*by)
        .agg(
            F.sum(n).alias("n_rows"),
            count("*").alias("n_batches"),
            (F.sum(n_correct) / F.sum(n)).alias("accuracy"),
            (F.sum(loss) / F.sum(n)).alias("loss"),
            avg(n_correct / n).alias("batch_accuracy"),
            avg(loss / n).alias("batch_loss"),
        )
    )


def confusion_matrix(
    predictions_df: DataFrame, by: Sequence[str] = (), n_classes: int = N_LABELS
) -> DataFrame:
    """Count rows per group, ``true_label`` and ``predicted`` label, including zero counts."""
    cell_index = col("_cell")
    counts = array(*(count_if(cell_index == cell) for cell in range(n_classes**2)))
    return (
        predictions_df.withColumn(
            "_cell", col("label_id") * n_classes + col("predicted")
        )
        .groupBy(*by)
        .agg(counts.alias("counts"))
        .select(*by, posexplode("counts").alias("_cell", "n"))
        .select(
            *by,
            (cell_index / n_classes).cast("int").alias("true_label"),
            (cell_index % n_classes).alias("predicted"),
            "n",
        )
    )


def class_scores(class_names: Sequence[int], compat: bool = False) -> Column:
    """Aggregate one report row per observed class, naming class ``i`` ``class_names[i]``."""

    def build_class_row(label: int) -> Column:
        n_true, n_predicted, n_correct = _class_counts(label)
        if compat:
            n_true, n_predicted = n_predicted, n_true
        f1_denominator = n_true + n_predicted
        scores = (
            ratio(n_correct, n_predicted),
            ratio(n_correct, n_true),
            ratio(2 * n_correct, f1_denominator),
        )
        return when(
            f1_denominator > 0, _report_row(str(class_names[label]), scores, n_true)
        )

    return array_compact(array(*map(build_class_row, range(len(class_names)))))


def classification_report(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    n_classes: int = N_LABELS,
    compat: bool = False,
) -> DataFrame:
    """Compute precision, recall and F1 per observed class, plus ``macro`` and ``weighted`` rows.

    ``compat`` swaps labels and predictions to match legacy reports: precision and recall are
    swapped, and ``n_true`` counts predictions.
    """
    classes = col("classes")
    n_rows = total(classes.n_true)
    macro = [ratio(total(classes[score]), size(classes)) for score in _SCORE_COLUMNS]
    weighted = [
        ratio(
            total(zip_with(classes[score], classes.n_true, lambda a, b: a * b)), n_rows
        )
        for score in _SCORE_COLUMNS
    ]
    averages = array(
        _report_row("macro", macro, n_rows), _report_row("weighted", weighted, n_rows)
    )
    return (
        predictions_df.groupBy(*by)
        .agg(class_scores(range(n_classes), compat).alias("classes"))
        .select(*by, inline(concat(classes, averages)))
    )


def _report_row(class_name: str, scores: Sequence[Column], n_true: Column) -> Column:
    return struct(
        lit(class_name).alias("class_name"),
        *(score.alias(column) for score, column in zip(scores, _SCORE_COLUMNS)),
        n_true.cast("bigint").alias("n_true"),
    )


def select_best_model(predictions_df: DataFrame) -> DataFrame:
    """Compute dev macro-F1 per run and epoch, and flag each run's best epoch.

    An epoch is ``saved`` if its score exceeds 0 and all earlier scores; the last saved epoch is
    ``best``. Ties go to the earliest epoch, and a run that never scores above 0 has no best epoch.
    """
    run_window = Window.partitionBy("run_id")
    preceding_window = run_window.orderBy("epoch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    score = F.round("macro_f1", F1_DECIMALS)
    last_saved_epoch = F.max(when(col("saved"), col("epoch"))).over(run_window)
    return (
        predictions_df.filter("split_name = 'dev'")
        .groupBy("run_id", "epoch")
        .agg(macro_f1().alias("macro_f1"))
        .withColumn(
            "saved", score > coalesce(F.max(score).over(preceding_window), lit(0))
        )
        .withColumn("best", col("epoch").eqNullSafe(last_saved_epoch))
    )


def best_model_errors(predictions_df: DataFrame, corpus_df: DataFrame) -> DataFrame:
    """Return the test rows misclassified by each run's best epoch, with their corpus text."""
    best_epochs_df = select_best_model(predictions_df).filter("best")
    return (
        predictions_df.filter("split_name = 'test' AND predicted <> label_id")
        .join(best_epochs_df, ["run_id", "epoch"], "left_semi")
        .join(corpus_df.select("row_id", "free_text"), "row_id", "left")
        .select(
            "run_id",
            "row_id",
            "epoch",
            "label_id",
            "predicted",
            "confidence",
            "free_text",
        )
    )
