"""A linear classifier on averaged word vectors, used as the baseline for larger models."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_set,
    lit,
    transform,
)

from threadwarden import schemas
from threadwarden.execution import reliable_checkpoint, collect_bounded, create_local_df
from threadwarden.functions.arrays import nested_literal, total
from threadwarden.functions.labels import N_LABELS, softmax
from threadwarden.models.vectors import WordVectors
from threadwarden.sources.tables import read_table, write_tables

# L2 regularization strength: loss = mean cross-entropy + REG_PARAM * sum of squared weights.
REG_PARAM = 0.0005

_MAX_ITERATIONS = 1000
_TOLERANCE = 1e-7


def with_mean_vector(df: DataFrame, column: str, vectors: WordVectors) -> DataFrame:
    """Replace the text with ``features``, the mean vector of its known words, and checkpoint."""
    embedded_df = vectors.embed(df, column, "features").drop(column)
    return reliable_checkpoint(
        embedded_df.withColumn("features", vectors.mean(col("features")))
    )


def fit_pooled_classifier(
    train_df: DataFrame, model_dir: str, l2_penalty: float = REG_PARAM
) -> None:
    """Fit a logistic regression that predicts ``label_id`` from ``features``.

    Writes ``linear_weights`` for each observed label and ``iteration_losses`` to a new directory.
    """
    spark = train_df.sparkSession
    labels = sorted(train_df.agg(collect_set("label_id")).first()[0])
    if not labels:
        raise ValueError("the train split has no usable rows")
    weight_rows = [(labels[0], 0.0, [])]
    losses = [0.0]
    if len(labels) > 1:
        model = LogisticRegression(
            family="multinomial",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        ).fit(
            train_df.select(
                array_to_vector(col("features")).alias("features"),
                (array_position(lit(labels), col("label_id")) - 1).alias("label"),
            )
        )
        biases = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        weight_rows = zip(labels, biases.tolist(), weights.tolist())
        losses = model.summary.objectiveHistory
    write_tables(
        model_dir,
        linear_weights=create_local_df(
            spark, weight_rows, schemas.TABLES["linear_weights"]
        ),
        iteration_losses=create_local_df(
            spark, enumerate(losses), schemas.TABLES["iteration_losses"]
        ),
    )


def pooled_probabilities(
    spark: SparkSession, model_dir: str, features: Column
) -> Column:
    """Return per-label probabilities from a saved model. Labels unseen in training get 0."""
    logits = [lit(float("-inf"))] * N_LABELS
    for row in collect_bounded(
        read_table(spark, model_dir, "linear_weights"), N_LABELS, "labels"
    ):
        weights = nested_literal(row["weights"], "array<double>")
        products = transform(weights, lambda weight, i: weight * features[i])
        logits[row["label"]] = total(products) + row["bias"]
    return softmax(array(*logits))
