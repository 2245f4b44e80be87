"""Inject task failures and check that retries do not change the results."""

from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql.functions import array, col, desc, lit

from tests.helpers import assert_same_rows
from threadwarden.models.networks import BagOfWords
from threadwarden.models.training import TrainingConfig, train
from threadwarden.operators.lookup import JoinedLookup, with_lookup_values
from threadwarden.operators.ordering import with_row_number
from threadwarden.sources.batches import BatchTable


def fail_first_attempt(df):
    """Return the same rows, making each task that computes them fail on its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_append_writes_each_row_exactly_once(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 2)
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.append(fail_first_attempt(df))
    assert_same_rows(table.read(), df)


def test_row_numbers_have_no_gaps_after_retry(spark):
    df = with_row_number(
        fail_first_attempt(spark.range(0, 1000, 1, 3)), [desc("id")], "place"
    )
    assert_same_rows(df, [(i, 1000 - i) for i in range(1000)])


def test_joined_lookup_returns_correct_values_after_retry(spark):
    squares = JoinedLookup(
        spark.range(500).selectExpr("string(id) AS key", "id * id AS value")
    )
    df = fail_first_attempt(spark.range(1000).repartition(3))
    joined_df = with_lookup_values(
        df, "found", array(col("id").cast("string"), lit("7")), squares
    )
    assert_same_rows(
        joined_df, [(i, [i * i if i < 500 else None, 49]) for i in range(1000)]
    )


def test_training_produces_identical_weights_after_retry(spark):
    @dataclass(frozen=True)
    class FlakyBagOfWords(BagOfWords):
        def forward(self, *args):
            task_context = TaskContext.get()
            if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
                raise OSError("lost")
            return BagOfWords.forward(self, *args)

    train_df = spark.range(3000).selectExpr(
        "id AS row_id",
        "'train' AS split_name",
        "array(int(id % 6), 6 + int(id % 4)) AS features",
        "int(id % 3) AS label_id",
    )

    def fit_weights(network):
        history = []
        train(
            train_df,
            network,
            TrainingConfig(0.1, epochs=2),
            lambda _, weights: history.append(weights),
        )
        return history[-1]["words"]

    baseline_weights = fit_weights(BagOfWords(10))
    assert baseline_weights[:6].argmax(axis=1).tolist() == [0, 1, 2, 0, 1, 2]
    assert np.array_equal(fit_weights(FlakyBagOfWords(10)), baseline_weights)
