"""Tests for shard-to-task assignment in training rounds, which must not affect the model."""

import numpy as np
import pytest
from pyspark import SparkContext

from threadwarden.jobs.training import load_or_train_scorer
from threadwarden.models import serving, training
from threadwarden.models.classifier import (
    WEIGHTS_TABLE,
    BagOfWordsArchitecture,
    train_classifier,
)
from threadwarden.models.inference import weights_from_table
from threadwarden.models.training import TrainingConfig
from threadwarden.operators.cleaning import Cleaner
from threadwarden.sources.tables import read_table

SCHEDULE = TrainingConfig(0.05, batch_size=2, epochs=1, max_shards=13)


@pytest.fixture
def corpus(spark):
    """Return a synthetic corpus large enough to populate all 13 shards."""
    return spark.range(600).selectExpr(
        "id AS row_id",
        "if(id % 10 = 0, 'dev', 'train') AS split_name",
        "concat(repeat('bad ', int(id % 3)), repeat('vui ', int(id % 7))) AS free_text",
        "int(id % 3) AS label_id",
    )


@pytest.fixture
def rounds(monkeypatch):
    """Record the task count and stored row count of each training round."""
    round_stats = []
    original_run_round = training._run_round

    def run_round_spy(shards_df, *args):
        round_stats.append((shards_df.rdd.getNumPartitions(), shards_df.count()))
        return original_run_round(shards_df, *args)

    monkeypatch.setattr(training, "_run_round", run_round_spy)
    return round_stats


def test_round_reads_packed_shards_with_one_task_per_core(
    spark, corpus, odd_dir, tmp_path, monkeypatch, rounds
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    vectors_df = read_table(spark, odd_dir, "token_vectors")
    serving.train_conv_head(corpus, vectors_df, str(tmp_path), SCHEDULE)
    assert rounds == [(3, 13)]


def test_task_preaggregates_shards_before_shuffle(corpus, tmp_path, monkeypatch):
    original_sum_in_order = training._sum_in_order

    def check_and_sum(block):
        if block["shard"].sort().to_pylist() != [0, 8, 12]:
            raise AssertionError("13 shards should arrive as sums of 8, 4 and 1")
        return original_sum_in_order(block)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(training, "_sum_in_order", check_and_sum)
    train_classifier(
        corpus, "free_text", str(tmp_path), BagOfWordsArchitecture(), SCHEDULE
    )


def test_served_classifier_is_independent_of_task_count(
    spark, corpus, odd_dir, tmp_path, monkeypatch, rounds
):
    cleaner, models = Cleaner.load(spark, odd_dir), []
    monkeypatch.setattr(BagOfWordsArchitecture, "schedule", SCHEDULE)
    for cores in (2, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        load_or_train_scorer(
            corpus, cleaner, f"{tmp_path}/{cores}", BagOfWordsArchitecture()
        )
        models.append(
            weights_from_table(read_table(spark, f"{tmp_path}/{cores}", WEIGHTS_TABLE))
        )

    assert [n_tasks for n_tasks, _ in rounds] == [2, 5]
    assert all(
        np.array_equal(models[1][name], weight) for name, weight in models[0].items()
    )
