"""Tests for partition balancing and vectorized abbreviation scoring in training and serving."""

import random

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import spark_partition_id

from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, get_physical_plan, to_tuples
from threadwarden.execution import rebalance_partitions, create_local_df
from threadwarden.jobs import training
from threadwarden.models.classifier import BagOfWordsArchitecture
from threadwarden.models.training import TrainingConfig
from threadwarden.operators import abbreviations, meaning_scores
from threadwarden.operators.cleaning import Cleaner


@pytest.fixture
def corpus(spark):
    """Return a skewed synthetic corpus with all rows in the first of four partitions."""
    ids_df = spark.range(0, 480, 1, 4).filter("id < 120")
    return ids_df.selectExpr(
        "id AS row_id",
        "if(id % 10 = 0, 'dev', 'train') AS split_name",
        "concat('cv ', repeat('bad ', int(id % 3))) AS free_text",
        "int(id % 3) AS label_id",
    )


@pytest.fixture
def texts():
    """Return synthetic texts with zero, one or many abbreviations."""
    rng = random.Random(3)
    words = [word for text in odd_tables.TEXTS if text for word in text.split()[:9]]
    words += ["cv", "nt"] * 20
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(25))) for _ in range(600)
    ]
    return [None, *odd_tables.TEXTS, *random_texts]


def partition_sizes(df):
    return [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]


def test_skewed_corpus_is_rebalanced_to_multiple_of_cores(
    spark, corpus, odd_dir, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    assert (
        partition_sizes(training._clean_corpus(corpus, Cleaner.load(spark, odd_dir)))
        == [20] * 6
    )


def test_scan_with_many_partitions_is_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    assert "Exchange" not in get_physical_plan(
        rebalance_partitions(spark.range(0, 100, 1, 13))
    )


def test_served_classifier_uses_vectorized_abbreviation_scoring(
    spark, corpus, texts, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        BagOfWordsArchitecture, "schedule", TrainingConfig(0.05, epochs=1)
    )
    cleaner = Cleaner.load(spark, odd_dir)
    scorer = training.load_or_train_scorer(
        corpus, cleaner, str(tmp_path), BagOfWordsArchitecture()
    )

    scored_df = scorer.score(create_local_df(spark, zip(texts), "raw string"), "raw")

    assert "best_meanings" in get_physical_plan(scored_df)
    expected = zip(texts, map(brute_force.cleaner(odd_dir).clean, texts))
    assert_same_rows(scored_df.select("raw", "clean_text"), expected)


@pytest.mark.parametrize(
    "missing", [(), ["abbreviation_examples"], ["expansion_weights"]]
)
def test_vectorized_scores_are_bitwise_identical(
    spark, texts, tmp_path, monkeypatch, missing
):
    monkeypatch.setattr(meaning_scores, "_SCORES_AT_ONCE", 20)
    cleaner = Cleaner.load(
        spark, odd_tables.write(tmp_path, **dict.fromkeys(missing, []))
    )
    raw_df = create_local_df(spark, zip(texts), "raw string")
    spans_df = abbreviations.find_abbreviations(
        raw_df, "raw", cleaner.ambiguous, "spans"
    )

    expected = to_tuples(cleaner.expansions.predict(spans_df, "raw", "spans"))

    assert (
        to_tuples(cleaner.expansions.vectorized().predict(spans_df, "raw", "spans"))
        == expected
    )
    assert sum(len(spans or ()) for _, spans in expected) > 500


def test_cleaning_with_weights_too_large_to_vectorize(
    spark, texts, odd_dir, medium_dictionaries
):
    raw_df = create_local_df(spark, zip(texts), "raw string")
    cleaned_df = Cleaner.load(spark, odd_dir).vectorized().clean(raw_df, "raw")
    assert_same_rows(
        cleaned_df, zip(texts, map(brute_force.cleaner(odd_dir).clean, texts))
    )
