"""Test HMM recursions against path enumeration, and document scores against unigram counts."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.helpers import assert_same_rows, to_records, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    frame,
    numbered,
    random_words,
    words_of,
)
from threadwarden.llm import queries
from threadwarden.llm.hmm import Hmm
from threadwarden.llm.language_model import LanguageModelConfig, score_documents

COUNT_COLUMNS = [
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
]
SEQUENCES = [[0, 3, 1, 1, 2], [2], [1, 0, 3], [3, 3, 0]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), np.array(
    [len(sequence) for sequence in SEQUENCES]
)
MODEL = Hmm.from_rows(np.random.default_rng(0).random((8, 3)) * 50).normalised(
    np.ones(4)
)


def enumerate_state_paths(sequence):
    """Yield each state path and its joint probability with the observed sequence."""
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = (
            MODEL.transitions[path[:-1], path[1:]].prod() if len(path) > 1 else 1
        )
        yield path, MODEL.initial[path[0]] * transition_prob * MODEL.emissions[
            sequence, path
        ].prod()


def expected_unigram_stats(texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*words_of(ascii_lower(text)), None] for doc_id, text in texts.items()
    }
    train_counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if not is_held_out(i)
        for token in tokens
    )
    n_train_tokens = train_counts.total()
    smoothed_total = train_counts.total() + len(train_counts) + 1
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in train_counts for token in tokens),
            n_train_tokens,
        )
        + (
            math.fsum(
                math.log10((train_counts[token] + 1) / smoothed_total)
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]


def test_forward_recursion_sums_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_path_enumeration():
    expected = Hmm.from_rows(np.zeros((8, 3)))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            expected.initial[path[0]] += prob / likelihood
            for transition in zip(path, path[1:]):
                expected.transitions[transition] += prob / likelihood
            np.add.at(expected.emissions, (sequence, path), prob / likelihood)
    assert np.allclose(
        np.vstack(MODEL.expected_counts(*FLAT_SEQUENCES)), np.vstack(expected)
    )


def test_scaling_prevents_underflow_on_long_sequences():
    (score,) = MODEL.log10_likelihoods(np.arange(20_000) % 4, np.array([20_000]))
    assert -20_000 < score < -10_000


def test_single_state_model_matches_unigram_baseline_with_vocabulary_join(spark):
    rng = random.Random(2)
    texts = [random_words(rng, rng.randrange(60), 300) for _ in range(60)]
    docs = numbered(
        [
            *texts,
            texts[0],
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            random_words(rng, 60_000),
        ]
    )
    rows = [*docs.items(), *list(docs.items())[:3], (None, "no id")]
    is_train = when(col("doc_id") % 3 != 0, True)
    config = LanguageModelConfig(n_states=1, n_symbols=20, n_listed=50, n_iterations=1)

    scores = score_documents(frame(spark, rows), is_train, config).toArrow()

    assert_same_rows(
        scores.select(COUNT_COLUMNS),
        expected_unigram_stats(docs, lambda i: i % 3 == 0),
        1e-6,
    )
    assert scores["score"].to_pylist() == pytest.approx(
        scores["base_score"].to_pylist(), rel=1e-5
    )


def test_all_tokens_are_unknown_without_training_documents(spark):
    docs_df = frame(spark, {1: "a b", 2: None})
    scores_df = score_documents(
        docs_df, lit(False), LanguageModelConfig(n_iterations=1)
    )
    expected = [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)]
    assert_same_rows(scores_df, expected)


def test_empty_table(spark):
    assert (
        to_tuples(
            score_documents(
                frame(spark, []), lit(True), LanguageModelConfig(n_iterations=1)
            )
        )
        == []
    )


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_documents(
    spark, sample_dir, sample_texts
):
    scores = queries.language_model_scores(spark, sample_dir).toArrow()

    expected = expected_unigram_stats(
        sample_texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows(scores.select(COUNT_COLUMNS), expected, 1e-6)
    held_out = [row for row in to_records(scores) if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain / sum(row["n_tokens"] for row in held_out) > 0.2
