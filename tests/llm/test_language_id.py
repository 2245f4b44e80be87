"""Test backpropagation against finite differences, and accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from tests.helpers import assert_same_rows, to_records, table, to_tuples
from tests.llm.corpora import frame
from threadwarden.llm import queries
from threadwarden.llm.gru import PADDING, BiGru
from threadwarden.llm.language_id import LanguageIdentifier, TrainingConfig

LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(n_steps=120)

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "up": ["abc", "bcd", "cde"],
    "down": ["cba", "dcb", "edc"],
    "wide": ["жи", "ши", "語"],
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(lang, 40, i), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [rows[0], (None, None, "ghost"), (40, "123", "digits"), (41, "abc", None)]
    return frame(spark, rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled, FAST_TRAINING_CONFIG)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGru(
        *(rng.normal(0, 0.5, param.shape) for param in BiGru.random(3, 4, rng))
    )
    windows = rng.integers(97, 101, (5, 9)).astype(np.uint8)
    labels = np.array([0, 1, 2, 3, 1])
    windows[1, 4:] = PADDING

    def compute_loss(model):
        target_probs = model.label(windows)[:, labels, np.arange(5)]
        return -np.log(target_probs[windows.T != PADDING]).mean()

    for name, grad in network.gradient(windows, labels)._asdict().items():
        step, weights = rng.normal(0, 1e-6, grad.shape), getattr(network, name)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + s})) for s in (step, -step)
        )
        assert (grad * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        )


def test_predictions_use_left_and_right_context():
    network = BiGru.random(4, 2, np.random.default_rng(1))
    middle_probs = network.label(
        np.frombuffer(b"abcdeXbcdeabcdX", np.uint8).reshape(3, 5)
    )[2, 0]
    assert len(set(middle_probs.tolist())) == 3


def test_predicts_from_full_text_and_returns_und_without_letters(spark, identifier):
    rows = [
        (1, generate_text("up", 20), "up"),
        (1, generate_text("down", 20), "down"),
        (None, generate_text("wide", 1), "wide"),
        (3, f"{generate_text('up', 20_000)} {generate_text('down', 60_000)}", "down"),
        *((4, text, "und") for text in (None, "", " \n", "12 + 3 = 😀")),
    ]
    predictions = identifier.identify(
        frame(spark, rows, LABELLED_SCHEMA).replace("up", "down", "lang")
    )
    predictions = predictions.toArrow()

    assert identifier.languages == ("down", "up", "wide")
    assert_same_rows(
        predictions.select(["doc_id", "lang_pred"]), [row[::2] for row in rows]
    )
    scores = {row["doc_id"]: row["score"] for row in to_records(predictions)}
    assert (
        scores[4] == 0
        and scores[1] > 0.9
        and scores[3] == pytest.approx(0.75, abs=0.05)
    )


def test_drops_unidentified_documents(spark, identifier):
    multilingual_text = " ".join(generate_text(language, 100) for language in SYLLABLES)
    docs_df = frame(
        spark, {1: generate_text("up", 9), 2: None, 3: "42", 4: multilingual_text}
    )
    assert_same_rows(identifier.keep_identified(docs_df), docs_df.filter("doc_id = 1"))


def test_weights_are_independent_of_partitioning(labelled, identifier):
    retrained = LanguageIdentifier.fit(labelled.repartition(7), FAST_TRAINING_CONFIG)
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_empty_tables(spark, identifier):
    untrained = LanguageIdentifier.fit(frame(spark, [], LABELLED_SCHEMA))
    assert to_tuples(untrained.identify(frame(spark, {1: "abc"}))) == [
        (1, "und", 0.0, None)
    ]
    assert to_tuples(identifier.identify(frame(spark, []))) == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in table(sample_dir, "documents")}
    rows = to_records(queries.document_languages(spark, sample_dir))

    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.96
