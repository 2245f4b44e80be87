"""Tests for model training: held-out metrics, saved artifacts, determinism and data leakage."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force, odd_tables
from tests.helpers import assert_same_rows, to_records, run_sql, table
from threadwarden import schemas
from threadwarden.execution import create_local_df
from threadwarden.functions.sequences import SPECIAL_TOKENS
from threadwarden.jobs.training import train_and_evaluate
from threadwarden.models import cooccurrence, serving
from threadwarden.models.classifier import (
    ARCHITECTURES,
    TextClassifier,
    BagOfWordsArchitecture,
    train_classifier,
)
from threadwarden.models.journal import CheckpointStore
from threadwarden.models.networks import EncoderWithHead
from threadwarden.models.training import TrainingConfig, train
from threadwarden.operators.corpus import filter_valid_rows
from threadwarden.plans import ingestion_sql, training
from threadwarden.sources.tables import read_table

PROBABILITY_COLUMNS = ("p_clean", "p_offensive", "p_hate")


def usable(data_dir, *splits):
    return [
        row
        for row in table(data_dir, "labeled_comments")
        if row["free_text"] is not None and row["label_id"] in (0, 1, 2)
        if not splits or row["split_name"] in splits
    ]


def f1_gain_over_majority_baseline(data_dir, predictions):
    """Return the test macro-F1 gain of predictions (by row ID) over a majority-class baseline."""
    majority_label = Counter(
        row["label_id"] for row in usable(data_dir, "train")
    ).most_common(1)[0][0]
    test_rows = usable(data_dir, "test")
    assert predictions.keys() == {row["row_id"] for row in test_rows}
    model_f1 = brute_force.macro_f1(
        [(row["label_id"], predictions[row["row_id"]]) for row in test_rows]
    )
    return model_f1 - brute_force.macro_f1(
        [(row["label_id"], majority_label) for row in test_rows]
    )


@pytest.mark.parametrize(
    "query", [training.train_evaluate_classifier, training.fine_tune_encoder]
)
def test_classifier_beats_majority_baseline(spark, sample_dir, query):
    rows = to_records(query(spark, sample_dir))
    probs = np.array([[row[name] for name in PROBABILITY_COLUMNS] for row in rows])
    assert np.allclose(probs.sum(axis=1), 1)
    assert probs.argmax(axis=1).tolist() == [row["predicted"] for row in rows]
    assert (
        f1_gain_over_majority_baseline(
            sample_dir, {r["row_id"]: r["predicted"] for r in rows}
        )
        > 0.25
    )


def test_best_epoch_is_saved_without_test_label_leakage(spark, sample_dir, tmp_path):
    corpus_df = read_table(spark, sample_dir, "labeled_comments")
    model_dir = f"{tmp_path}/model"
    altered_labels = expr("if(split_name = 'test' AND label_id IN (0, 2), 1, label_id)")
    relabeled_df = corpus_df.withColumn("label_id", altered_labels).orderBy("free_text")

    predictions_df = train_and_evaluate(corpus_df, model_dir, BagOfWordsArchitecture())
    rerun_df = train_and_evaluate(
        relabeled_df, f"{tmp_path}/again", BagOfWordsArchitecture()
    )

    assert_same_rows(rerun_df.drop("label_id"), predictions_df.drop("label_id"))
    history = sorted(table(model_dir, "history"), key=lambda row: row["epoch"])
    scores = [row["dev_macro_f1"] for row in history]
    assert len(history) == 20 and history[-1]["train_loss"] < history[0]["train_loss"]
    assert [row["saved"] for row in history] == [
        score > max(scores[:i], default=-1) for i, score in enumerate(scores)
    ]
    for row in history:
        assert np.mean(
            [metrics["f1_score"] for metrics in row["dev_report"]]
        ) == pytest.approx(row["dev_macro_f1"])
    dev_df = filter_valid_rows(corpus_df).filter("split_name = 'dev'")
    dev_predictions = to_records(
        TextClassifier.load(spark, model_dir).predict(dev_df, "free_text")
    )
    pairs = [(row["label_id"], row["predicted"]) for row in dev_predictions]
    assert brute_force.macro_f1(pairs) == pytest.approx(max(scores))
    n_evaluated = sum(row["n"] for row in table(model_dir, "test_confusion"))
    assert n_evaluated == len(usable(sample_dir, "test"))
    assert {row["class_name"] for row in table(model_dir, "test_report")} >= {
        "macro",
        "weighted",
    }
    with pytest.raises(FileExistsError):
        train_and_evaluate(corpus_df, model_dir, BagOfWordsArchitecture())


@pytest.mark.parametrize("design", ARCHITECTURES.values(), ids=ARCHITECTURES)
@pytest.mark.parametrize(
    "left_out", ["split_name = 'train' AND label_id = 1", "split_name = 'dev'"]
)
def test_training_handles_edge_case_rows(spark, odd_dir, tmp_path, design, left_out):
    unfiltered_df = read_table(spark, odd_dir, "labeled_comments")
    corpus_df = filter_valid_rows(unfiltered_df).filter(f"NOT ({left_out})")

    train_classifier(
        corpus_df, "free_text", str(tmp_path), design, TrainingConfig(0.01, epochs=2)
    )

    model = TextClassifier.load(spark, str(tmp_path))
    predictions = to_records(model.predict(unfiltered_df, "free_text"))
    probs = np.array([row["probabilities"] for row in predictions])
    assert np.allclose(probs.sum(axis=1), 1)
    assert (probs[:, 1] == 0).all() == ("label_id" in left_out)


def test_model_averaging_converges_and_is_independent_of_partitioning(spark):
    examples_df = spark.range(4000).selectExpr(
        "id AS row_id",
        "if(id % 10 = 0, 'dev', 'train') AS split_name",
        "array(0, 4 + int(id % 3), 7 + int(id % 7), 2) AS features",
        "int(id % 3) AS label_id",
    )
    config = TrainingConfig(
        0.02, batch_size=16, epochs=1, batches_per_round=15, max_shards=5
    )

    def train_with_conf(df, conf_overrides):
        original_conf = {name: spark.conf.get(name) for name in conf_overrides}
        epochs = []
        try:
            for name, value in conf_overrides.items():
                spark.conf.set(name, value)
            network = EncoderWithHead(14, 4, frame=4)
            train(df, network, config, lambda *args: epochs.append(args))
        finally:
            for name, value in original_conf.items():
                spark.conf.set(name, value)
        return epochs[-1]

    epoch, weights = train_with_conf(
        examples_df.coalesce(1), {"spark.sql.shuffle.partitions": 1}
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    _, rerun_weights = train_with_conf(examples_df.repartition(13), small_batch_conf)

    assert epoch.dev_accuracy == 1
    assert all(
        np.array_equal(rerun_weights[name], weight) for name, weight in weights.items()
    )


def test_classifier_learns_out_of_vocabulary_words(spark, tmp_path):
    rows = [
        (i, "train", f"common {['fine', 'fol', 'away'][i % 3]}", i % 3)
        for i in range(30)
    ]
    corpus_df = create_local_df(spark, rows, schemas.TABLES["labeled_comments"])
    train_classifier(
        corpus_df,
        "free_text",
        str(tmp_path),
        BagOfWordsArchitecture(n_words=1),
        TrainingConfig(0.3, epochs=1),
    )
    predictions_df = TextClassifier.load(spark, str(tmp_path)).predict(
        corpus_df, "free_text"
    )
    assert predictions_df.filter("predicted != label_id").isEmpty()


def test_crashed_run_leaves_loadable_model_and_can_be_retried(
    spark, odd_dir, tmp_path, monkeypatch
):
    corpus_df = filter_valid_rows(read_table(spark, odd_dir, "labeled_comments"))
    model_dir = str(tmp_path)
    run_training = partial(
        train_classifier,
        corpus_df,
        "free_text",
        model_dir,
        BagOfWordsArchitecture(),
        TrainingConfig(0.1, epochs=2),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CheckpointStore, "finish", lambda _: 1 / 0)
        run_training()
    assert (
        TextClassifier.load(spark, model_dir).predict(corpus_df, "free_text").count()
        == corpus_df.count()
    )

    run_training()

    assert_same_rows(
        read_table(spark, model_dir, "history").select("epoch"), [[1], [2]]
    )


def test_conv_head_beats_majority_baseline(spark, sample_dir):
    units = to_records(training.train_conv_head(spark, sample_dir))
    sizes = Counter((unit["layer"], unit["width"]) for unit in units)
    assert sizes == {
        ("input", 1): 16,
        **{("conv", w): 32 for w in (1, 2, 3, 5)},
        ("output", 1): 3,
    }
    model = brute_force.ConvModel(table(sample_dir, "token_vectors"), units)
    predictions = {
        row["row_id"]: model.label(row["free_text"])
        for row in usable(sample_dir, "test")
    }
    assert f1_gain_over_majority_baseline(sample_dir, predictions) > 0.25


def test_trained_conv_head_loads_as_serving_model(spark, odd_dir, tmp_path):
    corpus_df = filter_valid_rows(read_table(spark, odd_dir, "labeled_comments"))
    model_dir = str(tmp_path)
    vectors_df = read_table(spark, odd_dir, "token_vectors")

    serving.train_conv_head(
        corpus_df, vectors_df, model_dir, TrainingConfig(0.01, epochs=2)
    )

    for row in to_records(
        serving.ServingModel.load(spark, model_dir).score(corpus_df, "free_text")
    ):
        expected = brute_force.conv_model(model_dir).logits(row["free_text"])
        assert row["logits"] == pytest.approx(expected)


def newton_probabilities(data_dir):
    """Fit the pooled model exactly with Newton's method and return probabilities per valid row."""
    model = brute_force.conv_model(data_dir)
    rows = usable(data_dir)
    zeros = [np.zeros_like(next(iter(model.vectors.values())))]
    x = np.array(
        [[*np.mean(model.known(row["free_text"]) or zeros, axis=0), 1] for row in rows]
    )
    train_mask = np.array([row["split_name"] == "train" for row in rows])
    labels = np.array([row["label_id"] for row in rows])[train_mask]
    classes = np.unique(labels)
    weights = np.zeros((len(classes), x.shape[1]))
    penalty = np.tile([0.001] * (x.shape[1] - 1) + [0], len(classes))
    for _ in range(30):
        exp_logits = np.exp(x @ weights.T)
        probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        p, x_train = probs[train_mask], x[train_mask]
        grad = ((p - (labels[:, None] == classes)).T @ x_train).ravel() / len(x_train)
        softmax_jacobian = p[:, :, None] * (np.eye(len(classes)) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", softmax_jacobian, x_train, x_train
        ) / len(x_train)
        hessian = hessian.reshape(weights.size, weights.size)
        step = np.linalg.pinv(hessian + np.diag(penalty), 1e-12) @ (
            grad + penalty * weights.ravel()
        )
        weights -= step.reshape(weights.shape)
    probs_by_label = np.zeros((len(rows), 3))
    probs_by_label[:, classes] = probs
    return {row["row_id"]: row_probs for row, row_probs in zip(rows, probs_by_label)}


def check_pooled_classifier(spark, data_dir):
    rows = to_records(training.fit_pooled_classifier(spark, data_dir))
    expected = newton_probabilities(data_dir)
    assert len(rows) == len(expected)
    for row in rows:
        actual = [row[name] for name in PROBABILITY_COLUMNS]
        assert actual == pytest.approx(expected[row["row_id"]], rel=0.005)


def test_pooled_classifier_converges_to_optimum(spark, data_dir):
    check_pooled_classifier(spark, data_dir)


@pytest.mark.parametrize("labels", [(0, 2), (1,)])
def test_pooled_classifier_assigns_zero_probability_to_unseen_labels(
    spark, tmp_path, labels
):
    texts = ["bad", "vui", "bad vui", "", "worse a", "bad", "vui"]
    rows = [(i, "train", text, labels[i % len(labels)]) for i, text in enumerate(texts)]
    data_dir = odd_tables.write(tmp_path, labeled_comments=[*rows, (9, "test", "a", 1)])
    check_pooled_classifier(spark, data_dir)


@pytest.mark.query("retrain_and_score_comments")
def test_retrain_and_score_comments(result, data_dir):
    rows = to_records(result)
    clean = brute_force.cleaner(data_dir).clean
    test_rows = usable(data_dir, "test")
    expected = [("test", row["row_id"], clean(row["free_text"])) for row in test_rows]
    expected += [
        ("archive", row["comment_id"], clean(row["comment_text"]))
        for row in run_sql(data_dir, ingestion_sql.UPSERT_COMMENT_STORE).to_pylist()
        if row["comment_text"] is not None
    ]
    assert_same_rows(result.drop("predicted"), expected)
    text_label_pairs = {(row["clean_text"], row["predicted"]) for row in rows}
    assert len(text_label_pairs) == len(dict(text_label_pairs))
    if len(usable(data_dir, "train")) >= 1000:
        predictions = {
            r["source_id"]: r["predicted"] for r in rows if r["source_name"] == "test"
        }
        assert f1_gain_over_majority_baseline(data_dir, predictions) > 0.25


def test_words_with_similar_contexts_have_similar_vectors(spark):
    rng = random.Random(3)
    topics = [[f"{topic}{i}" for i in range(10)] for topic in "abcdef"]
    texts = [[" ".join(rng.choices(rng.choice(topics), k=6))] for _ in range(2000)]
    df = create_local_df(spark, [*texts, [None], [""], ["alone"]], "text string")

    vocab_rows = to_records(
        cooccurrence.train_word_vectors(df, "text").filter("token_id >= 4")
    )

    assert len(vocab_rows) == 61
    (isolated_token,) = (row for row in vocab_rows if row["token"] == "alone")
    assert np.linalg.norm(isolated_token["embedding"]) == pytest.approx(1)
    vocab_rows.remove(isolated_token)
    vectors = np.array([row["embedding"] for row in vocab_rows])
    nearest = (vectors @ vectors.T - 2 * np.eye(len(vocab_rows))).argmax(axis=1)
    token_topics = np.array([row["token"][0] for row in vocab_rows])
    assert (token_topics[nearest] == token_topics).all()


def test_word_vectors_form_a_valid_vocabulary(spark, odd_dir):
    rows = sorted(
        to_records(training.train_word_vectors(spark, odd_dir)),
        key=lambda r: r["token_id"],
    )
    assert [row["token_id"] for row in rows] == list(
        range(len({row["token"] for row in rows}))
    )
    assert tuple(row["token"] for row in rows[:4]) == SPECIAL_TOKENS
    vectors = np.array([row["embedding"] for row in rows])
    assert vectors.shape[1] == 16 and np.isfinite(vectors).all()


@pytest.mark.parametrize("window", [1, 2, 3])
def test_cooccurrence_counts_are_exact_and_stored_once_per_pair(spark, window):
    texts = ["a b a a c", "b a", "alone", "c <s> d", "a a", "", None]
    expected = Counter({("alone", "alone"): 2})
    for text in filter(None, texts):
        words = [word for word in text.split() if word not in SPECIAL_TOKENS]
        for i, word in enumerate(words):
            for context_word in words[i + 1 : i + 1 + window]:
                expected.update([(word, context_word), (context_word, word)])

    df = create_local_df(spark, zip(texts), "text string")
    counts_df = cooccurrence.count_cooccurrences(df, "text", window)

    assert_same_rows(counts_df, [(*pair, n) for pair, n in expected.items()])
    assert spark.read.parquet(*counts_df.inputFiles()).count() == len(
        set(map(frozenset, expected))
    )
