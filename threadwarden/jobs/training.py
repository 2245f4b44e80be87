"""Train and save models, then reload them for evaluation and inference."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadwarden.execution import (
    rebalance_partitions,
    reliable_checkpoint,
    run_concurrently,
    repartition_small_scan,
)
from threadwarden.functions.labels import to_label_columns
from threadwarden.jobs.scoring import Scorer
from threadwarden.models import cooccurrence, expansion, serving
from threadwarden.models.classifier import (
    WEIGHTS_TABLE,
    Architecture,
    TextClassifier,
    train_classifier,
)
from threadwarden.models.journal import CheckpointStore
from threadwarden.operators import examples, metrics, versions
from threadwarden.operators.abbreviations import ExpansionModel
from threadwarden.operators.cleaning import Cleaner
from threadwarden.operators.corpus import (
    DEV,
    TEST,
    TRAIN,
    filter_splits,
    filter_valid_rows,
)
from threadwarden.sources.tables import (
    add_tables,
    read_table,
    replace_table,
    write_tables,
)


def train_and_evaluate(
    corpus: DataFrame, folder: str, architecture: Architecture
) -> DataFrame:
    """Train a classifier and return the test split predictions from its best epoch.

    Also writes ``test_predictions``, ``test_report`` and ``test_confusion`` to the model folder.
    """
    spark = corpus.sparkSession
    valid_rows = repartition_small_scan(filter_valid_rows(corpus))
    train_classifier(valid_rows, "free_text", folder, architecture)
    predictions = (
        TextClassifier.load(spark, folder)
        .predict(filter_splits(valid_rows, TEST), "free_text")
        .select(
            "row_id",
            "label_id",
            "predicted",
            *to_label_columns(col("probabilities"), "p"),
        )
    )
    add_tables(folder, test_predictions=predictions)
    predictions = read_table(spark, folder, "test_predictions")
    add_tables(folder, **_build_test_reports(predictions))
    return predictions


def retrain_and_score(
    corpus: DataFrame,
    archive: DataFrame,
    cleaner: Cleaner,
    folder: str,
    architecture: Architecture,
) -> tuple[DataFrame, DataFrame]:
    """Train on cleaned text, then score the test split and the archive with the same pipeline.

    Writes the model to ``<folder>/model`` and the scored archive to ``<folder>/archive``. Returns
    the test rows and the archive's current comments, each with ``clean_text`` and ``predicted``.
    """
    cleaner = cleaner.vectorized()
    cleaned = _clean_corpus(corpus, cleaner)
    train_classifier(cleaned, "clean_text", f"{folder}/model", architecture)
    model = TextClassifier.load(corpus.sparkSession, f"{folder}/model")

    def predict(df: DataFrame, id_col: str) -> DataFrame:
        return model.predict(df, "clean_text").select(id_col, "clean_text", "predicted")

    scored = predict(
        cleaner.clean(versions.current_texts(archive), "comment_text"), "comment_id"
    )
    return predict(filter_splits(cleaned, TEST), "row_id"), replace_table(
        scored, f"{folder}/archive"
    )


def build_serving_model(
    archive: DataFrame, corpus: DataFrame, cleaner: Cleaner, folder: str
) -> Scorer:
    """Train word vectors on the archive and the head on the corpus, both cleaned as in serving.

    Returns a scorer with the saved model reloaded from the new folder.
    """
    cleaner = cleaner.vectorized()
    cleaned_corpus = _clean_corpus_for_serving(corpus, cleaner)
    cleaned_archive = cleaner.clean(versions.current_texts(archive), "comment_text")
    vectors = cooccurrence.train_word_vectors(cleaned_archive, "clean_text")
    serving.train_conv_head(cleaned_corpus, vectors, folder, column="clean_text")
    return Scorer(cleaner, serving.ServingModel.load(corpus.sparkSession, folder))


def load_or_train_scorer(
    corpus: DataFrame, cleaner: Cleaner, folder: str, architecture: Architecture
) -> Scorer:
    """Return a scorer for the classifier in ``folder``, training it if no completed run exists."""
    cleaner = cleaner.vectorized()
    if not CheckpointStore(corpus.sparkSession, folder, WEIGHTS_TABLE).is_finished():
        train_classifier(
            _clean_corpus_for_serving(corpus, cleaner),
            "clean_text",
            folder,
            architecture,
        )
    return Scorer(cleaner, TextClassifier.load(corpus.sparkSession, folder))


def evaluate_scorer(corpus: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Score the test split as in serving, and save ``test_report`` and ``test_confusion``."""
    scored = reliable_checkpoint(
        scorer.score(
            rebalance_partitions(filter_splits(filter_valid_rows(corpus), TEST)),
            "free_text",
        )
    )
    reports = _build_test_reports(scored.withColumnRenamed("label", "predicted"))
    write_tables(folder, replace=True, **reports)
    return scored


def train_and_apply_expansions(sheets: DataFrame, folder: str) -> DataFrame:
    """Fit the abbreviation model on the train split and add ``predicted`` to dev and test examples.

    Writes the model to ``<folder>/model``. Examples with an invalid span or no expansion are
    quarantined for annotator review in the ``abbreviation_examples`` table under
    ``<folder>/set_aside``.
    """
    spark = sheets.sparkSession
    deduped = reliable_checkpoint(examples.dedup_keep_last(sheets))
    valid = deduped.filter(examples.is_usable())
    invalid = deduped.filter(~examples.is_usable())
    run_concurrently(
        spark,
        lambda: expansion.train_expansion_model(
            filter_splits(valid, TRAIN), f"{folder}/model"
        ),
        lambda: add_tables(f"{folder}/set_aside", abbreviation_examples=invalid),
    )
    model = ExpansionModel.load(spark, f"{folder}/model")
    return model.predict_examples(
        repartition_small_scan(filter_splits(valid, DEV, TEST))
    )


def _clean_corpus(corpus: DataFrame, cleaner: Cleaner) -> DataFrame:
    return reliable_checkpoint(
        cleaner.clean(
            rebalance_partitions(filter_valid_rows(corpus)), "free_text"
        ).drop("free_text")
    )


def _clean_corpus_for_serving(corpus: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean the train and dev splits. A serving model needs dev rows to select its best epoch."""
    for split in (TRAIN, DEV):
        if filter_splits(filter_valid_rows(corpus), split).isEmpty():
            raise ValueError(f"the {split} split has no usable rows")
    return _clean_corpus(filter_splits(corpus, TRAIN, DEV), cleaner)


def _build_test_reports(predictions: DataFrame) -> dict[str, DataFrame]:
    return {
        "test_report": metrics.classification_report(predictions),
        "test_confusion": metrics.confusion_matrix(predictions),
    }
