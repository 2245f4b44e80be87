"""Bag-of-words and subword attention text classifiers that fit their own vocabulary.

A model folder contains the architecture name (``design``), the ``vocabulary``, the ``label_codes``,
the best epoch's ``network_weights``, and the checkpoints and history from :class:`CheckpointStore`.
"""

from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    desc,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
    when,
)

from threadwarden import schemas
from threadwarden.execution import (
    run_concurrently,
    collect_bounded,
    create_local_df,
    with_column_once,
)
from threadwarden.functions import sequences, text
from threadwarden.functions.arrays import argmax, bucketed_map_literal, value_in
from threadwarden.functions.labels import N_LABELS, softmax
from threadwarden.models import training
from threadwarden.models.inference import Predictor, weights_from_table, weights_table
from threadwarden.models.journal import CheckpointStore
from threadwarden.models.networks import BagOfWords, EncoderWithHead, Network
from threadwarden.models.training import TrainingConfig
from threadwarden.operators import subwords
from threadwarden.operators.corpus import TRAIN, filter_splits, token_counts
from threadwarden.operators.encoding import LabelEncoder
from threadwarden.operators.lookup import Getter
from threadwarden.sources.tables import read_table

MAX_VOCABULARY = 200_000
WEIGHTS_TABLE = "network_weights"


class Architecture(Protocol):
    """Interface for a classifier's vocabulary, feature extraction and network."""

    name: str
    schedule: TrainingConfig

    def choose_tokens(self, df: DataFrame, column: str) -> list[str]:
        """Build the vocabulary. A token's id is its index in the list."""

    def features(
        self, raw_text: Column, tokens: list[str], lookup_id: Getter
    ) -> Column:
        """Encode a text as the array of token ids that the network takes as input."""

    def network(self, n_tokens: int, n_classes: int) -> Network:
        """Build the network for the given vocabulary size and number of classes."""


class BagOfWordsArchitecture:
    """Linear model over word and emoji presence, with repeated letters collapsed.

    The ``n_words`` most frequent tokens get their own weights. The rest are hashed into shared buckets.
    """

    name = "words"
    n_shared = 1 << 15
    # A large epsilon keeps Adam from overfitting to words that occur only once or twice.
    schedule = TrainingConfig(learning_rate=0.3, epsilon=0.005)

    def __init__(self, n_words: int = 50_000):
        self._n_words = n_words

    def choose_tokens(self, df: DataFrame, column: str) -> list[str]:
        counts = token_counts(df, self._words(col(column)))
        return [
            row.token
            for row in counts.orderBy(desc("n_rows"), "token").take(self._n_words)
        ]

    def features(
        self, raw_text: Column, tokens: list[str], lookup_id: Getter
    ) -> Column:
        def lookup_or_hash(word: Column) -> Column:
            return coalesce(
                lookup_id(word), len(tokens) + pmod(F.hash(word), self.n_shared)
            )

        return transform(self._words(raw_text), lookup_or_hash)

    def network(self, n_tokens: int, n_classes: int) -> Network:
        return BagOfWords(n_tokens + self.n_shared, n_classes)

    @staticmethod
    def _words(raw_text: Column) -> Column:
        normalized = text.collapse_repeats_raw(lower(raw_text))
        return array_distinct(
            regexp_extract_all(normalized, lit(r"[\p{L}\p{M}]+|\p{So}"), 0)
        )


class SubwordAttentionArchitecture:
    """Subword encoder with self-attention, trained jointly with the convolutional head.

    The vocabulary contains every character in the training texts plus ``n_subwords`` longer pieces.
    """

    name = "subwords"
    dimensions = 16
    schedule = TrainingConfig(learning_rate=0.01)

    def __init__(self, n_subwords: int = subwords.DEFAULT_PIECES):
        self._n_subwords = n_subwords

    def choose_tokens(self, df: DataFrame, column: str) -> list[str]:
        return [
            *sequences.SPECIAL_TOKENS,
            *subwords.fit_subword_vocabulary(df, column, self._n_subwords),
        ]

    def features(
        self, raw_text: Column, tokens: list[str], lookup_id: Getter
    ) -> Column:
        pieces = subwords.tokenize_subwords(
            raw_text, tokens[len(sequences.SPECIAL_TOKENS) :]
        )
        unknown_id = lit(sequences.UNKNOWN_ID)
        return sequences.frame_all_ids(
            transform(pieces, lambda p: coalesce(lookup_id(p), unknown_id))
        )

    def network(self, n_tokens: int, n_classes: int) -> Network:
        return EncoderWithHead(n_tokens, self.dimensions, n_classes)


ARCHITECTURES = {
    design.name: design
    for design in (BagOfWordsArchitecture(), SubwordAttentionArchitecture())
}


class TextClassifier:
    """A trained classifier. Its outputs correspond to ``labels``, the labels seen in the train split."""

    def __init__(
        self,
        design: Architecture,
        tokens: list[str],
        labels: list[int],
        predictor: Predictor,
    ):
        self._design = design
        self._tokens = tokens
        self._labels = labels
        self._predictor = predictor

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TextClassifier":
        """Load the best checkpoint from a model folder."""

        def collect_sorted(
            table: str, value_col: str, sort_col: str, limit: int
        ) -> list:
            rows = collect_bounded(
                read_table(spark, folder, table), limit, f"rows of {table}"
            )
            return [
                row[value_col] for row in sorted(rows, key=lambda row: row[sort_col])
            ]

        (name,), tokens, labels, weights = run_concurrently(
            spark,
            lambda: collect_sorted("design", "name", "name", 1),
            lambda: collect_sorted("vocabulary", "token", "token_id", MAX_VOCABULARY),
            lambda: collect_sorted("label_codes", "label", "code", N_LABELS),
            lambda: weights_from_table(
                CheckpointStore(spark, folder, WEIGHTS_TABLE).best_weights()
            ),
        )
        network = ARCHITECTURES[name].network(len(tokens), len(labels))
        return cls(
            ARCHITECTURES[name], tokens, labels, Predictor(spark, network, weights)
        )

    def score(self, df: DataFrame, column: str) -> DataFrame:
        """Add the predicted ``label``, matching the serving model interface. Null text yields null."""
        label = when(col(column).isNotNull(), col("predicted"))
        scored_df = self.predict(df, column).withColumn("label", label)
        return scored_df.drop("probabilities", "predicted")

    def predict(self, df: DataFrame, column: str) -> DataFrame:
        """Add the three label ``probabilities`` and their argmax (first on ties) as ``predicted``."""
        df = with_column_once(
            df, "_ids", _build_features(self._design, column, self._tokens)
        )
        prob_by_label = {
            label: col("probabilities")[code] for code, label in enumerate(self._labels)
        }
        all_probs = (prob_by_label.get(label, lit(0.0)) for label in range(N_LABELS))
        return (
            self._predictor.with_logits(df, "_ids")
            .withColumn("probabilities", softmax(col("logits")))
            .withColumn("probabilities", array(*all_probs))
            .withColumn("predicted", argmax(col("probabilities")))
            .drop("logits")
        )


def train_classifier(
    corpus: DataFrame,
    column: str,
    folder: str,
    design: Architecture,
    schedule: TrainingConfig | None = None,
) -> None:
    """Train on valid rows and save to a new model folder. Only the train split is used for fitting."""
    spark = corpus.sparkSession
    train_df = filter_splits(corpus, TRAIN)
    tokens, labels = run_concurrently(
        spark,
        lambda: design.choose_tokens(train_df, column),
        lambda: LabelEncoder(train_df, "label_id").values(N_LABELS),
    )
    if len(tokens) > MAX_VOCABULARY:
        raise ValueError(f"a vocabulary may have {MAX_VOCABULARY} tokens")
    # Labels that appear only in the dev split are also encoded, but the network has no output for them.
    all_labels = labels + [label for label in range(N_LABELS) if label not in labels]
    examples = corpus.withColumns(
        {
            "features": _build_features(design, column, tokens),
            "label_id": (array_position(lit(all_labels), col("label_id")) - 1).cast(
                "int"
            ),
        }
    )
    checkpoint_store = CheckpointStore(spark, folder, WEIGHTS_TABLE)
    checkpoint_store.begin(
        design=create_local_df(spark, [[design.name]], schemas.TABLES["design"]),
        vocabulary=create_local_df(
            spark, enumerate(tokens), "token_id bigint, token string"
        ),
        label_codes=create_local_df(
            spark, enumerate(labels), schemas.TABLES["label_codes"]
        ),
    )
    network = design.network(len(tokens), len(labels))
    on_epoch_end = partial(checkpoint_store.record, weights_table)
    training.train(
        examples, network, schedule or design.schedule, on_epoch_end, all_labels
    )
    checkpoint_store.finish()


def _build_features(design: Architecture, column: str, tokens: list[str]) -> Column:
    token_to_id = bucketed_map_literal(
        {token: i for i, token in enumerate(tokens)}, "int"
    )
    return design.features(
        col(column), tokens, lambda token: value_in(token_to_id, token)
    )
