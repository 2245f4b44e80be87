"""The convolutional model that labels comments in production."""

from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from threadwarden import schemas
from threadwarden.execution import run_concurrently, create_local_df
from threadwarden.functions.arrays import argmax
from threadwarden.functions.labels import N_LABELS
from threadwarden.functions.sequences import SERVING_LENGTH
from threadwarden.models import training
from threadwarden.models.inference import Predictor, collect_weight_rows
from threadwarden.models.journal import CheckpointStore
from threadwarden.models.networks import ConvHead, Weights
from threadwarden.models.training import TrainingConfig
from threadwarden.models.vectors import WordVectors
from threadwarden.sources.tables import read_table, write_tables

INPUT, CONV, OUTPUT = "input", "conv", "output"

DEFAULT_TRAINING_CONFIG = TrainingConfig(learning_rate=0.01)


class ServingModel:
    """Word vectors and a :class:`ConvHead` applied to the last 80 in-vocabulary words of a text."""

    def __init__(self, token_vectors: DataFrame, conv_weights: DataFrame):
        """Raises ``ValueError`` if the embedding and layer shapes are incompatible."""
        spark = token_vectors.sparkSession
        self._vectors, weight_rows = run_concurrently(
            spark,
            lambda: WordVectors(token_vectors),
            lambda: collect_weight_rows(conv_weights),
        )
        self._predictor = Predictor(
            spark, *_build_conv_head(weight_rows, self._vectors.dimensions)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ServingModel":
        """Load ``token_vectors`` and ``conv_weights`` from a model directory."""
        weights = CheckpointStore(spark, model_dir, "conv_weights").best_weights()
        return cls(read_table(spark, model_dir, "token_vectors"), weights)

    def score(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``logits`` and their argmax ``label`` (first on ties), both null for null text."""
        df = self._vectors.embed(df, column, "_vectors", last=SERVING_LENGTH)
        return (
            self._predictor.with_logits(df, "_vectors")
            .withColumn("logits", when(col(column).isNotNull(), col("logits")))
            .withColumn("label", argmax(col("logits")))
        )


def save_serving_model(
    token_vectors: DataFrame, conv_weights: DataFrame, model_dir: str
) -> None:
    """Save the vocabulary and weights to a new model directory."""
    write_tables(model_dir, token_vectors=token_vectors, conv_weights=conv_weights)


def train_conv_head(
    corpus: DataFrame,
    token_vectors: DataFrame,
    model_dir: str,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    column: str = "free_text",
) -> None:
    """Train the layers from random initial weights, keeping the word vectors frozen.

    Writes the ``history`` and the best epoch's model, which :meth:`ServingModel.load` can read.
    """
    vectors = WordVectors(token_vectors)
    checkpoint_store = CheckpointStore(corpus.sparkSession, model_dir, "conv_weights")
    checkpoint_store.begin(token_vectors=token_vectors)
    training.train(
        vectors.embed(corpus, column, "features", last=SERVING_LENGTH),
        ConvHead(vectors.dimensions, length=SERVING_LENGTH),
        config,
        partial(checkpoint_store.record, _build_conv_weights_table),
    )
    checkpoint_store.finish()


def _build_conv_weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    weight_rows = []
    for name, matrix in weights.items():
        layer, width = (
            (CONV, int(name.removeprefix(CONV))) if name.startswith(CONV) else (name, 1)
        )
        for unit_no, (*unit_weights, bias) in enumerate(matrix.T.tolist()):
            weight_rows.append((layer, width, unit_no, bias, unit_weights))
    return create_local_df(spark, weight_rows, schemas.TABLES["conv_weights"])


def _build_conv_head(
    weight_rows: list[dict], dimensions: int
) -> tuple[ConvHead, Weights]:
    """Build the layers from one row per unit, validating that consecutive layer shapes match."""
    weight_rows = sorted(weight_rows, key=itemgetter("layer", "width", "unit_no"))
    layers = {
        key: list(group)
        for key, group in groupby(weight_rows, itemgetter("layer", "width"))
    }

    def pop_layer(layer: str, width: int, n_inputs: int) -> np.ndarray:
        units = layers.pop((layer, width), [])
        if not units or [unit["unit_no"] for unit in units] != list(range(len(units))):
            raise ValueError(
                f"{layer} units of width {width} must be numbered from 0, each once"
            )
        if any(len(unit["weights"]) != n_inputs for unit in units):
            raise ValueError(
                f"{layer} units of width {width} must have {n_inputs} weights"
            )
        matrix = np.array([[*unit["weights"], unit["bias"]] for unit in units], float)
        if not np.isfinite(matrix).all():
            raise ValueError(f"{layer} units of width {width} must have finite weights")
        return matrix.T.copy()

    widths = tuple(width for layer, width in layers if layer == CONV)
    if not widths or widths[0] < 1 or widths[-1] > SERVING_LENGTH:
        raise ValueError(
            f"there must be {CONV} units, with widths from 1 to {SERVING_LENGTH}"
        )
    input_layer = pop_layer(INPUT, 1, dimensions)
    filters = {
        f"{CONV}{width}": pop_layer(CONV, width, width * input_layer.shape[1])
        for width in widths
    }
    output_layer = pop_layer(
        OUTPUT, 1, sum(matrix.shape[1] for matrix in filters.values())
    )
    if output_layer.shape[1] != N_LABELS or layers:
        raise ValueError(
            f"the model must end with {N_LABELS} {OUTPUT} units and have no others"
        )
    return ConvHead(dimensions, widths, SERVING_LENGTH), {
        INPUT: input_layer,
        **filters,
        OUTPUT: output_layer,
    }
