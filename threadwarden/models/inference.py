"""Run batch inference on a column, and convert network weights to and from a table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size

from threadwarden import schemas
from threadwarden.execution import create_local_df, with_column_once
from threadwarden.models.networks import Network, Weights, sequence_lengths

# Every task holds the whole network in memory, so its size is capped at 128 MiB of doubles.
MAX_WEIGHTS = 1 << 24

_ROWS_PER_MINIBATCH = 128
_POSITIONS_PER_MINIBATCH = 1 << 14


class Predictor:
    """Runs inference for a network, broadcasting its weights once."""

    def __init__(self, spark: SparkSession, network: Network, weights: Weights):
        check_model_size(sum(weight.size for weight in weights.values()))
        bc_weights = spark.sparkContext.broadcast(weights)

        @arrow_udf("array<double>")
        def network_logits(texts: pa.Array) -> pa.Array:
            batches = list(
                iter_minibatches(sequence_lengths(texts), _ROWS_PER_MINIBATCH)
            )
            outputs = np.vstack(
                [network.forward(bc_weights.value, texts.take(b))[0] for b in batches]
            )
            logits = outputs[np.argsort(np.concatenate(batches))]
            offsets = np.arange(0, logits.size + 1, logits.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, logits.ravel())

        self._logits = network_logits

    def with_logits(self, df: DataFrame, features_col: str) -> DataFrame:
        """Replace ``features_col`` with a ``logits`` column. Null features are treated as empty text.

        Features computed by higher-order functions must be added with :func:`with_column_once`:
        Spark fails to plan a Python UDF whose argument contains nested lambdas.
        """
        # In a plain projection, this UDF is fused with any Python UDF that computes the features.
        scored_df = df.withColumn("logits", self._logits(features_col)).drop(
            features_col
        )
        return with_column_once(scored_df, "logits", col("logits"))


def iter_minibatches(
    lengths: np.ndarray, max_rows: int, rng: np.random.Generator | None = None
) -> Iterator[np.ndarray]:
    """Yield minibatches of row indices, bucketed by sequence length to reduce padding."""
    order = np.argsort(lengths) if rng is None else rng.permutation(len(lengths))
    length_bits = np.frexp(lengths[order] | 31)[1]
    for bits in np.unique(length_bits):
        indices = order[length_bits == bits]
        batch_size = max(1, min(max_rows, _POSITIONS_PER_MINIBATCH >> bits))
        yield from np.array_split(indices, -(-len(indices) // batch_size))


def check_model_size(n_weights: int) -> None:
    """Raise ``ValueError`` if the network is too large to broadcast."""
    if n_weights > MAX_WEIGHTS:
        raise ValueError(
            f"a network may have {MAX_WEIGHTS} weights, this one has {n_weights}"
        )


def weights_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Serialize weights to a DataFrame with one row per named array."""
    rows = ((name, weight.shape, weight.ravel()) for name, weight in weights.items())
    return create_local_df(spark, rows, schemas.TABLES["network_weights"])


def weights_from_table(df: DataFrame) -> Weights:
    """Deserialize weights from a DataFrame produced by :func:`weights_table`."""
    return {
        row["name"]: np.reshape(row["weights"], row["shape"])
        for row in collect_weight_rows(df)
    }


def collect_weight_rows(df: DataFrame) -> list[dict]:
    """Check the total size of the ``weights`` array column, then collect the rows to the driver."""
    check_model_size(df.agg(F.sum(size("weights") + 1)).first()[0] or 0)
    return df.toArrow().to_pylist()
