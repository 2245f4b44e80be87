"""Word embedding lookup and mean pooling for text columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    lower,
    min_by,
    octet_length,
    size,
)

from threadwarden.execution import (
    MAX_BROADCAST_BYTES,
    WorkerCachedBroadcast,
    reliable_checkpoint,
    get_size_limit,
    with_column_once,
)
from threadwarden.functions import text
from threadwarden.functions.arrays import last_elements
from threadwarden.models.networks import sequence_lengths, sum_by_group
from threadwarden.operators.lookup import (
    JoinedLookup,
    KeyIndex,
    with_lookup_values,
    group_into_lists,
)


class WordVectors:
    """A table of ``token_id``, ``token`` and ``embedding``. Duplicate tokens keep the lowest id.

    A table within the broadcast limit is broadcast and indexed once per worker, so lookup and
    scoring run in a single step on Arrow batches. Larger tables fall back to a join.
    """

    def __init__(self, token_vectors: DataFrame):
        spark = token_vectors.sparkSession
        length = size("embedding")
        min_length, self.dimensions, n_bytes = token_vectors.agg(
            F.min(length), F.max(length), F.sum(4 * length + octet_length("token") + 16)
        ).first()
        if not min_length or min_length != self.dimensions:
            raise ValueError("there must be word vectors, and all of the same length")
        if n_bytes > get_size_limit(spark, MAX_BROADCAST_BYTES):
            first_embedding = min_by("embedding", "token_id").alias("value")
            lookup_df = reliable_checkpoint(
                token_vectors.groupBy(col("token").alias("key")).agg(first_embedding)
            )
            self._joined = JoinedLookup(lookup_df)
            self._shared = None
        else:
            vocab = token_vectors.filter("token <> ''").toArrow().sort_by("token_id")
            deduped = vocab.take(pc.index_in(vocab["token"].unique(), vocab["token"]))
            self._joined = None
            self._shared = WorkerCachedBroadcast(
                spark, KeyIndex(deduped["token"], deduped["embedding"])
            )

    def embed(
        self, df: DataFrame, column: str, output_col: str, last: int | None = None
    ) -> DataFrame:
        """Add the vectors of in-vocabulary words in order, optionally only the ``last`` N."""
        if self._joined:
            df = with_lookup_values(
                df, output_col, text.words(col(column)), self._joined
            )
            vectors = coalesce(array_compact(output_col), array())
            return with_column_once(
                df, output_col, last_elements(vectors, last) if last else vectors
            )
        broadcast = self._shared

        @arrow_udf("array<array<float>>")
        def word_vectors(texts: pa.Array) -> pa.Array:
            row_idx, vocab_idx = broadcast.value.find(pc.utf8_split_whitespace(texts))
            end_offsets = np.searchsorted(row_idx, np.arange(len(texts)), side="right")
            # Keep only the last N in-vocabulary words of each text, if a limit is set.
            mask = end_offsets[row_idx] - np.arange(len(row_idx)) <= (
                last or len(row_idx)
            )
            return group_into_lists(
                broadcast.value.values.take(vocab_idx[mask]), row_idx[mask], len(texts)
            )

        return with_column_once(df, output_col, lower(column)).withColumn(
            output_col, word_vectors(output_col)
        )

    def mean(self, vectors: Column) -> Column:
        """Mean-pool the output of :meth:`embed`. Texts with no in-vocabulary words get zeros."""
        dim = self.dimensions

        @arrow_udf("array<double>")
        def mean_vector(sequences: pa.Array) -> pa.Array:
            lengths = sequence_lengths(sequences)
            row_idx = np.repeat(np.arange(len(sequences)), lengths)
            flat_values = sequences.flatten().flatten().to_numpy()
            sums = sum_by_group(row_idx, flat_values.reshape(-1, dim), len(sequences))
            offsets = np.arange(0, sums.size + 1, dim, dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, (sums / lengths.clip(1)[:, None]).ravel()
            )

        return mean_vector(vectors)
