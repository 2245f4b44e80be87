"""Encode labels and text as numeric model inputs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_size,
    coalesce,
    col,
    lit,
    size,
    transform,
)

from threadwarden.execution import collect_bounded
from threadwarden.functions import sequences, text
from threadwarden.functions.sequences import SERVING_LENGTH, TRAINING_LENGTH, UNKNOWN_ID
from threadwarden.operators.lookup import (
    Getter,
    Lookup,
    with_lookup_values,
    build_lookup,
)
from threadwarden.operators.ordering import with_row_number


class LabelEncoder:
    """Maps the distinct non-null values of a column to zero-based codes in ascending order."""

    def __init__(self, df: DataFrame, column: str):
        labels = (
            df.select(col(column).alias("label")).filter("label IS NOT NULL").distinct()
        )
        self.table = with_row_number(labels, ["label"], "code", start=0)

    def values(self, max_labels: int) -> list:
        """Return the labels ordered by code. Raise an error if there are more than ``max_labels``."""
        return sorted(
            row["label"] for row in collect_bounded(self.table, max_labels, "labels")
        )

    def encode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add each label's code, or null for unseen labels."""
        return self._translate(
            df, input_col, output_col, "label", col("code").cast("int")
        )

    def decode(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the original label for each code."""
        return self._translate(df, input_col, output_col, "code", col("label"))

    def _translate(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str,
        key_col: str,
        value_col: Column,
    ) -> DataFrame:
        lookup = build_lookup(self.table, col(key_col).cast("string"), value_col)
        lookup_key = col(input_col).cast("string")
        return lookup.with_column(
            df, output_col, array(lookup_key), lambda get: get(lookup_key)
        )


def token_ids(vocabulary: DataFrame) -> Lookup:
    """Build a lookup from ``token`` to ``token_id``. Duplicate tokens keep their smallest ID."""
    deduplicated = vocabulary.groupBy("token").agg(F.min("token_id").alias("token_id"))
    return build_lookup(deduplicated, "token", "token_id")


def texts_to_ids(
    df: DataFrame, column: str, id_lookup: Lookup, length: int = SERVING_LENGTH
) -> DataFrame:
    """Encode text for serving: ``input_ids`` holds the last in-vocabulary word IDs, left-padded.

    ``n_known`` and ``n_unknown`` count words before truncation.
    """
    df = with_lookup_values(df, "_all", text.words(col(column)), id_lookup)
    return (
        df.withColumn("_known", array_compact("_all"))
        .withColumns(
            {
                "input_ids": sequences.pad_ids(col("_known"), length),
                "n_known": array_size("_known"),
                "n_unknown": array_size("_all") - array_size("_known"),
            }
        )
        .drop("_all", "_known")
    )


def encode_with_mask(
    df: DataFrame, column: str, id_lookup: Lookup, length: int = TRAINING_LENGTH
) -> DataFrame:
    """Encode text for training: ``input_ids`` holds the first word IDs between special tokens.

    Unknown words map to ``UNKNOWN_ID``. ``attention_mask`` marks the non-padding positions and
    ``n_active`` counts them.
    """
    words = F.slice(text.words(col(column)), 1, length - 2)

    def encode_words(get_id: Getter) -> Column:
        return transform(words, lambda word: coalesce(get_id(word), lit(UNKNOWN_ID)))

    return (
        id_lookup.with_column(df, "input_ids", words, encode_words)
        .withColumn("n_active", array_size("input_ids") + 2)
        .withColumns(
            {
                "input_ids": sequences.frame_ids(col("input_ids"), length),
                "attention_mask": sequences.attention_mask(col("n_active"), length),
            }
        )
    )


def embed_tokens(df: DataFrame, token_vectors: DataFrame) -> DataFrame:
    """Add ``vectors``: the embedding of each ID in ``input_ids``, or a zero vector if missing."""
    embeddings = build_lookup(
        token_vectors, col("token_id").cast("string"), "embedding"
    )
    embedding_dim = token_vectors.agg(F.max(size("embedding"))).first()[0] or 0
    zero_vector = array_repeat(lit(0).cast("float"), embedding_dim)
    keys = col("input_ids").cast("array<string>")
    return embeddings.with_column(
        df,
        "vectors",
        keys,
        lambda get: transform(keys, lambda k: coalesce(get(k), zero_vector)),
    )
