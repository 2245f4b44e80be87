"""Predefined queries that take ``(spark, data_dir)`` and run one operator over a full table."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from threadwarden.llm import ragged
from threadwarden.llm.corpus import Batches
from threadwarden.llm.decontamination import summarize_contamination
from threadwarden.llm.jaccard_join import find_near_duplicate_groups
from threadwarden.llm.language_id import LanguageIdentifier
from threadwarden.llm.language_model import score_documents
from threadwarden.llm.mixing import Mix, MixConfig
from threadwarden.llm.neighbours import find_nearest_neighbours
from threadwarden.llm.pii import detect_pii
from threadwarden.llm.substring_dedup import remove_duplicate_substrings
from threadwarden.llm.token_store import TokenStore
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)
HELD_OUT_FOLD = 2
BASE_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination and the item with the highest coverage."""
    return summarize_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a hidden Markov model trained on six of seven folds."""
    return score_documents(read(spark, data_dir, "documents"), learns=~_is_held_out(7))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of every 20th embedding, excluding itself."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a neural network trained on three of four folds."""
    docs = read(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(docs.filter(~_is_held_out(4))).identify(docs)
    return predictions.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and hash the remaining text."""
    return remove_duplicate_substrings(
        read(spark, data_dir, "documents"), width=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        size("removed").alias("n_spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC as token ids, then read them back and compute checksums."""
    return token_digests(write_token_ids(read(spark, data_dir, "documents")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources at weights 1, 2, 3 with repetition, and report per-document usage."""
    config = MixConfig(SOURCE_WEIGHTS, whole_documents=False)
    usage = Mix.plan(read(spark, data_dir, "documents"), config).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def write_token_ids(
    docs: DataFrame,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    keep_order: bool = False,
) -> TokenStore:
    """Tokenize documents and write them to a token store.

    ``path`` defaults to a new path in the shared scratch directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    path = path or new_scratch_path(docs.sparkSession, "token-store")
    return TokenStore.write(
        docs, path, tokenizer_file, END_OF_DOCUMENT, keep_order=keep_order
    )


def token_digests(store: TokenStore) -> DataFrame:
    """Return each stored document's start offset, token count and CRC-32 of its int32 token ids."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, lengths = ragged.from_lists(batch["ids"])
            ids_per_doc = np.split(
                ids.to_numpy().astype("<i4", copy=False), np.cumsum(lengths)
            )
            checksums = pa.array(map(zlib.crc32, ids_per_doc[:-1]), pa.int64())
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", checksums)

    return store.read().mapInArrow(
        compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _is_held_out(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == HELD_OUT_FOLD
