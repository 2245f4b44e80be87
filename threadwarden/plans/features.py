"""Queries that load, profile and encode the labeled corpus for the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, nullif

from threadwarden.execution import repartition_small_scan
from threadwarden.operators import batching, corpus, encoding, subwords
from threadwarden.operators.corpus import TRAIN, filter_splits
from threadwarden.operators.encoding import LabelEncoder
from threadwarden.operators.tfidf import Tfidf
from threadwarden.sources.csv_files import read_csv_partitions, write_csv_partitions
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table, write_tables


def load_labeled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each split to CSV and reload the files as one typed corpus, preserving the text."""
    scratch_dir = new_scratch_path(spark, "splits")
    write_csv_partitions(_read_corpus(spark, data_dir), "labeled_comments", scratch_dir)
    loaded_df = read_csv_partitions(spark, "labeled_comments", scratch_dir)
    return loaded_df.withColumn("free_text", nullif("free_text", lit("")))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and class distribution of each split."""
    return corpus.split_sizes(_read_corpus(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a label encoder on the training split, then encode and decode every split's labels."""
    df = _read_corpus(spark, data_dir)
    encoder = LabelEncoder(filter_splits(df, TRAIN), "label_id")
    df = encoder.encode(df, "label_id", "class_index")
    df = encoder.decode(df, "class_index", "decoded_label")
    return df.select("row_id", "class_index", "decoded_label")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common token counts of training texts, to help set the input length."""
    return corpus.token_length_histogram(
        filter_splits(_read_corpus(spark, data_dir), TRAIN)
    )


def subword_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common training text lengths in subwords, the encoder's input unit."""
    train_df = filter_splits(_read_texts(spark, data_dir), TRAIN)
    vocabulary = subwords.fit_subword_vocabulary(train_df, "free_text")
    return corpus.token_length_histogram(
        train_df, lambda text: subwords.tokenize_subwords(text, vocabulary)
    )


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a frequency-ranked vocabulary from the training split and save it for later jobs."""
    scratch_dir = new_scratch_path(spark, "vocabulary")
    train_df = filter_splits(_read_texts(spark, data_dir), TRAIN)
    write_tables(scratch_dir, vocabulary=corpus.fit_vocabulary(train_df, "free_text"))
    return read_table(spark, scratch_dir, "vocabulary")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF on the training split and compute term weights for every text."""
    texts_df = _read_texts(spark, data_dir)
    tfidf = Tfidf.fit(filter_splits(texts_df, TRAIN), "free_text")
    return texts_df.select("row_id", inline(tfidf.weights(col("free_text")))).select(
        "row_id", tfidf.term_at(col("term_index")).alias("term"), "weight"
    )


def texts_to_padded_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text for the serving model as padded IDs of its last 80 in-vocabulary tokens."""
    token_ids = encoding.token_ids(read_table(spark, data_dir, "token_vectors"))
    encoded_df = encoding.texts_to_ids(
        _read_texts(spark, data_dir), "free_text", token_ids
    )
    return encoded_df.select("row_id", "input_ids", "n_known", "n_unknown")


def encode_with_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text for training as 20 IDs, including special tokens, and an attention mask."""
    return _read_encoded_texts(spark, data_dir).select(
        "row_id", "input_ids", "attention_mask", "label_id"
    )


def embed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each encoded text to a matrix of token embeddings."""
    token_vectors_df = read_table(spark, data_dir, "token_vectors")
    embedded_df = encoding.embed_tokens(
        _read_encoded_texts(spark, data_dir), token_vectors_df
    )
    return embedded_df.select("row_id", "vectors", "n_active")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle the training split into batches of 128 for each of 20 epochs."""
    train_df = filter_splits(_read_corpus(spark, data_dir), TRAIN).select(
        "row_id", "label_id"
    )
    batches_df = batching.assign_batches(train_df, "row_id")
    return batches_df.select("epoch", "row_id", "label_id", "batch_no")


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_comments")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _read_corpus(spark, data_dir).filter("free_text IS NOT NULL")
    )


def _read_encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    token_ids = encoding.token_ids(read_table(spark, data_dir, "token_vectors"))
    return encoding.encode_with_mask(
        _read_texts(spark, data_dir), "free_text", token_ids
    )
