"""Tests for word splitting, hashing and the helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import frame, words_of
from threadwarden.llm import corpus, ragged
from threadwarden.llm.skew import aggregate_for_skew_join, with_exclusive_running_total
from threadwarden.llm.words import RollingHash, hash_words, split_words

TEXTS_STRATEGY = st.lists(st.text(" \t\n\x0b\x1c\xa0\0abé😀", max_size=40), max_size=8)


@given(TEXTS_STRATEGY, st.integers(0, 3))
def test_splits_words_on_ascii_whitespace(texts, offset):
    words, n_words = split_words(pa.array(texts, pa.string())[offset:])
    assert ragged.to_lists(words, n_words).to_pylist() == list(
        map(words_of, texts[offset:])
    )


@given(st.lists(st.text("a\0", min_size=1, max_size=80), max_size=30))
def test_word_hashes_are_distinct_and_independent_of_batch(words):
    batch_hashes = hash_words(pa.array(words, pa.string())).tolist()
    assert batch_hashes == [hash_words(pa.array([word]))[0] for word in words]
    assert len(set(batch_hashes)) == len(set(words))


@given(st.lists(st.sampled_from("abc"), min_size=4, max_size=60))
def test_rolling_hashes_match_iff_windows_are_equal(words):
    starts = np.arange(len(words) - 3)
    hashes = RollingHash(hash_words(pa.array(words))).of(starts, 4).tolist()
    windows = [tuple(words[start : start + 4]) for start in starts]
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@given(TEXTS_STRATEGY, st.integers(1, 50))
def test_split_batches_preserves_rows_and_bounds_chunk_size(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [
        chunk["text"].to_pylist() for chunk in corpus.split_batches([batch], max_bytes)
    ]
    assert sum(parts, []) == texts
    assert all(part and len("".join(part[:-1]).encode()) <= max_bytes for part in parts)


def test_deduplicate_by_id_keeps_max_text(spark):
    docs = frame(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    docs = docs.withColumn("unordered", create_map(lit(1), lit(2)))
    deduplicated_df = corpus.deduplicate_by_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None)])


def test_large_exclusion_list_is_joined_without_broadcast_hint(spark, monkeypatch):
    docs = frame(spark, [(1, "a"), (2, "b"), (None, "c")])
    excluded_df = frame(spark, [(2, "")] * 3)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 2)
    filtered_df = corpus.exclude_documents(docs, excluded_df)
    assert "broadcast" not in filtered_df._jdf.queryExecution().analyzed().toString()
    assert_same_rows(filtered_df.select("doc_id", "text"), [(1, "a"), (None, "c")])


def test_per_key_aggregates_are_shuffled_to_allow_skew_join_splitting(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    joined_df = df.join(
        aggregate_for_skew_join(df, ["key"], least=F.min("id")).hint("merge"), "key"
    )
    assert get_physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 3
    assert_same_rows(joined_df, [(i % 3, i, i % 3) for i in range(100)])


def test_running_totals_carry_across_buckets(spark):
    df = spark.range(100).selectExpr("nullif(id % 2, 0) AS side", "id")
    totals_df = with_exclusive_running_total(
        df, "before", col("id"), "side", expr("id div 7"), ["id"]
    )
    assert_same_rows(
        totals_df, [(i % 2 or None, i, sum(range(i % 2, i, 2))) for i in range(100)]
    )
