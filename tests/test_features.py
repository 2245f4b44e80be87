"""Tests for batch assignment, row numbering, lookups and subword tokenization."""

import re
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tests.helpers import assert_same_rows, get_physical_plan, run_sql, table, to_tuples
from threadwarden.execution import collect_if_small, create_local_df
from threadwarden.functions.patterns import longest_match_pattern
from threadwarden.functions.sequences import frame_all_ids
from threadwarden.operators import subwords
from threadwarden.operators.batching import assign_batches
from threadwarden.operators.ordering import time_slice_predicates, with_row_number
from threadwarden.plans import cleaning, cleaning_sql, features, features_sql
from threadwarden.sources.tables import read_table


def test_batches_are_full_and_uncorrelated_across_epochs(spark, sample_dir):
    train = [
        row
        for row in table(sample_dir, "labeled_comments")
        if row["split_name"] == "train"
    ]

    rows = sorted(
        to_tuples(features.assign_batches(spark, sample_dir)), key=lambda row: row[:2]
    )

    expected = [
        (epoch, row["row_id"], row["label_id"])
        for epoch in range(1, 21)
        for row in train
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    batches = np.array([row[3] for row in rows]).reshape(20, len(train))
    expected_sizes = Counter(i // 128 for i in range(len(train)))
    assert all(Counter(epoch.tolist()) == expected_sizes for epoch in batches)
    correlations = np.corrcoef(np.vstack([batches, np.arange(len(train))]))
    assert np.abs(correlations - np.eye(21)).max() < 0.15


def test_batches_depend_on_seed_not_partitioning_or_row_order(spark):
    def collect_batches(df, seed):
        return sorted(
            to_tuples(assign_batches(df, "id", epochs=2, batch_size=7, seed=seed))
        )

    baseline = collect_batches(spark.range(-50, 250), seed=1)
    assert baseline == collect_batches(
        spark.range(249, -51, -1, 3).repartition(5), seed=1
    )
    assert baseline != collect_batches(spark.range(-50, 250), seed=2)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id", "id % 3 = 0 AS hot", "md5(string(id)) AS ballast"
    )
    numbered_df = with_row_number(df, ["hot", desc("id")], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    sorted_ids = sorted(range(400_000), key=lambda i: (i % 3 == 0, -i))
    assert sorted(to_tuples(numbered_df.select("place", "id"))) == list(
        enumerate(sorted_ids, start=1)
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (features.encode_labels, features_sql.ENCODE_LABELS),
        (features.texts_to_padded_ids, features_sql.TEXTS_TO_PADDED_IDS),
        (features.embed_tokens, features_sql.EMBED_TOKENS),
        (cleaning.load_dictionaries, cleaning_sql.LOAD_DICTIONARIES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_tables_too_large_to_broadcast_match_sql(
    spark, odd_dir, large_dictionaries, query, sql
):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))


@given(
    st.lists(st.text("abcdefg-]^\\", min_size=1, max_size=4), max_size=40),
    st.text("abg-]^\\"),
)
def test_pattern_matches_longest_key(keys, text):
    match = re.match(longest_match_pattern(keys), text)
    assert (match and match[0]) == max(
        filter(text.startswith, keys), key=len, default=None
    )


def test_collect_if_small_checks_byte_size_before_collecting(spark, monkeypatch):
    wide_df = spark.range(50).selectExpr("id", "repeat('x', 1000000) AS text")
    collected, to_arrow = [], type(wide_df).toArrow
    monkeypatch.setattr(
        type(wide_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )

    assert collect_if_small(wide_df) is None
    assert sum(arrow_table.nbytes for arrow_table in collected) < 10_000
    assert (
        len(collect_if_small(wide_df.filter("id < 3"))["text"][2].as_py()) == 1_000_000
    )


def test_time_slice_predicates_cover_each_row_once_and_are_pushed_down(spark, odd_dir):
    comments_df = read_table(spark, odd_dir, "video_comments")
    early_df, late_df = map(
        comments_df.where, time_slice_predicates(comments_df, "fetched_at", 2)
    )
    assert early_df.count() and late_df.count()
    assert_same_rows(early_df.union(late_df), comments_df)
    assert re.search(
        r"PushedFilters: .*LessThan\(fetched_at", get_physical_plan(early_df)
    )


def test_subwords_cover_the_whole_text(spark):
    texts_df = create_local_df(
        spark, [["Lower lowest"], ["slower, low"], [None]], "text string"
    )
    vocabulary = subwords.fit_subword_vocabulary(texts_df, "text", 100)
    assert {"low", "lowe", "lower"} <= set(vocabulary) and "lowest" not in vocabulary
    assert subwords.fit_subword_vocabulary(texts_df, "text", 1) == [*",elorstw", "lo"]
    tokens = (
        spark.range(1)
        .select(subwords.tokenize_subwords(lit("SLOWLY lower😀"), vocabulary))
        .first()[0]
    )
    assert tokens == ["s", "low", "l", "y", "lower", "😀"]


@pytest.mark.query("subword_length_histogram")
def test_subword_length_histogram(result, data_dir):
    rows = sorted(table(data_dir, "labeled_comments"), key=lambda row: row["row_id"])
    train = [row["free_text"] for row in rows if row["split_name"] == "train"]
    texts = [text.lower() for text in train if text is not None]
    frequencies = Counter(
        word[start:end]
        for word in regex.findall(
            r"[\p{L}\p{M}]{1,64}|\P{White_Space}", " ".join(texts)
        )
        for start in range(len(word))
        for end in range(start + 1, min(start + 8, len(word)) + 1)
    )
    candidates = (subword for subword in frequencies if len(subword) > 1)
    ranked = sorted(candidates, key=lambda subword: (-frequencies[subword], subword))
    vocabulary = {subword for subword in ranked[:4000] if frequencies[subword] > 1}

    def count_subwords(text):
        pos = count = 0
        while pos < len(text):
            count += not regex.match(r"\p{White_Space}", text[pos])
            pos += max(
                (n for n in range(1, 9) if text[pos : pos + n] in vocabulary), default=1
            )
        return count

    top_lengths = Counter(map(count_subwords, texts)).most_common(100)
    expected = [(*entry, rank) for rank, entry in enumerate(top_lengths, start=1)]
    assert_same_rows(result, expected)


def test_frame_all_ids_does_not_truncate(spark):
    df = create_local_df(spark, [[[]], [[7, 8]], [[7, 8, 9]]], "ids array<int>")
    assert_same_rows(
        df.select(frame_all_ids(col("ids"), length=4)),
        [[[0, 2, 1, 1]], [[0, 7, 8, 2]], [[0, 7, 8, 2, 0, 9, 2, 1]]],
    )
