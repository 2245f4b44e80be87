"""Test greedy string tiling against brute force, and detection of injected benchmark leaks."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, to_records, table, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, frame, random_words
from threadwarden.llm import queries
from threadwarden.llm.decontamination import (
    TilingConfig,
    summarize_contamination,
    decontaminate,
    find_leaks,
)
from threadwarden.llm.tiling import greedy_string_tiling
from threadwarden.llm.words import mix

ITEM_SCHEMA = "item_id long, text string"
TOKEN_LISTS_STRATEGY = st.lists(st.lists(st.integers(1, 3), max_size=25), max_size=4)


def brute_force_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while (
                    i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n]
                ):
                    n += 1
                if n > longest_match[2]:
                    longest_match = (i, d, n)
        i, d, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], doc[d : d + n] = ["used in item"] * n, ["used in document"] * n


@settings(deadline=None, max_examples=300)
@given(TOKEN_LISTS_STRATEGY, TOKEN_LISTS_STRATEGY, st.integers(1, 5), st.randoms())
def test_tiles_match_brute_force(passages, noise, min_match, rng):
    item = sum(passages, [])
    doc = sum(rng.sample(passages + noise, len(passages + noise)), [])
    tiles = greedy_string_tiling(
        mix(np.array(item, int)), mix(np.array(doc, int)), min_match
    )
    assert tiles == brute_force_tiles(item, doc, min_match)


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(1)
    long_item = random_words(rng, 40)
    short_item = random_words(rng, 20)

    def pad_with_noise(*passages, gap=30):
        return " ".join(
            word for passage in passages for word in [*random_words(rng, gap), *passage]
        )

    docs = {
        1: pad_with_noise(long_item),
        2: pad_with_noise(
            long_item[30:], long_item[10:20], long_item[:10], long_item[20:30]
        ),
        3: "“" + ",\n".join(long_item).upper() + "”",
        4: pad_with_noise(long_item[:20]),
        5: pad_with_noise(long_item[:19]),
        6: pad_with_noise(*[long_item[:10]] * 5),
        7: pad_with_noise(*(long_item[i : i + 3] for i in range(0, 40, 3))),
        8: pad_with_noise(long_item[:30], short_item, gap=100_000),
        **dict(enumerate(EDGE_CASE_TEXTS, start=20)),
    }
    items = [
        (7, " ".join(long_item)),
        (9, " ".join(short_item)),
        (8, " ".join(short_item)),
    ]
    items += [(9, " ".join(short_item)), *enumerate(EDGE_CASE_TEXTS[:5], start=30)]
    rows = [*docs.items(), (1, docs[1]), (None, "no id")]
    return frame(spark, rows), frame(spark, items, ITEM_SCHEMA)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_detects_reordered_and_reformatted_items(planted, block_bytes):
    leaks = [(1, 1, 7, 1.0, 1), (2, 1, 7, 1.0, 4), (3, 1, 7, 1.0, 1), (4, 1, 7, 0.5, 1)]
    expected = [(doc_id, True, *rest) for doc_id, *rest in [*leaks, (8, 3, 8, 1.0, 1)]]
    clean_ids = [5, 6, 7, *range(20, 20 + len(EDGE_CASE_TEXTS))]
    expected += [(doc_id, False, 0, None, None, None) for doc_id in clean_ids]
    assert_same_rows(
        summarize_contamination(*planted, TilingConfig(block_bytes=block_bytes)),
        expected,
    )


def test_drops_only_contaminated_documents(planted):
    docs_df, items_df = planted
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 4, 8)")
    assert_same_rows(decontaminate(docs_df, items_df), expected_df)


def test_preserves_null_ids(spark):
    rows = [(None, "a b c d e")]
    (leak,) = to_records(
        find_leaks(frame(spark, rows), frame(spark, rows, ITEM_SCHEMA))
    )
    tiles = [{"item_start": 0, "doc_start": 0, "length": 5}]
    assert leak == {"doc_id": None, "item_id": None, "coverage": 1.0, "tiles": tiles}


def test_empty_input_returns_no_matches(spark, planted):
    docs_df, items_df = planted
    assert to_tuples(summarize_contamination(frame(spark, []), items_df)) == []
    assert to_tuples(find_leaks(docs_df, frame(spark, [], ITEM_SCHEMA))) == []


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in table(sample_dir, "benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in sample_texts.items()}
    rows = to_records(queries.benchmark_contamination(spark, sample_dir))

    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {row["doc_id"] for row in rows if row["contaminated"]}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
