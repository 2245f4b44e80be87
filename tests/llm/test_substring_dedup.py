"""Tests for substring deduplication against a brute-force index of all word n-grams."""

import hashlib
import random

import numpy as np
import pytest

from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    numbered,
    random_words,
    words_of,
)
from threadwarden.execution import create_local_df
from threadwarden.llm import queries, queries_sql
from threadwarden.llm.substring_dedup import (
    choose_prefixes,
    remove_duplicate_substrings,
)
from threadwarden.llm.suffix_tree import Subtree


def brute_force_dedup(texts, width):
    """Yield each document's id, deduplicated text, original word count and removed word count."""
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        (doc_id, words_of(text)) for doc_id, text in texts.items()
    ):
        removed_mask = np.zeros(len(words), bool)
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_mask[start : start + width] = True
        retained_words = [
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        ]
        yield doc_id, " ".join(retained_words), len(words), len(words) - len(
            retained_words
        )


def make_edge_case_corpus(width):
    rng = random.Random(width)
    passage, original, long_doc = (
        random_words(rng, n) for n in (2 * width, 8 * width, 40_000)
    )
    texts = [
        random_words(rng, 30) + passage + random_words(rng, rng.randrange(30))
        for _ in range(40)
    ]
    texts += [
        apply_random_edits(rng, original, n_edits) for n_edits in (0, 0, 1, 2, 3, 5, 8)
    ]
    texts += [
        random_words(rng, 9) + long_doc[500 * n : 500 * n + width + n - 2]
        for n in range(5)
    ]
    texts += [["same"] * n for n in (width - 1, width, 3 * width, 400)]
    texts += [
        ["tick", "tock"] * width,
        ["tock", "tick"] * width,
        random_words(rng, width) * 3,
    ]
    texts += [random_words(rng, rng.randrange(200), n_types=2) for _ in range(30)]
    texts += [
        long_doc,
        "\n\t ".join(long_doc[-width:]),
        " ".join(long_doc[:width]).upper(),
        *EDGE_CASE_TEXTS * 2,
    ]
    return numbered(texts)


def test_internal_nodes_group_leaves_by_common_prefix():
    tree = Subtree(
        np.array([[1, 2, 3, 0], [4, 0, 0, 0], [1, 2, 0, 0], [1, 5, 3, 0], [1, 2, 0, 0]])
    )
    leaf_counts = [
        (tree.nodes_at(depth) == tree.nodes_at(depth)[2]).sum() for depth in range(4)
    ]
    assert leaf_counts == [5, 4, 3, 1]


def test_prefixes_are_extended_until_groups_fit_size_limit(spark):
    common_prefix = 5 << 54
    path_counts = {
        1: 3,
        2: 4,
        common_prefix + (1 << 46): 6,
        common_prefix + (2 << 46): 6,
        common_prefix + 7: 11,
    }
    counts_df = create_local_df(spark, path_counts.items(), "path long, n long")
    prefixes = dict(to_tuples(choose_prefixes(counts_df, limit=10)))
    assert [prefixes[path].bit_length() - 1 for path in list(path_counts)[:4]] == [
        8,
        8,
        16,
        16,
    ]
    assert (
        prefixes[1] == prefixes[2]
        and len(set(prefixes.values())) == 4
        and prefixes[common_prefix + 7] == -1
    )


@pytest.mark.parametrize(
    ("width", "max_group_leaves"), [(50, 20_000), (50, 8), (11, 30), (1, 50)]
)
def test_deduplication_matches_brute_force(spark, width, max_group_leaves):
    docs = make_edge_case_corpus(width)
    rows = [*docs.items(), *list(docs.items())[:3], (None, "no id")]
    deduplicated_df = remove_duplicate_substrings(
        frame(spark, rows), width, max_group_leaves
    )
    assert_same_rows(deduplicated_df.drop("removed"), brute_force_dedup(docs, width))


def test_spans_are_maximal_and_reference_earliest_source(spark):
    docs = {
        1: "a b c d e",
        2: "p q r s",
        3: "x a b c d e y q r s z a b",
        4: "b c d p q r",
    }
    removed = dict(
        to_tuples(
            remove_duplicate_substrings(frame(spark, docs), 3).select(
                "doc_id", "removed"
            )
        )
    )
    spans = {
        doc_id: [tuple(span.values()) for span in doc_spans]
        for doc_id, doc_spans in removed.items()
    }
    assert spans == {1: [], 2: [], 3: [(1, 6, 1), (7, 10, 2)], 4: [(0, 6, 1)]}


def test_empty_table(spark):
    assert to_tuples(remove_duplicate_substrings(frame(spark, []))) == []


def test_query_matches_brute_force_and_sql(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_words,
            n_removed,
            hashlib.sha256(deduplicated_text.encode()).hexdigest(),
        )
        for doc_id, deduplicated_text, n_words, n_removed in brute_force_dedup(
            sample_texts, 50
        )
    ]
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    result = queries.repeated_passages(spark, sample_dir).toArrow()
    assert_same_rows(result.drop("n_spans"), expected)
    assert_same_rows(result, run_sql(sample_dir, queries_sql.REPEATED_PASSAGES))
