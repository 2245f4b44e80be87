"""Test the Jaccard similarity join against brute force over all pairs that share a shingle."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    frame,
    numbered,
    random_words,
    words_of,
)
from threadwarden.execution import create_local_df
from threadwarden.llm import cells, queries, queries_sql
from threadwarden.llm.components import connected_components
from threadwarden.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from threadwarden.llm.skip_index import SkipIndex, TokenSet

SMALL_TASKS = SimilarityConfig(
    bucket_bytes=20_000, cell_load=1500, visitors_per_task=20
)


def brute_force_components(adjacency):
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids


def brute_force_groups(texts, shingle_size=5, threshold_pct=75):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in texts.items():
        words = words_of(ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    adjacency = {
        doc_id: [
            other_id
            for other_id, n in Counter(
                other_id for shingle in shingles for other_id in inverted_index[shingle]
            ).items()
            if other_id != doc_id
            and 100 * n
            >= threshold_pct * (len(shingles) + len(shingle_sets[other_id]) - n)
        ]
        for doc_id, shingles in shingle_sets.items()
    }
    component_ids = brute_force_components(adjacency)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            len(adjacency[doc_id]),
        )
        for doc_id in texts
    ]


def make_edge_case_corpus():
    rng = random.Random(7)
    base_doc, window_source, long_doc, prefix = (
        random_words(rng, n) for n in (120, 400, 30_000, 34)
    )
    texts = [apply_random_edits(rng, base_doc, rng.randrange(9)) for _ in range(150)]
    texts += [window_source[start : start + 100] for start in range(0, 300, 10)]
    texts += [long_doc, apply_random_edits(rng, long_doc, 300), long_doc[:20_000]]
    # With 30 shared shingles, a pair with 10 unshared is exactly at the threshold; 11 is below it.
    texts += [prefix, *(prefix + random_words(rng, n) for n in (4, 5, 5, 6, 6, 10, 11))]
    texts += [random_words(rng, rng.randrange(30), n_types=2) for _ in range(100)]
    texts += [["again"] * n for n in (4, 5, 6, 900)]
    return numbered(
        [*texts, " ".join(base_doc).upper(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(2, 5), Fraction(1)])
def test_skip_index_matches_brute_force(threshold):
    rng = np.random.default_rng(5)
    token_ids = rng.permutation(1000)[:40] - 500
    weights = rng.integers(1, 4, 40)
    token_sets = []
    for set_id in range(300):
        mask = rng.random(40) < rng.choice([0.5, 0.9, 0.99])
        size = int(weights[mask].sum() + rng.choice([0, 0, 3, 9]))
        token_sets.append(TokenSet(set_id, size, 1, token_ids[mask], weights[mask]))
    index = SkipIndex(token_sets[:200], threshold)

    for probe in sorted(token_sets, key=lambda token_set: -token_set.size):
        expected = []
        for candidate in token_sets[:200]:
            overlap = candidate.weights[np.isin(candidate.tokens, probe.tokens)].sum()
            precedes_probe = (candidate.size, candidate.id) < (probe.size, probe.id)
            if precedes_probe and overlap >= threshold * int(
                probe.size + candidate.size - overlap
            ):
                expected.append(candidate.id)
        assert index.similar_earlier(probe).tolist() == expected
    assert index.n_derived > 0 and (index.n_skipped > 0 or threshold == 1)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(8)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(400, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    components_df = connected_components(
        create_local_df(spark, [*edges, *edges, (1, None)], "a long, b long")
    )
    expected_pairs = brute_force_components(adjacency).items()
    assert_same_rows(
        components_df, [(node, root) for node, root in expected_pairs if node != root]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SMALL_TASKS, SimilarityConfig(2, 0.5)],
    ids=["default", "small tasks", "loose"],
)
def test_groups_and_link_counts_match_brute_force(spark, similarity):
    docs = make_edge_case_corpus()
    rows = [*docs.items(), *list(docs.items())[:3], (None, "no id")]
    expected = brute_force_groups(
        docs, similarity.n_words, round(100 * similarity.threshold)
    )
    assert_same_rows(
        find_near_duplicate_groups(frame(spark, rows), similarity), expected
    )


def test_disabling_link_counts_finds_same_groups_with_fewer_probes(spark, monkeypatch):
    rng = random.Random(10)
    probe_counts = []
    original_search = cells.search
    base_doc = random_words(rng, 200)
    near_duplicates = [apply_random_edits(rng, base_doc, 2) for _ in range(600)]
    docs = numbered([*make_edge_case_corpus().values(), *near_duplicates])

    def search_spy(cell_members, routes, *args):
        probe_counts.append(routes.selectExpr("sum(size(cells))").first()[0])
        return original_search(cell_members, routes, *args)

    monkeypatch.setattr(cells, "search", search_spy)
    groups_df = find_near_duplicate_groups(
        frame(spark, docs), SMALL_TASKS, count_links=False
    )

    assert_same_rows(groups_df, [row[:3] for row in brute_force_groups(docs)])
    # The large near-duplicate group spans about 100 cells.
    assert len(probe_counts) == 2 and sum(probe_counts) < 600 * 25


def test_handles_skew_from_exact_duplicates_and_shared_passage(spark):
    rng = random.Random(9)
    duplicate_doc = random_words(rng, 8)
    shared_passage = random_words(rng, 7)
    texts = [duplicate_doc] * 1400 + [
        shared_passage + random_words(rng, i % 4, 30) for i in range(1400)
    ]
    docs = numbered(texts + [random_words(rng, 12) for _ in range(1400)])
    assert_same_rows(
        find_near_duplicate_groups(frame(spark, docs)), brute_force_groups(docs)
    )


def test_keeps_one_document_per_group(spark):
    docs_df = frame(
        spark, [(5, "a b"), (3, "A  b"), (3, "A  b"), (9, "c"), (7, None), (8, None)]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), docs_df.filter("doc_id != 5").distinct()
    )


def test_empty_table(spark):
    assert to_tuples(find_near_duplicate_groups(frame(spark, []))) == []


def test_query_matches_brute_force_and_sql(spark, sample_dir, sample_texts):
    result = queries.near_copy_groups(spark, sample_dir).toArrow()
    assert_same_rows(result, brute_force_groups(sample_texts))
    assert_same_rows(result, run_sql(sample_dir, queries_sql.NEAR_COPY_GROUPS))
