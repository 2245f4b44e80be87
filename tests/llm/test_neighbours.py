"""Tests for LSH probe order, and for recall and exact scores against brute-force search."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.helpers import table, to_tuples
from tests.llm.corpora import frame
from threadwarden.llm import neighbours, queries
from threadwarden.llm.hashing import PStableTables, perturbation_sets
from threadwarden.llm.neighbours import Index, LshConfig, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Check the result's ranks and scores, and return its recall@k."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(to_tuples(result_df)):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), abs=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id]) <= k
    assert neighbours_by_query.keys() == set(query_ids)
    n_hits = n_expected = 0
    for query_id, ranked in neighbours_by_query.items():
        assert ranked == sorted(set(ranked)) and query_id not in dict(ranked).values()
        candidates = (i for i in vectors if i != query_id)
        expected = sorted(
            candidates, key=lambda i: (-np.dot(vectors[i], vectors[query_id]), i)
        )[:k]
        n_hits = n_hits + len(set(expected) & {i for _, i in ranked})
        n_expected = n_expected + len(expected)
    return n_hits / n_expected


def test_each_perturbation_set_is_generated_once():
    sets = list(perturbation_sets(4))
    assert len(sets) == len(set(sets)) == 3**4
    assert sets[:3] == [(), (0,), (1,)]


def test_buckets_are_probed_by_ascending_boundary_distance():
    tables = PStableTables.random(5, 1, 3, 1.5, 100, seed=4)
    point = np.arange(5.0)[None] / 7
    slots, offsets = np.divmod(
        tables.directions[0] @ point[0] / 1.5 + tables.shifts[0], 1
    )

    def squared_distance(steps):
        return sum(
            {-1: x, 0: 0, 1: 1 - x}[step] ** 2 for step, x in zip(steps, offsets)
        )

    probe_order = sorted(product((-1, 0, 1), repeat=3), key=squared_distance)
    expected = [(slots + steps) @ tables.multipliers[0] for steps in probe_order]
    assert tables.probes(point)[0, :, 0].tolist() == expected
    assert tables.buckets(point)[0, 0] == expected[0]


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(1500, 12)) * rng.uniform(0.2, 2, (1500, 1))
    matrix[::3] = 3 * matrix[0] / np.abs(matrix[0]).mean()
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    df = frame(spark, vectors, VECTOR_SCHEMA)

    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), 10, LshConfig(cell_bytes=100 * 8 * 12)
    )

    assert (
        check_and_compute_recall(result_df, vectors, range(-100, 1400, 10), 10) >= 0.9
    )


def test_index_keeps_smallest_ids_of_duplicate_vectors(
    spark, medium_dictionaries, monkeypatch
):
    monkeypatch.setattr(neighbours, "_PAIRS_AT_ONCE", 16)
    vectors = {
        i: [9.0, 9.0] if i % 3 == 0 else [math.cos(i), math.sin(i)] for i in range(300)
    }
    df = frame(spark, vectors, VECTOR_SCHEMA)

    index = Index.fit(df, df, 4, LshConfig(recall=1.0, n_sample_queries=300))

    assert index.n_vectors == index.vectors.count() == 200 + 5
    assert (
        check_and_compute_recall(index.search(index.usable(df)), vectors, vectors, 4)
        == 1
    )


def test_outlier_query_gets_k_neighbours(spark):
    rng = np.random.default_rng(6)
    matrix = np.repeat(np.eye(8)[:4], 100, axis=0) + rng.normal(0, 1e-3, (400, 8))
    df = frame(spark, enumerate([*matrix.tolist(), [-1.0] * 8]), VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(df, df, 5, LshConfig(n_sample_queries=3))
    assert result_df.groupBy("query_id").count().filter("count = 5").count() == 401


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        1: [1.0, 0.0],
        2: [0.0, 2.0],
        3: [-1.0, 0.0],
        4: [0.0, 2.0],
        5: [0.0, -3.0],
    }
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [*valid.items(), (1, [1.0, 0.0]), (1, [0.5, 9.0]), (None, [5.0, 5.0])]
    rows = frame(spark, [*rows, *enumerate(invalid, start=10)], VECTOR_SCHEMA)
    assert (
        check_and_compute_recall(
            find_nearest_neighbours(rows, rows, 20), valid, valid, 20
        )
        == 1
    )


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 1), (1, 0), (1, 1)])
def test_result_is_empty_without_candidates_or_queries(spark, n_vectors, n_queries):
    vectors_df, queries_df = (
        frame(spark, [(1, [1.0])] * n, VECTOR_SCHEMA) for n in (n_vectors, n_queries)
    )
    assert to_tuples(find_nearest_neighbours(vectors_df, queries_df, 3)) == []


def test_recall_holds_for_queries_outside_the_calibration_sample(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    df = queries.read(spark, sample_dir, "embeddings")
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 2 = 0"), 20, LshConfig(n_sample_queries=50)
    )
    assert (
        check_and_compute_recall(
            result_df, vectors, [i for i in vectors if i % 2 == 0], 20
        )
        >= 0.9
    )


def test_query_meets_recall_target(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table(sample_dir, "embeddings")
    }
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        check_and_compute_recall(
            result_df, vectors, [i for i in vectors if i % 20 == 0], 20
        )
        >= 0.95
    )
