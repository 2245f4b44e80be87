"""Approximate maximum inner product search (MIPS) using multiprobe p-stable LSH.

Vectors are scaled into the unit ball and projected onto a sphere by adding one coordinate; queries
are normalised and padded with a zero. A larger inner product then corresponds to a smaller
Euclidean distance, which p-stable hashing preserves (:mod:`hashing`).

Buckets are hash-partitioned into cells of bounded size, and cells with a skewed bucket are split
into slices. Each query is routed only to the cells containing the buckets it probes. Candidates are
reranked there by exact inner product, and Spark merges the top results across tables and cells.

Duplicates are never compared pairwise. Identical queries are searched once and share the result.
Identical vectors tie, so only the ``k + 1`` smallest ids are kept; no others can appear in a result.

No assumptions are made about the data distribution. Ground truth for a bounded query sample is
computed by brute force against all rows, then used to pick the smallest slot width and probe count
that reach the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    inline,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from threadwarden.execution import skew_join, staged
from threadwarden.llm import ragged
from threadwarden.llm.corpus import Batches
from threadwarden.llm.hashing import PStableTables
from threadwarden.llm.skew import shuffle_partitions
from threadwarden.llm.words import mix

_MIN_CELLS = 32
_NARROWEST_SLOT, _WIDENING = 0.25, 1.15
_QUERIES_AT_ONCE = 128
_PAIRS_AT_ONCE = 1 << 21
_FOUND = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class LshConfig:
    """Hash table settings, target recall on ``n_sample_queries`` queries, and cell size."""

    n_tables: int = 8
    max_probes: int = 512
    recall: float = 0.96
    n_sample_queries: int = 200
    cell_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class Index:
    """An LSH index calibrated for top-``k`` search, with its recall on the query sample."""

    vectors: DataFrame
    k: int
    n_vectors: int
    n_dimensions: int
    tables: PStableTables
    max_norm: float
    n_probes: int
    sample_recall: float
    probing: LshConfig

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        queries: DataFrame,
        k: int,
        config: LshConfig = LshConfig(),
    ) -> "Index":
        """Calibrate an index for top-``k`` search on a sample of ``queries``.

        See :func:`find_nearest_neighbours` for the input and ranking rules.
        """
        vectors = _clean_vectors(vectors)
        dimension_stats = vectors.groupBy(size("embedding").alias("n")).agg(
            count("*").alias("n_vectors"), F.max(_norm(col("embedding")))
        )
        most_common = dimension_stats.orderBy(desc("n_vectors"), "n").first()
        n_dimensions, n_rows, max_norm = most_common or (1, 0, 1.0)
        vectors, n_dropped = _cap_duplicate_vectors(
            vectors.filter(size("embedding") == n_dimensions), k + 1
        )
        n_vectors = n_rows - n_dropped
        sample = (
            _clean_vectors(queries)
            .filter(size("embedding") == n_dimensions)
            .orderBy(xxhash64("vec_id", lit(config.seed)))
            .limit(config.n_sample_queries)
            .toArrow()
        )
        n_hashes = max(round(math.log2(n_vectors + 1)) - 2, 2)
        tables = PStableTables.random(
            n_axes=n_dimensions + 1,
            n_tables=config.n_tables,
            n_hashes=n_hashes,
            width=_NARROWEST_SLOT,
            max_probes=config.max_probes,
            seed=config.seed,
        )
        n_probes, recall = 1, 1.0
        ground_truth = _exact_neighbours(vectors, sample, k) if len(sample) else None
        if ground_truth:
            query_points = _project_queries_to_sphere(
                _matrix(sample["embedding"].combine_chunks())
            )
            neighbours = _project_vectors_to_sphere(
                _matrix(ground_truth["embedding"].combine_chunks()), max_norm
            )
            tables, n_probes, recall = _calibrate_tables(
                tables,
                query_points,
                ground_truth["query"].to_numpy(),
                neighbours,
                config.recall,
            )
        return cls(
            vectors,
            k,
            n_vectors,
            n_dimensions,
            tables,
            max_norm,
            n_probes,
            recall,
            config,
        )

    def usable(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries that match the index dimension."""
        return _clean_vectors(queries).filter(size("embedding") == self.n_dimensions)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each neighbour found.

        Queries must first be filtered with :meth:`usable`.
        """
        unique_queries = staged(
            queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))
        )
        # Fetch one extra neighbour, since the results may include the query's own id.
        top_k = _merge_top_k(
            self._probe(unique_queries.select("vec_id", "embedding"), self.k + 1),
            self.k + 1,
        )
        results = staged(unique_queries.join(top_k, "vec_id").drop("vec_id"))
        neighbours = F.filter(
            "best", lambda candidate: candidate["id"] != col("vec_id")
        )
        return (
            skew_join(queries, results, "embedding", salt=col("vec_id"))
            .select(
                col("vec_id").alias("query_id"),
                posexplode(F.slice(neighbours, 1, self.k)),
            )
            .selectExpr("query_id", "pos + 1 AS rank", "col.id AS vec_id", "col.score")
        )

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` candidates from each slice that a query probes."""
        rows_per_cell = max(self.probing.cell_bytes // (8 * self.n_dimensions), 1)
        n_cells = max(
            2 * self.n_vectors * self.probing.n_tables // rows_per_cell, _MIN_CELLS
        )
        entries = _map_to_cells(
            self.vectors,
            partial(_emit_index_entries, self.tables, self.max_norm, n_cells),
        )
        probes = _map_to_cells(
            queries, partial(_emit_query_probes, self.tables, self.n_probes, n_cells)
        )
        skewed_cells = staged(
            entries.groupBy("cell")
            .agg(ceil(count("*") / rows_per_cell).alias("n_slices"))
            .filter("n_slices > 1")
        )
        n_slices = coalesce("n_slices", lit(1))
        entries = entries.join(skewed_cells, "cell", "left").withColumns(
            {"slice": pmod(xxhash64("vec_id"), n_slices), "visits": lit(False)}
        )
        probes = (
            probes.join(skewed_cells, "cell", "left")
            .withColumn("slice", explode(sequence(lit(0), n_slices - 1)))
            .withColumn("visits", lit(True))
        )
        partition_id = (col("cell") + col("slice")).cast("int")
        return (
            entries.unionByName(probes)
            .drop("n_slices")
            .repartitionById(shuffle_partitions(queries.sparkSession), partition_id)
            .sortWithinPartitions("cell", "slice", "visits")
            .mapInArrow(partial(_rerank, k), _FOUND)
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are computed
    from the original vectors in double precision, with ties broken by the smaller ``vec_id``. A query
    never matches its own id. Rows are dropped if their id is null, or their vector is null, zero,
    contains a null or non-finite value, or does not have the most common dimension in ``vectors``.
    Duplicate ids keep the maximum vector. If either input is empty, the result is empty.

    Queries whose buckets contain fewer than ``k`` vectors are retried with double the slot width.
    """
    index = Index.fit(vectors, queries, k, config)
    completed_results = []
    queries = staged(index.usable(queries))
    while True:
        results = staged(index.search(queries))
        completed_ids = results.filter(
            col("rank") == min(k, index.n_vectors - 1)
        ).select("query_id")
        queries = staged(
            queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if index.n_vectors <= 1 or queries.isEmpty():
            return reduce(DataFrame.union, completed_results, results)
        completed_results.append(results.join(completed_ids, "query_id", "left_semi"))
        index = replace(
            index, tables=replace(index.tables, width=2 * index.tables.width)
        )


def _norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x, sqrt)


def _clean_vectors(df: DataFrame) -> DataFrame:
    norm = _norm(col("embedding"))
    vec_id = col("vec_id").cast("long")
    df = df.filter(vec_id.isNotNull()).select(vec_id.alias("vec_id"), "embedding")
    has_duplicate_ids = (
        not df.groupBy("vec_id").agg(count("*").alias("n")).filter("n > 1").isEmpty()
    )
    df = df.filter(nullif(norm, lit(0.0)) < math.inf)
    return (
        df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        if has_duplicate_ids
        else df
    )


def _cap_duplicate_vectors(
    vectors: DataFrame, max_copies: int
) -> tuple[DataFrame, int]:
    """Keep the ``max_copies`` smallest ids per distinct vector; also return the dropped row count.

    Only vectors whose fingerprint occurs more than ``max_copies`` times are compared, and each task
    prunes them before the shuffle.
    """
    fingerprint = xxhash64("embedding")
    counts = vectors.groupBy(fingerprint.alias("crowded")).count()
    hot_keys = staged(counts.filter(col("count") > max_copies))
    n_hot_rows = hot_keys.agg(F.sum("count")).first()[0]
    if not n_hot_rows:
        return vectors, 0
    is_hot_key = fingerprint == col("crowded")
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = vectors.join(hot_keys, is_hot_key, "left_semi").withColumn(
        "place", row_number
    )
    capped = staged(ranked.filter(col("place") <= max_copies).drop("place"))
    return (
        vectors.join(hot_keys, is_hot_key, "left_anti").union(capped),
        n_hot_rows - capped.count(),
    )


def _matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _project_vectors_to_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0)))
    )


def _project_queries_to_sphere(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _best(
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
    query: np.ndarray,
    exclude_id: int | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` rows.

    Uses einsum because, unlike BLAS, it gives identical rows identical scores.
    """
    scores = np.einsum("ij,j->i", vectors, query)
    indices = (
        np.arange(len(ids)) if exclude_id is None else np.flatnonzero(ids != exclude_id)
    )
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    indices = indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
    return indices, scores[indices]


def _exact_neighbours(vectors: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Return the exact neighbours' embeddings, with ``query`` as the row index into ``sample``."""
    queries = list(
        zip(_matrix(sample["embedding"].combine_chunks()), sample["vec_id"].to_pylist())
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            matrix, ids = _matrix(batch["embedding"]), batch["vec_id"].to_numpy()
            indices, scores = zip(*(_best(matrix, ids, k, *query) for query in queries))
            yield pa.record_batch(
                {
                    "query": ragged.parent_indices(list(map(len, indices))),
                    "vec_id": ids[np.concatenate(indices)],
                    "score": np.concatenate(scores),
                }
            )

    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    scored = vectors.mapInArrow(score_batches, "query long, vec_id long, score double")
    top_k = scored.withColumn("rank", rank).filter(col("rank") <= k)
    return (
        vectors.join(broadcast(top_k), "vec_id").select("query", "embedding").toArrow()
    )


def _calibrate_tables(
    tables: PStableTables,
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    recall: float,
) -> tuple[PStableTables, int, float]:
    """Increase the slot width until the target recall is reached, then minimise the probe count.

    If the sample is too small to estimate recall reliably, every true neighbour must be found.
    """
    min_hits = (
        len(neighbours)
        if len(neighbours) * (1 - recall) < 30
        else math.ceil(recall * len(neighbours))
    )
    while True:
        is_hit = (
            tables.probes(queries)[query_indices] == tables.buckets(neighbours)[:, None]
        ).any(axis=2)
        probes_needed = np.sort(is_hit.argmax(axis=1)[is_hit.any(axis=1)]) + 1
        if len(probes_needed) >= min_hits:
            n_probes = int(probes_needed[min_hits - 1])
            return (
                tables,
                n_probes,
                float((probes_needed <= n_probes).sum() / len(neighbours)),
            )
        is_low_recall = len(probes_needed) < min_hits / 4
        tables = replace(
            tables, width=tables.width * _WIDENING ** (3 if is_low_recall else 1)
        )


def _map_to_cells(df: DataFrame, map_fn) -> DataFrame:
    embedding_type = df.schema["embedding"].dataType.simpleString()
    return df.mapInArrow(
        map_fn, f"vec_id long, embedding {embedding_type}, cell long, buckets binary"
    )


def _explode_by_cell(
    batch: pa.RecordBatch, buckets: np.ndarray, n_cells: int
) -> pa.RecordBatch:
    """Replicate each row once per cell that contains any of its buckets."""
    buckets = buckets.reshape(len(batch), -1)
    cells = (mix(buckets) % n_cells).astype(np.min_scalar_type(n_cells))
    order = np.argsort(cells, axis=1, kind="stable")
    row_indices = ragged.parent_indices([buckets.shape[1]] * len(batch))
    cells, buckets = (
        np.take_along_axis(values, order, 1).ravel() for values in (cells, buckets)
    )
    run_starts, n_buckets = ragged.find_runs(row_indices, cells)
    return (
        batch.take(row_indices[run_starts])
        .append_column("cell", pa.array(cells[run_starts], pa.int64()))
        .append_column("buckets", ragged.to_binary(buckets, n_buckets))
    )


def _emit_index_entries(
    tables: PStableTables, max_norm: float, n_cells: int, batches: Batches
) -> Batches:
    for batch in filter(len, batches):
        points = _project_vectors_to_sphere(_matrix(batch["embedding"]), max_norm)
        yield _explode_by_cell(batch, tables.buckets(points), n_cells)


def _emit_query_probes(
    tables: PStableTables, n_probes: int, n_cells: int, batches: Batches
) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_AT_ONCE):
            chunk = batch.slice(start, _QUERIES_AT_ONCE)
            points = _project_queries_to_sphere(_matrix(chunk["embedding"]))
            yield _explode_by_cell(chunk, tables.probes(points, n_probes), n_cells)


def _rerank(k: int, batches: Batches) -> Batches:
    """Load one index slice at a time and stream its query probes, which sort after its entries."""
    loaded_key = None
    for (*slice_key, is_probe), chunks in groupby(
        _split_batches_by_key(batches), itemgetter(0)
    ):
        chunks = map(itemgetter(1), chunks)
        if not is_probe:
            loaded_key, index_slice = slice_key, _IndexSlice(
                pa.concat_batches(list(chunks))
            )
        elif slice_key == loaded_key:
            yield from (index_slice.answer(chunk, k) for chunk in chunks)


def _split_batches_by_key(batches: Batches) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("cell", "slice", "visits")
        ]
        for start, length in zip(*ragged.find_runs(*keys), strict=True):
            yield tuple(key[start] for key in keys), batch.slice(start, length)


class _IndexSlice:
    """An in-memory slice of the index, with entries sorted by bucket."""

    def __init__(self, entries: pa.RecordBatch):
        self.ids = entries["vec_id"].to_numpy()
        self.vectors = _matrix(entries["embedding"])
        buckets, n_buckets = ragged.from_binary(entries["buckets"], np.int64)
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.rows = ragged.parent_indices(n_buckets)[order]
        self.max_entries_of_row = int(n_buckets.max())
        self.rounding = (
            4 * self.vectors.shape[1] * np.spacing(np.abs(self.vectors).max())
        )

    def answer(self, visits: pa.RecordBatch, k: int) -> pa.RecordBatch:
        queries = _matrix(visits["embedding"])
        ids = []
        scores = []
        for query, (rows, approx_scores) in zip(
            queries, self._candidates(queries, visits["buckets"])
        ):
            # Only candidates within rounding error of the top scores need deterministic rescoring.
            n_top = k * self.max_entries_of_row
            if len(rows) > n_top:
                tolerance = self.rounding * np.abs(query).sum()
                rows = rows[
                    approx_scores
                    >= np.partition(approx_scores, -n_top)[-n_top] - tolerance
                ]
            rows = np.unique(rows)
            top_indices, top_scores = _best(
                self.vectors[rows], self.ids[rows], k, query
            )
            ids.append(self.ids[rows[top_indices]])
            scores.append(top_scores)
        lengths = list(map(len, ids))
        return pa.record_batch(
            {
                "query_id": visits["vec_id"],
                "vec_ids": ragged.to_lists(np.concatenate(ids), lengths),
                "scores": ragged.to_lists(np.concatenate(scores), lengths),
            }
        )

    def _candidates(
        self, queries: np.ndarray, buckets: pa.BinaryArray
    ) -> Iterator[tuple]:
        """Yield each query's candidate rows and their inner products, subject to BLAS rounding.

        Queries are batched to bound the number of query-vector pairs. Within a batch, each bucket
        is scored against all queries that probe it in a single matrix multiplication.
        """
        probed_buckets, probe_counts = ragged.from_binary(buckets, np.int64)
        bucket_starts = np.searchsorted(self.buckets, probed_buckets)
        n_entries = (
            np.searchsorted(self.buckets, probed_buckets, side="right") - bucket_starts
        )
        query_indices = ragged.parent_indices(probe_counts)
        pair_offsets = ragged.lengths_to_offsets(n_entries)
        probe_offsets = ragged.lengths_to_offsets(probe_counts)
        for start, n_queries in zip(
            *ragged.find_runs(pair_offsets[probe_offsets[:-1]] // _PAIRS_AT_ONCE)
        ):
            probes = np.arange(probe_offsets[start], probe_offsets[start + n_queries])
            rows = self.rows[
                ragged.concat_ranges(bucket_starts[probes], n_entries[probes])
            ]
            approx_scores = np.empty(len(rows))
            base = pair_offsets[probes[0]]
            probes = probes[n_entries[probes] > 0]
            probes = probes[np.argsort(bucket_starts[probes])]
            for group in np.split(probes, ragged.find_runs(bucket_starts[probes])[0])[
                1:
            ]:
                offsets = np.arange(n_entries[group[0]])
                bucket = self.vectors[self.rows[bucket_starts[group[0]] + offsets]]
                approx_scores[pair_offsets[group, None] - base + offsets] = (
                    queries[query_indices[group]] @ bucket.T
                )
            split_points = (
                pair_offsets[probe_offsets[start + 1 : start + n_queries]] - base
            )
            yield from zip(
                np.split(rows, split_points), np.split(approx_scores, split_points)
            )


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidate lists into a deduplicated top-``k`` array, ``best``.

    The input lists contain a vector once per hash table that matched it. Each task keeps only its
    local top ``k`` ranks, so the full lists from all slices are never collected in one place.
    """
    rank = dense_rank().over(Window.partitionBy("vec_id").orderBy(desc("score"), "id"))
    return (
        candidates.select("query_id", inline(arrays_zip("vec_ids", "scores")))
        .toDF("vec_id", "id", "score")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .groupBy("vec_id")
        .agg(sort_array(collect_set(struct("rank", "id", "score"))).alias("best"))
    )
