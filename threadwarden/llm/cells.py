"""Partition sets so that every candidate pair is compared in exactly one task.

Sets are assigned to *cells* of bounded size, co-located by family; a large family spans several
cells. A set probes each cell that contains one of its prefix tokens. A task indexes one cell at a
time and probes the index (:mod:`skip_index`) with a bounded shard of that cell's probe sets,
identified by the ``shift`` salt column. It emits only link counts and a spanning forest, never
the matching pairs.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadwarden.execution import staged
from threadwarden.llm import ragged
from threadwarden.llm.corpus import Batches
from threadwarden.llm.skew import aggregate_for_skew_join, shuffle_partitions
from threadwarden.llm.skip_index import SkipIndex, TokenSet, min_required_overlap

# A family's cells have consecutive ids, so this stride spreads their shards across partitions.
_SHIFT_STRIDE = 23

_PREFIXES = "id long, settled long, cell int, token long, indexed boolean"
_FINDINGS = pa.schema(dict.fromkeys(("id", "n_links", "linked_to"), pa.int64()))


def assign_cells(sets: DataFrame, cell_load: int) -> DataFrame:
    """Add each set's ``cell``, and the ``first_cell`` and ``n_cells`` of its ``family``."""
    total_load = sets.agg(zeroifnull(F.sum("load"))).first()[0]
    total_cells = max(
        total_load // cell_load + 1, shuffle_partitions(sets.sparkSession)
    )
    families = aggregate_for_skew_join(
        sets, ["family"], n_cells=ceil(F.sum("load") / cell_load)
    )
    first_cell = F.hash("family")
    offset = pmod(xxhash64("id"), col("n_cells"))
    cell_exprs = {"first_cell": first_cell, "cell": first_cell + offset}
    return staged(
        sets.join(families, "family").withColumns(
            {
                name: pmod(expr, total_cells).cast("int")
                for name, expr in cell_exprs.items()
            }
        )
    )


def find_probe_cells(housed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, for each ``id``, the ``cells`` that index one of its prefix tokens for another set.

    Sets with the same ``settled`` value are already connected, so matches between them are skipped.
    """
    prefixes = housed.mapInArrow(partial(_emit_prefix_tokens, threshold), _PREFIXES)
    inverted_index = aggregate_for_skew_join(
        prefixes.where("indexed").withColumnRenamed("settled", "host"),
        ["token", "host"],
        only_id=when(count("*") == 1, F.min("id")),
        cells=collect_set("cell"),
    )
    return (
        prefixes.join(inverted_index, "token")
        .where("NOT id <=> only_id AND (host IS NULL OR NOT host <=> settled)")
        .groupBy("id")
        .agg(array_distinct(flatten(collect_set("cells"))).alias("cells"))
    )


def search(
    housed: DataFrame, routes: DataFrame, threshold: Fraction, shift_size: int
) -> DataFrame:
    """Return rows of ``id``, a partial ``n_links`` count, and a ``linked_to`` set it can reach."""
    routes = staged(routes)
    shard_counts = staged(
        routes.select(explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(ceil(count("*") / shift_size).alias("n_shifts"))
    )
    build_side = housed.join(shard_counts, "cell").withColumn(
        "shift", explode(sequence(lit(0), col("n_shifts") - 1))
    )
    probe_side = (
        housed.join(routes, "id")
        .withColumn("cell", explode("cells"))
        .join(shard_counts, "cell")
        .withColumn("shift", pmod(F.hash("id"), col("n_shifts")))
    )
    columns = (*TokenSet._fields, "family", "cell", "shift")
    partition_id = col("cell") + col("shift") * _SHIFT_STRIDE
    return staged(
        build_side.select(*columns, lit(False).alias("visits"))
        .union(probe_side.select(*columns, lit(True)))
        .repartitionById(
            shuffle_partitions(housed.sparkSession), partition_id.cast("int")
        )
        .sortWithinPartitions(
            "cell", "shift", "visits", "family", desc("size"), desc("id")
        )
        .mapInArrow(partial(_search_cells, threshold), from_arrow_schema(_FINDINGS))
    )


def _emit_prefix_tokens(threshold: Fraction, batches: Batches) -> Batches:
    """Yield the prefix tokens for matching smaller sets; ``indexed`` ones also match larger sets."""
    for batch in batches:
        weights, n_tokens = ragged.from_lists(batch["weights"])
        weight_offsets = ragged.lengths_to_offsets(weights.to_numpy())
        row_indices = ragged.parent_indices(n_tokens)
        suffix_weights = (
            weight_offsets[np.cumsum(n_tokens)][row_indices] - weight_offsets[:-1]
        )
        sizes = batch["size"].to_numpy()[row_indices]
        yield (
            batch.select(["id", "settled", "cell"])
            .take(row_indices)
            .append_column("token", batch["tokens"].flatten())
            .append_column(
                "indexed",
                pa.array(
                    suffix_weights >= min_required_overlap(sizes, sizes, threshold)
                ),
            )
            .filter(
                suffix_weights * threshold.denominator >= sizes * threshold.numerator
            )
        )


def _iter_keyed_sets(batches: Batches) -> Iterator[tuple[tuple, TokenSet]]:
    for batch in batches:
        keys = zip(*batch.select(["cell", "shift", "visits"]).to_pydict().values())
        scalars = batch.select(["id", "size", "n_copies"]).to_pydict().values()
        lists = (
            np.split(values.to_numpy(), np.cumsum(lengths))
            for values, lengths in map(
                ragged.from_lists, (batch["tokens"], batch["weights"])
            )
        )
        yield from zip(keys, map(TokenSet, *scalars, *lists))


def _search_cells(threshold: Fraction, batches: Batches) -> Batches:
    """Build and probe each cell's index. A cell's build rows must precede its probe rows."""
    for (*_, is_probe), rows in groupby(_iter_keyed_sets(batches), itemgetter(0)):
        sets = map(itemgetter(1), rows)
        if not is_probe:
            index = SkipIndex(list(sets), threshold)
            continue
        for results in batched(_probe_index(index, sets), 10_000):
            yield pa.record_batch(list(zip(*results)), _FINDINGS)


def _probe_index(index: SkipIndex, probes: Iterator[TokenSet]) -> Iterator[tuple]:
    """Yield link counts and spanning forest edges, merging the trees each probe set matches."""
    roots = index.ids.copy()
    n_links = np.zeros(len(index.ids), np.int64)
    for probe in probes:
        matches = index.similar_earlier(probe)
        if not len(matches):
            continue
        n_links[matches] += probe.n_copies
        root, *other_roots = np.unique(roots[matches]).tolist()
        yield probe.id, int(index.n_copies[matches].sum()), root
        for other_root in other_roots:
            yield other_root, 0, root
        if other_roots:
            roots[np.isin(roots, other_roots)] = root
    for i in np.flatnonzero(n_links):
        yield index.ids[i], n_links[i], roots[i]
