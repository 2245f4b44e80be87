"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sets are reduced to their shared tokens (:mod:`shingle_sets`). Documents that overlap too little
   with the rest of the corpus are pruned. Documents with the same reduced set form an equivalence
   *class*, which is joined as a single set regardless of how many members it has.
2. Classes with the same MinHash form a *family*. Families are partitioned into :mod:`cells`, where
   sets are joined by set-relation skipping (:mod:`skip_index`).
3. Spark computes the connected components of the spanning forests that the cells emit.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    count,
    first,
    lit,
    log,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from threadwarden.execution import staged
from threadwarden.llm import cells
from threadwarden.llm.components import connected_components
from threadwarden.llm.corpus import Corpus, deduplicate_by_id, exclude_documents
from threadwarden.llm.shingle_sets import build_shared_shingle_sets
from threadwarden.llm.skew import aggregate_for_skew_join

# Fixed overhead per set, on top of its tokens. It bounds the number of sets in a cell.
_BASE_LOAD_PER_SET = 100
# For a family of up to this many cells, probing them all is cheaper than a preliminary pass.
_SMALL_CELL_COUNT = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: documents link if their ``n_words``-shingles reach the Jaccard ``threshold``.

    The other fields bound task memory and runtime without affecting results: the text bytes per
    shingle bucket, the tokens per cell, and the probe sets per cell replica.
    """

    n_words: int = 5
    threshold: float = 0.75
    bucket_bytes: int = 8 << 20
    cell_load: int = 100_000
    visitors_per_task: int = 500

    def __post_init__(self):
        if not (0.001 <= self.threshold <= 1 and self.n_words >= 1):
            raise ValueError(
                "threshold must be between 0.001 and 1, and n_words positive"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, overlap: Column, total: Column) -> Column:
        """Return whether ``overlap / total`` is at least the threshold."""
        return overlap * self.fraction.denominator >= total * self.fraction.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    ``n_links`` counts the document's near-duplicates, and ``component_id`` is the smallest
    ``doc_id`` in its connected component, including its own. The threshold is inclusive.
    Counting links is quadratic in the number of classes in a family. With ``count_links=False``
    that column is omitted, and the same components are found in linear time.

    A-Z are lower-cased. A text shorter than a shingle counts as one shingle. A text that is null
    or has no words has an empty set and never matches. Rows with a null id are dropped, and for
    duplicate ids the text that sorts last is used. Other columns are ignored.
    """
    sets = build_shared_shingle_sets(
        Corpus.of(docs), config.n_words, config.bucket_bytes
    )
    sets = _assign_equivalence_classes(sets, config)
    classes = _select_class_representatives(sets)
    matches = _similarity_join(classes.drop("class", "shared"), config, count_links)

    # Documents in the same class differ in their unshared shingles, so they may not match.
    members_match = config.reached(col("shared"), 2 * col("size") - col("shared"))
    n_links = zeroifnull("n_links") + when(
        members_match, col("n_copies") - 1
    ).otherwise(0)
    class_results = (
        classes.join(
            matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(_find_components(matches), "id", "left")
        .select(
            "class",
            coalesce("component", "id").alias("component"),
            n_links.alias("n_links"),
        )
        .filter("n_links > 0")
    )
    members = sets.select("doc_id", "size", "class")
    groups = (
        members.filter(col("class").isNotNull())
        .join(class_results, "class", "left")
        .unionByName(members.filter(col("class").isNull()), allowMissingColumns=True)
        .select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component", "doc_id").alias("component_id"),
            zeroifnull("n_links").alias("n_links"),
        )
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with its columns unchanged."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, config, count_links=False)
    return exclude_documents(docs, groups.filter("component_id < doc_id"))


def _assign_equivalence_classes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Add the ``shared`` weight and the ``class``, which is null for a set that cannot match."""
    shared_weight = aggregate(
        "weights", lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    can_match = (col("size") > 0) & config.reached(col("shared"), col("size"))
    digest = struct(
        *(xxhash64(lit(salt), "size", "tokens").alias(salt) for salt in "ab")
    )
    candidate_cols = {
        "class": digest,
        "tokens": col("tokens"),
        "weights": col("weights"),
    }
    return staged(
        sets.withColumn("shared", shared_weight).withColumns(
            {name: when(can_match, value) for name, value in candidate_cols.items()}
        )
    )


def _select_class_representatives(sets: DataFrame) -> DataFrame:
    """Return one set per class, keyed by its smallest id, with its ``family`` and cell ``load``."""

    def weighted_minhash_key(token: Column, weight: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(token), 12) + 0.5) / (1 << 52)
        return struct((-log(uniform) / weight).alias("time"), token.alias("token"))

    return staged(
        sets.filter(col("class").isNotNull())
        .groupBy("class")
        .agg(
            F.min("doc_id").alias("id"),
            count("*").alias("n_copies"),
            *(
                first(name).alias(name)
                for name in ("size", "shared", "tokens", "weights")
            ),
        )
        .withColumn(
            "family",
            array_min(zip_with("tokens", "weights", weighted_minhash_key))["token"],
        )
        .withColumn("load", size("tokens") + _BASE_LOAD_PER_SET)
    )


def _similarity_join(
    classes: DataFrame, config: SimilarityConfig, find_all_links: bool
) -> DataFrame:
    """Run :func:`cells.search` for all links, or just enough to produce the same components."""

    def search(assigned_sets: DataFrame, routes: DataFrame | None = None) -> DataFrame:
        routes = routes or cells.find_probe_cells(assigned_sets, config.fraction)
        return cells.search(
            assigned_sets, routes, config.fraction, config.visitors_per_task
        )

    unresolved = classes.withColumn("settled", lit(None).cast("long"))
    assigned_sets = cells.assign_cells(unresolved, config.cell_load)
    large_families = assigned_sets.filter(col("n_cells") > _SMALL_CELL_COUNT)
    if find_all_links or large_families.isEmpty():
        return search(assigned_sets)

    # Probing two cells per set connects most of a large family; connected sets need no comparison.
    initial_cells = array_distinct(array("cell", "first_cell")).alias("cells")
    initial_matches = search(large_families, large_families.select("id", initial_cells))
    components = classes.join(_find_components(initial_matches), "id", "left")
    components = components.withColumn("component", coalesce("component", "id"))
    large_component_id = when(F.sum("load") > config.cell_load, F.max("component"))
    regrouped = components.join(
        aggregate_for_skew_join(components, ["component"], settled=large_component_id),
        "component",
    )
    regrouped = staged(regrouped.withColumn("family", coalesce("settled", "family")))
    return initial_matches.union(
        search(cells.assign_cells(regrouped, config.cell_load))
    )


def _find_components(matches: DataFrame) -> DataFrame:
    links = matches.selectExpr("id AS a", "linked_to AS b")
    return connected_components(links).withColumnRenamed("node", "id")
