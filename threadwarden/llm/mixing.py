"""Mixing sources to target weights, with built-in expressions only.

1. Sources share the corpus's words by weight. No source is repeated more than ``max_epochs``
   times; what it cannot supply goes to the others.
2. A source's documents, in a seeded order and again for each epoch, form a stream of words. The
   stream up to the target is cut into blocks, and their number is the source's exact quota.
3. A splitting tree deals the quotas among the shards (:mod:`splitting_tree`). A shard draws its
   stretch of each source's permuted blocks, so no block is drawn twice, and shuffles them locally.

Only ids and sizes move until the texts are fetched, and no source is ever sorted in one task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from threadwarden.execution import staged
from threadwarden.llm.corpus import join_decisions, deduplicate_by_id
from threadwarden.llm.skew import with_exclusive_running_total
from threadwarden.llm.splitting_tree import split_quotas
from threadwarden.llm.words import WORD_PATTERN

MAX_SOURCES = 10_000

# A prime above any quota, so that multiplying by it permutes the numbers modulo the quota.
_PRIME = (1 << 61) - 1
_DOCS_PER_RANGE = 100_000
_MIN_SHARDS = 64


@dataclass(frozen=True)
class MixConfig:
    """How to mix.

    ``weights`` are by source name, where a missing source weighs 0, or a sequence that is repeated
    over the sources in code point order, null last. The mix has ``share`` of the corpus's words.
    With ``whole_documents`` a source stops at the document border nearest to its target; otherwise
    its last document is cut, and the target is met to the word.

    One task shuffles one shard. Unless ``n_shards`` fixes their number, it grows with the mix, so
    that a shard has about ``shard_words`` at most.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    whole_documents: bool = True
    n_shards: int | None = None
    block_words: int = 2048
    seed: int = 0
    shard_words: int = 20_000_000


def compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per ``source``: ``source_no``, ``source_size``, ``n_docs``, ``weight`` and ``target`` words.

    Targets rise in proportion to the weights, each until it meets its cap. Sources meet their caps
    in a known order; the level at which the words run out is the largest over those turning points.
    """
    totals = F.sum("size").alias("source_size"), count("*").alias("n_docs")
    sources = staged(sizes.groupBy("source").agg(*totals))
    if sources.count() > MAX_SOURCES:
        raise ValueError(f"expected at most {MAX_SOURCES} sources")
    everything = Window.partitionBy()
    cap = when(col("weight") > 0, col("source_size") * recipe.max_epochs).otherwise(0)
    by_cap = Window.orderBy(try_divide(cap, "weight"), "source_no")
    capped_words = zeroifnull(
        F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1))
    )
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * recipe.share
    by_name = Window.orderBy(asc_nulls_last("source"))
    return (
        sources.withColumn("source_no", row_number().over(by_name) - 1)
        .withColumn("weight", _source_weight(recipe.weights))
        .withColumn("level", try_divide(budget - capped_words, open_weight))
        .withColumn(
            "target", least(cap, F.max("level").over(everything) * col("weight"))
        )
        .drop("level")
    )


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``draws`` has a row for each use of a document.

    Its columns are ``doc_id``, ``epoch``, ``taken`` words, ``shard`` and ``shuffle_key``.
    """

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame
    n_shards: int

    @classmethod
    def plan(cls, docs: DataFrame, recipe: MixConfig) -> "Mix":
        """Plan a mix of ``doc_id``, ``text`` and ``source``. The same rows give the same mix.

        A null source is a source of its own. A text that is null or has no words has size 0 and is
        never drawn. Rows without an id take no part, and the greatest text stands for a repeated
        id. An empty table gives an empty mix. Other columns play no part in the plan.
        """
        docs = deduplicate_by_id(docs)
        size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
        sizes = staged(
            docs.select("doc_id", col("source").cast("string"), size.alias("size"))
        )
        n_words = F.round("target").cast("long")
        sources = staged(
            compute_source_targets(sizes, recipe)
            .withColumn("n_words", n_words)
            .withColumn("quota", ceil(n_words / recipe.block_words))
        )
        named = broadcast(sources.withColumnRenamed("source", "name"))
        sizes = sizes.join(named, col("source").eqNullSafe(col("name"))).drop("name")
        n_docs, total = sources.agg(
            *map(zeroifnull, (F.max("n_docs"), F.sum("n_words")))
        ).first()
        n_shards = recipe.n_shards or max(
            math.ceil(total / recipe.shard_words), _MIN_SHARDS
        )
        draws = (
            _build_source_streams(sizes, n_docs, recipe)
            .join(
                _assign_block_shards(sources, n_shards, recipe.seed),
                ["source_no", "block"],
            )
            .withColumn(
                "shuffle_key", xxhash64(lit(recipe.seed), "shard", "doc_id", "epoch")
            )
            .select("doc_id", "epoch", "taken", "shard", "shuffle_key")
        )
        return cls(docs, sizes, draws, n_shards)

    def usage(self) -> DataFrame:
        """Per document: ``size``, its source's ``source_size`` and ``target``, the words ``taken``
        with repeats counted, and the ``shards`` that draw it."""
        used = self.draws.groupBy("doc_id").agg(
            F.sum("taken").alias("taken"),
            sort_array(collect_list("shard")).alias("shards"),
        )
        return self.sizes.join(used, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            coalesce("shards", array()).alias("shards"),
        )

    def documents(self) -> DataFrame:
        """The drawn rows with their own columns, one partition per shard, in shuffled order.

        A document that is cut keeps its first words, joined by one space.
        """
        draws = self.draws.join(self.sizes.select("doc_id", "size"), "doc_id")
        text = col("document.text")
        words = F.slice(
            regexp_extract_all(text, lit(WORD_PATTERN), 0), 1, col("taken").cast("int")
        )
        text = when(col("taken") < col("size"), array_join(words, " ")).otherwise(text)
        return (
            join_decisions(self.docs, draws, "inner")
            .repartitionById(self.n_shards, "shard")
            .sortWithinPartitions("shuffle_key")
            .select(col("document").withField("text", text).alias("document"))
            .select("document.*")
        )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    named = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*named, lit(0.0))


def _build_source_streams(
    sizes: DataFrame, n_docs: int, recipe: MixConfig
) -> DataFrame:
    """Each use of a document, in the block of its source's stream where it begins."""
    stretch_bits = max((n_docs // _DOCS_PER_RANGE).bit_length(), 7)
    placed = with_exclusive_running_total(
        sizes.filter("size > 0").withColumn(
            "draw", xxhash64("doc_id", lit(recipe.seed))
        ),
        "offset",
        col("size"),
        group="source_no",
        section=shiftright("draw", 64 - stretch_bits),
        order=["draw", "doc_id"],
    )
    start = col("epoch") * col("source_size") + col("offset")
    room = col("n_words") - start
    if recipe.whole_documents:
        is_used = 2 * room >= col("size")
        taken = col("size")
    else:
        is_used, taken = room > 0, least(room, "size")
    return (
        placed.withColumn("epoch", explode(lit(list(range(recipe.max_epochs)))))
        .filter(is_used)
        .withColumn("block", floor(start / recipe.block_words))
        .select("doc_id", "epoch", "source_no", taken.alias("taken"), "block")
    )


def _assign_block_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """The shard of every block. An affine map modulo the quota permutes a source's slots."""
    in_order = sort_array(collect_list(struct("source_no", "quota")))
    root = sources.agg(in_order["quota"].alias("quotas"))
    stretches = split_quotas(root, n_shards, seed)
    slots = sequence("first", col("first") + col("count") - 1)
    shift = xxhash64("source_no", lit(seed))
    block = pmod(col("slot").cast("decimal(17)") * _PRIME + shift, col("quota"))
    return (
        stretches.filter("count > 0")
        .join(broadcast(sources.select("source_no", "quota")), "source_no")
        .withColumn("slot", explode(slots))
        .select("source_no", block.cast("long").alias("block"), "shard")
    )
