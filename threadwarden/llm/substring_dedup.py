"""Cross-document substring deduplication using prefix-partitioned suffix trees.

1. Extract the leaves of each document (see :mod:`suffix_tree`) as compact integer records.
2. Count leaves by prefix and prune branches that occur in only one document. Prefixes with too
   many leaves for one task are extended until every group fits in memory.
3. Join the remaining leaves to their text and repartition by prefix. Build a subtree for each
   group; its deep internal nodes identify the duplicates.
4. Join the duplicate spans back to their documents and remove them.

A prefix that is still oversized at the full seed length, such as a licence in a third of all
documents, is never collected in one task. Its nodes at the window depth are found by aggregating
128-bit fingerprints, with partial aggregation before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from threadwarden.execution import repartition_small_scan, staged
from threadwarden.llm import ragged
from threadwarden.llm.corpus import (
    Batches,
    split_batches,
    deduplicate_by_id,
    select_texts,
)
from threadwarden.llm.skew import aggregate_for_skew_join, shuffle_partitions
from threadwarden.llm.suffix_tree import (
    find_duplicate_spans,
    sample_suffixes,
    seed_length,
)
from threadwarden.llm.words import RollingHash, hash_words, mix, split_words

# A leaf's path is an integer whose leading bits depend only on the suffix's leading words. Each
# level doubles the word count, up to the seed length. These are the cumulative bits per level.
_PATH_BITS = (8, 16, 24, 32, 62)
_OVERSIZED_PREFIX = -1
_MIN_GROUP_LEAVES = 1000

_LEAF_SCHEMA = "doc_id long, path long, place long"
_PASSAGE_SCHEMA = "prefix long, doc_id long, start int, n_left int, passage string"
_WINDOW_SCHEMA = "high long, low long, doc_id long, start int"
_SPAN_SCHEMA = "doc_id long, start int, end int, source_id long"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: int, end: int, source_id: long>>"
)


def remove_duplicate_substrings(
    docs: DataFrame, width: int = 50, max_group_leaves: int = 20_000
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed``. The latter lists the maximal duplicate spans as zero-based,
    end-exclusive word offsets, each with the smallest ``doc_id`` containing one of its windows.
    Windows are matched against the original input, and repeats confined to one document are kept.

    A null text has no words, and nothing is removed from a text shorter than a window. Rows with a
    null id are dropped, and duplicate ids keep the maximum text. Other columns are ignored.
    """
    if not 1 <= width < 1 << 16:
        raise ValueError("width must be between 1 and 65535")
    texts = deduplicate_by_id(select_texts(docs))
    leaves = _group_candidate_leaves(
        repartition_small_scan(texts), width, max_group_leaves
    )
    spans = (
        _join_leaves(texts, leaves.filter(col("prefix") != _OVERSIZED_PREFIX))
        .mapInArrow(partial(_extract_passages, width), _PASSAGE_SCHEMA)
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(partial(_search_subtrees, width), _SPAN_SCHEMA)
    )
    oversized_group_leaves = leaves.filter(col("prefix") == _OVERSIZED_PREFIX)
    if not oversized_group_leaves.isEmpty():
        spans = spans.unionByName(
            _find_oversized_group_spans(
                _join_leaves(texts, oversized_group_leaves), width
            )
        )
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end", "source_id"))).alias("spans")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _group_candidate_leaves(
    texts: DataFrame, width: int, max_group_leaves: int
) -> DataFrame:
    """Return the leaves whose seed occurs in multiple documents, each with its group prefix."""
    leaves = staged(texts.mapInArrow(partial(_extract_leaves, width), _LEAF_SCHEMA))
    shared_paths = staged(
        leaves.groupBy("path")
        .agg(count("*").alias("n"), (F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    n_leaves = shared_paths.agg(zeroifnull(F.sum("n"))).first()[0]
    leaves_per_partition = n_leaves // shuffle_partitions(texts.sparkSession)
    limit = min(max_group_leaves, max(leaves_per_partition, _MIN_GROUP_LEAVES))
    return staged(
        leaves.join(choose_prefixes(shared_paths, limit), "path").drop("path")
    )


def choose_prefixes(paths: DataFrame, limit: int) -> DataFrame:
    """Map each ``path`` (with ``n`` leaves) to its shortest ``prefix`` of at most ``limit`` leaves.

    A prefix is the path's leading bits, preceded by a 1 bit that encodes their length. It is -1 if
    every prefix exceeds the limit.
    """
    prefixes = array(
        *(
            shiftright("path", _PATH_BITS[-1] - bits) + (1 << bits)
            for bits in _PATH_BITS
        )
    )
    ancestors = paths.select("path", "n", explode(prefixes).alias("prefix"))
    oversized = aggregate_for_skew_join(ancestors, ["prefix"], total=F.sum("n")).filter(
        col("total") > limit
    )
    shortest = F.min(when(col("total").isNull(), col("prefix")))
    candidates = ancestors.join(oversized, "prefix", "left")
    return aggregate_for_skew_join(
        candidates, ["path"], prefix=coalesce(shortest, lit(_OVERSIZED_PREFIX))
    )


def _join_leaves(texts: DataFrame, leaves: DataFrame) -> DataFrame:
    """Left-join leaves to texts, mirroring the span join so all joins reuse one text shuffle."""
    leaf = struct("prefix", "place")
    leaves_by_doc = leaves.groupBy("doc_id").agg(collect_list(leaf).alias("leaves"))
    return texts.join(leaves_by_doc, "doc_id", "left")


def _find_oversized_group_spans(texts: DataFrame, width: int) -> DataFrame:
    windows = texts.mapInArrow(partial(_hash_windows, width), _WINDOW_SCHEMA)
    return (
        windows.join(
            aggregate_for_skew_join(
                windows, ["high", "low"], source_id=F.min("doc_id")
            ),
            ["high", "low"],
        )
        .filter(col("source_id") < col("doc_id"))
        .select("doc_id", "start", (col("start") + width).alias("end"), "source_id")
    )


def _pack_location(
    start: np.ndarray, n_left: np.ndarray, n_windows: np.ndarray
) -> np.ndarray:
    """Pack a leaf's document location into one integer, as each shuffled field costs 8 bytes."""
    return start << 32 | n_left << 16 | n_windows


def _unpack_locations(locations: pa.Array) -> list[np.ndarray]:
    locations = locations.to_numpy()
    fields = locations >> 32, locations >> 16 & 0xFFFF, locations & 0xFFFF
    return [field.astype(np.int32) for field in fields]


def _extract_leaves(width: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        words, n_words = split_words(chunk["text"])
        rolling_hash = RollingHash(hash_words(words))
        leaves = sample_suffixes(rolling_hash, n_words, width)
        paths = np.zeros(len(leaves.anchor), np.uint64)
        for level, n_bits in enumerate(
            np.diff(_PATH_BITS, prepend=0).tolist(), start=1
        ):
            n_prefix_words = max(seed_length(width) >> len(_PATH_BITS) - level, 1)
            paths = (
                paths << n_bits
                | rolling_hash.of(leaves.anchor, n_prefix_words) >> 64 - n_bits
            )
        starts = leaves.first_window - ragged.lengths_to_offsets(n_words)[leaves.text]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(leaves.text),
                "path": paths.view(np.int64),
                "place": _pack_location(
                    starts, leaves.anchor - leaves.first_window, leaves.n_windows
                ),
            }
        )


def _iter_leaf_chunks(batches: Batches) -> Iterator[tuple]:
    """Yield each chunk's leaves, their doc ids, the words, and each leaf's document offset."""
    for chunk in split_batches(
        batch.filter(batch["leaves"].is_valid()) for batch in batches
    ):
        words, n_words = split_words(chunk["text"])
        leaves, n_leaves = ragged.from_lists(chunk["leaves"])
        doc_indices = ragged.parent_indices(n_leaves)
        yield leaves, chunk["doc_id"].to_numpy()[
            doc_indices
        ], words, ragged.lengths_to_offsets(n_words)[doc_indices]


def _extract_passages(width: int, batches: Batches) -> Batches:
    for leaves, doc_ids, words, doc_starts in _iter_leaf_chunks(batches):
        starts, n_left, n_windows = _unpack_locations(leaves.field("place"))
        lengths = n_windows + width - 1
        passages = ragged.to_lists(
            words.take(ragged.concat_ranges(doc_starts + starts, lengths)), lengths
        )
        yield pa.record_batch(
            {
                "prefix": leaves.field("prefix"),
                "doc_id": doc_ids,
                "start": starts,
                "n_left": n_left,
                "passage": pc.binary_join(passages, " "),
            }
        )


def _hash_windows(width: int, batches: Batches) -> Batches:
    for leaves, doc_ids, words, doc_starts in _iter_leaf_chunks(batches):
        starts, _, n_windows = _unpack_locations(leaves.field("place"))
        hashes = hash_words(words)
        windows = ragged.concat_ranges(doc_starts + starts, n_windows)
        yield pa.record_batch(
            {
                "high": RollingHash(hashes).of(windows, width).view(np.int64),
                "low": RollingHash(mix(hashes)).of(windows, width).view(np.int64),
                "doc_id": np.repeat(doc_ids, n_windows),
                "start": ragged.concat_ranges(starts, n_windows).astype(np.int32),
            }
        )


def _search_subtrees(width: int, batches: Batches) -> Batches:
    """Find duplicate spans in leaves sorted by prefix.

    The last group of each chunk is buffered because it may continue in the next chunk.
    """
    buffered = []
    for chunk in split_batches(batches, 2 << 20, "passage"):
        leaves = pa.concat_batches([*buffered, chunk])
        last_group_start = ragged.find_runs(leaves["prefix"].to_numpy())[0][-1]
        if last_group_start:
            yield find_duplicate_spans(leaves[:last_group_start], width)
        buffered = [leaves[last_group_start:]]
    for leaves in buffered:
        yield find_duplicate_spans(leaves, width)


def _remove_spans(batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        words, n_words = split_words(chunk["text"])
        doc_indices, removed = _merge_spans(*ragged.from_lists(chunk["spans"]))
        starts = removed.field("start").to_numpy()
        ends = removed.field("end").to_numpy()
        keep_mask = np.ones(len(words), bool)
        keep_mask[
            ragged.concat_ranges(
                ragged.lengths_to_offsets(n_words)[doc_indices] + starts, ends - starts
            )
        ] = False
        n_kept = ragged.sums(keep_mask, n_words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pc.binary_join(
                    ragged.to_lists(words.filter(keep_mask), n_kept), " "
                ),
                "n_words": n_words,
                "n_removed": n_words - n_kept,
                "removed": ragged.to_lists(
                    removed, np.bincount(doc_indices, minlength=len(chunk))
                ),
            }
        )


def _merge_spans(
    spans: pa.StructArray, n_spans: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge overlapping or adjacent spans, which must be sorted within each document.

    Returns the document index of each merged span, and the merged spans.
    """
    starts, ends, source_ids = (field.to_numpy() for field in spans.flatten())
    doc_indices = ragged.parent_indices(n_spans)
    running_max_end = np.maximum.accumulate(
        np.concatenate(([-1], doc_indices << 32 | ends))
    )
    run_starts = np.flatnonzero((doc_indices << 32 | starts) > running_max_end[:-1])
    fields = (
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
        np.minimum.reduceat(source_ids, run_starts),
    )
    return doc_indices[run_starts], pa.StructArray.from_arrays(
        fields, ["start", "end", "source_id"]
    )
