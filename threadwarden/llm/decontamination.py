"""Detect benchmark items in training documents, even when their passages are reordered.

Every n-gram of ``min_match`` tokens in an item is a seed. Tasks join their documents' n-grams to
the seeds, and run greedy string tiling on each pair whose seeds could cover enough of the item.
The corpus is never shuffled: the seeds are broadcast in size-bounded blocks, with one corpus scan
per block.

Tokens are lower-cased runs of letters and digits, so matching ignores case, punctuation and
whitespace.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    min_by,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from threadwarden.execution import WorkerCachedBroadcast, repartition_small_scan, staged
from threadwarden.llm import ragged
from threadwarden.llm.corpus import (
    Batches,
    split_batches,
    select_texts,
    exclude_documents,
)
from threadwarden.llm.tiling import Tile, greedy_string_tiling
from threadwarden.llm.words import RollingHash, hash_words, split_bytes, window_starts

# Non-ASCII spaces and punctuation: the Latin-1, General Punctuation and CJK ranges.
_NON_ASCII_SEPARATOR = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32()))),
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Leak detection thresholds, and the size of the benchmark block a task holds in memory.

    Tiles have at least ``min_match`` tokens and must cover ``min_coverage`` of an item's tokens.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each item a document leaks.

    Texts that are null or have fewer than ``min_match`` tokens never match, on either side, and
    an empty table yields no matches. Rows are matched independently, so duplicate rows produce
    duplicate matches and null ids stay null. Other columns are ignored.
    """
    texts = repartition_small_scan(select_texts(docs))
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    match_dfs = []
    for block in _partition_items(
        items.where(col("text").isNotNull()), config.block_bytes
    ):
        broadcast_index = WorkerCachedBroadcast(
            docs.sparkSession, _SeedIndex(block.toArrow(), config)
        )
        match_dfs.append(
            staged(
                texts.mapInArrow(
                    partial(_match_documents, broadcast_index),
                    from_arrow_schema(_MATCH_SCHEMA),
                )
            )
        )
        broadcast_index.release()
    return reduce(DataFrame.union, match_dfs)


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` leaked and the highest-coverage item per ``doc_id``.

    Ties go to the smaller ``item_id``, which is null for a clean document. Null ids are dropped.
    """
    top_leak = min_by(
        struct("item_id", "coverage", size("tiles").alias("n_tiles")),
        struct(-col("coverage"), "item_id", size("tiles")),
    )
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), top_leak.alias("worst")
        )
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "worst.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the documents that leak no item, unchanged. Rows with the same id, including null,
    are kept or dropped together."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _partition_items(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition the items until each part fits in ``max_bytes`` or is one item."""
    item_hash = xxhash64("item_id", "text", lit(depth))
    n_bytes, can_split = items.agg(
        F.sum(octet_length("text")), F.min(item_hash) < F.max(item_hash)
    ).first()
    if not can_split or n_bytes <= max_bytes:
        yield items
        return
    n_parts = math.ceil(1.25 * n_bytes / max_bytes)
    for part in range(n_parts):
        yield from _partition_items(
            items.where(pmod(item_hash, n_parts) == part), max_bytes, depth + 1
        )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    data, n_bytes = ragged.from_binary(normalised)
    is_token_byte = np.array(
        [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
    )
    tokens, n_tokens = split_bytes(data, n_bytes, is_token_byte[data])
    return hash_words(tokens), n_tokens


class _SeedIndex:
    """The build side of the join: a block of items, and their seeds sorted by fingerprint."""

    def __init__(self, items: pa.Table, config: TilingConfig):
        self.tiling = config
        self.item_ids = items["item_id"].to_pylist()
        self.tokens, self.n_tokens = _tokens(items["text"].combine_chunks())
        self.offsets = ragged.lengths_to_offsets(self.n_tokens)
        starts, _ = window_starts(self.n_tokens, config.min_match)
        fingerprints = RollingHash(self.tokens).of(starts, config.min_match)
        order = np.argsort(fingerprints)
        self.prints = fingerprints[order]
        self.starts = starts[order]
        self.shift = 64 - max(20, len(fingerprints).bit_length() + 2)
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[fingerprints >> self.shift] = True

    def find(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that match a seed."""
        candidates = np.flatnonzero(self.occupied[fingerprints >> self.shift])
        nearest = self.prints.take(
            np.searchsorted(self.prints, fingerprints[candidates]), mode="clip"
        )
        return candidates[nearest == fingerprints[candidates]]

    def promising_items(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the items with enough seed coverage, which is an upper bound on tile coverage."""
        fingerprints = np.unique(fingerprints)
        first_match = np.searchsorted(self.prints, fingerprints)
        n_matches = (
            np.searchsorted(self.prints, fingerprints, side="right") - first_match
        )
        starts = np.sort(self.starts[ragged.concat_ranges(first_match, n_matches)])
        newly_covered = np.diff(starts, append=len(self.tokens)).clip(
            max=self.tiling.min_match
        )
        item_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        run_starts, n_seeds = ragged.find_runs(item_indices)
        items = item_indices[run_starts]
        max_coverage = ragged.sums(newly_covered, n_seeds) / self.n_tokens[items]
        return items[max_coverage >= self.tiling.min_coverage]

    def leaks(self, doc_tokens: np.ndarray, fingerprints: np.ndarray) -> Iterator[dict]:
        """Tile a document against each candidate item and yield those reaching ``min_coverage``."""
        for item in self.promising_items(fingerprints):
            item_tokens = self.tokens[self.offsets[item] : self.offsets[item + 1]]
            tiles = greedy_string_tiling(item_tokens, doc_tokens, self.tiling.min_match)
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= self.tiling.min_coverage:
                yield {
                    "item_id": self.item_ids[item],
                    "coverage": coverage,
                    "tiles": sorted(tiles),
                }


def _match_documents(block: WorkerCachedBroadcast, batches: Batches) -> Batches:
    index: _SeedIndex = block.value
    for chunk in split_batches(batches):
        tokens, n_tokens = _tokens(chunk["text"])
        offsets = ragged.lengths_to_offsets(n_tokens)
        starts, _ = window_starts(n_tokens, index.tiling.min_match)
        fingerprints = RollingHash(tokens).of(starts, index.tiling.min_match)
        hits = index.find(fingerprints)
        doc_indices = np.searchsorted(offsets, starts[hits], side="right") - 1
        matches = []
        for first_hit, n_hits in zip(*ragged.find_runs(doc_indices), strict=True):
            doc = doc_indices[first_hit]
            doc_tokens = tokens[offsets[doc] : offsets[doc + 1]]
            for leak in index.leaks(
                doc_tokens, fingerprints[hits[first_hit : first_hit + n_hits]]
            ):
                matches.append({"doc_id": chunk["doc_id"][doc].as_py(), **leak})
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
