"""Compression of document shingle sets that preserves all intersection sizes.

A shingle unique to one document cannot be in any intersection, so it only counts toward the set
size. Shingles that occur in exactly the same documents are merged into one *token*, weighted by the
number of shingles merged. Two 10,000-word near-duplicates thus become two sets of one token each.

Shingles are 64-bit fingerprints, packed into arrays and shuffled into buckets of bounded size.
High-frequency shingles, detected by sampling, would skew the buckets, so they bypass the merge and
become tokens of weight 1. Sampling affects only how a shingle is routed, never the results.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, pmod, xxhash64

from threadwarden.llm import ragged
from threadwarden.llm.corpus import BATCH_BYTES, Batches, Corpus, split_batches
from threadwarden.llm.skew import shuffle_partitions
from threadwarden.llm.words import RollingHash, hash_words, mix, split_words

MAX_COMMON_SHINGLES = 2_000_000

_MIN_COMMON_DOCS = 1000
_MIN_COMMON_SAMPLE_COUNT = 10

# A weighted (document, token) entry. ``n_docs`` has two sentinel values: 0 marks the entry whose
# weight is the total set size, and the int32 maximum marks a high-frequency shingle.
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "i8"), ("token", "i8"), ("n_docs", "i4"), ("weight", "i4")]
)
_WHOLE_SET = 0
_VERY_COMMON = np.iinfo(np.int32).max

# ``owners`` holds the run-length encoded document ids of a row's shingles: pairs of (offset from
# ``least_id``, run length), stored as unsigned integers of the smallest byte ``width`` that fits.
_POSTINGS_SCHEMA = "bucket int, shingles binary, owners binary, least_id long, width long, entries binary"
_ENTRIES_SCHEMA = "bucket int, entries binary"
_SETS_SCHEMA = "doc_id long, size long, tokens array<long>, weights array<int>"


def build_shared_shingle_sets(
    corpus: Corpus, n_words: int, bucket_bytes: int
) -> DataFrame:
    """Return each document's shingle set ``size`` and its shared ``tokens`` and ``weights``.

    Tokens follow one global order across documents, rarest first.
    """
    n_partitions = shuffle_partitions(corpus.texts.sparkSession)
    n_buckets = n_partitions * max(
        math.ceil(corpus.n_bytes / bucket_bytes / n_partitions), 1
    )
    common = _find_common_shingles(corpus, n_words, n_buckets)

    def shuffle_by_bucket(df: DataFrame):
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    postings = corpus.texts.mapInArrow(
        partial(_emit_postings, n_words, common, n_buckets), _POSTINGS_SCHEMA
    )
    entries = shuffle_by_bucket(postings).applyInArrow(
        lambda t: _merge_shingles(n_buckets, t), _ENTRIES_SCHEMA
    )
    return shuffle_by_bucket(entries).applyInArrow(
        _assemble_document_sets, _SETS_SCHEMA
    )


def distinct_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle fingerprints and the text index of each fingerprint.

    Only ASCII letters are lowercased. A text shorter than ``n_words`` yields a single shingle, and
    a text with no words yields none.
    """
    words, lengths = split_words(pc.ascii_lower(texts))
    widths = np.minimum(lengths, n_words)
    n_shingles = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = ragged.concat_ranges(ragged.lengths_to_offsets(lengths)[:-1], n_shingles)
    shingles = RollingHash(hash_words(words)).of(starts, np.repeat(widths, n_shingles))
    for doc_shingles in np.split(shingles, np.cumsum(n_shingles)):
        doc_shingles.sort()
    doc_indices = ragged.parent_indices(n_shingles)
    run_starts, _ = ragged.find_runs(doc_indices, shingles)
    return shingles[run_starts].view(np.int64), doc_indices[run_starts]


def _find_common_shingles(corpus: Corpus, n_words: int, n_buckets: int) -> pa.Array:
    """Sample the corpus to find shingles so frequent that a few of them would fill a bucket."""
    min_doc_freq = max(corpus.n_bytes // n_buckets // 128, _MIN_COMMON_DOCS)
    if corpus.n_docs < min_doc_freq:
        return pa.array([], pa.int64())

    def emit_shingles(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                {"shingle": distinct_shingles(chunk["text"], n_words)[0]}
            )

    is_sampled = pmod(xxhash64("doc_id"), min_doc_freq // _MIN_COMMON_SAMPLE_COUNT) == 0
    common = (
        corpus.texts.filter(is_sampled)
        .mapInArrow(emit_shingles, "shingle long")
        .groupBy("shingle")
        .count()
        .filter(col("count") >= _MIN_COMMON_SAMPLE_COUNT)
        .orderBy(desc("count"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    return common.toArrow()["shingle"].combine_chunks()


def _entries(doc_ids, tokens, n_docs, weights) -> np.ndarray:
    entries = np.empty(len(doc_ids), _ENTRY_DTYPE)
    for name, values in zip(
        _ENTRY_DTYPE.names, (doc_ids, tokens, n_docs, weights), strict=True
    ):
        entries[name] = values
    return entries


def _group_by_bucket(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash keys into buckets and return the stable sort order, bucket ids and bucket sizes."""
    buckets = (mix(keys) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    run_starts, sizes = ragged.find_runs(buckets[order])
    return order, buckets[order[run_starts]].astype(np.int32), sizes


def _bucket_by_document(entries: np.ndarray, n_buckets: int) -> dict[str, pa.Array]:
    order, buckets, sizes = _group_by_bucket(entries["doc_id"], n_buckets)
    return {
        "bucket": pa.array(buckets),
        "entries": ragged.to_binary(entries[order], sizes),
    }


def _emit_postings(
    n_words: int, common: pa.Array, n_buckets: int, batches: Batches
) -> Batches:
    """Hash-partition shingles into buckets, emitting one row per bucket and chunk.

    Entries that need no merging are emitted in the same pass, so the texts are read only once.
    """
    for chunk in split_batches(batches, BATCH_BYTES):
        doc_ids = chunk["doc_id"].to_numpy()
        shingles, shingle_docs = distinct_shingles(chunk["text"], n_words)
        is_common = pc.is_in(shingles, common).to_numpy(zero_copy_only=False)
        size_entries = _entries(
            doc_ids, 0, _WHOLE_SET, np.bincount(shingle_docs, minlength=len(chunk))
        )
        common_entries = _entries(
            doc_ids[shingle_docs[is_common]], shingles[is_common], _VERY_COMMON, 1
        )
        yield _make_postings_batch(
            **_bucket_by_document(
                np.concatenate((size_entries, common_entries)), n_buckets
            )
        )

        shingles = shingles[~is_common]
        shingle_docs = doc_ids[shingle_docs[~is_common]] - doc_ids.min()
        order, buckets, n_shingles = _group_by_bucket(shingles, n_buckets)
        run_starts, run_lengths = ragged.find_runs(
            ragged.parent_indices(n_shingles), shingle_docs[order]
        )
        runs = (
            np.column_stack((shingle_docs[order[run_starts]], run_lengths))
            .ravel()
            .view(np.uint64)
        )
        runs = runs.astype(np.min_scalar_type(runs.max(initial=0)))
        n_runs = np.diff(
            np.searchsorted(run_starts, ragged.lengths_to_offsets(n_shingles))
        )
        yield _make_postings_batch(
            pa.array(buckets),
            shingles=ragged.to_binary(shingles[order], n_shingles),
            owners=ragged.to_binary(runs, 2 * n_runs),
            least_id=doc_ids.min(),
            width=runs.itemsize,
        )


def _make_postings_batch(bucket: pa.Array, **overrides) -> pa.RecordBatch:
    """Build a postings batch from arrays and scalars, repeating each scalar for every row."""
    columns = {
        "shingles": b"",
        "owners": b"",
        "least_id": 0,
        "width": 1,
        "entries": b"",
    } | overrides
    for name, value in columns.items():
        columns[name] = (
            value if isinstance(value, pa.Array) else pa.repeat(value, len(bucket))
        )
    return pa.record_batch({"bucket": bucket} | columns)


def _decode_postings(bucket: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for width in bucket["width"].unique().to_pylist():
        rows = bucket.filter(pc.equal(bucket["width"], width))
        runs, n_values = ragged.from_binary(
            rows["owners"].combine_chunks(), f"u{width}"
        )
        id_offsets, run_lengths = runs.reshape(-1, 2).T.astype(np.int64)
        doc_ids = id_offsets + np.repeat(rows["least_id"].to_numpy(), n_values // 2)
        yield _decode_binary_column(rows, "shingles", np.int64), np.repeat(
            doc_ids, run_lengths
        )


def _decode_binary_column(bucket: pa.Table, column: str, dtype) -> np.ndarray:
    return ragged.from_binary(bucket[column].combine_chunks(), dtype)[0]


def _merge_shingles(n_buckets: int, bucket: pa.Table) -> pa.Table:
    """Drop a bucket's unshared shingles and merge the rest into tokens by document set hash."""
    shingles, doc_ids = map(np.concatenate, zip(*_decode_postings(bucket)))
    order = np.argsort(shingles)
    _, n_docs = ragged.find_runs(shingles[order])
    doc_ids, n_docs = doc_ids[order[np.repeat(n_docs > 1, n_docs)]], n_docs[n_docs > 1]
    run_starts = ragged.lengths_to_offsets(n_docs)[:-1]
    doc_set_hashes = (
        np.add.reduceat(mix(~mix(doc_ids)), run_starts).view(np.int64) + n_docs
    )
    tokens, first_indices, weights = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )
    n_docs = n_docs[first_indices]
    entries = _entries(
        doc_ids[ragged.concat_ranges(run_starts[first_indices], n_docs)],
        *(np.repeat(values, n_docs) for values in (tokens, n_docs, weights)),
    )
    passthrough = _decode_binary_column(bucket, "entries", _ENTRY_DTYPE)
    return pa.table(
        _bucket_by_document(np.concatenate((entries, passthrough)), n_buckets)
    )


def _assemble_document_sets(bucket: pa.Table) -> pa.Table:
    """Sum each token's partial weights across shingle buckets and sort each document's tokens."""
    entries = _decode_binary_column(bucket, "entries", _ENTRY_DTYPE)
    entries = entries[
        np.lexsort((entries["token"], entries["n_docs"], entries["doc_id"]))
    ]
    run_starts, run_lengths = ragged.find_runs(
        entries["doc_id"], entries["n_docs"], entries["token"]
    )
    weights = ragged.sums(entries["weight"], run_lengths)
    entries = entries[run_starts]
    is_token = entries["n_docs"] != _WHOLE_SET
    n_tokens = ragged.find_runs(entries["doc_id"])[1] - 1
    return pa.table(
        {
            "doc_id": entries["doc_id"][~is_token],
            "size": weights[~is_token],
            "tokens": ragged.to_lists(entries["token"][is_token], n_tokens),
            "weights": ragged.to_lists(weights[is_token].astype(np.int32), n_tokens),
        }
    )
