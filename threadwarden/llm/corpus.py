"""Corpus normalisation, Arrow batching and join helpers shared by the operators."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
)

from threadwarden.execution import repartition_small_scan, staged
from threadwarden.llm import ragged

# Broadcast join limit for rows of a few numeric columns: about 50 MB as a hash table.
MAX_BROADCAST_ROWS = 400_000

# Maximum size of an Arrow batch sent to a Python worker. Spark's default is ten times larger.
BATCH_BYTES = 6 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls as empty strings, and ``extra_cols``.

    These rows feed Python tasks, where the JVM and the worker each hold several copies of a batch.
    To bound memory, this sets the session's Arrow batch limit to :data:`BATCH_BYTES` if unset.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Make ``doc_id`` a unique key, for operators that compare documents with one another.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    The ids are checked first, so texts are shuffled only if there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").agg(count("*").alias("n")).filter("n > 1").isEmpty():
        return docs
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


@dataclass(frozen=True)
class Corpus:
    """Texts keyed by ``doc_id``, with the size statistics used to partition work on them."""

    texts: DataFrame
    n_docs: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Deduplicate the documents with :func:`deduplicate_by_id` and compute their size."""
        texts = deduplicate_by_id(select_texts(docs))
        n_docs, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
        return cls(repartition_small_scan(texts), n_docs, n_bytes or 0)


def split_batches(
    batches: Batches, max_bytes: int = 1 << 20, column: str = "text"
) -> Batches:
    """Split batches on row boundaries into chunks of at most ``max_bytes`` plus one final row."""
    for batch in batches:
        n_bytes = pc.binary_length(batch[column]).to_numpy()
        starts, lengths = ragged.find_runs((np.cumsum(n_bytes) - n_bytes) // max_bytes)
        yield from map(batch.slice, starts, lengths)
        pa.default_memory_pool().release_unused()


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Null-safe join ``docs``, as ``document`` structs, to narrow decision rows on ``doc_id``.

    The decisions are broadcast when small enough, which avoids shuffling the text.
    """
    decisions = staged(decisions)
    if decisions.count() <= MAX_BROADCAST_ROWS:
        decisions = broadcast(decisions)
    keyed_docs = docs.select(col("doc_id").alias("key"), struct("*").alias("document"))
    return keyed_docs.join(decisions, col("key").eqNullSafe(col("doc_id")), how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``excluded``, with their columns unchanged."""
    return join_decisions(docs, excluded.select("doc_id"), "left_anti").select(
        "document.*"
    )
