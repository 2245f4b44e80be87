"""ORC storage for token ids, supporting parallel reads for training and lookups by document.

A store is a directory with two tables. ``tokens`` has one ORC file per shard, by default
range-partitioned and sorted by ascending ``doc_id``. ORC writes the ids with integer run-length
encoding, in stripes that Spark reads as separate splits. Row indexes and Bloom filters on
``doc_id`` let a lookup skip files, stripes and row groups. ``shards`` records each shard's offset
in the global token stream. It is written last, so its presence marks the store as complete.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, zeroifnull

from threadwarden.execution import WorkerCachedBroadcast
from threadwarden.llm import ragged
from threadwarden.llm.corpus import (
    MAX_BROADCAST_ROWS,
    Batches,
    split_batches,
    select_texts,
)
from threadwarden.llm.skew import shuffle_partitions
from threadwarden.llm.tokenizing import TextEncoder

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_SHARD_SUMMARY_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_ids long, first_id long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC settings that control split size, data skipping and compression."""

    stripe_bytes: int = 16 << 20
    docs_per_row_group: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the layout as Spark ORC writer options."""
        return {
            "compression": self.compression,
            # Format 0.12 enables version 2 of the integer run-length encoding (RLEv2).
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.docs_per_row_group,
            "orc.create.index": True,
            "orc.row.index.stride": self.docs_per_row_group,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


@dataclass(frozen=True)
class TokenStore:
    """A handle to the token store at ``path``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        n_shards: int | None = None,
        layout: OrcLayout = OrcLayout(),
        keep_order: bool = False,
    ) -> "TokenStore":
        """Tokenize each ``text`` without truncation, append ``end_id`` and write a new store.

        A null or empty text produces only ``end_id``. Every row is written: null ids sort first,
        and rows with the same id are adjacent and sorted by text. Empty input gives an empty store.
        Other columns are ignored. ``n_shards`` defaults to the session's shuffle partition count.
        With ``keep_order`` (e.g. for a shuffled data mix), each partition of ``docs`` is written
        as one shard in its existing order.
        """
        spark = docs.sparkSession
        store = cls(spark, path)
        encoder = WorkerCachedBroadcast(spark, TextEncoder(tokenizer_file))
        texts = select_texts(docs)
        if not keep_order:
            partitioned = texts.repartitionByRange(
                n_shards or shuffle_partitions(spark), "doc_id"
            )
            texts = partitioned.sortWithinPartitions("doc_id", "text")
        (
            texts.mapInArrow(partial(_encode_shard, encoder, end_id), _ENCODED_SCHEMA)
            .withColumn("shard", spark_partition_id())
            .write.options(**layout.options())
            .orc(f"{path}/tokens")
        )
        _summarise_shards(store._rows()).write.parquet(f"{path}/shards")
        encoder.release()
        return store

    def shards(self) -> DataFrame:
        """Return each shard's ``doc_id`` range, size and global token offset."""
        return self.spark.read.schema(_SHARD_SUMMARY_SCHEMA).parquet(
            f"{self.path}/shards"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
        shard_offsets = self.shards().select("shard", "first_id")
        if shard_offsets.count() <= MAX_BROADCAST_ROWS:
            shard_offsets = broadcast(shard_offsets)
        start = (col("first_id") + col("offset")).alias("start")
        return (
            self._rows()
            .join(shard_offsets, "shard")
            .select("doc_id", start, "n_tokens", "ids")
        )

    def lookup(self, doc_ids: Sequence[int]) -> DataFrame:
        """Return the rows for a few documents, skipping row groups that the index rules out."""
        return self.read().filter(col("doc_id").isin(list(doc_ids)))

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(f"{_ENCODED_SCHEMA}, shard int").orc(
            f"{self.path}/tokens"
        )


def _encode_shard(
    encoder: WorkerCachedBroadcast, end_id: int, batches: Batches
) -> Batches:
    n_written = 0
    for chunk in split_batches(batches, 2 << 20):
        ids, n_ids = encoder.value.encode(chunk["text"])
        ids = np.insert(ids, np.cumsum(n_ids), end_id)
        n_ids = n_ids + 1
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "offset": n_written + ragged.lengths_to_offsets(n_ids)[:-1],
                "n_tokens": n_ids,
                "ids": ragged.to_lists(ids, n_ids),
            }
        )
        n_written += len(ids)


def _summarise_shards(encoded_docs: DataFrame) -> DataFrame:
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        encoded_docs.groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_ids"),
        )
        .withColumn("first_id", zeroifnull(F.sum("n_ids").over(preceding_shards)))
    )
