"""Output tables with idempotent batch writes.

Each batch is committed with a single rename and is then immutable, so restarting a job mid-batch
neither loses nor duplicates rows. This module never deletes data: superseded batches remain until
the storage retention policy removes them. Batches are grouped into bucket directories of 1,000, so
finding the latest takes only a few small listings regardless of how long a stream has run.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from threadwarden.execution import create_local_df
from threadwarden.sources import folders

_PREFIX, _SHELF_PREFIX = "batch-", "from-"
_BATCH_BUCKET_SIZES = (1_000_000, 1000)
_WRITERS_DIR = "_writers"


class Batch(NamedTuple):
    """A batch identifier: a sequence number and its writer (a stream checkpoint or batch job)."""

    number: int
    writer: str = "job"


@dataclass(frozen=True)
class BatchTable:
    """A table stored as one subdirectory per batch.

    Use :meth:`read` if batches are incremental, or :meth:`read_latest` if each is a full snapshot
    that supersedes the previous one. Multiple writers may append rows.
    """

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def batches(self, after: Batch | None = None) -> list[Batch]:
        """List committed batches in ascending order, optionally only those newer than ``after``."""
        newer = takewhile(
            lambda batch: not after or batch > after, self._newest_first(self.path)
        )
        return sorted(newer)

    def latest(self) -> list[Batch]:
        """Return a list containing the latest committed batch, or an empty list if none exists."""
        return list(islice(self._newest_first(self.path), 1))

    def writers(self) -> list[str]:
        """List the IDs of all writers that have started a batch in this table."""
        return folders.list_names(self.spark, f"{self.path}/{_WRITERS_DIR}")

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Write ``df`` unless ``batch`` is already committed. Always append if it is omitted."""
        batch = batch or Batch(0, uuid.uuid4().hex)
        batch_dir = self.folder_of(batch)
        folders.make_folder(self.spark, f"{self.path}/{_WRITERS_DIR}/{batch.writer}")
        if folders.exists(self.spark, batch_dir):
            # A stream commits state only when its batch is consumed, so consume retries too.
            df.write.format("noop").mode("append").save()
        else:
            writer = df.write.format(self.file_format).options(**self.options)
            folders.write_atomically(self.spark, batch_dir, writer.save)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or by default all batches using Spark's parallel file listing."""
        read_options = {
            "format": self.file_format,
            "schema": self.schema,
            **self.options,
        }
        if batches:
            return self.spark.read.load(
                list(map(self.folder_of, batches)), **read_options
            )
        if batches is None and folders.exists(self.spark, self.path):
            return self.spark.read.load(
                self.path, recursiveFileLookup=True, **read_options
            )
        return create_local_df(self.spark, [], self.schema)

    def read_latest(self) -> DataFrame:
        """Read the latest batch. Raise on multiple writers, whose numbers are not comparable."""
        if len(self.writers()) > 1:
            raise ValueError(f"{self.path} holds snapshots of several writers")
        return self.read(self.latest())

    def folder_of(self, batch: Batch) -> str:
        """Return a batch's directory. Batches numbered below 1,000 are not nested in a bucket."""
        bucket_starts = (batch.number // size * size for size in _BATCH_BUCKET_SIZES)
        bucket_path = "".join(
            f"{_SHELF_PREFIX}{start:010d}/" for start in bucket_starts if start
        )
        return f"{self.path}/{bucket_path}{_PREFIX}{batch.number:010d}-{batch.writer}"

    def _newest_first(self, directory: str) -> Iterator[Batch]:
        """Yield batches in descending order, listing bucket directories lazily."""
        for name in sorted(folders.list_names(self.spark, directory), reverse=True):
            if name.startswith(_SHELF_PREFIX):
                yield from self._newest_first(f"{directory}/{name}")
            elif name.startswith(_PREFIX):
                _, number, writer = name.split("-", 2)
                yield Batch(int(number), writer)


class UpsertTable:
    """A keyed, single-writer, merge-on-read table backed by plain Parquet.

    ``merge`` must reduce its input to one row per key and give the same result however the input is
    batched. An upsert writes a delta without reading existing rows. Every ``check_every`` batches,
    the active parts are compacted into a snapshot if their total size is at least twice that of the
    largest. The amortized cost of a batch is therefore proportional to its size, and all snapshots
    combined hold at most twice the rows upserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        check_every: int = 20,
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._copies = BatchTable(spark, f"{path}/merged", schema)
        self._spark, self._path = spark, path
        self._merge = merge
        self._check_every = check_every

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert rows with unique keys. The write is idempotent per batch.

        A second writer, such as a stream with a new checkpoint, is rejected because it would
        double-count the data.
        """
        if batch is None:
            batch = Batch(max(chain(*self._live_parts()), default=Batch(-1)).number + 1)
        if other_writers := set(self.changes.writers()) - {batch.writer}:
            raise ValueError(
                f"{self._path} belongs to another job or checkpoint: {min(other_writers)}"
            )
        self.changes.append(df, batch)
        if (batch.number + 1) % self._check_every == 0 and self._is_worth_folding():
            self._copies.append(self.read(), batch)

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any subsequent deltas."""
        snapshot, deltas = self._live_parts()
        df = self._copies.read(snapshot).union(self.changes.read(deltas))
        return self._merge(df) if len(snapshot + deltas) > 1 else df

    def _live_parts(self) -> tuple[list[Batch], list[Batch]]:
        snapshot = self._copies.latest()
        return snapshot, self.changes.batches(*snapshot)

    def _is_worth_folding(self) -> bool:
        snapshot, deltas = self._live_parts()
        paths = [
            *map(self._copies.folder_of, snapshot),
            *map(self.changes.folder_of, deltas),
        ]
        sizes = [folders.get_size_bytes(self._spark, path) for path in paths]
        return sum(sizes) >= 2 * max(sizes)
