"""Start streaming queries and await their termination."""

import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadwarden.sources.batches import Batch

# Config for low-cardinality state. Tasks pre-aggregate, so one state store is enough.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "1"}
# Config for state that grows with the data and must therefore be stored on disk.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Local property on the micro-batch thread that holds the query id stored in the checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_QUERY_START_LOCK = threading.Lock()
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Progress:
    """A job's checkpoint location. With ``drain``, the job processes available data and stops."""

    checkpoint: str
    drain: bool = False

    def of(self, subdir: str) -> "Progress":
        """Return a copy that checkpoints to ``subdir``, for one component of the job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{subdir}")


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, Batch], object],
    progress: Progress,
    output_mode: str = "append",
    state: Mapping[str, str] | None = None,
    interval: str = "0 seconds",
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch and its id.

    The last micro-batch is reprocessed after a crash. A query copies the session config at startup,
    so the overrides in ``state`` apply only to this query. ``interval`` sets the processing-time
    trigger and is ignored in drain mode.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(
            batch_df,
            Batch(
                batch_id,
                batch_df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            ),
        )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", progress.checkpoint
    )
    trigger = {"availableNow": True} if progress.drain else {"processingTime": interval}
    conf = stream_df.sparkSession.conf
    with _QUERY_START_LOCK:
        original_conf = {name: conf.get(name, None) for name in state or ()}
        try:
            for name in original_conf:
                conf.set(name, state[name])
            return writer.trigger(**trigger).foreachBatch(process_batch).start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
