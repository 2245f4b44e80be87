"""Message topics backed by Kafka or a directory.

Both backends read and write rows of :data:`threadwarden.schemas.MESSAGE`: a JSON ``payload``, an
identifying ``msg_key``, a ``msg_offset`` for ordering and an ``arrived_at`` timestamp.
"""

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, current_timestamp
from pyspark.sql.types import StructType

from threadwarden import schemas
from threadwarden.sources import folders
from threadwarden.sources.batches import Batch, BatchTable

_FILE_STREAM_OPTIONS = {
    "format": "parquet",
    "recursiveFileLookup": True,
    # Cap the micro-batch size so progress is checkpointed while processing a backlog.
    "maxBytesPerTrigger": 64 << 30,
    # By default, Spark silently skips files over a week older than the newest one. The trade-off
    # of disabling this is that the stream tracks every file name it has read indefinitely.
    "maxFileAge": "100000d",
}


class Topic(Protocol):
    """Interface for consuming and publishing messages."""

    def read_stream(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        """Subscribe to the topic. ``from_start`` ensures a new consumer gets earlier messages."""

    def publish(
        self, messages: DataFrame, producer: str, batch: Batch | None = None
    ) -> None:
        """Publish one batch of rows with ``msg_offset``, ``msg_key`` and ``payload``."""


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://<servers>/<name>``, otherwise a directory-backed topic.

    Pass Kafka connector options in the query string, e.g. ``?startingOffsets=earliest``.
    """
    scheme, servers, path, query, _ = urlsplit(location)
    if scheme != "kafka":
        return FolderTopic(location)
    if not servers or not path.strip("/"):
        raise ValueError(f"expected kafka://<servers>/<topic>, got {location}")
    return KafkaTopic(servers, path.strip("/"), dict(parse_qsl(query)))


def message_key(messages: DataFrame) -> Column:
    """Return ``msg_key`` as a string, falling back to ``msg_offset`` if the column is missing."""
    key_col = "msg_key" if "msg_key" in messages.columns else "msg_offset"
    return col(key_col).cast("string").alias("msg_key")


def stream_folder(
    spark: SparkSession, path: str, schema: StructType | str, **options
) -> DataFrame:
    """Stream files (Parquet by default) recursively from a directory, regardless of file age."""
    folders.make_folder(spark, path)
    return spark.readStream.load(
        path, schema=schema, **(_FILE_STREAM_OPTIONS | options)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once delivery.

    Each producer type has its own subdirectory. Batches are deduplicated per checkpoint, so
    backfills and multiple streams can publish to the same topic.
    """

    path: str

    def read_stream(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        return stream_folder(spark, self.path, schemas.MESSAGE)

    def publish(
        self, messages: DataFrame, producer: str, batch: Batch | None = None
    ) -> None:
        arrived_at = current_timestamp().alias("arrived_at")
        timestamped = messages.select("msg_offset", arrived_at, "payload", "msg_key")
        self.sent_by(messages.sparkSession, producer).append(timestamped, batch)

    def sent_by(self, spark: SparkSession, producer: str) -> BatchTable:
        """Return the table of batches published by ``producer``."""
        return BatchTable(spark, f"{self.path}/{producer}", schemas.MESSAGE)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    The broker assigns offsets per partition. Count messages are keyed by sentiment, which preserves
    their order within each sentiment.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self, from_start: bool = False) -> dict[str, str]:
        """Return the Kafka source options, starting from the latest offsets by default."""
        starting_offsets = "earliest" if from_start else "latest"
        return self._with({"subscribe": self.name, "startingOffsets": starting_offsets})

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return self._with(
            {
                "topic": self.name,
                "kafka.acks": "all",
                "kafka.enable.idempotence": "true",
                "kafka.compression.type": "lz4",
            }
        )

    def read_stream(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        return from_records(
            spark.readStream.load(format="kafka", **self.read_options(from_start))
        )

    def publish(
        self, messages: DataFrame, producer: str, batch: Batch | None = None
    ) -> None:
        to_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def _with(self, defaults: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


def from_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using ``<partition>:<offset>`` when the key is null."""
    fallback_key = concat_ws(":", "partition", "offset")
    return records.select(
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("payload"),
        coalesce(col("key").cast("string"), fallback_key).alias("msg_key"),
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to UTF-8 encoded Kafka records."""
    return messages.selectExpr(
        "CAST(msg_key AS binary) AS key", "CAST(payload AS binary) AS value"
    )
