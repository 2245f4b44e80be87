"""A deduplicated store holding the latest version of each comment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadwarden.operators import versions
from threadwarden.sources.batches import UpsertTable

_STORE_SCHEMA = f"{versions.SCHEMA}, first_seen timestamp, last_seen timestamp"


class CommentStore:
    """A table keyed by ``comment_id``. Loads are idempotent and may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, folder, _STORE_SCHEMA, _merge)

    def merge_load(self, comments: DataFrame) -> None:
        """Upsert fetched comments into the store. A stale version never overwrites a newer one."""
        seen_cols = {"first_seen": col("fetched_at"), "last_seen": col("fetched_at")}
        self._table.upsert(
            _merge(versions.with_updated_time(comments).withColumns(seen_cols))
        )

    def read(self) -> DataFrame:
        """Return the latest version of each comment, with its first and last fetch times."""
        return self._table.read().select(
            "comment_id",
            "video_id",
            "author",
            "author_url",
            "updated_time",
            "comment_text",
            "first_seen",
            "last_seen",
        )


def _merge(rows: DataFrame) -> DataFrame:
    return versions.aggregate_latest_versions(
        rows,
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
