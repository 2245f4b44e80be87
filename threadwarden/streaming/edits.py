"""Convert a stream of fetched comments into a changelog of each comment's current version."""

import json
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, shiftright, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threadwarden.execution import with_column_once
from threadwarden.functions.payloads import to_payload
from threadwarden.operators.versions import VERSION_COLUMNS, with_updated_time

_TIMESTAMP_COLUMNS = ("updated_time", "fetched_at")
# Bucket 2^7 consecutive ids per state key: one Python call costs as much as processing 100 versions.
_SHARED_ID_BITS = 7


def build_version_changelog(sightings: DataFrame) -> DataFrame:
    """Return a changelog of ``comment_id``, ``video_id``, ``comment_text`` and ``n``: 1 for a new
    current version and -1 for the one it replaces. Stale and duplicate records emit no rows.

    Each version is shuffled and stored as a single JSON string. Tasks pre-aggregate their records,
    so a frequently fetched comment sends only a few rows to the stateful operator per micro-batch.
    """
    fields = (
        unix_micros(name).alias(name) if name in _TIMESTAMP_COLUMNS else name
        for name in VERSION_COLUMNS
    )
    versions_df = with_updated_time(sightings).select(
        "comment_id", to_payload(*fields, keep_nulls=True).alias("version")
    )
    changes = (
        versions_df.mapInArrow(_get_latest_versions_per_batch, versions_df.schema)
        .withColumn("ids", shiftright("comment_id", _SHARED_ID_BITS))
        .groupBy("ids")
        .applyInPandasWithState(
            _update_version_state,
            outputStructType="comment_id bigint, version string, n bigint",
            stateStructType="current map<bigint, string>",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    parsed_version = from_json("version", "video_id string, comment_text string")
    return with_column_once(changes, "version", parsed_version).select(
        "comment_id", "version.*", "n"
    )


def _version_sort_key(version: str) -> list[tuple]:
    """Return a sort key that compares versions field by field, nulls first."""
    return [(value is not None, value) for value in json.loads(version).values()]


def _get_latest_versions(sightings: Iterable[tuple[int, str]]) -> dict[int, str]:
    latest_by_id = {}
    for comment_id, version in sightings:
        if latest_by_id.setdefault(comment_id, version) != version:
            latest_by_id[comment_id] = max(
                latest_by_id[comment_id], version, key=_version_sort_key
            )
    return latest_by_id


def _get_latest_versions_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest_by_id = _get_latest_versions(zip(*batch.to_pydict().values()))
        yield pa.record_batch(
            [list(latest_by_id), list(latest_by_id.values())], batch.schema
        )


def _update_version_state(
    _: tuple, sightings: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = state.get[0] if state.exists else {}
    incoming = (zip(pdf["comment_id"].tolist(), pdf["version"]) for pdf in sightings)
    current = _get_latest_versions(
        chain(previous.items(), chain.from_iterable(incoming))
    )
    changes = [(*version, 1) for version in current.items() - previous.items()]
    changes += [(*version, -1) for version in previous.items() - current.items()]
    if changes:
        state.update((current,))
        yield pd.DataFrame(changes, columns=["comment_id", "version", "n"])
