"""Spark execution utilities: checkpointing, size checks and parallelism."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    octet_length,
    pmod,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadwarden.sources.folders import new_scratch_path, get_shared_root

# Default session configuration for these jobs. None of these settings affects results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let a stream reuse generated code across micro-batches and restarts.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Config keys and defaults that limit the data sent in full to every task. Small tables are
# inlined in the query plan; larger dictionaries and word vectors are broadcast.
MAX_SMALL_ROWS = "spark.threadwarden.smallTable.maxRows"
MAX_SMALL_BYTES = "spark.threadwarden.smallTable.maxBytes"
MAX_BROADCAST_BYTES = "spark.threadwarden.broadcast.maxBytes"
_DEFAULT_LIMITS = {
    MAX_SMALL_ROWS: 30_000,
    MAX_SMALL_BYTES: 16 << 20,
    MAX_BROADCAST_BYTES: 256 << 20,
}
_INITIAL_FETCH_ROWS = 8192
_N_SALTS = 1024
_MAX_UNEVEN_WAVES = 4


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Return a size limit from the session configuration, falling back to its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULT_LIMITS[conf_key])))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the rows as JSON, without collecting them to the driver."""
    return df.agg(zeroifnull(F.sum(_row_bytes()))).first()[0]


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect the DataFrame if it is small enough to inline in a query plan, else return None.

    Never fetches more than the small-table byte limit. The first attempt fetches a few thousand
    rows, nulling out any that exceed the per-row byte budget. If there are more rows or oversized
    ones, the total size is computed before collecting.
    """
    max_bytes = get_size_limit(df.sparkSession, MAX_SMALL_BYTES)
    flagged_df = df.withColumn(
        "_fits", _row_bytes() <= max_bytes // _INITIAL_FETCH_ROWS
    )
    masked_cols = {name: when(col("_fits"), col(name)) for name in df.columns}
    rows = flagged_df.withColumns(masked_cols).limit(_INITIAL_FETCH_ROWS).toArrow()
    if len(rows) < _INITIAL_FETCH_ROWS and all(rows["_fits"].to_pylist()):
        return rows.drop("_fits")
    return df.toArrow() if estimate_size_bytes(df) <= max_bytes else None


def _row_bytes() -> Column:
    return octet_length(to_json(F.struct("*")))


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, salt: Column
) -> DataFrame:
    """Inner join rows with potentially skewed keys to a lookup table with unique keys.

    A lookup table within the small-table limit is broadcast. Otherwise the join is salted: each
    lookup row is replicated once per ``salt`` bucket that occurs with its key, then joined on key
    and salt. Both inputs are read twice.
    """
    if estimate_size_bytes(lookup_df) <= get_size_limit(
        lookup_df.sparkSession, MAX_SMALL_BYTES
    ):
        return rows.join(broadcast(lookup_df), join_key)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(salt), _N_SALTS))
    salted_lookup_df = (
        salted_df.select(join_key, "_salt")
        .distinct()
        .join(lookup_df, join_key)
        .repartition(join_key, "_salt")
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"]).drop("_salt")


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[dict]:
    """Collect a table sized by a model's shape, raising ValueError if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return arrow_table.to_pylist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its actual size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class WorkerCachedBroadcast:
    """A broadcast value that each Python worker receives and deserializes only once.

    The caller must check its size. The value is reused across the worker's tasks, along with any
    index or cache it has built. Unlike a plain broadcast, its class is pickled by value, so
    executors do not need the package installed.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        """Return this worker's cached copy, deserializing it on first access."""
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call only after all results that depend on it are written."""
        self._broadcast.destroy()


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing the DataFrame to a Parquet staging table and reading it back.

    Use this instead of :func:`reliable_checkpoint` in loops. A checkpoint inherits its plan's size
    estimate, which each self-join squares, while a table resets the estimate to its size on disk.
    """
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame):
    """Persist a DataFrame for reuse across actions, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small scan, or rows derived from it, across all cores before expensive work.

    Spark divides a small input into at most one split per core, and splits without a row group
    are empty. A scan with more splits is not repartitioned, so large inputs are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows if n_splits > cores else rows.repartition(cores)


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Repartition like :func:`repartition_small_scan`, for work far more expensive than a shuffle.

    A scan with slightly more splits than cores still leaves cores idle, due to empty splits and a
    partial final wave of tasks. A scan of only a few waves is therefore repartitioned evenly to a
    multiple of the core count.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = max(1, math.ceil(rows.rdd.getNumPartitions() / cores))
    return rows if n_waves > _MAX_UNEVEN_WAVES else rows.repartition(n_waves * cores)


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating an expensive expression exactly once per row.

    The optimizer copies a projected expression into every filter on it and may inline it into a
    lambda. It does neither with the output of a generator.
    """
    return rows.withColumn(name, explode(array(expr)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
