"""Read and write named Parquet tables in a data or model directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threadwarden import schemas
from threadwarden.execution import run_concurrently
from threadwarden.sources import folders


def table_path(folder: str, name: str) -> str:
    """Return the table path ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table exists in ``folder``."""
    return folders.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of :data:`threadwarden.schemas.TABLES` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def write_tables(folder: str, replace: bool = False, **tables: DataFrame) -> None:
    """Atomically write a group of related tables to one directory."""
    folders.write_atomically(
        _get_spark_session(tables), folder, partial(add_tables, **tables), replace
    )


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write a plain Parquet table, replacing any previous run's output, and read it back."""
    folders.write_atomically(df.sparkSession, path, df.write.parquet, replace=True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_tables(folder: str, **tables: DataFrame) -> None:
    """Write new tables to a directory concurrently. Existing tables are never overwritten."""
    write_tasks = (
        partial(df.write.parquet, table_path(folder, name))
        for name, df in tables.items()
    )
    run_concurrently(_get_spark_session(tables), *write_tasks)


def _get_spark_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession
