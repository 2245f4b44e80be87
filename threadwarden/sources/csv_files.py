"""Read and write annotated splits and dictionaries as CSV for sharing and manual editing.

Quoting follows RFC 4180, and text round-trips exactly, including line breaks, quotes, backslashes
and surrounding spaces. Multiline CSV files are not splittable, so large datasets need many files.
"""

import re
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from threadwarden import schemas
from threadwarden.execution import reliable_checkpoint
from threadwarden.sources import folders

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_FILE_PATTERN = r"[^._=][^=]*\.csv"

# Each table's partition column, which identifies the file a row came from.
PARTITION_COLUMNS = {
    "labeled_comments": "split_name",
    "abbreviation_examples": "split_name",
    "rewrite_rules": "dict_name",
    "word_lists": "list_name",
}


def write_csv_partitions(df: DataFrame, table: str, output_dir: str) -> None:
    """Write a table in :data:`PARTITION_COLUMNS` as CSV, partitioned by split or dictionary."""
    df.write.partitionBy(PARTITION_COLUMNS[table]).options(**_CSV_OPTIONS).csv(
        output_dir, lineSep="\n"
    )


def read_csv_partitions(spark: SparkSession, table: str, input_dir: str) -> DataFrame:
    """Read :func:`write_csv_partitions` output, or a directory of ``<partition>.csv`` files."""
    files = sorted(
        name
        for name in folders.list_names(spark, input_dir)
        if re.fullmatch(_CSV_FILE_PATTERN, name)
    )
    if files:
        paths = {name.removesuffix(".csv"): f"{input_dir}/{name}" for name in files}
        return read_named_csv_partitions(spark, table, paths)
    df = _create_csv_reader(spark, schemas.TABLES[table]).csv(input_dir, lineSep="\n")
    return df.fillna("", PARTITION_COLUMNS[table]).select(
        *_get_table_schema(table).names
    )


def read_named_csv_partitions(
    spark: SparkSession, table: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read and union one file or directory per partition, e.g. ``{"train": ..., "dev": ...}``.

    Files must contain the table's columns in order, excluding the partition column. They may also
    all omit the leading ID column, in which case IDs are generated that increase within each file.
    """
    partition_col = PARTITION_COLUMNS[table]
    table_schema = _get_table_schema(table)
    id_col = table_schema.names[0]
    has_ids = id_col in spark.read.csv(next(iter(paths.values())), header=True).columns
    missing_cols = {partition_col} if has_ids else {partition_col, id_col}
    file_schema = StructType(
        [field for field in table_schema if field.name not in missing_cols]
    )
    partition_dfs = (
        _create_csv_reader(spark, file_schema)
        .csv(path)
        .withColumn(partition_col, lit(name))
        for name, path in paths.items()
    )
    df = reduce(DataFrame.union, partition_dfs)
    if not has_ids:
        df = reliable_checkpoint(df.withColumn(id_col, monotonically_increasing_id()))
    return df.select(*table_schema.names)


def _get_table_schema(table: str) -> StructType:
    return StructType.fromDDL(schemas.TABLES[table])


def _create_csv_reader(
    spark: SparkSession, schema: StructType | str
) -> DataFrameReader:
    # Use a random nullValue so only unquoted empty fields are null and "" stays an empty string.
    return spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
