"""Read fetched comment pages from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part, xxhash64

from threadwarden import schemas
from threadwarden.sources.topics import stream_folder

PAGE_FORMATS = ("parquet", "json")


def read_comment_pages(
    spark: SparkSession, path: str, file_format: str = "parquet", stream: bool = False
) -> DataFrame:
    """Read the pages under ``path`` as a batch or streaming ``comment_pages`` DataFrame.

    Parquet files already use that table's schema. Each ``json`` file holds one raw response: its
    ``page_id`` is a hash of the file path, and its parent directory name identifies the video.
    """
    if file_format not in PAGE_FORMATS:
        raise ValueError(f"pages come as one of {PAGE_FORMATS}, not as {file_format}")
    is_json = file_format == "json"
    read_options = (
        {"format": "text", "wholetext": True} if is_json else {"format": "parquet"}
    )
    schema = "value string" if is_json else schemas.TABLES["comment_pages"]
    if stream:
        df = stream_folder(spark, path, schema, **read_options)
    else:
        df = spark.read.load(
            path, schema=schema, recursiveFileLookup=True, **read_options
        )
    if not is_json:
        return df
    return df.select(
        xxhash64("_metadata.file_path").alias("page_id"),
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("video_url"),
        lit(None).cast("string").alias("page_token"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )
