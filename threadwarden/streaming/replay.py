"""Replay a recorded log through a streaming job to backfill its tables or test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position
from pyspark.sql.streaming import StreamingQuery

from threadwarden.operators.ordering import time_slice_predicates
from threadwarden.sources import folders
from threadwarden.sources.topics import stream_folder
from threadwarden.streaming.running import Progress, await_all

# A callable that starts a job's queries on a streaming DataFrame.
Job = Callable[[DataFrame, Progress], Sequence[StreamingQuery]]


def replay(
    log_df: DataFrame, time_col: str, job: Job, work_dir: str, n_slices: int = 2
) -> None:
    """Replay the full log through ``job`` in ``n_slices`` time slices, split on ``time_col``.

    The job stops after each slice and resumes from its checkpoint in ``work_dir``, a new directory.
    """
    spark = log_df.sparkSession
    staging_dir = f"{work_dir}/waiting"
    input_dir = f"{work_dir}/inbox"
    slice_number = array_position(
        array(*time_slice_predicates(log_df, time_col, n_slices)), True
    )
    log_df.withColumn("portion", slice_number).write.partitionBy("portion").parquet(
        staging_dir
    )
    stream_df = stream_folder(spark, input_dir, log_df.schema)
    for partition in (f"portion={number}" for number in range(1, n_slices + 1)):
        if folders.exists(spark, f"{staging_dir}/{partition}"):
            folders.rename(
                spark, f"{staging_dir}/{partition}", f"{input_dir}/{partition}"
            )
            await_all(job(stream_df, Progress(f"{work_dir}/checkpoint", drain=True)))
