"""Persist checkpoints and epoch metrics to the model folder during training."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadwarden import schemas
from threadwarden.execution import create_local_df
from threadwarden.models.networks import Weights
from threadwarden.models.training import EpochMetrics
from threadwarden.sources import folders
from threadwarden.sources.batches import Batch, BatchTable
from threadwarden.sources.tables import add_tables, has_table, read_table, table_path


class CheckpointStore:
    """Manages checkpoints in a model folder and saves the best weights to the table ``weights_name``.

    The vocabulary is written first. Each epoch then appends its metrics to ``history`` and, if it is
    the best so far, checkpoints its weights under ``epochs``, so a crashed run leaves a loadable model.
    """

    def __init__(self, spark: SparkSession, folder: str, weights_name: str):
        self._spark = spark
        self._folder = folder
        self._weights_name = weights_name
        self._epochs = BatchTable(
            spark, f"{folder}/epochs", schemas.TABLES[weights_name]
        )

    def is_finished(self) -> bool:
        """Return whether the folder contains the weights of a completed run."""
        return has_table(self._spark, self._folder, self._weights_name)

    def begin(self, **tables: DataFrame) -> None:
        """Start a run by writing ``tables``. Move an incomplete run aside; raise if a run has completed."""
        if self.is_finished():
            raise FileExistsError(self._folder)
        if folders.exists(self._spark, self._epochs.path):
            table_paths = (
                table_path(self._folder, name) for name in (*tables, "history")
            )
            for path in (*table_paths, self._epochs.path):
                if folders.exists(self._spark, path):
                    folders.set_aside(self._spark, path)
        folders.make_folder(self._spark, self._epochs.path)
        add_tables(self._folder, **tables)

    def record(
        self,
        to_table: Callable[[SparkSession, Weights], DataFrame],
        metrics: EpochMetrics,
        weights: Weights,
    ) -> None:
        """Append an epoch's metrics to ``history``, checkpointing its weights if it is the best so far."""
        if metrics.saved:
            self._epochs.append(
                to_table(self._spark, weights).coalesce(1), Batch(metrics.epoch)
            )
        metrics_df = create_local_df(self._spark, [metrics], schemas.TABLES["history"])
        metrics_df.write.mode("append").parquet(table_path(self._folder, "history"))

    def finish(self) -> None:
        """Write the best checkpoint to the final weights table."""
        add_tables(self._folder, **{self._weights_name: self._epochs.read_latest()})

    def best_weights(self) -> DataFrame:
        """Return the final weights of a completed run, or the best checkpoint so far."""
        if self.is_finished():
            return read_table(self._spark, self._folder, self._weights_name)
        return self._epochs.read_latest()
