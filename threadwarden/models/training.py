"""Data-parallel network training across executors.

Training batches are assigned to shards round-robin. In each round, every shard starts from the same
weights and takes a bounded number of Adam steps; Spark then averages the results (iterative
parameter mixing, McDonald, Hall and Mann, 2010). An epoch runs enough rounds to cover all batches.

Shard and round assignments depend only on the seed and row ids, and results are summed in a fixed
order, so neither cluster size nor task retries affect the model. Examples are never reshuffled
across partitions after sharding, and the driver collects only one copy of the weights per round.

Each round runs at most one task per core. A task trains its shards sequentially and pre-aggregates
their results, so the task count and shuffle size do not grow with the number of shards.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, expr, floor

from threadwarden.execution import reliable_checkpoint, run_concurrently
from threadwarden.functions.arrays import argmax
from threadwarden.functions.labels import N_LABELS, cross_entropy
from threadwarden.models.inference import Predictor, check_model_size, iter_minibatches
from threadwarden.models.networks import (
    Gradients,
    Network,
    SomeRows,
    Weights,
    sequence_lengths,
    put_rows,
    softmax,
)
from threadwarden.operators import metrics
from threadwarden.operators.batching import BATCH_SIZE, EPOCHS, SEED, assign_batches
from threadwarden.operators.corpus import DEV, TRAIN, filter_splits
from threadwarden.sources.folders import new_scratch_path

# Smaller shards would take too few optimizer steps per epoch to learn.
_MIN_BATCHES_PER_SHARD = 16
_AVERAGED_PER_KEY = 8192
_BLOCKS = "block bigint, shard bigint, n_shards bigint, numbers binary"
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each shard runs up to ``batches_per_round`` between averages."""

    learning_rate: float
    epsilon: float = 1e-8
    batch_size: int = BATCH_SIZE
    epochs: int = EPOCHS
    batches_per_round: int = 64
    max_shards: int = 256
    seed: int = SEED


class EpochMetrics(NamedTuple):
    """One row of the training history. ``dev_report`` holds the per-class metrics."""

    epoch: int
    train_loss: float
    train_accuracy: float
    dev_loss: float | None
    dev_accuracy: float | None
    dev_macro_f1: float | None
    dev_report: list[Row]
    saved: bool


class _PartialSum(NamedTuple):
    """The summed results of ``n_shards`` consecutive shards, starting at ``shard``."""

    shard: int
    n_shards: int
    numbers: np.ndarray


def train(
    examples: DataFrame,
    network: Network,
    schedule: TrainingConfig,
    on_epoch_end: Callable[[EpochMetrics, Weights], None],
    labels: Sequence[int] = range(N_LABELS),
) -> None:
    """Train with cross-entropy loss, passing each epoch's metrics and weights to ``on_epoch_end``.

    ``examples`` has ``row_id``, ``split_name``, the network's ``features``, and ``label_id``, an
    index into ``labels``. ``saved`` flags the first epoch and each one that improves on the best
    dev macro-F1, so the last flagged epoch is the best. Without dev rows, every epoch is flagged.
    """
    spark = examples.sparkSession
    rounds, dev = _prepare_shards(examples, schedule)
    weights = network.initial_weights(np.random.default_rng(schedule.seed))
    check_model_size(sum(weight.size for weight in weights.values()))
    evaluate, best_f1 = _make_evaluator(dev, network, labels), -1.0

    def record_epoch(
        epoch: int, weights: Weights, epoch_stats: np.ndarray, eval_future: Future
    ) -> None:
        nonlocal best_f1
        dev_metrics, train_metrics = (
            eval_future.result(),
            (epoch_stats[:2] / epoch_stats[2]).tolist(),
        )
        f1 = (
            epoch
            if dev_metrics.loss is None
            else round(dev_metrics.macro_f1, metrics.F1_DECIMALS)
        )
        on_epoch_end(
            EpochMetrics(epoch, *train_metrics, *dev_metrics, saved=f1 > best_f1),
            weights,
        )
        best_f1 = max(best_f1, f1)

    # Training, evaluation and recording are pipelined, with up to three epochs in flight.
    in_session, pending = inheritable_thread_target(spark), deque()
    with ThreadPoolExecutor(1) as eval_pool, ThreadPoolExecutor(1) as record_pool:
        for epoch in range(1, schedule.epochs + 1):
            epoch_stats = np.zeros(3)
            for round_no, shards in enumerate(rounds):
                descend = partial(
                    _train_local_round, network, schedule, epoch, round_no
                )
                weights, round_stats = _run_round(shards, weights, descend)
                epoch_stats += round_stats
            eval_future = eval_pool.submit(in_session(evaluate), weights)
            pending.append(
                record_pool.submit(
                    in_session(record_epoch), epoch, weights, epoch_stats, eval_future
                )
            )
            if len(pending) > 2:
                pending.popleft().result()
        for future in pending:
            future.result()


def _prepare_shards(
    examples: DataFrame, schedule: TrainingConfig
) -> tuple[list[DataFrame], DataFrame]:
    """Checkpoint the features and return each round's serialised shards, plus the dev split."""
    spark = examples.sparkSession
    features_df = reliable_checkpoint(
        filter_splits(examples, TRAIN, DEV).select(
            "row_id", "split_name", "features", "label_id"
        )
    )
    n_batches = math.ceil(
        filter_splits(features_df, TRAIN).count() / schedule.batch_size
    )
    if not n_batches:
        raise ValueError("the train split has no usable rows")
    n_shards = min(math.ceil(n_batches / _MIN_BATCHES_PER_SHARD), schedule.max_shards)
    n_rounds = math.ceil(n_batches / (n_shards * schedule.batches_per_round))
    n_tasks = min(n_shards, spark.sparkContext.defaultParallelism)

    def build_rounds() -> list[DataFrame]:
        train_df = filter_splits(features_df, TRAIN)
        batched_df = assign_batches(
            train_df, "row_id", 1, schedule.batch_size, schedule.seed
        )
        batched_df = batched_df.withColumns(
            {
                "shard": (col("batch_no") % n_shards).cast("int"),
                "round_no": floor(col("batch_no") / n_shards) % n_rounds,
            }
        )
        if n_rounds > 1:
            path = new_scratch_path(spark, "rounds")
            batched_df.write.partitionBy("round_no").parquet(path)
            batched_df = spark.read.schema(batched_df.schema).parquet(path)
        return [
            reliable_checkpoint(
                batched_df.filter(col("round_no") == round_no)
                .repartitionById(
                    n_tasks, expr(f"int(shard * {n_tasks} div {n_shards})")
                )
                .sortWithinPartitions("shard", "row_id")
                .select("shard", "features", "label_id")
                .mapInArrow(_serialise_shards, "shard int, examples binary")
            )
            for round_no in range(n_rounds)
        ]

    dev = filter_splits(features_df, DEV).select("features", "label_id")
    return run_concurrently(spark, build_rounds, lambda: reliable_checkpoint(dev))


def _serialise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise shard-sorted examples to Arrow IPC to avoid converting them every epoch."""
    for batch in batches:
        runs = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for _, offset, n_rows in zip(*runs):
            examples = batch.slice(offset, n_rows)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(examples)
            yield pa.record_batch(
                {
                    "shard": examples["shard"][:1],
                    "examples": [sink.getvalue().to_pybytes()],
                }
            )


def _deserialise_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_no, examples)`` for each shard."""
    chunks = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["examples"])
    )
    for shard_no, shard_chunks in groupby(chunks, itemgetter(0)):
        readers = (
            pa.ipc.open_stream(payload.as_buffer()) for _, payload in shard_chunks
        )
        yield shard_no, pa.concat_batches(
            [reader.read_next_batch() for reader in readers]
        )


def _run_round(
    shards: DataFrame, weights: Weights, descend: Callable
) -> tuple[Weights, np.ndarray]:
    """Run one round and return the averaged weights and ``[total loss, n correct, n rows]``."""
    broadcast_weights = shards.sparkSession.sparkContext.broadcast(weights)
    blocks = (
        shards.mapInArrow(partial(_train_shards, descend, broadcast_weights), _BLOCKS)
        .groupBy("block")
        .applyInArrow(_sum_in_order, "block bigint, numbers binary")
        .toArrow()
    )
    broadcast_weights.destroy()
    flat_sums = np.frombuffer(b"".join(blocks.sort_by("block")["numbers"].to_pylist()))
    *weight_sums, stats = np.split(
        flat_sums, np.cumsum([weight.size for weight in weights.values()])
    )
    means = (weight_sum / stats[-1] for weight_sum in weight_sums)
    return {
        name: mean.reshape(weights[name].shape) for name, mean in zip(weights, means)
    }, stats


def _train_shards(
    descend: Callable, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train a partition's shards for one round and yield their partial sums, split into blocks."""
    results = (
        _PartialSum(idx, 1, descend(start.value, idx, shard))
        for idx, shard in _deserialise_shards(batches)
    )
    for shard_no, n_shards, flat_sums in _tree_reduce(results):
        blocks = np.array_split(
            flat_sums, math.ceil(len(flat_sums) / _AVERAGED_PER_KEY)
        )
        yield pa.record_batch(
            {
                "block": range(len(blocks)),
                "shard": [shard_no] * len(blocks),
                "n_shards": [n_shards] * len(blocks),
                "numbers": [block.tobytes() for block in blocks],
            }
        )


def _tree_reduce(partial_sums: Iterable[_PartialSum]) -> list[_PartialSum]:
    """Merge sorted partial sums in a fixed binary tree: shards 0 and 1, 2 and 3, then both, etc.

    Any contiguous range of shards can be pre-aggregated and the total stays bitwise identical.
    """
    stack = []
    for part in partial_sums:
        while stack and stack[-1][:2] == (part.shard ^ part.n_shards, part.n_shards):
            left = stack.pop()
            part = _PartialSum(
                left.shard, 2 * left.n_shards, left.numbers + part.numbers
            )
        stack.append(part)
    return stack


def _sum_in_order(block: pa.Table) -> pa.Table:
    rows = block.sort_by("shard").to_pylist()
    partial_sums = (
        _PartialSum(row["shard"], row["n_shards"], np.frombuffer(row["numbers"]))
        for row in rows
    )
    total = sum(part.numbers for part in _tree_reduce(partial_sums))
    return pa.table({"block": block["block"][:1], "numbers": [total.tobytes()]})


def _train_local_round(
    network: Network,
    schedule: TrainingConfig,
    epoch: int,
    round_no: int,
    start: Weights,
    shard_no: int,
    shard: pa.RecordBatch,
) -> np.ndarray:
    """Train a shard for one round. Return flat weights scaled by row count, with stats appended."""
    features = shard["features"]
    labels = shard["label_id"].to_numpy()
    rng = np.random.default_rng([schedule.seed, epoch, round_no, shard_no])
    # Decay the learning rate over an epoch's rounds so that long epochs end near a minimum.
    learning_rate = schedule.learning_rate / math.sqrt(round_no + 1)
    optimizer = _Adam(start, learning_rate, schedule.epsilon)
    minibatches = list(
        iter_minibatches(sequence_lengths(features), schedule.batch_size, rng)
    )
    rng.shuffle(minibatches)
    stats = np.zeros(3)
    for indices in minibatches:
        logits, backward = network.forward(
            optimizer.weights, features.take(indices), rng
        )
        probs = softmax(logits)
        one_hot = labels[indices, None] == np.arange(logits.shape[1])
        optimizer.step(backward((probs - one_hot) / schedule.batch_size))
        losses = -np.log(np.maximum(probs[one_hot], np.finfo(float).tiny))
        stats += (
            losses.sum(),
            (logits.argmax(axis=1) == labels[indices]).sum(),
            len(indices),
        )
    return np.concatenate(
        [*(w.ravel() * len(shard) for w in optimizer.weights.values()), stats]
    )


class _Adam:
    """Adam (Kingma and Ba, 2015) on a private copy of the weights.

    Embedding updates are sparse: a step updates only the rows that have a gradient in the batch.
    """

    def __init__(self, weights: Weights, learning_rate: float, epsilon: float):
        self.weights = {name: weight.copy() for name, weight in weights.items()}
        self._moments = {
            name: np.zeros((2, *weight.shape)) for name, weight in weights.items()
        }
        self._rate, self._epsilon = learning_rate, epsilon
        self._n_steps = 0

    def step(self, gradients: Gradients) -> None:
        self._n_steps += 1
        for name, (exp_avg, exp_avg_sq) in self._moments.items():
            state, gradient = (self.weights[name], exp_avg, exp_avg_sq), gradients[name]
            if isinstance(gradient, SomeRows):
                state_rows = [matrix.take(gradient.ids, axis=0) for matrix in state]
                self._move(*state_rows, gradient.values)
                for matrix, rows in zip(state, state_rows):
                    put_rows(matrix, gradient.ids, rows)
            else:
                self._move(*state, gradient)

    def _move(
        self,
        weight: np.ndarray,
        exp_avg: np.ndarray,
        exp_avg_sq: np.ndarray,
        gradient: np.ndarray,
    ) -> None:
        exp_avg *= _MOMENTUM
        exp_avg += (1 - _MOMENTUM) * gradient
        exp_avg_sq *= _SCALE_MEMORY
        exp_avg_sq += (1 - _SCALE_MEMORY) * gradient**2
        bias_correction = math.sqrt(1 - _SCALE_MEMORY**self._n_steps)
        step_size = self._rate * bias_correction / (1 - _MOMENTUM**self._n_steps)
        weight -= (
            step_size
            * exp_avg
            / (np.sqrt(exp_avg_sq) + self._epsilon * bias_correction)
        )


def _make_evaluator(
    dev: DataFrame, network: Network, labels: Sequence[int]
) -> Callable[[Weights], Row]:
    """Return a function mapping weights to dev loss, accuracy, macro-F1 and a per-class report."""
    predicted = argmax(col("logits"))
    metric_exprs = (
        avg(cross_entropy(col("logits"), col("label_id"))).alias("loss"),
        metrics.accuracy().alias("accuracy"),
        metrics.macro_f1().alias("macro_f1"),
        metrics.class_scores(labels).alias("report"),
    )

    def evaluate(weights: Weights) -> Row:
        scored_df = Predictor(dev.sparkSession, network, weights).with_logits(
            dev, "features"
        )
        return scored_df.withColumn("predicted", predicted).agg(*metric_exprs).first()

    return evaluate
