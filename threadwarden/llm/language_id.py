"""Language identification using a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled text. At inference it classifies every byte
of a document in fixed-size windows, then mean-pools the per-byte probabilities. Inference requires
no shuffle, and the weights are only a few kilobytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from threadwarden.execution import collect_bounded, repartition_small_scan
from threadwarden.functions.arrays import bucketed_map_literal, value_in
from threadwarden.llm import ragged
from threadwarden.llm.corpus import (
    BATCH_BYTES,
    Batches,
    split_batches,
    select_texts,
    exclude_documents,
)
from threadwarden.llm.gru import PADDING, BiGru

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits, network size and training hyperparameters.

    One excerpt of ``excerpt_chars`` characters is sampled from each of up to ``docs_per_language``
    distinct texts per language. Exceeding :data:`MAX_LANGUAGES` raises an error. Eight hidden units
    per direction are enough for a few languages; increase ``n_units`` to support more.
    """

    docs_per_language: int = 900
    excerpt_chars: int = 512
    n_units: int = 8
    window_bytes: int = 64
    n_steps: int = 250
    batch_size: int = 96
    learning_rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    network: BiGru
    window_bytes: int

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, weighting all languages equally.

        Rows with a null language or no letters are ignored. If no rows remain, the model labels
        every text as undetermined. Training is deterministic regardless of partitioning.
        """
        sample = sorted(_sample_excerpts(labelled_df, config).collect())
        languages, n_excerpts = np.unique(
            [language for language, _ in sample], return_counts=True
        )
        rng = np.random.default_rng(config.seed)
        network = BiGru.random(config.n_units, max(len(languages), 1), rng)
        if sample:
            excerpts = pa.array([excerpt for _, excerpt in sample])
            _train_with_adam(
                network, _minibatches(excerpts, n_excerpts, config, rng), config
            )
        return cls(tuple(languages.tolist()), network, config.window_bytes)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and per-language ``probabilities`` for each row.

        Texts that are null or have no letters get ``und``, score 0 and null probabilities. Ties are
        broken by language sort order. Each row is classified independently using only ``text``,
        including rows with null or duplicate ids.
        """
        is_identifiable = col("text").rlike(_LETTER) & lit(bool(self.languages))
        pooled = (
            repartition_small_scan(select_texts(docs))
            .withColumn("known", is_identifiable)
            .mapInArrow(self._pool, "doc_id long, known boolean, pooled array<double>")
        )
        languages = lit(list(self.languages)).cast("array<string>")
        max_prob = array_max("pooled")
        language = get(languages, array_position("pooled", max_prob).cast("int") - 1)
        return pooled.select(
            "doc_id",
            when(pooled.known, language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(pooled.known, least(max_prob, lit(1.0))).otherwise(0.0).alias("score"),
            when(pooled.known, map_from_arrays(languages, "pooled")).alias(
                "probabilities"
            ),
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter out documents that are undetermined or score below ``min_score``.

        Rows with the same id, including a null id, are kept or dropped as a group.
        """
        is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
        return exclude_documents(docs, self.identify(docs).filter(is_rejected))

    def _pool(self, batches: Batches) -> Batches:
        n_labels = len(self.network.bias)
        for chunk in split_batches(batches, BATCH_BYTES):
            data, n_bytes = ragged.from_binary(chunk["text"])
            n_windows, window_lengths = ragged.split_lengths(n_bytes, self.window_bytes)
            windows = _pad_windows(data, window_lengths, self.window_bytes)
            prob_sums = np.empty((len(windows), n_labels))
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
                batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
                prob_sums[batch_slice] = (
                    self.network.label(windows[batch_slice]).sum(axis=0).T
                )
            mean_probs = (
                ragged.sums(prob_sums, n_windows) / np.maximum(n_bytes, 1)[:, None]
            )
            pooled = ragged.to_lists(mean_probs.ravel(), np.full(len(chunk), n_labels))
            yield chunk.select(["doc_id", "known"]).append_column("pooled", pooled)


def _sample_excerpts(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample excerpts from each language's first distinct texts, ordered by hash.

    Texts are counted per language first, so tasks can pre-filter to about twice the sample size.
    """
    text_hash = shiftrightunsigned(xxhash64("text", lit(config.seed)), 1)
    n_start_positions = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    start = (text_hash % n_start_positions + 1).cast("int")
    candidates = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string").alias("lang"),
        text_hash.alias("draw"),
        substring("text", start, config.excerpt_chars).alias("excerpt"),
    )
    language_counts = candidates.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n")
    )
    hash_thresholds = {
        row["lang"]: 2 * config.docs_per_language / row["n"] * 2.0**63
        for row in collect_bounded(language_counts, MAX_LANGUAGES, "languages")
    }
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.filter(
            col("draw")
            <= value_in(bucketed_map_literal(hash_thresholds, "double"), col("lang"))
        )
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= config.docs_per_language)
        .select("lang", "excerpt")
    )


def _minibatches(
    excerpts: pa.Array,
    n_excerpts: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield minibatches of random windows and their labels from excerpts sorted by language.

    About a quarter of the windows are shortened to mimic the final, partial window of a text.
    """
    data, n_bytes = ragged.from_binary(excerpts)
    byte_offsets = ragged.lengths_to_offsets(n_bytes)
    excerpt_offsets = ragged.lengths_to_offsets(n_excerpts)
    width = config.window_bytes
    for _ in range(config.n_steps):
        labels = rng.integers(len(n_excerpts), size=config.batch_size)
        excerpt_indices = excerpt_offsets[labels] + rng.integers(n_excerpts[labels])
        lengths = rng.integers(1, 4 * width, len(labels)).clip(
            max=n_bytes[excerpt_indices].clip(max=width)
        )
        starts = byte_offsets[excerpt_indices] + rng.integers(
            n_bytes[excerpt_indices] - lengths + 1
        )
        yield _pad_windows(
            data[ragged.concat_ranges(starts, lengths)], lengths, width
        ), labels


def _train_with_adam(
    network: BiGru, minibatches: Iterator[tuple], config: TrainingConfig
) -> None:
    """Train in place using Adam with gradient clipping and linear learning rate decay."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (windows, labels) in enumerate(minibatches, start=1):
        gradients = network.gradient(windows, labels)
        clip_divisor = max(
            1.0, float(np.sqrt(sum(np.square(grad).sum() for grad in gradients)))
        )
        step_size = config.learning_rate * (1 - (step - 1) / config.n_steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * (np.square(grad / clip_divisor) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)


def _pad_windows(data: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    windows = np.full((len(lengths), width), PADDING, np.uint8)
    windows[np.arange(width) < lengths[:, None]] = data
    return windows
