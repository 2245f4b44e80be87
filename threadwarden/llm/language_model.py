"""Text scoring with a hidden Markov language model trained on the corpus itself.

Texts are tokenised into ASCII-lowercased words followed by an end token. Hidden states emit
symbols. Each frequent word has its own symbol. All other words share the *rare* symbol and split
its probability in proportion to their exact training count plus one, with one extra pseudocount
for unseen words. This gives every word its own probability while keeping the broadcast vocabulary
bounded; rare word counts are looked up with a join. With one state, the model reduces to the
unigram baseline with add-one smoothing.

In each Baum-Welch iteration, tasks accumulate expected counts over all training tokens and Spark
sums them. Texts are encoded only once, and the symbol sequences are staged in shared storage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    when,
    zeroifnull,
)

from threadwarden.execution import WorkerCachedBroadcast, repartition_small_scan, staged
from threadwarden.llm import ragged
from threadwarden.llm.corpus import (
    BATCH_BYTES,
    Batches,
    split_batches,
    deduplicate_by_id,
    select_texts,
)
from threadwarden.llm.hmm import Hmm
from threadwarden.llm.words import split_words

_END, _RARE, _FIRST_WORD = 0, 1, 2
_ENCODED_SCHEMA = "doc_id long, learns boolean, symbols binary, log_counts double, unlisted array<string>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The ``n_listed`` most frequent words are broadcast with their counts, which also excludes them
    from the join. Baum-Welch splits sequences into chunks of ``piece_tokens`` to bound memory use
    without dropping tokens; scoring always uses the full sequence.
    """

    n_states: int = 8
    n_symbols: int = 1 << 15
    n_iterations: int = 4
    piece_tokens: int = 256
    n_listed: int = 1 << 18
    max_listed_bytes: int = 64
    seed: int = 0

    def __post_init__(self):
        if not _FIRST_WORD <= self.n_symbols <= 1 << 16:
            raise ValueError("n_symbols must be between 2 and 65536")


def score_documents(
    docs: DataFrame, learns: Column, config: LanguageModelConfig = LanguageModelConfig()
) -> DataFrame:
    """Train on documents matching the ``learns`` predicate, then score every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, the log10 probability of the whole text under the unigram baseline
    (``base_score``) and under the model (``score``), and the model's ``perplexity``.

    Null or empty texts contain only the end token. Documents with a null predicate are held out.
    If the training set is empty, every token is unknown and both scores are 0. Rows with null ids
    are dropped, and duplicate ids keep the maximum text. Other columns are ignored.
    """
    flagged = docs.select(
        "doc_id", "text", coalesce(learns, lit(False)).alias("learns")
    )
    texts = repartition_small_scan(deduplicate_by_id(select_texts(flagged, "learns")))
    counts = staged(count_tokens(texts.filter("learns")))
    vocabulary = _Vocabulary.of(counts, config)
    vocab_broadcast = WorkerCachedBroadcast(docs.sparkSession, vocabulary)
    encoded = staged(
        texts.mapInArrow(partial(_encode, vocab_broadcast), _ENCODED_SCHEMA)
    )
    vocab_broadcast.release()

    model = _baum_welch(encoded.filter("learns").select("symbols"), vocabulary, config)
    # P(word) = P(symbol) * (word count + 1) / smoothed symbol count.
    scaled_model = model._replace(
        emissions=model.emissions / vocabulary.symbol_mass[:, None]
    )
    likelihoods = encoded.drop("unlisted").mapInArrow(
        partial(_score, scaled_model),
        "doc_id long, learns boolean, log_counts double, n_tokens long, log_paths double",
    )
    log_counts = col("log_counts") + zeroifnull("log_unlisted")
    base_score = log_counts - col("n_tokens") * float(
        np.log10(vocabulary.symbol_mass.sum())
    )
    score = log_counts + col("log_paths")
    n_known = col("n_tokens") - zeroifnull("n_unknown")
    if not vocabulary.n_tokens:
        base_score = lit(0.0)
        score = lit(0.0)
        n_known = lit(0)
    return likelihoods.join(
        _aggregate_oov_counts(encoded, counts), "doc_id", "left"
    ).select(
        "doc_id",
        (~col("learns")).alias("held_out"),
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``word``, pre-aggregating within each task.

    The end token is represented by the empty string.
    """
    partial_counts = texts.select("text").mapInArrow(
        _count_batch_tokens, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class _Vocabulary:
    """Words in descending frequency order, with type counts and smoothed token counts per symbol."""

    words: pa.StringArray
    counts: np.ndarray
    n_tokens: int
    symbol_types: np.ndarray
    symbol_mass: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, config: LanguageModelConfig) -> "_Vocabulary":
        n_types, n_tokens, n_end_tokens = counts.agg(
            count("*"),
            zeroifnull(F.sum("n")),
            zeroifnull(F.sum(when(col("word") == "", col("n")))),
        ).first()
        top_words = (
            counts.filter(octet_length("word").between(1, config.max_listed_bytes))
            .filter("n > 2")
            .orderBy(desc("n"), "word")
            .limit(config.n_listed)
            .toArrow()
        )
        top_counts = top_words["n"].to_numpy()
        frequent_counts = top_counts[: config.n_symbols - _FIRST_WORD]
        n_rare_types = max(n_types - 1, 0) - len(frequent_counts)
        types = np.concatenate(([1, n_rare_types + 1], np.ones(len(frequent_counts))))
        tokens = np.concatenate(
            (
                [n_end_tokens, n_tokens - n_end_tokens - frequent_counts.sum()],
                frequent_counts,
            )
        )
        return cls(
            top_words["word"].combine_chunks(),
            top_counts,
            n_tokens,
            types,
            tokens + types,
        )


def _count_batch_tokens(batches: Batches) -> Batches:
    for chunk in split_batches(batches, BATCH_BYTES):
        words, _ = split_words(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])
        yield pa.record_batch({"word": [""], "n": [len(chunk)]})


def _encode(shared: WorkerCachedBroadcast, batches: Batches) -> Batches:
    vocabulary: _Vocabulary = shared.value
    vocab_size = len(vocabulary.words)
    n_symbols = len(vocabulary.symbol_mass)
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    log_end_count = np.log10(vocabulary.symbol_mass[_END])
    word_to_symbol = np.full(vocab_size + 1, _RARE, np.uint16)
    word_to_symbol[: n_symbols - _FIRST_WORD] = np.arange(_FIRST_WORD, n_symbols)
    for chunk in split_batches(batches, BATCH_BYTES):
        words, n_words = split_words(pc.ascii_lower(chunk["text"]))
        word_ids = pc.index_in(words, vocabulary.words).fill_null(vocab_size).to_numpy()
        is_oov = word_ids == vocab_size
        symbols = np.insert(word_to_symbol[word_ids], np.cumsum(n_words), _END)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "learns": chunk["learns"],
                "symbols": ragged.to_binary(symbols, n_words + 1),
                "log_counts": ragged.sums(log_counts[word_ids], n_words)
                + log_end_count,
                "unlisted": ragged.to_lists(
                    words.filter(is_oov), ragged.sums(is_oov, n_words)
                ),
            }
        )


def _baum_welch(
    sequences: DataFrame, vocabulary: _Vocabulary, config: LanguageModelConfig
) -> Hmm:
    n_states = config.n_states
    prior = vocabulary.symbol_types
    shape = (1 + n_states + len(prior), n_states)
    model = _aggregate_counts(
        sequences, partial(_initial_counts, shape), shape
    ).normalised(prior)
    # Add noise to break symmetry between states initialised from similar documents or from none.
    noise = np.random.default_rng(config.seed).uniform(0.8, 1.2, model.emissions.shape)
    model = Hmm(
        np.full(n_states, 1 / n_states),
        0.98 * np.eye(n_states) + 0.02 / n_states,
        model.emissions * noise / (model.emissions * noise).sum(axis=0),
    )
    for _ in range(config.n_iterations):
        model_float32 = Hmm(*(param.astype(np.float32) for param in model))
        e_step = partial(_expected_counts, model_float32, config.piece_tokens)
        model = _aggregate_counts(sequences, e_step, shape).normalised(prior)
    return model


def _aggregate_counts(
    sequences: DataFrame, count_fn: Callable[..., Hmm], shape: tuple[int, int]
) -> Hmm:
    """Sum counts over all sequences, first within each partition and then by model row."""
    state_cols = [f"state_{state}" for state in range(shape[1])]

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros(shape)
        for chunk in split_batches(batches, 1 << 20, "symbols"):
            totals += np.vstack(
                count_fn(*ragged.from_binary(chunk["symbols"], np.uint16))
            )
        nonzero_rows = np.flatnonzero(totals.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *totals[nonzero_rows].T.astype(np.float32)],
            ["row", *state_cols],
        )

    aggregated = (
        sequences.mapInArrow(
            aggregate_partition,
            ", ".join(["row long", *(f"{name} float" for name in state_cols)]),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    rows = np.zeros(shape)
    rows[aggregated["row"].to_numpy()] = np.column_stack(
        [aggregated[name] for name in state_cols]
    )
    return Hmm.from_rows(rows)


def _initial_counts(
    shape: tuple[int, int], symbols: np.ndarray, lengths: np.ndarray
) -> Hmm:
    """Initialise distinct states by assigning each document to one based on its most frequent word."""
    counts = Hmm.from_rows(np.zeros(shape))
    n_symbols, n_states = counts.emissions.shape
    pairs, pair_counts = np.unique(
        ragged.parent_indices(lengths) * n_symbols + symbols, return_counts=True
    )
    doc_indices, symbol_ids = np.divmod(pairs, n_symbols)
    rank_keys = (
        np.where(symbol_ids >= _FIRST_WORD, pair_counts, 0) * n_symbols + symbol_ids
    )
    states = (
        np.maximum.reduceat(rank_keys, ragged.find_runs(doc_indices)[0])
        % n_symbols
        % n_states
    )
    np.add.at(
        counts.emissions, (symbol_ids, states[doc_indices]), pair_counts.astype(float)
    )
    return counts


def _expected_counts(
    model: Hmm, piece: int, symbols: np.ndarray, lengths: np.ndarray
) -> Hmm:
    return model.expected_counts(symbols, ragged.split_lengths(lengths, piece)[1])


def _score(model: Hmm, batches: Batches) -> Batches:
    for chunk in split_batches(batches, BATCH_BYTES, "symbols"):
        symbols, lengths = ragged.from_binary(chunk["symbols"], np.uint16)
        yield (
            chunk.drop_columns(["symbols"])
            .append_column("n_tokens", pa.array(lengths))
            .append_column(
                "log_paths", pa.array(model.log10_likelihoods(symbols, lengths))
            )
        )


def _aggregate_oov_counts(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    return (
        encoded.select("doc_id", explode("unlisted").alias("word"))
        .join(counts, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum(log10(col("n") + 1)).alias("log_unlisted"),
            count_if(col("n").isNull()).alias("n_unknown"),
        )
    )
