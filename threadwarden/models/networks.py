"""The arithmetic that a task does on one minibatch of texts.

A network maps named weights and an Arrow list array, one list per text, to logits. It also returns
the function that turns the gradient of those logits into a gradient per weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from threadwarden.functions.labels import N_LABELS
from threadwarden.functions.sequences import PAD_ID, TRAINING_LENGTH

CONV_WIDTHS = (1, 2, 3, 5)
FILTERS_PER_WIDTH = 32
DROPOUT = 0.1

_LENGTH_BUCKETS_PER_DOUBLING = 4
_WINDOWS_PER_GROUP = 384
_SPAN_STEP = 5


class SomeRows(NamedTuple):
    """The gradient of a matrix with a row per token: that of the tokens that occur, 0 elsewhere."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, ids: np.ndarray, rows: np.ndarray) -> "SomeRows":
        """Add up the rows of each id."""
        distinct, groups = np.unique(ids, return_inverse=True)
        return cls(distinct, sum_by_group(groups, rows, len(distinct)))


Weights = dict[str, np.ndarray]
Gradients = dict[str, np.ndarray | SomeRows]
Forward = tuple[np.ndarray, Callable[[np.ndarray], Gradients]]


class Network(Protocol):
    """The shape of a model, without its weights."""

    def initial_weights(self, chance: np.random.Generator) -> Weights:
        """The weights from which training starts."""

    def forward(
        self,
        weights: Weights,
        texts: pa.ListArray,
        chance: np.random.Generator | None = None,
    ) -> Forward:
        """Score the texts. ``chance`` is given while training, and switches dropout on."""


def sequence_lengths(texts: pa.ListArray) -> np.ndarray:
    """The number of elements per text, 0 for a null."""
    return texts.value_lengths().fill_null(0).to_numpy()


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def sum_by_group(groups: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    """For each group number, the sum of its rows."""
    return np.stack(
        [np.bincount(groups, column, n_groups) for column in rows.T], axis=1
    )


def put_rows(matrix: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """``matrix[places] = rows``, several times faster because each row is copied as one item."""
    item = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(item)[:, 0][places] = np.ascontiguousarray(rows, matrix.dtype).view(
        item
    )[:, 0]


@dataclass(frozen=True)
class BagOfWords:
    """A linear model of which word ids a text holds."""

    n_ids: int
    n_classes: int = N_LABELS

    def initial_weights(self, chance: np.random.Generator) -> Weights:
        return {
            "words": np.zeros((self.n_ids, self.n_classes)),
            "bias": np.zeros(self.n_classes),
        }

    def forward(
        self,
        weights: Weights,
        texts: pa.ListArray,
        chance: np.random.Generator | None = None,
    ) -> Forward:
        ids = texts.flatten().to_numpy()
        owners = np.repeat(np.arange(len(texts)), sequence_lengths(texts))
        logits = (
            sum_by_group(owners, weights["words"].take(ids, axis=0), len(texts))
            + weights["bias"]
        )

        def backward(d: np.ndarray) -> Gradients:
            return {
                "words": SomeRows.summed(ids, d.take(owners, axis=0)),
                "bias": d.sum(0),
            }

        return logits, backward


@dataclass(frozen=True)
class ConvHead:
    """A convolutional classifier of texts that are given as lists of vectors.

    Each vector is mapped linearly. A filter's feature is its largest response to any window, or 0,
    and a linear layer turns the features into logits. Texts are padded on the left with zero
    vectors, to ``length`` if one is set. A layer's last row holds its biases.
    """

    dimensions: int
    widths: tuple[int, ...] = CONV_WIDTHS
    length: int | None = None
    n_classes: int = N_LABELS

    def initial_weights(self, chance: np.random.Generator) -> Weights:
        size = self.dimensions
        n_filters = FILTERS_PER_WIDTH
        return {
            "input": _init_layer(chance, size, size),
            **{
                f"conv{w}": _init_layer(chance, w * size, n_filters)
                for w in self.widths
            },
            "output": _init_layer(chance, len(self.widths) * n_filters, self.n_classes),
        }

    def forward(
        self,
        weights: Weights,
        texts: pa.ListArray,
        chance: np.random.Generator | None = None,
    ) -> Forward:
        vectors = texts.flatten().flatten().to_numpy().reshape(-1, self.dimensions)
        return self.read(weights, vectors, sequence_lengths(texts), chance, frozen=True)

    def read(
        self,
        weights: Weights,
        vectors: np.ndarray,
        lengths: np.ndarray,
        chance: np.random.Generator | None,
        frozen: bool = False,
    ) -> Forward:
        """Score texts whose ``vectors`` lie end to end. Unless ``frozen``, they get a gradient."""
        size, gap = self.dimensions, max(self.widths)
        places = np.arange(len(vectors)) + np.repeat(
            gap * np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.zeros((len(vectors) + gap * len(lengths), size))
        put_rows(padded, places, vectors)
        # The input layer is linear, so it is applied to the filters instead of to every vector.
        filters = [
            _fuse_layers(weights["input"], weights[f"conv{w}"]) for w in self.widths
        ]
        peaks, peak_ends = self._peaks(
            filters, padded, np.cumsum(lengths + gap) - 1, lengths
        )
        gates = peaks > 0
        if chance is not None:
            gates = (gates & (chance.random(peaks.shape) >= DROPOUT)) * (
                1 / (1 - DROPOUT)
            )
        features = peaks * gates

        def backward(d_logits: np.ndarray) -> Gradients:
            found = {"input": 0.0}
            d_padded = None if frozen else np.zeros_like(padded)
            found["output"], d_peaks = _linear_backward(
                weights["output"], features, d_logits
            )
            d_peaks *= gates
            for width, layer, own in zip(self.widths, filters, _output_slices(filters)):
                name = f"conv{width}"
                ends, d_responses = _max_pool_backward(
                    peak_ends[:, own], d_peaks[:, own], len(padded)
                )
                d_filters = _gather_windows(padded, ends, width).T @ d_responses
                d_input, found[name] = _fused_layer_gradients(
                    weights["input"], weights[name], d_filters, d_peaks[:, own].sum(0)
                )
                found["input"] += d_input
                if not frozen:
                    for back, part in enumerate(
                        layer[:-1].reshape(width, size, -1)[::-1]
                    ):
                        d_seen = d_responses @ part.T
                        d_seen += d_padded.take(ends - back, axis=0)
                        put_rows(d_padded, ends - back, d_seen)
            return (
                found if frozen else {**found, "vectors": d_padded.take(places, axis=0)}
            )

        return _linear_forward(weights["output"], features), backward

    def _peaks(
        self,
        filters: list[np.ndarray],
        padded: np.ndarray,
        lasts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Per text and filter: the largest response, and the end of the first window with it."""
        columns = _output_slices(filters)
        peaks = np.empty((len(lengths), columns[-1].stop))
        peak_ends = np.empty(peaks.shape, np.intp)
        for texts in _bucket_by_length(lengths):
            # Windows of nothing but padding are all alike, so one of them stands for the rest.
            longest = int(lengths[texts].max())
            back = np.arange(longest, -1, -1)[:, None]
            ends = lasts[texts] - np.minimum(back, lengths[texts])
            seen = _gather_windows(padded, ends.ravel(), max(self.widths))
            responses = np.empty((*ends.shape, peaks.shape[1]))
            for width, layer, own in zip(self.widths, filters, columns):
                part = responses.reshape(len(seen), -1)[:, own]
                np.matmul(seen[:, -width * self.dimensions :], layer[:-1], out=part)
                if self.length and longest + width > self.length:
                    responses[: longest + width - self.length, :, own] = -np.inf
            peaks[texts] = highest = responses.max(axis=0)
            steps = back[:, :, None].astype(np.min_scalar_type(longest))
            furthest = ((responses == highest).view(np.uint8) * steps).max(axis=0)
            peak_ends[texts] = lasts[texts, None] - np.minimum(
                furthest, lengths[texts, None]
            )
        peaks += np.concatenate([layer[-1] for layer in filters])
        return peaks, peak_ends


@dataclass(frozen=True)
class EncoderWithHead:
    """Subword vectors that attend to their neighbours, read by a :class:`ConvHead`.

    A text is given as any number of frames of ``frame`` ids, end to end. Attention stays within a
    frame and the head reads them all, so the cost is linear in the text.
    """

    n_ids: int
    dimensions: int
    n_classes: int = N_LABELS
    frame: int = TRAINING_LENGTH

    def initial_weights(self, chance: np.random.Generator) -> Weights:
        size = self.dimensions
        return {
            "subwords": chance.normal(0, 0.02, (self.n_ids, size)),
            "positions": chance.normal(0, 0.02, (self.frame, size)),
            "attention": _init_layer(chance, size, 3 * size),
            **ConvHead(size, n_classes=self.n_classes).initial_weights(chance),
        }

    def forward(
        self,
        weights: Weights,
        texts: pa.ListArray,
        chance: np.random.Generator | None = None,
    ) -> Forward:
        ids = texts.flatten().to_numpy().reshape(-1, self.frame)
        # Attention leaves out the padding that ends a frame, and the head needs just a few zeros.
        n_used = self.frame - (ids[:, ::-1] != PAD_ID).argmax(axis=1)
        spans = np.minimum(n_used + -n_used % _SPAN_STEP, self.frame)
        n_read = np.clip(n_used + max(CONV_WIDTHS) - 1, spans, self.frame)
        starts = np.concatenate([[0], np.cumsum(n_read)])
        by_span = np.argsort(spans, kind="stable")
        ranks, positions = np.nonzero(np.arange(self.frame) < spans[by_span, None])
        subwords = ids[by_span[ranks], positions]
        places = starts[by_span[ranks]] + positions

        alone = weights["subwords"].take(subwords, axis=0)
        alone += weights["positions"].take(positions, axis=0)
        frames = _Frames(spans)
        in_context, attention_backward = _self_attention(
            weights["attention"], alone, subwords == PAD_ID, frames
        )
        vectors = np.zeros((starts[-1], self.dimensions))
        put_rows(vectors, places, in_context)
        lengths = np.diff(
            starts[np.cumsum(sequence_lengths(texts)) // self.frame], prepend=0
        )
        logits, head_backward = ConvHead(self.dimensions).read(
            weights, vectors, lengths, chance
        )

        def backward(d_logits: np.ndarray) -> Gradients:
            found = head_backward(d_logits)
            found["attention"], d_alone = attention_backward(
                found["vectors"].take(places, axis=0)
            )
            found["positions"] = np.zeros_like(weights["positions"])
            for (block,) in frames.blocks(d_alone):
                found["positions"][: block.shape[1]] += block.sum(0)
            return {**found, "subwords": SomeRows.summed(subwords, d_alone)}

        return logits, backward


class _Frames:
    """Frames that lie end to end, ordered by their ``spans``."""

    def __init__(self, spans: np.ndarray):
        self._shapes = [
            (n, span) for span, n in enumerate(np.bincount(spans).tolist()) if n
        ]

    def blocks(self, *arrays: np.ndarray) -> Iterator[list[np.ndarray]]:
        """For each span, views of the arrays by frame and position."""
        stop = 0
        for n, span in self._shapes:
            start, stop = stop, stop + n * span
            yield [
                array[start:stop].reshape(n, span, *array.shape[1:]) for array in arrays
            ]


def _self_attention(
    layer: np.ndarray, alone: np.ndarray, is_padding: np.ndarray, frames: _Frames
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """Each vector plus the values it attends to, and the way back to ``layer`` and ``alone``.

    The layer holds the maps to queries, keys and values side by side. That of the keys is applied
    to the queries instead, and its biases, which shift all scores of a query alike, drop out.
    """
    to_queries, to_keys, to_values = np.hsplit(layer, 3)
    scale = alone.shape[1] ** -0.5
    to_probes = to_queries @ to_keys[:-1].T * scale
    probes = _linear_forward(to_probes, alone)
    mixed = np.empty_like(alone)
    all_shares = []
    for keys, asking, unused, own_mixed in frames.blocks(
        alone, probes, is_padding, mixed
    ):
        # With the keys on the first axis, the softmax runs over long contiguous rows.
        shares = np.empty((keys.shape[1], *unused.shape))
        np.matmul(keys, asking.mT, out=shares.swapaxes(0, 1))
        shares[unused.T] = -np.inf
        shares -= shares.max(0)
        np.exp(shares, out=shares)
        shares *= 1 / shares.sum(0)
        np.matmul(shares.swapaxes(0, 1).mT, keys, out=own_mixed)
        all_shares.append(shares)
    in_context = _linear_forward(to_values, mixed)
    in_context += alone
    in_context[is_padding] = 0

    def backward(d_alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_alone[is_padding] = 0
        d_to_values, d_mixed = _linear_backward(to_values, mixed, d_alone)
        d_probes = np.empty_like(probes)
        blocks = frames.blocks(alone, probes, d_alone, d_probes, d_mixed)
        for shares, (keys, asking, d_keys, d_asking, d_own_mixed) in zip(
            all_shares, blocks
        ):
            d_scores = np.empty_like(shares)
            np.matmul(keys, d_own_mixed.mT, out=d_scores.swapaxes(0, 1))
            d_scores -= (shares * d_scores).sum(0)
            d_scores *= shares
            np.matmul(d_scores.swapaxes(0, 1).mT, keys, out=d_asking)
            d_keys += d_scores.swapaxes(0, 1) @ asking
            d_keys += shares.swapaxes(0, 1) @ d_own_mixed
        d_to_probes, d_asked = _linear_backward(to_probes, alone, d_probes)
        d_alone += d_asked
        d_to_keys = np.vstack(
            [d_to_probes.T @ to_queries * scale, np.zeros(alone.shape[1])]
        )
        return (
            np.hstack([d_to_probes @ to_keys[:-1] * scale, d_to_keys, d_to_values]),
            d_alone,
        )

    return in_context, backward


def _init_layer(chance: np.random.Generator, n_inputs: int, n_units: int) -> np.ndarray:
    return chance.uniform(-1, 1, (n_inputs + 1, n_units)) / np.sqrt(n_inputs)


def _linear_forward(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    outputs = inputs @ layer[:-1]
    outputs += layer[-1]
    return outputs


def _linear_backward(
    layer: np.ndarray, inputs: np.ndarray, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of a layer and of its inputs."""
    d_layer = np.vstack([inputs.T @ d_outputs, np.ones(len(inputs)) @ d_outputs])
    return d_layer, d_outputs @ layer[:-1].T


def _fuse_layers(first: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """One layer that does what ``conv`` does to a window of vectors that ``first`` has mapped."""
    parts = first @ conv[:-1].reshape(-1, first.shape[1], conv.shape[1])
    biases = parts[:, -1:].sum(0) + conv[-1]
    return np.concatenate([*parts[:, :-1], biases])


def _fused_layer_gradients(
    first: np.ndarray, conv: np.ndarray, d_weights: np.ndarray, d_biases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of both layers, from that of their :func:`_composed` layer."""
    parts = conv[:-1].reshape(-1, first.shape[1], conv.shape[1])
    d_parts = np.empty((len(parts), len(first), conv.shape[1]))
    d_parts[:, :-1], d_parts[:, -1] = (
        d_weights.reshape(len(parts), -1, conv.shape[1]),
        d_biases,
    )
    return (d_parts @ parts.mT).sum(0), np.concatenate(
        [*(first.T @ d_parts), d_biases[None]]
    )


def _bucket_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Groups of texts that need little padding, and whose responses fit the processor's cache."""
    classes = (np.log2(lengths + 8) * _LENGTH_BUCKETS_PER_DOUBLING).astype(int)
    for length_class in np.flatnonzero(np.bincount(classes)):
        texts = np.flatnonzero(classes == length_class)
        size = _WINDOWS_PER_GROUP // (lengths[texts[0]] + 1) + 1
        yield from (texts[first : first + size] for first in range(0, len(texts), size))


def _output_slices(layers: list[np.ndarray]) -> list[slice]:
    """Where the outputs of each layer lie when all stand side by side."""
    edges = accumulate((layer.shape[1] for layer in layers), initial=0)
    return [slice(start, stop) for start, stop in pairwise(edges)]


def _gather_windows(vectors: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` consecutive vectors up to each of the ``ends``, joined."""
    places = ends[:, None] + np.arange(1 - width, 1)
    return vectors.take(places, axis=0).reshape(len(ends), width * vectors.shape[1])


def _max_pool_backward(
    peak_ends: np.ndarray, d_peaks: np.ndarray, n_places: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ends of the few windows that have a gradient, and that gradient for each filter."""
    live = np.flatnonzero(d_peaks != 0)
    n_filters = d_peaks.shape[1]
    live_ends = peak_ends.take(live)
    used = np.zeros(n_places, bool)
    rows = np.empty(n_places, np.intp)
    used[live_ends] = True
    ends = np.flatnonzero(used)
    rows[ends] = np.arange(len(ends))
    d_responses = np.zeros(len(ends) * n_filters)
    d_responses[rows[live_ends] * n_filters + live % n_filters] = d_peaks.take(live)
    return ends, d_responses.reshape(-1, n_filters)
