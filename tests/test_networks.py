"""Finite-difference gradient checks and training-step memory tests for the networks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from threadwarden.models.inference import iter_minibatches
from threadwarden.models.networks import BagOfWords, ConvHead, EncoderWithHead, SomeRows

VECTORS = [np.random.default_rng(n).normal(size=(n, 3)).tolist() for n in (0, 1, 4, 7)]


def make_framed_ids(n_ids):
    """Return `n_ids` random token IDs packed into concatenated, padded frames of length 20."""
    ids = np.random.default_rng(n_ids).integers(4, 40, n_ids).tolist()
    frames = (
        [0, *ids[start : start + 18], 2] + [1] * 18
        for start in range(0, n_ids or 1, 18)
    )
    return [token_id for frame in frames for token_id in frame[:20]]


CASES = {
    "words": (BagOfWords(5), pa.array([[0, 3], [], [4, 3, 1], None])),
    "head": (ConvHead(3), pa.array(VECTORS)),
    "head of fixed length": (ConvHead(3, length=7), pa.array(VECTORS)),
    "encoder": (
        EncoderWithHead(7, 4, frame=4),
        pa.array([[0, 2, 1, 1], [0, 4, 5, 2], [0, 6, 6, 2, 0, 3, 2, 1], [0, 5, 2, 1]]),
    ),
    "encoder with frames of every fill": (
        EncoderWithHead(40, 4),
        pa.array([make_framed_ids(n) for n in (*range(20), 300)]),
    ),
}


def random_weights(network):
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in network.initial_weights(rng).items()
    }


@pytest.mark.parametrize(("network", "texts"), CASES.values(), ids=CASES)
def test_gradients_match_finite_differences(network, texts):
    weights = random_weights(network)
    rng = np.random.default_rng(1)
    d_logits = rng.normal(size=(len(texts), 3))

    def forward(overrides):
        return network.forward(
            {**weights, **overrides}, texts, np.random.default_rng(2)
        )

    gradients = forward({})[1](d_logits)
    for name, weight in weights.items():
        step = rng.normal(0, 1e-7, weight.shape)
        logits_diff = (
            forward({name: weight + step})[0] - forward({name: weight - step})[0]
        )
        expected = (logits_diff * d_logits).sum() / 2
        gradient = gradients[name]
        rows, gradient = gradient if isinstance(gradient, SomeRows) else (..., gradient)
        assert (gradient * step[rows]).sum() == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize(("network", "texts"), CASES.values(), ids=CASES)
def test_batched_logits_match_unbatched_logits(network, texts):
    weights = random_weights(network)
    unbatched_logits = [
        network.forward(weights, texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert np.allclose(np.vstack(unbatched_logits), network.forward(weights, texts)[0])


@given(
    st.lists(st.integers(0, 100_000), max_size=300), st.integers(1, 50), st.booleans()
)
def test_minibatches_contain_each_row_exactly_once(lengths, max_rows, shuffled):
    rng = np.random.default_rng(0) if shuffled else None
    batches = list(iter_minibatches(np.array(lengths, np.int32), max_rows, rng))
    assert sorted(row for batch in batches for row in batch) == list(
        range(len(lengths))
    )
    assert all(0 < len(batch) <= max_rows for batch in batches)


def measure_step_peak_mb(network, texts):
    weights = random_weights(network)
    network.forward(weights, texts[:1])
    tracemalloc.start()
    try:
        logits, backward = network.forward(weights, texts, np.random.default_rng(0))
        backward(np.ones_like(logits))
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_encoder_step_peak_memory_is_bounded():
    texts = pa.array([make_framed_ids(19 + i % 36) for i in range(128)])
    assert measure_step_peak_mb(EncoderWithHead(40, 16), texts) < 18


def test_conv_head_step_skips_padding_and_frozen_embedding_gradients():
    network = ConvHead(16, length=80)
    texts = pa.array([[[1.0] * 16] * n for n in [31] + [2] * 127])
    weights = random_weights(network)
    logits, backward = network.forward(weights, texts)
    assert backward(logits).keys() == weights.keys()
    assert measure_step_peak_mb(network, texts) < 4
