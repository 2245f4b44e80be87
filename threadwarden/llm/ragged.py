"""Task-local ragged array helpers: variable-length lists stored as a flat array plus offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        (len(lengths), *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def split_lengths(
    lengths: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lists into chunks of at most ``chunk_size`` elements.

    Returns the number of chunks per list and the length of each chunk.
    """
    n_chunks = -(-lengths // chunk_size)
    chunk_starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * chunk_size
    return n_chunks, np.minimum(np.repeat(lengths, n_chunks) - chunk_starts, chunk_size)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and list lengths of an Arrow list column, treating nulls as empty."""
    return column.flatten(), column.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each list as raw bytes so Spark can transfer it without per-element serialization."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary`, or extract the UTF-8 bytes of a string column without nulls."""
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
