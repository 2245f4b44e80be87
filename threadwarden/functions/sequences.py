"""Padding and truncation of token ids into fixed-length model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    concat,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
)

from threadwarden.functions.arrays import bind

# The special tokens at the start of every vocabulary, and their ids.
SPECIAL_TOKENS = ("<s>", "<pad>", "</s>", "<unk>")
START_ID, PAD_ID, END_ID, UNKNOWN_ID = range(len(SPECIAL_TOKENS))

SERVING_LENGTH = 80
TRAINING_LENGTH = 20


def pad_ids(ids: Column, length: int = SERVING_LENGTH) -> Column:
    """Return the last ``length`` ids, left-padded with zeros if there are fewer."""
    return F.slice(concat(array_repeat(lit(0), length), ids), -length, length)


def frame_ids(ids: Column, length: int = TRAINING_LENGTH) -> Column:
    """Keep the leading ids that fit, add start and end tokens, and right-pad to ``length``."""
    padded = concat(
        array(lit(START_ID)),
        F.slice(ids, 1, length - 2),
        array(lit(END_ID)),
        array_repeat(lit(PAD_ID), length),
    )
    return F.slice(padded, 1, length)


def frame_all_ids(ids: Column, length: int = TRAINING_LENGTH) -> Column:
    """Split ids into one or more chunks, apply :func:`frame_ids` to each, and concatenate them."""
    chunk_size = length - 2

    def build_frames(ids: Column) -> Column:
        def build_frame(start: Column) -> Column:
            chunk = transform(
                sequence(start, start + chunk_size - 1), lambda i: get(ids, i)
            )
            return frame_ids(array_compact(chunk), length)

        starts = sequence(lit(0), greatest(size(ids) - 1, lit(0)), lit(chunk_size))
        return flatten(transform(starts, build_frame))

    return bind(ids, build_frames)


def attention_mask(n_active: Column, length: int = TRAINING_LENGTH) -> Column:
    """Return ``n_active`` ones, right-padded with zeros to ``length``."""
    return concat(
        array_repeat(lit(1), n_active), array_repeat(lit(0), length - n_active)
    )
