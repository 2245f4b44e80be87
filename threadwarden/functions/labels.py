"""Sentiment labels and helpers for classifier logits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    exp,
    get,
    lit,
    log,
    transform,
    try_divide,
    when,
)

from threadwarden.functions.arrays import bind, total

# The names of labels 0, 1 and 2.
CLEAN, OFFENSIVE, HATE = SENTIMENTS = ("CLEAN", "OFFENSIVE", "HATE")
N_LABELS = len(SENTIMENTS)


def label_name(label: Column) -> Column:
    """Map 0 to CLEAN, 1 to OFFENSIVE and any other number to HATE. Nulls are preserved."""
    return (
        when(label == 0, CLEAN)
        .when(label == 1, OFFENSIVE)
        .when(label.isNotNull(), HATE)
    )


def normalize_sentiment(name: Column) -> Column:
    """Map any name other than CLEAN or OFFENSIVE to HATE. Nulls are preserved."""
    return when(name.isin(CLEAN, OFFENSIVE), name).when(name.isNotNull(), HATE)


def is_flagged(label: Column) -> Column:
    """Return whether the label is anything other than CLEAN, or null for a null label."""
    return label != 0


def to_label_columns(values: Column, prefix: str) -> list[Column]:
    """Split an array of per-label values into columns ``<prefix>_clean`` to ``<prefix>_hate``."""
    return [
        values[i].alias(f"{prefix}_{name.lower()}") for i, name in enumerate(SENTIMENTS)
    ]


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def softmax(logits: Column) -> Column:
    """Convert logits to probabilities. Numerically stable for large logits."""
    return bind(
        _shifted_exp(logits), lambda exps: transform(exps, lambda x: x / total(exps))
    )


def cross_entropy(logits: Column, label: Column) -> Column:
    """Return the negative log-probability of the label. Numerically stable for large logits."""
    return log(total(_shifted_exp(logits))) + (array_max(logits) - get(logits, label))


def _shifted_exp(logits: Column) -> Column:
    return bind(logits, lambda arr: transform(arr, lambda x: exp(x - array_max(arr))))
