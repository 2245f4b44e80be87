"""Annotated examples that label a comment span with the meaning of an ambiguous abbreviation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    nullifzero,
    size,
    sort_array,
    struct,
)

from threadwarden.functions import spans
from threadwarden.operators.ordering import with_row_number
from threadwarden.operators.tfidf import Tfidf

SHEETS = ("train", "dev", "test")
VALUE_COLUMNS = ("abb", "start_index", "end_index", "cmt", "origin")


def has_valid_span() -> Column:
    """Return whether the comment text at the annotated span matches ``abb``."""
    return spans.span_matches(
        col("cmt"), col("start_index"), col("end_index"), col("abb")
    )


def is_usable() -> Column:
    """Return whether an example has a valid span and a meaning (``origin``). Never null."""
    return has_valid_span() & col("origin").isNotNull()


def _sheet_order() -> Column:
    """Return a sort key that orders splits as train, dev, test, then any other."""
    position = nullifzero(array_position(lit(list(SHEETS)), col("split_name")))
    return coalesce(position, lit(len(SHEETS) + 1))


def dedup_keep_last(examples: DataFrame) -> DataFrame:
    """Deduplicate on ``VALUE_COLUMNS``, keeping the last row by split order, then ``example_id``."""
    last_example = F.max(struct(_sheet_order(), "example_id", "split_name"))
    return (
        examples.groupBy(*VALUE_COLUMNS)
        .agg(last_example.alias("last"))
        .select("last.example_id", "last.split_name", *VALUE_COLUMNS)
    )


def merge_sheets(examples: DataFrame) -> DataFrame:
    """Deduplicate examples across all splits, index them from 0 and flag valid spans."""
    merged = with_row_number(
        dedup_keep_last(examples), [_sheet_order(), "example_id"], "merged_index", 0
    )
    return merged.select(
        "example_id",
        "merged_index",
        "split_name",
        *VALUE_COLUMNS,
        has_valid_span().alias("sound")
    )


def fit_context_terms(examples: DataFrame) -> Tfidf:
    """Fit the TF-IDF model for abbreviation context on the deduplicated examples."""
    return Tfidf.fit(examples.select(*VALUE_COLUMNS).distinct(), "cmt")


def apply_annotations(examples: DataFrame) -> DataFrame:
    """Replace the annotated spans in each distinct comment with their meanings.

    Conflicting annotations resolve to the highest ``example_id``, and a span that overlaps an
    earlier one is skipped. Spans are first deduplicated by start index, so the array collected for
    a comment is bounded by its length, however many times it was annotated.
    """
    deduplicated_spans = (
        examples.filter(is_usable())
        .groupBy("cmt", "start_index")
        .agg(
            max_by(struct("start_index", "end_index", "origin"), "example_id").alias(
                "span"
            )
        )
    )
    return (
        deduplicated_spans.groupBy("cmt")
        .agg(sort_array(collect_list("span")).alias("spans"))
        .withColumn("spans", spans.drop_overlapping_spans(col("spans")))
        .select(
            "cmt",
            spans.replace_spans(col("cmt"), col("spans")).alias("expanded_text"),
            size("spans").alias("n_spans"),
        )
    )
