"""TF-IDF with a fixed-size vocabulary, smoothed IDF and L2-normalized vectors."""

import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    arrays_zip,
    col,
    desc,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from threadwarden import schemas
from threadwarden.execution import collect_bounded, create_local_df
from threadwarden.functions.arrays import (
    bind,
    nested_literal,
    bucketed_map_literal,
    element_counts,
    l2_normalize,
    value_in,
)
from threadwarden.operators.corpus import token_counts

DEFAULT_TERMS = 1200
MAX_TERMS = 100_000


class Term(NamedTuple):
    """A vocabulary term, its index in code-point order and its statistics in the fitted corpus."""

    term: str
    term_index: int
    n_uses: int
    n_docs: int
    idf: float


def extract_terms(text: Column) -> Column:
    """Extract sequences of two or more letters, numbers or underscores from lower-cased text."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}_]{2,}"), 0)


class Tfidf:
    """A fitted TF-IDF vocabulary. Its size is bounded, so vectorizing text needs no join."""

    def __init__(self, terms: Iterable[Term]):
        self.terms = sorted(terms)
        self._indexes = bucketed_map_literal(
            {t.term: t.term_index for t in self.terms}, "int"
        )

    @classmethod
    def fit(cls, df: DataFrame, text_col: str, n_terms: int = DEFAULT_TERMS) -> "Tfidf":
        """Select the most frequent terms in the non-null texts, breaking ties lexicographically."""
        if n_terms > MAX_TERMS:
            raise ValueError(f"n_terms must not exceed {MAX_TERMS}")
        # Append an empty sentinel term to every document to count documents in the same pass.
        top_terms = (
            token_counts(df, array_append(extract_terms(col(text_col)), ""))
            .orderBy(col("token") != "", desc("n_uses"), "token")
            .take(n_terms + 1)
        )
        return cls(
            Term(
                term,
                index,
                n_uses,
                n_docs,
                math.log((1 + top_terms[0].n_rows) / (1 + n_docs)) + 1,
            )
            for index, (term, n_uses, n_docs) in enumerate(sorted(top_terms[1:]))
        )

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "Tfidf":
        """Load a vocabulary from the output of :meth:`to_table`."""
        return cls(Term(**row) for row in collect_bounded(terms_df, MAX_TERMS, "terms"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per :class:`Term`."""
        return create_local_df(spark, self.terms, schemas.TABLES["context_terms"])

    def term_at(self, index: Column) -> Column:
        """Look up a term by its ``term_index``."""
        return nested_literal([t.term for t in self.terms], "array<string>")[index]

    def weights(self, text: Column) -> Column:
        """Return the text's sparse TF-IDF vector as structs of ``term_index`` and ``weight``."""
        idf = nested_literal([t.idf for t in self.terms], "array<double>")

        def build_vector(term_counts: Column) -> Column:
            raw_weights = transform(
                term_counts, lambda entry: entry.n * idf[entry.item]
            )
            return arrays_zip(term_counts.item, l2_normalize(raw_weights))

        indexes = array_compact(
            transform(extract_terms(text), lambda t: value_in(self._indexes, t))
        )
        return bind(element_counts(indexes), build_vector).cast(
            "array<struct<term_index int, weight double>>"
        )
