"""Find ambiguous abbreviations and disambiguate them from context."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_repeat,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from threadwarden.execution import run_concurrently, collect_bounded, with_column_once
from threadwarden.functions import spans
from threadwarden.functions.arrays import argmax, bind, nested_literal
from threadwarden.operators import examples
from threadwarden.operators.encoding import LabelEncoder
from threadwarden.operators.lookup import Getter, InlineLookup, Lookup, build_lookup
from threadwarden.operators.meaning_scores import MeaningMatrix
from threadwarden.operators.tfidf import Tfidf, extract_terms
from threadwarden.sources.tables import has_table, read_table

AMBIGUOUS_LIST_NAME = "ambiguous"

# The model has one position feature per code point up to this limit and ignores text beyond it.
MAX_POSITIONS = 8000
MAX_MEANINGS = 100_000

BIAS_KEY = "bias:"
_SPAN_FIELDS = ("abb", "start_index", "end_index")


def build_abbreviation_lookup(word_lists: DataFrame) -> Lookup:
    """Build a lookup of the abbreviations listed as ambiguous."""
    ambiguous_df = word_lists.filter(col("list_name") == AMBIGUOUS_LIST_NAME).filter(
        "entry_text <> ''"
    )
    return build_lookup(
        ambiguous_df.select("entry_text").distinct(), "entry_text", lit(True)
    )


def find_abbreviations(
    rows: DataFrame, column: str, listed: Lookup, spans_col: str
) -> DataFrame:
    """Add the array ``spans_col`` with the span of each space-delimited abbreviation in ``listed``.

    Spans ending beyond :data:`MAX_POSITIONS` are dropped. With no spans, it is empty or null.
    """
    # Read one extra code point to detect whether the last token is truncated.
    tokens = split(substring(column, 1, MAX_POSITIONS + 1), " ")
    if listed.key_pattern:
        padded = concat(lit(" "), column, lit(" "))
        tokens = when(padded.rlike(f" {listed.key_pattern} "), tokens)

    def find_spans(is_listed: Getter) -> Column:
        matched_spans = bind(
            tokens, lambda tokens: spans.find_token_spans(tokens, is_listed)
        )
        return F.filter(matched_spans, lambda span: span.end_index <= MAX_POSITIONS)

    return with_column_once(
        listed.with_column(rows, spans_col, tokens, find_spans),
        spans_col,
        col(spans_col),
    )


class ExpansionModel:
    """A linear model that scores every meaning for an occurrence of an abbreviation.

    Its features are a bias, the abbreviation, the positions it covers and the TF-IDF weights of the
    comment's terms. ``weights`` maps ``<kind>:<feature>`` to one weight per meaning.
    """

    def __init__(self, tfidf: Tfidf, meanings: list[str], weights: Lookup):
        self._context = tfidf
        self._meanings = meanings
        self._weights = weights

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ExpansionModel":
        """Load ``expansion_weights`` and ``context_terms``.

        If ``context_terms`` is missing, the terms are refitted from the directory's
        ``abbreviation_examples``.
        """

        def load_tfidf() -> Tfidf:
            if has_table(spark, model_dir, "context_terms"):
                return Tfidf.from_table(read_table(spark, model_dir, "context_terms"))
            return examples.fit_context_terms(
                read_table(spark, model_dir, "abbreviation_examples")
            )

        tfidf, (meanings, weights) = run_concurrently(
            spark,
            load_tfidf,
            lambda: _index_weights_by_feature(
                read_table(spark, model_dir, "expansion_weights")
            ),
        )
        return cls(tfidf, meanings, weights)

    def vectorized(self) -> "ExpansionModel":
        """Return an equivalent NumPy-backed model if the weights are inlined, else ``self``."""
        if self._meanings and isinstance(self._weights, InlineLookup):
            return _VectorizedModel(self._context, self._meanings, self._weights)
        return self

    def predict(self, rows: DataFrame, column: str, spans_col: str) -> DataFrame:
        """Add the top-scoring meaning (``origin``) and its ``score`` to each span in ``spans_col``.

        Ties go to the meaning that sorts first. A text's terms are scored once for all its spans,
        and skipped if it has no spans.
        """
        matched_spans = col(spans_col)
        terms = col("_terms")
        meanings = nested_literal(self._meanings, "array<string>")

        def term_key(term: Column) -> Column:
            return _feature_key("term", self._context.term_at(term.term_index))

        def predict_spans(get_weights: Getter) -> Column:
            def predict_span(span: Column, context_scores: Column) -> Column:
                return aggregate(
                    _span_keys(span),
                    context_scores,
                    lambda scores, key: _plus(scores, get_weights(key), lit(1.0)),
                    lambda scores: struct(
                        *(span[field].alias(field) for field in _SPAN_FIELDS),
                        get(meanings, argmax(scores)).alias("origin"),
                        array_max(scores).alias("score"),
                    ),
                )

            return aggregate(
                terms,
                coalesce(
                    get_weights(lit(BIAS_KEY)), array_repeat(lit(0.0), size(meanings))
                ),
                lambda scores, term: _plus(
                    scores, get_weights(term_key(term)), term.weight
                ),
                lambda context_scores: transform(
                    matched_spans, lambda span: predict_span(span, context_scores)
                ),
            )

        keys = concat(
            array(lit(BIAS_KEY)),
            transform(terms, term_key),
            flatten(transform(matched_spans, _span_keys)),
        )
        rows = rows.withColumn(
            "_terms", self._context.weights(_context_text(column, matched_spans))
        )
        rows = self._weights.with_column(rows, spans_col, keys, predict_spans).drop(
            "_terms"
        )
        return with_column_once(rows, spans_col, matched_spans)

    def predict_examples(self, examples_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` meaning of each example's annotated span."""
        rows = examples_df.withColumn("_spans", array(struct(*_SPAN_FIELDS)))
        return (
            self.predict(rows, "cmt", "_spans")
            .withColumn("predicted", col("_spans")[0].origin)
            .drop("_spans")
        )


class _VectorizedModel(ExpansionModel):
    """Extracts terms and span features in Spark, then scores them in an Arrow UDF."""

    def predict(self, rows: DataFrame, column: str, spans_col: str) -> DataFrame:
        weights = self._weights.mapping
        matched_spans = col(spans_col)
        matrix = MeaningMatrix(
            self._meanings, weights, BIAS_KEY, self._context.terms, "term:"
        )

        @arrow_udf("array<struct<origin string, score double>>")
        def best_meanings(terms: pa.Array, span_keys: pa.Array) -> pa.Array:
            return matrix.best(terms, span_keys)

        def attach_prediction(span: Column, best: Column) -> Column:
            fields = (span[field].alias(field) for field in _SPAN_FIELDS)
            return struct(
                *fields, best.origin.alias("origin"), best.score.alias("score")
            )

        context_text = _context_text(column, matched_spans)
        rows = with_column_once(rows, "_keys", transform(matched_spans, _span_keys))
        rows = rows.withColumn(
            "_best", best_meanings(extract_terms(context_text), "_keys")
        )
        scored_spans = when(
            context_text.isNotNull(),
            zip_with(matched_spans, "_best", attach_prediction),
        )
        return with_column_once(rows, spans_col, scored_spans).drop("_keys", "_best")


def _context_text(column: str, matched_spans: Column) -> Column:
    """Return the text truncated to :data:`MAX_POSITIONS`, or null if it has no spans."""
    return when(size(matched_spans) > 0, substring(column, 1, MAX_POSITIONS))


def _index_weights_by_feature(weights: DataFrame) -> tuple[list[str], Lookup]:
    """Return the sorted meanings and a lookup from each feature to its weights in that order."""
    meaning_rows = collect_bounded(
        weights.select("origin").distinct(), MAX_MEANINGS, "meanings"
    )
    meanings = sorted(row["origin"] for row in meaning_rows)
    grouped_df = weights.groupBy(
        concat_ws(":", "feature_kind", "feature").alias("key")
    ).agg(map_from_entries(collect_set(struct("origin", "weight"))).alias("given"))
    dense_weights = transform(
        nested_literal(meanings, "array<string>"),
        lambda meaning: coalesce(col("given")[meaning], lit(0.0)),
    )
    # Evaluate the map once; otherwise it would be rebuilt for every meaning.
    grouped_df = with_column_once(grouped_df, "given", col("given"))
    return meanings, build_lookup(grouped_df, "key", dense_weights)


def span_features(tfidf: Tfidf) -> Column:
    """Return an example's :class:`ExpansionModel` features as ``key``/``value`` structs."""

    def make_feature(key: Column, value: Column) -> Column:
        return struct(key.alias("key"), value.alias("value"))

    terms = tfidf.weights(substring("cmt", 1, MAX_POSITIONS))
    return concat(
        transform(
            _span_keys(struct(*_SPAN_FIELDS)), lambda key: make_feature(key, lit(1.0))
        ),
        transform(
            terms,
            lambda term: make_feature(
                _feature_key("term", tfidf.term_at(term.term_index)), term.weight
            ),
        ),
    )


def _feature_key(kind: str, feature: Column) -> Column:
    return concat(lit(f"{kind}:"), feature.cast("string"))


def _span_keys(span: Column) -> Column:
    positions = spans.span_mask(span.start_index, span.end_index, MAX_POSITIONS)
    keys = transform(positions, lambda position: _feature_key("position", position))
    return array_append(keys, _feature_key("abb", span.abb))


def _plus(scores: Column, weights: Column, value: Column) -> Column:
    """Add ``weights * value`` to the scores. Null weights leave the scores unchanged."""
    updated = bind(
        value, lambda value: zip_with(scores, weights, lambda s, w: s + w * value)
    )
    return coalesce(updated, scores)


def resolve_abbreviations(
    rows: DataFrame,
    column: str,
    listed: Lookup,
    model: ExpansionModel,
    count_as: str | None = None,
) -> DataFrame:
    """Replace each ambiguous abbreviation in the column with its predicted meaning.

    All predictions use the original text, and all other characters are preserved. ``count_as``
    names an optional column for the number of replacements.
    """
    rows = model.predict(
        find_abbreviations(rows, column, listed, "_spans"), column, "_spans"
    )
    resolved_spans = F.filter("_spans", lambda span: span.origin.isNotNull())
    rows = rows.withColumn("_spans", resolved_spans)
    expanded = when(size("_spans") > 0, spans.replace_spans(col(column), col("_spans")))
    output_cols = {column: expanded.otherwise(col(column))}
    if count_as:
        output_cols[count_as] = coalesce(array_size("_spans"), lit(0))
    return rows.withColumns(output_cols).drop("_spans")


def example_features(examples_df: DataFrame) -> DataFrame:
    """Return the sparse feature vector of each valid example, as one row per nonzero value.

    The vector has three blocks: one index per distinct abbreviation, one per position up to
    :data:`MAX_POSITIONS`, and one per context term.
    """
    encoder, tfidf = run_concurrently(
        examples_df.sparkSession,
        lambda: LabelEncoder(examples_df, "abb"),
        lambda: examples.fit_context_terms(examples_df),
    )
    position_offset = encoder.table.count()
    term_offset = position_offset + MAX_POSITIONS

    def make_feature(index: Column, value: Column | float = 1.0) -> Column:
        return struct(index.alias("feature_index"), lit(value).alias("feature_value"))

    positions = spans.span_mask(col("start_index"), col("end_index"), MAX_POSITIONS)
    features = concat(
        array(make_feature(col("code"))),
        transform(positions, lambda position: make_feature(position_offset + position)),
        transform(
            tfidf.weights(col("cmt")),
            lambda t: make_feature(term_offset + t.term_index, t.weight),
        ),
    )
    valid_df = examples.dedup_keep_last(examples_df).filter(examples.has_valid_span())
    return encoder.encode(valid_df, "abb", "code").select(
        "example_id", inline(features)
    )


def expansion_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute the accuracy of ``predicted`` against the annotations, per split and abbreviation."""
    return (
        predictions_df.groupBy("split_name", "abb")
        .agg(
            count("*").alias("n_examples"),
            count_distinct("origin").alias("n_meanings"),
            count_if(col("predicted") == col("origin")).alias("n_correct"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_examples"))
    )
