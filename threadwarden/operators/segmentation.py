"""Word segmentation: merge the space-separated syllables of a compound word into one token."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    ltrim,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    transform,
    when,
    zip_with,
)

from threadwarden.functions import text
from threadwarden.operators.lookup import Getter, build_lookup

COMPOUND_LIST_NAME = "compound"

# Delimits each matched compound. It is whitespace, so it cannot occur inside a token.
_BOUNDARY_MARKER = "\N{NO-BREAK SPACE}"


class Lexicon:
    """Compound words from a word list: entries of two or more tokens separated by single spaces."""

    def __init__(self, word_lists: DataFrame):
        syllables = col("syllables")
        self._table = (
            word_lists.filter(col("list_name") == COMPOUND_LIST_NAME)
            .withColumn("syllables", text.tokens(col("entry_text")))
            .filter(
                (size(syllables) > 1)
                & (array_join(syllables, " ") == col("entry_text"))
            )
            .select("entry_text", size(syllables).alias("length"))
            .distinct()
        )
        self._compounds = build_lookup(self._table, "entry_text", "length")

    def segment_words(self, df: DataFrame, text_col: str) -> DataFrame:
        """Join each compound's syllables with ``_``, using greedy left-to-right longest matching.

        A small lexicon is matched directly as a regex. With a large one, each token is first
        prefixed with one tab per syllable of the longest compound starting there, and the regex
        consumes that many tokens. Either way, one linear scan resolves overlapping compounds.
        """
        df = df.withColumn(text_col, text.single_spaced(col(text_col)))
        pattern = self._compounds.key_pattern
        if pattern is None:
            df = self._mark_lengths(df, text_col)
            pattern = "|".join(
                rf"\t{{{n}}}[^ ]++(?: [^ ]++){{{n - 1}}}" for n in self._lengths
            )
        delimited = regexp_replace(
            concat(lit(" "), text_col),
            f" ({pattern})(?![^ ])",
            f" {_BOUNDARY_MARKER}$1{_BOUNDARY_MARKER}",
        )
        segments = transform(
            split(delimited, _BOUNDARY_MARKER),
            lambda segment, i: when(i.bitwiseAND(1) == 0, segment).otherwise(
                replace(segment, lit(" "), lit("_"))
            ),
        )
        return df.withColumn(
            text_col, ltrim(replace(array_join(segments, ""), lit("\t")))
        )

    @cached_property
    def _lengths(self) -> list[int]:
        """The distinct compound lengths in syllables, longest first."""
        return sorted(
            {2, *self._table.agg(collect_set("length")).first()[0]}, reverse=True
        )

    def _mark_lengths(self, df: DataFrame, text_col: str) -> DataFrame:
        tokens = col("_tokens")

        def build_ngrams_at(_: Column, i: Column) -> Column:
            return array(
                *(
                    concat_ws(" ", *(get(tokens, i + offset) for offset in range(n)))
                    for n in self._lengths
                )
            )

        ngrams = transform(tokens, build_ngrams_at)

        def build_marked_text(get_length: Getter) -> Column:
            def add_length_prefix(token: Column, candidates: Column) -> Column:
                max_length = array_max(transform(candidates, get_length))
                return concat_ws("", repeat(lit("\t"), max_length), token)

            return array_join(zip_with(tokens, ngrams, add_length_prefix), " ")

        df = df.withColumn("_tokens", split(text_col, " "))
        return self._compounds.with_column(
            df, text_col, flatten(ngrams), build_marked_text
        ).drop("_tokens")
