"""Subword tokenization: represent rare and misspelt words as sequences of frequent substrings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    substr,
)

from threadwarden.execution import reliable_checkpoint
from threadwarden.functions.patterns import longest_match_pattern

DEFAULT_PIECES = 4000
MAX_PIECE_LENGTH = 8

# Matches letter sequences or single non-whitespace characters. Very long sequences are split to
# keep substring generation cheap.
_WORD_PATTERN = r"(?U)[\p{L}\p{M}]{1,64}|\S"


def fit_subword_vocabulary(
    df: DataFrame, text_col: str, n_subwords: int = DEFAULT_PIECES
) -> list[str]:
    """Return every character of the lower-cased texts, for full coverage, plus the ``n_subwords``
    most frequent multi-character subwords that occur more than once."""
    word = col("word")
    words = regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)
    max_length = least(length(word) - col("start") + 1, lit(MAX_PIECE_LENGTH))
    counts_df = reliable_checkpoint(
        df.select(explode(words).alias("word"))
        .groupBy(word)
        .count()
        .withColumn("start", explode(sequence(lit(1), length(word))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .groupBy(substr(word, "start", "length").alias("piece"))
        .agg(F.sum("count").alias("n_uses"))
    )
    # Safe to collect: the alphabet is bounded by the number of Unicode characters.
    alphabet = sorted(counts_df.filter("length(piece) = 1").collect())
    multi_char_df = counts_df.filter("length(piece) > 1 AND n_uses > 1").orderBy(
        desc("n_uses"), "piece"
    )
    return [row.piece for row in alphabet + multi_char_df.take(n_subwords)]


def tokenize_subwords(text: Column, vocabulary: Iterable[str]) -> Column:
    """Tokenize lower-cased text by longest subword match, falling back to single characters."""
    return regexp_extract_all(
        lower(text), lit(rf"(?U){longest_match_pattern(vocabulary)}|\S"), 0
    )
