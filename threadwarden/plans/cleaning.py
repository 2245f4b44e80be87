"""Queries that run individual cleaning steps or the full pipeline on the comment archive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from threadwarden.execution import repartition_small_scan
from threadwarden.functions import text
from threadwarden.jobs.importing import import_dictionaries
from threadwarden.operators import corpus, dictionaries
from threadwarden.operators.cleaning import Cleaner
from threadwarden.operators.dictionaries import OrderedRules
from threadwarden.operators.segmentation import Lexicon
from threadwarden.sources.csv_files import write_csv_partitions
from threadwarden.sources.folders import new_scratch_path
from threadwarden.sources.tables import read_table


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each comment and normalize its whitespace."""
    return _apply_rule(spark, data_dir, text.normalize_text)


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag repeated characters, spaces and non-letters to identify comments that need cleaning."""
    comment = col("comment_text")
    return _read_archive(spark, data_dir).select(
        "comment_id",
        text.has_repeated_char(comment).alias("has_repeat"),
        text.has_space(comment).alias("has_space"),
        text.has_non_alpha(comment).alias("has_non_letter"),
    )


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs."""
    return _apply_rule(spark, data_dir, text.strip_urls)


def strip_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove email addresses, returning both the current and legacy output.

    The legacy rule can remove entire sentences.
    """
    return _apply_rule_with_compat(spark, data_dir, text.strip_emails)


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions, hashtags and leftover partial URLs."""
    return _apply_rule(spark, data_dir, text.strip_tags)


def drop_digit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tokens that contain digits."""
    return _apply_rule(spark, data_dir, text.drop_digit_tokens)


def strip_sentence_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove periods, commas, question marks and exclamation marks."""
    return _apply_rule(spark, data_dir, text.strip_sentence_punct)


def normalize_laughter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize laughter spellings, returning both the current and legacy output.

    The legacy rule also matches inside longer words.
    """
    return _apply_rule_with_compat(spark, data_dir, text.normalize_laughter)


def strip_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji."""
    return _apply_rule(spark, data_dir, text.strip_emoji)


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated letters so that elongated words match their standard spelling."""
    return _apply_rule(spark, data_dir, text.collapse_repeats)


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digits and punctuation."""
    return _apply_rule(spark, data_dir, text.strip_symbols)


def emoticon_to_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert text emoticons to emoji."""
    emoticon_rules = OrderedRules(_read_rules(spark, data_dir), dictionaries.EMOTICONS)
    return dictionaries.emoticon_to_emoji(
        _read_texts(spark, data_dir), "clean_text", emoticon_rules
    )


def emoji_to_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert emoji to words to preserve their meaning during cleaning."""
    emoji_rules = OrderedRules(_read_rules(spark, data_dir), dictionaries.EMOJI_WORDS)
    return dictionaries.emoji_to_word(
        _read_texts(spark, data_dir), "clean_text", emoji_rules
    )


def expand_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand shorthand phrases, returning both the current and legacy output.

    The legacy rule misses adjacent matches.
    """
    phrase_rules = OrderedRules(_read_rules(spark, data_dir), dictionaries.PHRASES)
    df = repartition_small_scan(_read_texts(spark, data_dir)).withColumn(
        "compat_text", col("clean_text")
    )
    df = dictionaries.expand_phrases(df, "clean_text", phrase_rules)
    return dictionaries.expand_phrases(df, "compat_text", phrase_rules, compat=True)


def expand_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace slang tokens with their standard forms, resolving chained rules."""
    slang_lookup = dictionaries.build_slang_lookup(_read_rules(spark, data_dir))
    return dictionaries.expand_tokens(
        _read_texts(spark, data_dir), "clean_text", slang_lookup
    )


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the syllables of compound words with underscores."""
    lexicon = Lexicon(read_table(spark, data_dir, "word_lists"))
    return lexicon.segment_words(
        repartition_small_scan(_read_texts(spark, data_dir)), "clean_text"
    )


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every stored comment with the full pipeline that runs before scoring."""
    cleaned_df = Cleaner.load(spark, data_dir).clean(
        _read_comments(spark, data_dir), "comment_text"
    )
    return cleaned_df.drop("comment_text")


def clean_comments_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with the lossier legacy rules used by older models and flag rows that differ."""
    cleaner = Cleaner.load(spark, data_dir)
    differs = ~col("compat_text").eqNullSafe(col("clean_text"))
    return cleaner.clean_both_ways(
        _read_comments(spark, data_dir), "comment_text"
    ).select("comment_id", "compat_text", differs.alias("differs"))


def cleaning_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments each step modifies or empties, to detect rules that cause data loss."""
    return Cleaner.load(spark, data_dir).audit(
        _read_comments(spark, data_dir), "comment_text"
    )


def token_rewrite_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each slang entry, for dictionary maintainers."""
    return dictionaries.slang_usage(
        _read_comments(spark, data_dir), _read_rules(spark, data_dir)
    )


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words in cleaned comments that are out of vocabulary for the serving model."""
    comments_df = _read_comments(spark, data_dir, "video_id")
    cleaned_df = Cleaner.load(spark, data_dir).clean(comments_df, "comment_text")
    return corpus.unknown_words(
        cleaned_df, read_table(spark, data_dir, "token_vectors")
    )


def load_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dictionaries to CSV and re-import them.

    The import numbers and validates the rules and resolves rule chains.
    """
    scratch_dir = new_scratch_path(spark, "dictionaries")
    write_csv_partitions(
        _read_rules(spark, data_dir), "rewrite_rules", f"{scratch_dir}/sheets"
    )
    return import_dictionaries(
        spark, f"{scratch_dir}/sheets", f"{scratch_dir}/blank_rules"
    )


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rewrite_rules")


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_comments")


def _read_comments(spark: SparkSession, data_dir: str, *more_columns: str) -> DataFrame:
    return repartition_small_scan(
        _read_archive(spark, data_dir).select(
            "comment_id", "comment_text", *more_columns
        )
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_archive(spark, data_dir).select(
        "comment_id", col("comment_text").alias("clean_text")
    )


def _apply_rule(
    spark: SparkSession, data_dir: str, rule: Callable[..., Column]
) -> DataFrame:
    clean_text = rule(col("comment_text"))
    return _read_archive(spark, data_dir).select(
        "comment_id", clean_text.alias("clean_text")
    )


def _apply_rule_with_compat(
    spark: SparkSession, data_dir: str, rule: Callable[..., Column]
) -> DataFrame:
    comment = col("comment_text")
    return _read_archive(spark, data_dir).select(
        "comment_id",
        rule(comment).alias("clean_text"),
        rule(comment, compat=True).alias("compat_text"),
    )
