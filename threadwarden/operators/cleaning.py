"""Sixteen-step text cleaning pipeline that converts raw comments into model input."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    nullif,
    struct,
    substring,
)

from threadwarden.execution import run_concurrently, with_column_once
from threadwarden.functions import text
from threadwarden.operators import abbreviations, dictionaries
from threadwarden.operators.abbreviations import ExpansionModel
from threadwarden.operators.dictionaries import OrderedRules
from threadwarden.operators.lookup import Lookup
from threadwarden.operators.segmentation import Lexicon
from threadwarden.sources.tables import read_table

Rewrite = Callable[[DataFrame, str], DataFrame]


class Step(NamedTuple):
    """An in-place rewrite of a text column, with an optional, lossier ``compat`` variant."""

    name: str
    rewrite: Rewrite
    compat: Rewrite | None = None


def _make_rewrite(rule: Callable[..., Column], **options) -> Rewrite:
    return lambda df, column: df.withColumn(column, rule(col(column), **options))


def _make_step(rule: Callable[..., Column], has_compat: bool = False) -> Step:
    """Build a step that expects and preserves normalized whitespace, so it cannot run first."""
    compat = _make_rewrite(rule, squeezed=True, compat=True) if has_compat else None
    return Step(rule.__name__, _make_rewrite(rule, squeezed=True), compat)


@dataclass(frozen=True)
class Cleaner:
    """Reusable text cleaner that loads its dictionaries, word lists and abbreviation model once.

    With typically sized dictionaries, the pipeline runs as a single stage of built-in expressions,
    with no shuffle or Python UDFs, and supports both batch and streaming DataFrames.
    """

    emoticons: OrderedRules
    phrases: OrderedRules
    slang: Lookup
    ambiguous: Lookup
    expansions: ExpansionModel
    lexicon: Lexicon

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, expansion_model: str | None = None
    ) -> "Cleaner":
        """Load the ``rewrite_rules`` and ``word_lists`` tables from ``data_dir``.

        The abbreviation model is loaded from ``expansion_model``, which defaults to ``data_dir``.
        """
        rules = read_table(spark, data_dir, "rewrite_rules")
        word_lists = read_table(spark, data_dir, "word_lists")
        return cls(
            *run_concurrently(
                spark,
                lambda: OrderedRules(rules, dictionaries.EMOTICONS),
                lambda: OrderedRules(rules, dictionaries.PHRASES),
                lambda: dictionaries.build_slang_lookup(rules),
                lambda: abbreviations.build_abbreviation_lookup(word_lists),
                lambda: ExpansionModel.load(spark, expansion_model or data_dir),
                lambda: Lexicon(word_lists),
            )
        )

    def vectorized(self) -> "Cleaner":
        """Return a copy that scores abbreviations with NumPy, for long jobs already using Python.

        It produces the same output faster, at the cost of one extra Python worker per core.
        """
        return replace(self, expansions=self.expansions.vectorized())

    def steps(self) -> list[Step]:
        """Return the cleaning steps in execution order.

        Order matters: laughter is normalized before ``kk`` collapses to ``k``, phrases are expanded
        before the symbols in their keys are stripped, and compounds are segmented after underscores
        are stripped. The emoticon step runs twice because a phrase may expand to an emoticon.
        """
        emoticon_step = Step(
            "emoticon_to_emoji",
            partial(
                dictionaries.emoticon_to_emoji, emoticons=self.emoticons, squeezed=True
            ),
        )
        expand_phrases = partial(
            dictionaries.expand_phrases, phrases=self.phrases, squeezed=True
        )
        resolve = partial(
            abbreviations.resolve_abbreviations,
            listed=self.ambiguous,
            model=self.expansions,
        )
        truncate = _make_rewrite(substring, pos=1, len=abbreviations.MAX_POSITIONS)
        return [
            Step("normalize_text", _make_rewrite(text.normalize_text)),
            emoticon_step,
            _make_step(text.strip_urls),
            _make_step(text.strip_emails, has_compat=True),
            _make_step(text.strip_tags),
            _make_step(text.drop_digit_tokens),
            _make_step(text.strip_sentence_punct),
            _make_step(text.normalize_laughter, has_compat=True),
            Step(
                "expand_phrases", expand_phrases, partial(expand_phrases, compat=True)
            ),
            emoticon_step,
            _make_step(text.strip_emoji),
            _make_step(text.collapse_repeats),
            _make_step(text.strip_symbols),
            Step(
                "expand_tokens", partial(dictionaries.expand_tokens, slang=self.slang)
            ),
            Step(
                "resolve_abbreviations",
                resolve,
                lambda df, c: resolve(truncate(df, c), c),
            ),
            Step("segment_words", self.lexicon.segment_words),
        ]

    def clean(
        self,
        df: DataFrame,
        input_col: str,
        output_col: str = "clean_text",
        compat: bool = False,
    ) -> DataFrame:
        """Clean ``input_col`` into ``output_col``, preserving nulls and all other columns.

        ``compat`` selects the lossier legacy rules used for older models: email addresses match
        across whitespace, laughter is replaced inside words, adjacent phrases are missed and long
        texts are truncated.
        """
        df = df.withColumn(output_col, col(input_col))
        for step in self.steps():
            df = (step.compat if compat and step.compat else step.rewrite)(
                df, output_col
            )
        return with_column_once(df, output_col, col(output_col))

    def clean_both_ways(self, df: DataFrame, input_col: str) -> DataFrame:
        """Add both ``clean_text`` and ``compat_text`` at close to the cost of computing one.

        Between steps, ``compat_text`` is null where it equals ``clean_text`` to avoid repeated work.
        """
        clean_col = "clean_text"
        compat_col = "compat_text"
        df = df.withColumns(
            {clean_col: col(input_col), compat_col: lit(None).cast("string")}
        )
        has_diverged = False
        for step in self.steps():
            if step.compat:
                df = step.compat(
                    df.withColumn(compat_col, coalesce(compat_col, clean_col)),
                    compat_col,
                )
                df = step.rewrite(df, clean_col).withColumn(
                    compat_col, nullif(compat_col, clean_col)
                )
                has_diverged = True
            else:
                df = step.rewrite(df, clean_col)
                df = step.rewrite(df, compat_col) if has_diverged else df
        return with_column_once(df, compat_col, coalesce(compat_col, clean_col))

    def audit(self, df: DataFrame, input_col: str) -> DataFrame:
        """Return per-step counts of changed texts, emptied texts and remaining characters."""
        before, after = col("before"), col("after")
        row_metrics = struct(
            (after != before).alias("changed"),
            ((after == "") & (before != "")).alias("emptied"),
            length(after).alias("chars"),
        )
        df = df.select(col(input_col).alias("after"))
        step_totals = []
        for step_no, step in enumerate(self.steps(), start=1):
            step_col = f"step_{step_no}"
            df = step.rewrite(df.withColumn("before", after), "after").withColumn(
                step_col, row_metrics
            )
            step_totals.append(
                struct(
                    lit(step_no).alias("step_no"),
                    lit(step.name).alias("step_name"),
                    count_if(f"{step_col}.changed").alias("n_changed"),
                    count_if(f"{step_col}.emptied").alias("n_emptied"),
                    coalesce(F.sum(f"{step_col}.chars"), lit(0)).alias("chars_after"),
                )
            )
        return df.agg(array(*step_totals).alias("steps")).select(inline("steps"))
