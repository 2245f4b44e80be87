"""Text replacement using the manually curated emoticon, emoji, phrase and slang dictionaries.

All four share one table with columns ``rule_order``, ``dict_name``, ``rule_key`` and
``rule_value``. Rules apply in ascending order, and each operator rewrites a text column in place.
Set ``squeezed`` if whitespace is already normalized, to save work on texts that match no key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    transform,
    when,
)

from threadwarden.execution import (
    MAX_SMALL_BYTES,
    reliable_checkpoint,
    collect_if_small,
    create_local_df,
)
from threadwarden.functions import text
from threadwarden.functions.rewrites import Rule, replace_phrases, replace_substrings
from threadwarden.operators.chains import find_chain_ends
from threadwarden.operators.lookup import Getter, Lookup, build_lookup
from threadwarden.operators.ordering import with_row_number_in_group

EMOTICONS = "emoticon"
EMOJI_WORDS = "emoji_word"
PHRASES = "phrase"
SLANG = "token"

VALID_RULE_PREDICATE = "coalesce(rule_key <> '' AND rule_value IS NOT NULL, false)"


def filter_valid_rules(rules: DataFrame, dict_name: str) -> DataFrame:
    """Return a dictionary's rules that have a key and a value. An empty value deletes matches."""
    return (
        rules.filter(col("dict_name") == dict_name)
        .filter(VALID_RULE_PREDICATE)
        .select("rule_order", "rule_key", "rule_value")
    )


def blank_rules(rules: DataFrame) -> DataFrame:
    """Return the rules, across all dictionaries, that are skipped for a missing key or value."""
    return rules.filter(f"NOT {VALID_RULE_PREDICATE}")


class OrderedRules:
    """A dictionary whose rules are applied to a text sequentially.

    Rules are inlined in the query plan. A dictionary too large to inline is applied in chunks, and
    batch DataFrames are checkpointed between chunks so that no plan contains more than one.
    """

    def __init__(self, rules: DataFrame, dict_name: str):
        self._table = filter_valid_rules(rules, dict_name)
        self._whole = self._fetch(self._table)

    def apply(
        self,
        rows: DataFrame,
        column: str,
        replace_fn: Callable[[Column, Sequence[Rule]], Column],
        squeezed: bool,
        margin: str = "",
    ) -> DataFrame:
        """Pad the text with ``margin`` on both sides, apply ``replace_fn`` and normalize whitespace."""
        text_col = col(column)
        padded = concat(lit(margin), text_col, lit(margin)) if margin else text_col
        if self._whole is not None:
            return rows.withColumn(
                column,
                text.coalesce_and_normalize(
                    replace_fn(padded, self._whole), text_col, squeezed
                ),
            )
        rows = rows.withColumn(column, padded)
        for chunk in self._halves(self._table):
            rows = rows.withColumn(
                column, coalesce(replace_fn(text_col, chunk), text_col)
            )
            rows = rows if rows.isStreaming else reliable_checkpoint(rows)
        return rows.withColumn(column, text.normalize_whitespace(text_col))

    @staticmethod
    def _fetch(rules: DataFrame) -> list[Rule] | None:
        collected = collect_if_small(rules)
        if collected is None:
            return None
        collected = collected.sort_by("rule_order")
        return list(
            zip(collected["rule_key"].to_pylist(), collected["rule_value"].to_pylist())
        )

    def _halves(self, rules: DataFrame) -> Iterator[list[Rule]]:
        min_order, max_order = rules.agg(
            F.min("rule_order"), F.max("rule_order")
        ).first()
        if min_order == max_order:
            raise ValueError(f"rule {min_order} alone is larger than {MAX_SMALL_BYTES}")
        in_first_half = col("rule_order") <= (min_order + max_order) // 2
        for half in (rules.filter(in_first_half), rules.filter(~in_first_half)):
            chunk = self._fetch(half)
            yield from self._halves(half) if chunk is None else [chunk]


def emoticon_to_emoji(
    rows: DataFrame, column: str, emoticons: OrderedRules, squeezed: bool = False
) -> DataFrame:
    """Replace emoticons, including those attached to a word, with space-delimited emoji."""
    return emoticons.apply(rows, column, replace_substrings, squeezed)


def emoji_to_word(
    rows: DataFrame, column: str, emoji_words: OrderedRules, squeezed: bool = False
) -> DataFrame:
    """Replace emoji with words to preserve their meaning when emoji are stripped."""
    return emoji_words.apply(rows, column, replace_substrings, squeezed)


def expand_phrases(
    rows: DataFrame,
    column: str,
    phrases: OrderedRules,
    compat: bool = False,
    squeezed: bool = False,
) -> DataFrame:
    """Expand space-delimited shorthand, which may contain symbols or multiple words."""
    replace_fn = partial(replace_phrases, compat=compat)
    return phrases.apply(rows, column, replace_fn, squeezed, margin=" ")


def build_slang_lookup(rules: DataFrame) -> Lookup:
    """Map each slang word to its final form, so a token needs one lookup instead of a rule scan."""
    return build_lookup(final_values(rules), "rule_key", "final_value")


def expand_tokens(rows: DataFrame, column: str, slang: Lookup) -> DataFrame:
    """Replace slang tokens with their standard forms."""
    tokens = text.tokens(col(column))

    def replace_slang(get_standard_form: Getter) -> Column:
        words = transform(
            tokens, lambda token: coalesce(get_standard_form(token), token)
        )
        return array_join(words, " ")

    rows = slang.with_column(rows, column, tokens, replace_slang)
    return rows.withColumn(column, text.normalize_whitespace(col(column)))


def final_values(rules: DataFrame) -> DataFrame:
    """Resolve each distinct slang ``rule_key`` to its ``final_value`` after one pass of the rules.

    Rules chain in order: ``a -> b`` then ``b -> c`` resolves a to c; the reverse order gives b.
    """
    slang_rules = filter_valid_rules(rules, SLANG)
    collected = collect_if_small(slang_rules)
    if collected is None:
        return _resolve_chains_with_joins(slang_rules)
    resolved = {}
    for rule in reversed(collected.sort_by("rule_order").to_pylist()):
        resolved[rule["rule_key"]] = resolved.get(
            rule["rule_value"], rule["rule_value"]
        )
    return create_local_df(
        rules.sparkSession, resolved.items(), "rule_key string, final_value string"
    )


def _resolve_chains_with_joins(slang: DataFrame) -> DataFrame:
    """Link each rule to the next rule whose key equals its value, then resolve those chains."""
    unpivoted = slang.selectExpr(
        "rule_order AS node",
        "stack(2, rule_key, true, rule_value, false) AS (word, is_key)",
    )
    descending_window = Window.partitionBy("word").orderBy(desc("node"), "is_key")
    edges = unpivoted.withColumn(
        "successor", F.min(when(col("is_key"), col("node"))).over(descending_window)
    ).filter("NOT is_key")
    return (
        slang.groupBy("rule_key")
        .agg(F.min("rule_order").alias("node"))
        .join(find_chain_ends(edges), "node")
        .join(slang.selectExpr("rule_order AS end", "rule_value AS final_value"), "end")
        .select("rule_key", "final_value")
    )


def describe_rules(rules: DataFrame) -> DataFrame:
    """Flag whether each rule is ``usable``, number the usable rules and resolve slang chains."""
    resolved_slang = final_values(rules).withColumn("dict_name", lit(SLANG))
    valid_rules = (
        with_row_number_in_group(
            rules.filter(VALID_RULE_PREDICATE), "dict_name", ["rule_order"], "rule_no"
        )
        .join(resolved_slang, ["dict_name", "rule_key"], "left")
        .select(
            "rule_order",
            "dict_name",
            lit(True).alias("usable"),
            col("rule_no").cast("int"),
            "rule_key",
            "rule_value",
            "final_value",
        )
    )
    invalid_rules = blank_rules(rules).selectExpr(
        "rule_order", "dict_name", "false AS usable"
    )
    return valid_rules.unionByName(invalid_rules, allowMissingColumns=True)


def slang_usage(comments: DataFrame, rules: DataFrame) -> DataFrame:
    """Count occurrences and distinct comments for each slang key, with zeros for unused keys."""
    resolved_slang = final_values(rules)
    usage_counts = (
        comments.withColumn("rule_key", explode(text.words(col("comment_text"))))
        .join(resolved_slang, "rule_key", "left_semi")
        .groupBy("rule_key")
        .agg(
            count("*").alias("n_uses"), count_distinct("comment_id").alias("n_comments")
        )
    )
    return resolved_slang.join(usage_counts, "rule_key", "left").fillna(
        0, ["n_uses", "n_comments"]
    )
