"""Ordered dictionary-based replacements. Each returns null if the text contains no key.

Later rules operate on the output of earlier ones, so rules are applied sequentially; a single regex
alternation would give different results. Only a few candidate rules need to run on each text: those
whose keys it contains, found in one regex scan, and those whose keys an earlier rule might produce.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_union,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    when,
)

from threadwarden.functions.arrays import nested_literal, bucketed_map_literal, value_in
from threadwarden.functions.patterns import overlapping_match_pattern

Rule = tuple[str, str]


def replace_substrings(text: Column, rules: Sequence[Rule]) -> Column:
    """Replace each key, even inside words, with its value padded by a space on each side."""
    steps = [(key, f" {value} ") for key, value in rules]
    return _apply_matching_steps(
        text, steps, _find_dependent_rules(steps, parts_of=list), _replace_literally
    )


def replace_phrases(
    text: Column, rules: Sequence[Rule], compat: bool = False
) -> Column:
    """Replace each key that is surrounded by spaces with its value.

    With ``compat``, a match consumes both spaces, so the middle key in `` k k k `` is skipped.
    """

    def build_step(key: str, value: str) -> tuple[str, ...]:
        overlap_marker = f" {key} {key} " if key == key.strip(" ") else f" {key} "
        pattern = f"(?<= ){re.escape(key)}(?= )"
        template = re.sub(r"[\\$]", r"\\\g<0>", value)
        return f" {key} ", f" {value} ", overlap_marker, pattern, template

    def replace(so_far: Column, step: Column) -> Column:
        # The regex is recompiled on every use, so use it only for matches that share a space.
        overlap_marker = step[2]
        pattern = step[3]
        template = step[4]
        replaced = when(
            so_far.contains(overlap_marker), regexp_replace(so_far, pattern, template)
        )
        return replaced.otherwise(_replace_literally(so_far, step))

    steps = [build_step(*rule) for rule in rules]
    dependent_indices = _find_dependent_rules(
        rules, parts_of=lambda phrase: phrase.split(" ")
    )
    return _apply_matching_steps(
        text, steps, dependent_indices, _replace_literally if compat else replace
    )


def _replace_literally(so_far: Column, step: Column) -> Column:
    return F.replace(so_far, step[0], step[1])


def _find_dependent_rules(
    rules: Sequence[Rule], parts_of: Callable[[str], Iterable[str]]
) -> list[int]:
    """Return the indices of rules whose key shares a part with an earlier rule's value."""
    dependent_indices, output_parts = [], set()
    for i, (key, value) in enumerate(rules):
        if not output_parts.isdisjoint(parts_of(key)):
            dependent_indices.append(i)
        output_parts.update(parts_of(value))
    return dependent_indices


def _apply_matching_steps(
    text: Column,
    steps: Sequence[tuple[str, ...]],
    dependent_indices: list[int],
    apply_step: Callable[[Column, Column], Column],
) -> Column:
    """Apply steps whose key (first element) is in the text, plus those at ``dependent_indices``."""
    indices_by_key = defaultdict(list)
    for i, (search_key, *_) in enumerate(steps):
        indices_by_key[search_key].append(i)
    # The regex captures only the longest key at each position, so include its prefixes' steps too.
    prefix_indices = {
        key: [
            i for end in range(len(key)) for i in indices_by_key.get(key[: end + 1], ())
        ]
        for key in indices_by_key
    }
    pattern = overlapping_match_pattern(indices_by_key)
    matched_keys = array_distinct(regexp_extract_all(text, lit(pattern)))
    index_lookup = bucketed_map_literal(prefix_indices, "array<int>")
    matched_indices = flatten(
        transform(matched_keys, lambda key: value_in(index_lookup, key))
    )
    steps_literal = nested_literal(list(steps), "array<array<string>>")
    rewritten = aggregate(
        sort_array(
            array_union(
                matched_indices, nested_literal(dependent_indices, "array<int>")
            )
        ),
        text,
        lambda so_far, i: apply_step(so_far, steps_literal[i]),
    )
    return when(text.rlike(pattern), rewritten)
