"""Java regular expressions built from word lists."""

import re
from collections.abc import Collection, Iterable
from itertools import groupby
from math import isqrt
from os.path import commonprefix

_MAX_NESTING = 12
_MAX_LINEAR_BRANCHES = 5


def longest_match_pattern(keys: Iterable[str], max_depth: int = _MAX_NESTING) -> str:
    """Build a pattern that matches any of the literal keys, preferring the longest.

    Java tries alternatives sequentially, so common prefixes are factored out and long alternations
    are grouped by the range of their first characters.
    """
    keys = sorted(set(keys), reverse=True)
    if len(keys) < 2:
        return re.escape(keys[0]) if keys else "(?!)"
    prefix = commonprefix(keys)
    suffixes = [key[len(prefix) :] for key in keys if key != prefix]
    if max_depth:
        branches = _join_branches_by_range(
            [
                (char, longest_match_pattern(group, max_depth - 1))
                for char, group in groupby(suffixes, lambda s: s[0])
            ]
        )
    else:
        branches = "|".join(map(re.escape, suffixes))
    return f"{re.escape(prefix)}(?:{branches}{'|' if prefix in keys else ''})"


def overlapping_match_pattern(keys: Collection[str]) -> str:
    """Build a pattern that captures the longest key at every position, including overlaps.

    It consumes one character to reject most positions quickly, then matches keys in a lookaround.
    """
    first_chars = sorted({key[0] for key in keys})
    # Java uses a lookup table for Latin-1 but scans other characters linearly, so use a range.
    latin1 = "".join(re.escape(char) for char in first_chars if char <= "\xff")
    non_latin1 = [char for char in first_chars if char > "\xff"]
    start = (
        f"[{latin1}{non_latin1[0]}-{non_latin1[-1]}]" if non_latin1 else f"[{latin1}]"
    )
    return (
        f"{start}(?<=(?=({longest_match_pattern(keys)})){start})"
        if first_chars
        else "((?!))"
    )


def _join_branches_by_range(branches: list[tuple[str, str]]) -> str:
    """Build an alternation from ``(first_char, pattern)`` pairs sorted in descending order."""
    if len(branches) <= _MAX_LINEAR_BRANCHES:
        return "|".join(pattern for _, pattern in branches)
    group_size = isqrt(2 * len(branches)) + 1
    groups = (branches[i : i + group_size] for i in range(0, len(branches), group_size))
    return "|".join(
        f"(?=[{re.escape(group[-1][0])}-{re.escape(group[0][0])}])"
        f"(?:{'|'.join(pattern for _, pattern in group)})"
        for group in groups
    )
