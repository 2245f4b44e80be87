"""Text cleaning rules that need no dictionary.

Every rule preserves nulls, runs in linear time and ends with :func:`normalize_whitespace`. Most
rules leave most comments unchanged, so each runs a cheap pre-check before rewriting. Pass
``squeezed=True`` if whitespace is already normalized; unaffected comments then cost only that
check. Rules reference their input more than once, so apply each in its own projection, as
``Cleaner`` does, instead of nesting them.
"""

import operator
from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Unicode White_Space and the separators U+001C to U+001F, as a string and as a regex class body.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SPACE = r"\s\x1c-\x1f"

# Substrings that identify a laughter token, and its canonical replacement.
LAUGHS = ("kk", "kaka", "kiki", "haha", "hihi")
STANDARD_LAUGH = " ha ha "

# Java regexes. The lookbehinds anchor a match to the start of a run, which keeps matching linear.
_TOKEN = rf"(?U)[^{_SPACE}]+"
_TOKEN_WITHOUT_DIGIT = rf"(?U)(?<![^{_SPACE}])[^{_SPACE}\d]++(?![^{_SPACE}])"
_DIGIT_OR_ODD_SPACE = rf"(?U)[[^a-z ]&&[\d{_SPACE}]]"
_ODD_SPACE = rf"(?U)[[^ -~]&&[{_SPACE}]]"
_LAUGH = rf"(?U)(?<![^{_SPACE}])[^{_SPACE}]*?(?:{'|'.join(LAUGHS)})[^{_SPACE}]*"
_URL = r"(?U)(?:https?://|www\.)\S+"
_TAG = r"(?U)(?:[@#]|://)\S+"
_EMAIL = r"(?U)(?<![^\s@])[^\s@]++@[^\s@]+\.[^\s@]+"
_EMAIL_ACROSS_SPACES = r"(?<![^@])[^@]++@[^@]+\.[^@]+"
_SENTENCE_PUNCT = "[.,?!]"
_SYMBOL = r"[[\p{Punct}&&[^']]\p{Nd}“”´]"
_STRETCHED = r"(?U)(\w)\1++"
# Pictographs, technical symbols, dingbats, arrows, flag tags, the zero-width joiner, the keycap and
# two variation selectors. The leading range covers them all and short-circuits the test on letters.
_EMOJI = (
    r"[\x{200D}-\x{E007F}&&["
    r"\x{1F000}-\x{1FAFF}\x{2300}-\x{23FF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{E0020}-\x{E007F}"
    r"\x{200D}\x{20E3}\x{FE0E}-\x{FE0F}]]"
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces and strip all leading and trailing whitespace."""
    return _strip_whitespace(
        when(text.contains("  "), _collapse_spaces(text)).otherwise(text)
    )


def coalesce_and_normalize(
    rewritten: Column, text: Column, squeezed: bool = False
) -> Column:
    """Return ``rewritten``, falling back to ``text`` if null, with whitespace normalized."""
    return coalesce(
        _strip_whitespace(_collapse_spaces(rewritten)),
        text if squeezed else normalize_whitespace(text),
    )


def _collapse_spaces(text: Column) -> Column:
    return regexp_replace(text, "  +", " ")


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _make_rule(change: Callable[..., Column]) -> Callable[..., Column]:
    """Build a cleaning rule from a transform that returns null when no change is needed."""

    @wraps(change)
    def apply_rule(text: Column, *, squeezed: bool = False, **options) -> Column:
        return coalesce_and_normalize(change(text, **options), text, squeezed)

    return apply_rule


def _replace(
    text: Column, pattern: str, by: str = " ", signs: tuple[str, ...] = ()
) -> Column:
    """Replace ``pattern``. If given, ``signs`` act as a pre-check: every match must contain one."""
    may_match = _contains_any(text, signs) if signs else text.rlike(pattern)
    return when(may_match, regexp_replace(text, pattern, by))


def _contains_any(text: Column, signs: tuple[str, ...]) -> Column:
    return reduce(operator.or_, map(text.contains, signs))


def tokens(text: Column) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def token_count(text: Column) -> Column:
    """Return the number of :func:`tokens`."""
    return array_size(tokens(text))


def words(text: Column) -> Column:
    """Lowercase and tokenize the text. This is the tokenization the models use."""
    return tokens(lower(text))


def collapse_repeats_raw(text: Column) -> Column:
    """Like :func:`collapse_repeats` without whitespace normalization, for nested expressions."""
    return regexp_replace(text, _STRETCHED, "$1")


def normalize_text(text: Column) -> Column:
    """Lowercase and normalize whitespace. No Unicode normalization is applied to accents."""
    return lower(normalize_whitespace(text))


@_make_rule
def single_spaced(text: Column) -> Column:
    """Join the tokens with single spaces."""
    return _replace(text, _ODD_SPACE)


@_make_rule
def strip_urls(text: Column) -> Column:
    """Replace each URL, up to the next whitespace, with a space. A URL may start mid-word."""
    return _replace(text, _URL, signs=("://", "www."))


@_make_rule
def strip_emails(text: Column, compat: bool = False) -> Column:
    """Replace email addresses with spaces.

    With ``compat``, a match may span whitespace, so a mention followed by a full stop erases the
    whole comment. This is only useful for models trained on text cleaned that way.
    """
    return _replace(text, _EMAIL_ACROSS_SPACES if compat else _EMAIL, signs=("@",))


@_make_rule
def strip_tags(text: Column) -> Column:
    """Replace mentions, hashtags and the ``://...`` part of URLs of other schemes with spaces."""
    return _replace(text, _TAG, signs=("@", "#", "://"))


@_make_rule
def drop_digit_tokens(text: Column) -> Column:
    """Drop tokens containing a Unicode decimal digit and join the rest with spaces."""
    filtered_text = array_join(
        regexp_extract_all(text, lit(_TOKEN_WITHOUT_DIGIT), 0), " "
    )
    return when(text.rlike(_DIGIT_OR_ODD_SPACE), filtered_text)


@_make_rule
def strip_sentence_punct(text: Column) -> Column:
    """Replace ``. , ? !`` with spaces. Keep other symbols, which dictionary keys may contain."""
    return _replace(text, _SENTENCE_PUNCT)


@_make_rule
def normalize_laughter(text: Column, compat: bool = False) -> Column:
    """Replace each token containing one of :data:`LAUGHS` with ``ha ha``.

    With ``compat``, each laughter token is also replaced inside longer tokens, which can leave
    stray letters and costs one pass over the text per distinct laughter token.
    """
    if not compat:
        return _replace(text, _LAUGH, STANDARD_LAUGH, signs=LAUGHS)
    laugh_tokens = array_distinct(regexp_extract_all(text, lit(_LAUGH), 0))
    replaced = aggregate(
        laugh_tokens, text, lambda acc, token: replace(acc, token, lit(STANDARD_LAUGH))
    )
    return when(_contains_any(text, LAUGHS), replaced)


@_make_rule
def strip_emoji(text: Column) -> Column:
    """Replace emoji with spaces, including components of flags, skin tones and ZWJ sequences."""
    return _replace(text, _EMOJI)


@_make_rule
def collapse_repeats(text: Column) -> Column:
    """Collapse consecutive repeats of a word character: ``gooood`` becomes ``god``."""
    return _replace(text, _STRETCHED, "$1")


@_make_rule
def strip_symbols(text: Column) -> Column:
    """Replace digits and symbols with spaces.

    Symbols are curly double quotes, the acute accent and ASCII punctuation except ``'``.
    """
    return _replace(text, _SYMBOL)


def has_repeated_char(text: Column) -> Column:
    """Return whether any character repeats consecutively after whitespace normalization."""
    return normalize_whitespace(text).rlike(r"(?s)(.)\1")


def has_space(text: Column) -> Column:
    """Return whether the text contains a space (U+0020)."""
    return text.contains(" ")


def has_non_alpha(text: Column) -> Column:
    """Return whether the text contains a non-letter, including spaces and combining accents."""
    return text.rlike(r"\P{L}")
