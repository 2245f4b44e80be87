"""Finding personal data with built-in expressions only, row by row and without a shuffle.

For each kind, a pattern proposes spans, a validator confirms them, and the words around a span
raise or lower its score. Patterns are written with possessive quantifiers and left boundaries, so
they take linear time and no stack on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    when,
)

from threadwarden.execution import with_column_once
from threadwarden.functions.arrays import bind

MIN_SCORE = 0.4
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 0.3, 0.15

_SPANS_TYPE = (
    "array<struct<start: int, kind_no: int, end: int, kind: string, score: double>>"
)
_SPAN_FIELDS = ("kind", "start", "end", "score")


def passes_luhn(digits: Column) -> Column:
    """The card checksum: with every second digit from the right doubled, digits sum to tens."""

    def term(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """The IBAN checksum: with its first four characters moved to the end, it is 1 modulo 97."""

    def absorb(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10)
        return concat(remainder.cast("string"), value).try_cast("int") % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), absorb) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return bind(
        _extract_digits(match),
        lambda digits: length(digits).between(14, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    return passes_mod97(translate(match, " ", ""))


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _iban_pattern() -> str:
    """Each country's own length keeps a capitalised word after the number out of the match."""
    # The length of an IBAN, by country. Other countries are matched up to a word's end.
    countries = {
        15: "NO",
        16: "BE",
        18: "DK|FI|NL",
        20: "AT|EE|LT|LU",
        21: "CH|HR|LV",
        22: "BG|DE|GB|IE",
        24: "CZ|ES|RO|SE|SK",
        25: "PT",
        27: "FR|GR|IT",
        28: "CY|HU|PL",
    }
    known = (
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in countries.items()
    )
    other = "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})"
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(known)}|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    Proposals are the leftmost, non-overlapping matches of ``pattern``; one that ``confirms``
    rejects is dropped and not tried again. Texts in which ``hint`` finds nothing are not searched.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[Column], Column] | None
    score: float
    supporting: tuple[str, ...] = ()
    doubting: tuple[str, ...] = ()


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
_NEGATIVE_CONTEXT_WORDS = ("invoice", "isbn", "order", "part", "serial", "tracking")

RECOGNIZERS = (
    Recognizer(
        "email",
        hint="@",
        pattern=(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        confirms=None,
        score=0.7,
        supporting=(
            "contact",
            "correo",
            "courriel",
            "e-mail",
            "email",
            "mail",
            "write",
        ),
    ),
    Recognizer(
        "ip",
        hint=r"[0-9]\.[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirms=_is_ip,
        score=0.6,
        supporting=("address", "client", "host", "ip", "server"),
        doubting=("build", "release", "section", "version"),
    ),
    Recognizer(
        "card",
        hint="[0-9][ 0-9-]{13}",
        pattern="[0-9](?:[ -]?[0-9])++",
        confirms=_is_card,
        score=0.7,
        supporting=_CARD_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=_is_phone,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        hint="[0-9](?<=[A-Z]{2}.)",
        pattern=_iban_pattern(),
        confirms=_is_iban,
        score=0.7,
        supporting=("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "ssn",
        hint="-[0-9]{4}",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        confirms=_is_valid_ssn,
        score=0.45,
        supporting=("social security", "ssn"),
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        hint="[0-9]{3}[ .-][0-9]{4}",
        pattern=(
            r"(?=[(2-9])(?<![0-9+][ .-]?)"
            r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
        ),
        confirms=None,
        score=0.25,
        supporting=_PHONE_CONTEXT_WORDS,
        doubting=_NEGATIVE_CONTEXT_WORDS,
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The confirmed spans that score enough, as structs of ``kind``, ``start``, ``end``, ``score``.

    Offsets are code points from 0, with the end excluded. Spans are ordered by start and then as
    their recognizers are; those of different kinds may overlap. A null text has none. With the
    defaults, no context can take away an e-mail address, IP address, card or international number.
    """
    found = (
        when(text.rlike(recognizer.hint), _recognizer_spans(text, recognizer, kind_no))
        for kind_no, recognizer in enumerate(recognizers)
    )
    spans = flatten(array_compact(array(*found))).cast(_SPANS_TYPE)
    return transform(
        sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add :func:`personal_spans` of ``text`` as ``spans``, replacing a column of that name.

    Every row is judged on its own and kept, whatever its other columns hold. Works on streams.
    """
    return with_column_once(
        docs, "spans", find_pii_spans(col("text"), recognizers, min_score)
    )


def _recognizer_spans(text: Column, recognizer: Recognizer, kind_no: int) -> Column:
    """A span or null for each match. Offsets are summed from the matches and the gaps between."""

    def spans(cut: Column) -> Column:
        matches, gaps = cut["matches"], cut["gaps"]

        def span(end: Column, i: Column) -> Column:
            reach = lit(CONTEXT_CHARS)
            context = concat_ws(" ", right(gaps[i], reach), left(gaps[i + 1], reach))
            fields = struct(
                (end - length(matches[i])).alias("start"),
                lit(kind_no).alias("kind_no"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                _score(recognizer, context).alias("score"),
            )
            confirmed = (
                recognizer.confirms(matches[i]) if recognizer.confirms else lit(True)
            )
            return when(confirmed, fields)

        steps = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(_prefix_sums(steps), span)

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0)
    gaps = split(text, recognizer.pattern)
    return bind(struct(matches.alias("matches"), gaps.alias("gaps")), spans)


def _score(recognizer: Recognizer, context: Column) -> Column:
    score = lit(recognizer.score)
    for words, change in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            any_word = "|".join(rf"\Q{word}\E" for word in words)
            score += when(context.rlike(rf"(?iU)\b(?:{any_word})\b"), change).otherwise(
                0.0
            )
    return F.round(least(score, lit(1.0)), 2)


def _prefix_sums(numbers: Column) -> Column:
    """Each number plus all before it.

    Appending to an array copies it, so sums are made in blocks of the root of the length.
    """

    def by_blocks(values: Column) -> Column:
        width = ceil(sqrt(size(values) + 1)).cast("int")

        def block(first: Column) -> Column:
            before = aggregate(
                F.slice(values, 1, first), lit(0), lambda total, x: total + x
            )
            return aggregate(
                F.slice(values, first + 1, width),
                array(before),
                lambda sums, x: concat(sums, array(element_at(sums, -1) + x)),
                lambda sums: F.slice(sums, 2, width),
            )

        return flatten(transform(sequence(lit(0), size(values), width), block))

    return bind(numbers, by_blocks)
