"""Tests for PII detection against a reference implementation using Python regexes.

Every address and number here is synthetic or a published example.
"""

import hashlib
import random
import re

from tests.helpers import assert_same_rows, get_physical_plan, to_records, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, frame
from threadwarden.llm import queries
from threadwarden.llm.pii import detect_pii

CARD = "4111 1111 1111 1111"


def count_digits(match):
    return len(re.findall("[0-9]", match))


def reference_luhn_check(match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= count_digits(match) <= 19 and reference_luhn_check(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= count_digits(match) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RECOGNIZERS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    """Return the detected spans for each text as (kind, start, end, score) tuples."""
    rows = to_records(
        detect_pii(frame(spark, list(enumerate(texts)))).orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_spans_match_reference_regexes(spark):
    fragments = [
        *"a@.+-_% ()01é😀\n",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "0000000000007",
        CARD,
    ]
    fragments += ["+1 (555) 010", "0199", "30569309025904", "@d-e.f"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"{CARD} 1",
    ]

    actual = [
        [span[:3] for span in spans if span[0] in REFERENCE_RECOGNIZERS]
        for spans in collect_pii_spans(spark, texts)
    ]

    assert actual == list(map(plain_spans, texts))
    assert {
        span[0] for spans in actual for span in spans
    } == REFERENCE_RECOGNIZERS.keys()


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    expected = {
        f"{CARD}": [("card", CARD, 0.7)],
        f"My VISA is {CARD}": [("card", CARD, 1.0)],
        f"{CARD} is the tracking code": [("card", CARD, 0.55)],
        f"visa{'.' * 50}{CARD}, revisable": [("card", CARD, 0.7)],
        "card 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.45)],
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.7)],
        "IBAN: BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 1.0)],
        "to SA0380000000608010167519.": [("iban", "SA0380000000608010167519", 0.7)],
        "IBAN GB83 WEST 1234 5698 7654 32": [],
        "SSN 078-05-1120": [("ssn", "078-05-1120", 0.75)],
        "SSN 666-05-1120": [],
        "order 078-05-1120": [],
        "(212) 555-0100": [],
        "Téléphone: (212) 555-0100": [("local_phone", "(212) 555-0100", 0.55)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 0.9)],
    }
    actual = {
        text: [(kind, text[start:end], score) for kind, start, end, score in spans]
        for text, spans in zip(expected, collect_pii_spans(spark, expected))
    }
    assert actual == expected


def test_very_long_texts_do_not_cause_stack_overflow(spark):
    adversarial_texts = [
        "a" * 500_000 + "@",
        "1" * 500_000 + ".1",
        "1 " * 250_000,
        "+1" + " " * 500_000,
    ]
    *adversarial_spans, long_domain_spans, repeated_spans = collect_pii_spans(
        spark, [*adversarial_texts, "a@b" + ".c" * 200_000, "é a@b.c" * 20_000]
    )
    assert not any(adversarial_spans)
    assert long_domain_spans == [("email", 0, 400_003, 0.7)]
    assert [span[1] for span in repeated_spans] == list(range(2, 140_000, 7))


def test_preserves_input_rows(spark):
    docs = frame(spark, [(None, "a@b.c"), (1, None), (1, None)])
    assert_same_rows(detect_pii(docs).drop("spans"), docs.drop("spans"))
    assert to_tuples(detect_pii(frame(spark, []))) == []


def test_query_matches_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_texts
):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = plain_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RECOGNIZERS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    result = queries.personal_data(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(result))
    assert_same_rows(result, expected)
