"""Naive reference implementations of the text rules and models, applied one string at a time."""

import math
import string
from collections import Counter, defaultdict
from functools import cache, reduce
from urllib.parse import unquote_plus

import numpy as np
import regex

from tests.helpers import table

POSITIONS = 8000

_EMOJI_RANGES = [
    (0x1F000, 0x1FAFF),
    (0x2300, 0x23FF),
    (0x2600, 0x27BF),
    (0x2B00, 0x2BFF),
]
_EMOJI_RANGES += [
    (0xE0020, 0xE007F),
    (0x200D, 0x200D),
    (0x20E3, 0x20E3),
    (0xFE0E, 0xFE0F),
]
_SYMBOLS = set(string.punctuation + "“”´") - {"'"}
_UNBROKEN = r"\P{White_Space}+"


def normalize_whitespace(text):
    return " ".join(filter(None, text.strip().split(" ")))


def _replace_chars_with_spaces(text, predicate):
    return normalize_whitespace(
        "".join(" " if predicate(char) else char for char in text)
    )


def _strip_from_prefixes(text, prefixes):
    def truncate_at_prefix(match):
        offsets = [
            match[0][:-1].find(prefix) for prefix in prefixes if prefix in match[0][:-1]
        ]
        return match[0][: min(offsets)] + " " if offsets else match[0]

    return normalize_whitespace(regex.sub(_UNBROKEN, truncate_at_prefix, text))


def _strip_emails(segment):
    parts, output_parts = segment.split("@"), []
    while parts:
        is_email = len(parts) > 1 and parts[0] and "." in parts[1][1:-1]
        output_parts.append(" " if is_email else parts[0])
        del parts[: 2 if is_email else 1]
    return "@".join(output_parts)


def _is_laughter(token):
    return any(pattern in token for pattern in ("kk", "kaka", "kiki", "haha", "hihi"))


def normalize_text(text):
    return normalize_whitespace(text.lower())


def strip_urls(text):
    return _strip_from_prefixes(text, ("http://", "https://", "www."))


def strip_tags(text):
    return _strip_from_prefixes(text, ("@", "#", "://"))


def strip_emails(text, compat=False):
    pattern = "(?s).+" if compat else _UNBROKEN
    return normalize_whitespace(
        regex.sub(pattern, lambda match: _strip_emails(match[0]), text)
    )


def drop_digit_tokens(text):
    return " ".join(filter(regex.compile(r"\D+").fullmatch, text.split()))


def strip_sentence_punct(text):
    return _replace_chars_with_spaces(text, lambda char: char in ".,?!")


def normalize_laughter(text, compat=False):
    if compat:
        laughter_tokens = filter(_is_laughter, text.split())
        return normalize_whitespace(
            reduce(
                lambda acc, token: acc.replace(token, " ha ha "), laughter_tokens, text
            )
        )
    parts = regex.split(r"([\p{White_Space}\x1c-\x1f])", text)
    return normalize_whitespace(
        "".join(" ha ha " if _is_laughter(part) else part for part in parts)
    )


def strip_emoji(text):
    return _replace_chars_with_spaces(
        text, lambda c: any(low <= ord(c) <= high for low, high in _EMOJI_RANGES)
    )


def collapse_repeats(text):
    pairs = zip(text, " " + text)
    return normalize_whitespace(
        "".join(c for c, prev in pairs if c != prev or not regex.match(r"\w", c))
    )


def strip_symbols(text):
    return _replace_chars_with_spaces(
        text, lambda char: char in _SYMBOLS or char.isdecimal()
    )


def replace_spans(text, spans):
    """Apply ``(start, end, replacement)`` substitutions to the text."""
    for start, end, replacement in sorted(spans, reverse=True):
        text = f"{text[:start]}{replacement}{text[end:]}"
    return text


def terms(text):
    return regex.findall(r"[\p{L}\p{N}_]{2,}", text.lower())


def extract_video_id(url):
    if url is None:
        return None
    base_url, _, query = url.partition("#")[0].partition("?")
    values = [
        param[2:] for param in query.split("&") if param.startswith("v=") and param[2:]
    ]
    path = regex.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", "", base_url)
    return unquote_plus(values[0]) if values else path.rpartition("/")[2]


def macro_f1(pairs):
    """Compute the macro-averaged F1 score of ``(label, prediction)`` pairs."""
    label_counts = Counter(label for pair in pairs for label in pair)
    true_positives = Counter(label for label, predicted in pairs if label == predicted)
    return sum(
        2 * true_positives[label] / n for label, n in label_counts.items()
    ) / len(label_counts)


class Cleaner:
    """Cleaning steps that use a directory's dictionaries, word lists and abbreviation model."""

    def __init__(self, folder):
        self.rules = defaultdict(list)
        self.lists = defaultdict(set)
        self.weights = defaultdict(dict)
        for rule in sorted(
            table(folder, "rewrite_rules"), key=lambda rule: rule["rule_order"]
        ):
            if rule["rule_key"] and rule["rule_value"] is not None:
                self.rules[rule["dict_name"]].append(
                    (rule["rule_key"], rule["rule_value"])
                )
        for entry in table(folder, "word_lists"):
            if entry["entry_text"]:
                self.lists[entry["list_name"]].add(entry["entry_text"])
        for row in table(folder, "expansion_weights"):
            self.weights[row["origin"]][row["feature_kind"], row["feature"]] = row[
                "weight"
            ]
        self.longest = max(
            (len(entry.split()) for entry in self.lists["compound"]), default=1
        )

        distinct_examples = {
            tuple(row.values())[2:] for row in table(folder, "abbreviation_examples")
        }
        documents = [
            terms(comment)
            for _, _, _, comment, _ in distinct_examples
            if comment is not None
        ]
        term_freq = Counter(term for document in documents for term in document)
        doc_freq = Counter(term for document in documents for term in set(document))
        vocabulary = sorted(term_freq, key=lambda term: (-term_freq[term], term))[:1200]
        self.idf = {
            t: math.log((1 + len(documents)) / (1 + doc_freq[t])) + 1
            for t in vocabulary
        }
        self.trace, self._final_form = cache(self.trace), cache(self._final_form)

    def _replace_anywhere(self, text, dict_name):
        rules = self.rules[dict_name]
        return normalize_whitespace(
            reduce(
                lambda acc, rule: f" {rule[1]} ".join(acc.split(rule[0])), rules, text
            )
        )

    def emoticon_to_emoji(self, text):
        return self._replace_anywhere(text, "emoticon")

    def emoji_to_word(self, text):
        return self._replace_anywhere(text, "emoji_word")

    def expand_phrases(self, text, compat=False):
        text = f" {text} "
        for key, value in self.rules["phrase"]:
            spans, offset = [], text.find(f" {key} ")
            while offset >= 0:
                end = offset + 1 + len(key)
                spans.append((offset + 1, end, value))
                offset = text.find(f" {key} ", end + 1 if compat else end - 1)
            text = replace_spans(text, spans)
        return normalize_whitespace(text)

    def _final_form(self, token):
        return reduce(
            lambda acc, rule: rule[1] if acc == rule[0] else acc,
            self.rules["token"],
            token,
        )

    def expand_tokens(self, text):
        return normalize_whitespace(" ".join(map(self._final_form, text.split())))

    def occurrences(self, text):
        matches = (
            m for m in regex.finditer("[^ ]+", text) if m[0] in self.lists["ambiguous"]
        )
        return [match for match in matches if match.end() <= POSITIONS]

    def resolve_abbreviations(self, text):
        matches = self.occurrences(text)
        term_freq = Counter(
            term for term in terms(text[:POSITIONS]) if term in self.idf
        )
        norm = math.hypot(*(n * self.idf[term] for term, n in term_freq.items()))
        tfidf_features = {
            ("term", term): n * self.idf[term] / norm for term, n in term_freq.items()
        }

        def predict_expansion(match):
            position_features = {
                ("position", str(offset)): 1 for offset in range(*match.span())
            }
            features = {
                ("bias", ""): 1,
                ("abb", match[0]): 1,
                **position_features,
                **tfidf_features,
            }
            return max(
                sorted(self.weights),
                key=lambda label: sum(
                    self.weights[label].get(f, 0) * x for f, x in features.items()
                ),
            )

        return replace_spans(
            text, [(*match.span(), predict_expansion(match)) for match in matches]
        )

    def segment_words(self, text):
        remaining, words = text.split(), []
        while remaining:
            lengths = range(2, self.longest + 1)
            match_lengths = (
                n for n in lengths if " ".join(remaining[:n]) in self.lists["compound"]
            )
            n = max(match_lengths, default=1)
            words.append("_".join(remaining[:n]))
            del remaining[:n]
        return " ".join(words)

    def trace(self, text, compat=False):
        """Return the input text followed by the output of each cleaning step."""
        steps = [
            normalize_text,
            self.emoticon_to_emoji,
            strip_urls,
            lambda text: strip_emails(text, compat),
            strip_tags,
            drop_digit_tokens,
            strip_sentence_punct,
            lambda text: normalize_laughter(text, compat),
            lambda text: self.expand_phrases(text, compat),
            self.emoticon_to_emoji,
            strip_emoji,
            collapse_repeats,
            strip_symbols,
            self.expand_tokens,
            lambda text: self.resolve_abbreviations(
                text[:POSITIONS] if compat else text
            ),
            self.segment_words,
        ]
        return reduce(lambda texts, step: [*texts, step(texts[-1])], steps, [text])

    def clean(self, text, compat=False):
        return None if text is None else self.trace(text, compat)[-1]


class ConvModel:
    """Reference serving model that evaluates every convolution window over all 80 positions."""

    def __init__(self, token_vectors, conv_weights):
        self.vectors = {row["token"]: row["embedding"] for row in token_vectors}
        units = defaultdict(list)
        for unit in sorted(
            conv_weights, key=lambda unit: (unit["width"], unit["unit_no"])
        ):
            units[unit["layer"], unit["width"]].append([*unit["weights"], unit["bias"]])
        self.layers = {key: np.array(rows) for key, rows in units.items()}
        self.logits = cache(self.logits)

    def _layer(self, key, inputs):
        return np.asarray(inputs) @ self.layers[key][:, :-1].T + self.layers[key][:, -1]

    def known(self, text):
        return [
            self.vectors[word] for word in text.lower().split() if word in self.vectors
        ]

    def logits(self, text):
        pad_vector = [0.0] * len(next(iter(self.vectors.values())))
        projected = self._layer(
            ("input", 1), ([pad_vector] * 80 + self.known(text))[-80:]
        )
        features = []
        for width in (width for layer, width in self.layers if layer == "conv"):
            windows = [projected[i : i + width].ravel() for i in range(81 - width)]
            features += (
                self._layer(("conv", width), windows).max(axis=0).clip(0).tolist()
            )
        return self._layer(("output", 1), features).tolist()

    def label(self, text):
        return None if text is None else int(np.argmax(self.logits(text)))


@cache
def cleaner(folder):
    return Cleaner(folder)


@cache
def conv_model(folder):
    return ConvModel(table(folder, "token_vectors"), table(folder, "conv_weights"))
