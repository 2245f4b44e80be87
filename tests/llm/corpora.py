"""Helpers for building small synthetic test corpora."""

import random
import re

from threadwarden.execution import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count document draw epoch ids known learns link n offset place position row score shard size "
    "spans start taken tokens word _stretch"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "Éé\N{NO-BREAK SPACE}x\x1cy\x85z 😀 \0",
    "1234 5678",
    "x" * 70 + " " + "x" * 70 + "y",
]


def words_of(text):
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, n_words: int, n_types: int = 5000) -> list[str]:
    """Sample ``n_words`` words from a vocabulary of size ``n_types``."""
    return [f"w{rng.randrange(n_types)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def numbered(texts, seed: int = 0) -> dict[int, str | None]:
    """Assign sparse random ids, including negative and very large ones, to texts or word lists."""
    ids = random.Random(seed).sample(range(-50, 5 * len(texts)), len(texts))
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return {i + (i % 7 == 0) * 2**62: text for i, text in zip(ids, texts)}


def frame(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    rows = rows.items() if isinstance(rows, dict) else rows
    df = create_local_df(spark, rows, schema).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))
