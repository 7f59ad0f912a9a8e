"""Synthetic corpus test data: generated prose, low-quality text and edge cases."""

import random
from collections import Counter
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """row rank tie body start spans size count copies target name node first group
    kept distance n_words fingerprint component_id token_ids decoded score toxic cues payload digest
    weight cell usable""".split()
)

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el in or ur é".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of pseudo-words with occasional line breaks."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        starts_sentence = not words or words[-1][-2] == "."
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(words).strip()


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


SHARED_PASSAGE = generate_text(1, 70)
LONG_TEXT = f"{generate_text(2, 42_000)} {SHARED_PASSAGE}"

EDGE_CASE_DOCUMENTS = [
    make_document(-5, f"{generate_text(3, 60)} {SHARED_PASSAGE}"),
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c", None, None),
    make_document(4, "One"),
    make_document(5, LONG_TEXT, source="books"),
    *[make_document(6, generate_text(4, 80))] * 2,
    make_document(7, f"{generate_text(5, 60)} left"),
    make_document(7, f"{generate_text(5, 60)} right {generate_text(6, 200)}"),
    make_document(8, generate_text(7, 90), None, None),
    make_document(
        9, "ÀB\u00a0İ ΟΔΟΣ e\u0301 \x1c\x85 漢字 😀 it's <|endoftext|> \0 1½"
    ),
    make_document(10, "echo " * 300),
    make_document(2**62, generate_text(4, 80)),
    make_document(None, f"{SHARED_PASSAGE} {generate_text(8, 100)}"),
    make_document(None, None, None, None),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def deduplicate_and_sort_documents(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct (doc_id, text) pairs sorted by ID (nulls last), then by signed text hash."""

    def sort_key(document: tuple) -> tuple:
        doc_id, text = document
        return (
            doc_id is None,
            doc_id,
            xxhash.xxh64_intdigest((text or "").encode(), 42) ^ 2**63,
        )

    return sorted({row[:2] for row in rows}, key=sort_key)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
