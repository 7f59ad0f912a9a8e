"""Filter out documents whose text statistics are outliers for their language and source."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, struct, when

from lendloom.llm.corpus import select_with_row_struct, text_bytes
from lendloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_mahalanobis_distance,
)
from lendloom.llm.staging import staged
from lendloom.operators.frames import with_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_BYTES = b"#*$%&|<>"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# The feature vector: each SQL expression and its scale, the variation expected in ordinary prose.
# The arcsine square root transform stabilises the variance of proportions. Length is excluded
# because a long document does not imply low quality.
STATISTICS = {
    "word_length": ("ln(word_chars / n_words)", 0.08),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.04),
    "punctuation": ("asin(sqrt(n_punctuation / word_chars))", 0.05),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.08),
    "digits": ("asin(sqrt(n_digits / word_chars))", 0.10),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.20),
    "repeated_words": ("asin(sqrt(n_repeat_words / n_words))", 0.20),
}

# Masks of the byte values counted in word_chars, n_symbols, n_capitals, n_digits and n_punctuation.
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(byte_values))
        for byte_values in (
            set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode()),
            SYMBOL_BYTES,
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            set(string.punctuation.encode()) - set(SYMBOL_BYTES),
        )
    ],
    np.int64,
)


def evaluate_quality(
    documents: DataFrame, support: float = 0.75, confidence: float = 0.9999
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` per row.

    A document fails the base rules if it has fewer than 50 words, or more than half of them are in
    repeated trigrams. The rest are scored against the minimum covariance determinant estimate of
    the ``STATISTICS`` for their ``lang`` and ``source``. They are kept if the squared Mahalanobis
    ``distance`` is within the chi-square quantile ``confidence``. Estimates use all documents that
    pass the base rules, and are robust to an outlier fraction of ``1 - support``.

    Null and empty texts have zero counts, fail, and get a null distance. Long texts are not
    truncated. Null is treated as a regular language or source. Duplicates each get a row but are
    deduplicated for fitting, so they cannot skew an estimate. A document that is alone in its group
    is kept. Empty input returns an empty result. Other columns are ignored.
    """
    counts_df = staged(documents.select("doc_id", *_group_and_count_columns()))
    flagged_df = _with_quality_flag(
        counts_df, _fit_group_estimates(counts_df, support), confidence
    )
    return flagged_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept"
    )


def without_low_quality(
    documents: DataFrame, support: float = 0.75, confidence: float = 0.9999
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns.

    Counts are recomputed while filtering. This avoids shuffling the texts to join them with their
    quality flags, unless there are too many languages and sources to broadcast the estimates.
    """
    estimates_df = _fit_group_estimates(
        staged(documents.select(*_group_and_count_columns())), support
    )
    flagged_df = _with_quality_flag(
        select_with_row_struct(documents, *_group_and_count_columns()),
        estimates_df,
        confidence,
    )
    return flagged_df.select(inline(when(col("kept"), array("row"))))


def compute_text_counts(text: bytes) -> tuple[int, ...]:
    """Compute ``COUNT_COLUMNS`` for UTF-8 text, ignoring blank lines. Byte classes are ASCII."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars, n_symbols, *other_counts = (_BYTE_CLASSES @ histogram).tolist()
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        len(lines),
        *other_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(trigram_counts.get, trigrams), np.int64) > 1
    )
    return int(np.minimum(np.diff(starts), 3).sum()) + 3


def _group_and_count_columns() -> list[Column]:
    @arrow_udf(", ".join(f"{name} bigint" for name in COUNT_COLUMNS))
    def compute_counts_udf(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [compute_text_counts(text.as_py()) for text in texts], np.int64
        )
        return pa.StructArray.from_arrays(
            list(counts.reshape(-1, len(COUNT_COLUMNS)).T), COUNT_COLUMNS
        )

    group_key = struct(col("lang").cast("string"), col("source").cast("string"))
    return [group_key.alias("group"), compute_counts_udf(text_bytes()).alias("counts")]


def _with_statistics(counts_df: DataFrame) -> DataFrame:
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    scaled_exprs = {
        name: f"IF({base_failed}, NULL, {expr} / {scale})"
        for name, (expr, scale) in STATISTICS.items()
    }
    return with_columns(
        counts_df.select("*", "counts.*"), {"base_failed": base_failed, **scaled_exprs}
    )


def _fit_group_estimates(counts_df: DataFrame, support: float) -> DataFrame:
    valid_df = _with_statistics(counts_df).filter("NOT base_failed")
    features_df = staged(valid_df.select("group", *STATISTICS).distinct())
    return fit_mcd(features_df, list(STATISTICS), support)


def _with_quality_flag(
    counts_df: DataFrame, estimates_df: DataFrame, confidence: float
) -> DataFrame:
    scored_df = _with_statistics(counts_df).join(estimates_df, "group", "left")
    scored_df = scored_df.withColumn(
        "distance", squared_mahalanobis_distance(list(STATISTICS))
    )
    is_inlier = col("distance") <= chi_square_quantile(confidence, len(STATISTICS))
    return scored_df.withColumn("kept", ~col("base_failed") & is_inlier)
