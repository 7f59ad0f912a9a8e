"""Row-wise statistics across columns, ignoring nulls."""

from collections.abc import Sequence
from itertools import combinations


def row_count(values: Sequence[str]) -> str:
    """Count the non-null values in each row."""
    return "(" + " + ".join(f"int({value} IS NOT NULL)" for value in values) + ")"


def row_sum(values: Sequence[str]) -> str:
    """Return the row-wise sum, or 0 if there are no non-null values."""
    return "(" + (" + ".join(f"coalesce({value}, 0)" for value in values) or "0") + ")"


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean, or null if all values are null."""
    return f"try_divide({row_sum(values)}, {row_count(values)})"


def row_min(values: Sequence[str]) -> str:
    """Return the row-wise minimum."""
    return f"least({', '.join(values)}, NULL)"


def row_max(values: Sequence[str]) -> str:
    """Return the row-wise maximum."""
    return f"greatest({', '.join(values)}, NULL)"


def row_std(values: Sequence[str]) -> str:
    """Return the row-wise sample standard deviation, or null for fewer than two non-null values.

    Uses pairwise differences rather than deviations from the mean, so the result is exactly 0
    when all values are equal.
    """
    pairwise_diffs = [f"({left} - {right})" for left, right in combinations(values, 2)]
    sum_of_squares = row_sum([f"{diff} * {diff}" for diff in pairwise_diffs])
    count = row_count(values)
    return f"sqrt(try_divide({sum_of_squares}, {count} * ({count} - 1)))"
