"""Seeded splits, samples and folds of exact sizes.

Each row gets a hash of the seed and its key. The hash thresholds between splits are computed as
exact quantiles, and a row is assigned to a split by comparing its hash with them. The rows are
never shuffled, and the result is independent of row order, partitioning and task retries. Keys
must be unique; distinct bigint keys never produce a hash collision.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from lendloom.functions.sql import literal, quote
from lendloom.operators.frames import with_columns
from lendloom.operators.quantiles import lower_quantiles

SEED = 42
MAX_CLASSES = 100

type ClassCounts = dict[int | str | None, int]


def class_counts(df: DataFrame, label: str) -> ClassCounts:
    """Return the row count per class, ordered by label."""
    counts = (
        df.groupBy(quote(label)).count().orderBy(quote(label)).take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values and cannot be a class label."
        )
    return dict(map(tuple, counts))


def with_split(
    df: DataFrame, key: str, label: str, valid_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'valid' for a stratified fraction of the rows, rounded up, else 'train'."""
    if not 0 < valid_share < 1:
        raise ValueError(f"valid_share must lie between 0 and 1, not {valid_share}.")
    counts = class_counts(df, label)
    size = math.ceil(sum(counts.values()) * Fraction(str(valid_share)))
    split_expr = _split_assignment_expr(
        df,
        _seeded_hash_expr(key, seed, "split"),
        quote(label),
        _allocate_stratified_sizes(counts, size),
    )
    return with_columns(df, {"split": f"if({split_expr} = 0, 'valid', 'train')"})


def with_stratified_sample(
    df: DataFrame, key: str, label: str, size: int | None, seed: int = SEED
) -> DataFrame:
    """Add ``sampled``, flagging a stratified sample of ``size`` rows, or all rows if None."""
    counts = class_counts(df, label)
    row_count = sum(counts.values())
    split_sizes = _allocate_stratified_sizes(
        counts, row_count if size is None else min(size, row_count)
    )
    split_expr = _split_assignment_expr(
        df, _seeded_hash_expr(key, seed, "stratified sample"), quote(label), split_sizes
    )
    return with_columns(df, {"sampled": f"{split_expr} = 0"})


def with_uniform_sample(
    df: DataFrame, key: str, size: int, seed: int = SEED
) -> DataFrame:
    """Add ``sampled``, flagging a uniform sample of ``size`` rows, capped at the row count."""
    row_count = df.count()
    split_sizes = _allocate_stratified_sizes({None: row_count}, min(size, row_count))
    split_expr = _split_assignment_expr(
        df, _seeded_hash_expr(key, seed, "uniform sample"), "NULL", split_sizes
    )
    return with_columns(df, {"sampled": f"{split_expr} = 0"})


def with_folds(
    df: DataFrame, key: str, label: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold``. Fold sizes differ by at most one, overall and within each class."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    fold_sizes, assigned_count = {}, 0
    for value, row_count in class_counts(df, label).items():
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        base_size, remainder = divmod(row_count, folds)
        fold_sizes[value] = [
            base_size + ((fold - assigned_count) % folds < remainder)
            for fold in range(folds)
        ]
        assigned_count += row_count
    fold_expr = _split_assignment_expr(
        df, _seeded_hash_expr(key, seed, "folds"), quote(label), fold_sizes
    )
    return with_columns(df, {"fold": f"{fold_expr} + 1"})


def with_balanced_weights(
    df: DataFrame, label: str, counts: ClassCounts | None = None
) -> DataFrame:
    """Add ``weight`` so that classes have equal total weight and weights sum to the row count.

    Pass precomputed class ``counts`` to avoid an extra scan.
    """
    counts = counts or class_counts(df, label)
    row_count = sum(counts.values())
    weights = {
        value: literal(row_count / (len(counts) * count))
        for value, count in counts.items()
    }
    return with_columns(
        df, {"weight": f"double({_case_by_stratum(quote(label), weights)})"}
    )


def _seeded_hash_expr(key: str, seed: int, salt: str) -> str:
    return f"xxhash64({literal(f'{salt}:{seed}')}, {quote(key)})"


def _allocate_stratified_sizes(counts: ClassCounts, size: int) -> dict:
    """Return sampled and remaining counts per class, allocating ``size`` by largest remainder."""
    if size < 0:
        raise ValueError(f"A sample cannot have {size} rows.")
    row_count = sum(counts.values())
    if row_count == 0:
        return {}
    sample_sizes = {value: size * count // row_count for value, count in counts.items()}
    by_remainder = sorted(counts, key=lambda value: -(size * counts[value] % row_count))
    for value in by_remainder[: size - sum(sample_sizes.values())]:
        sample_sizes[value] += 1
    return {
        value: [sample_sizes[value], count - sample_sizes[value]]
        for value, count in counts.items()
    }


def _split_assignment_expr(
    df: DataFrame,
    hash_expr: str,
    stratum: str,
    split_sizes: Mapping[object, Sequence[int]],
) -> str:
    """Build an expression for each row's 0-based split index, given the split sizes per class."""
    first_split, boundary_probs = {}, {}
    for value, sizes in split_sizes.items():
        *boundaries, row_count = accumulate(sizes)
        first_split[value] = boundaries.count(0)
        # Target the midpoint of two ranks to get the last hash before the boundary despite rounding.
        if probabilities := [
            (boundary - 0.5) / (row_count - 1)
            for boundary in boundaries
            if 0 < boundary < row_count
        ]:
            boundary_probs[value] = probabilities

    series = [
        f"if({stratum} <=> {literal(value)}, {hash_expr}, NULL)"
        for value in boundary_probs
    ]
    hash_thresholds = lower_quantiles(df, series, list(boundary_probs.values()))
    split_exprs = {
        value: str(split_index) for value, split_index in first_split.items()
    }
    for value, thresholds in zip(boundary_probs, hash_thresholds):
        split_exprs[value] += "".join(
            f" + int({hash_expr} > {literal(threshold)})" for threshold in thresholds
        )
    return f"int({_case_by_stratum(stratum, split_exprs)})"


def _case_by_stratum(stratum: str, exprs: Mapping[object, str]) -> str:
    branches = [
        f"WHEN {stratum} <=> {literal(value)} THEN {expr}"
        for value, expr in exprs.items()
    ]
    return f"CASE {' '.join(branches)} END" if branches else "NULL"
