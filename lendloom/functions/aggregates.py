"""Aggregate expressions that handle constant columns correctly.

Merging partial moments introduces rounding error, so a constant column can show a tiny variance.
These expressions detect constant columns by comparing the minimum and maximum, which are exact.
"""

from lendloom.functions.scalar import is_finite


def sample_std(value: str) -> str:
    """Return the sample standard deviation: null for fewer than two values, 0 if all are equal."""
    return f"stddev_samp({value}) * int(min({value}) < max({value}))"


def correlation(x: str, y: str) -> str:
    """Return the Pearson correlation, or null if either input is constant.

    ``x`` and ``y`` must be null in the same rows.
    """
    pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) AND {is_finite(pearson)} "
        f"THEN greatest(-1D, least(1D, {pearson})) END"
    )
