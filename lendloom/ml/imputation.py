"""Fit per-feature imputation and scaling statistics for linear models and forests."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from lendloom.functions.scalar import finite_or_null, is_finite
from lendloom.functions.sql import literal
from lendloom.ml.dictionary import CategoryDictionary
from lendloom.operators.frames import (
    aggregate,
    aggregate_per_column,
    double_exprs,
    to_long,
)
from lendloom.operators.quantiles import medians

NUMERIC_STRATEGIES = ("median", "mean", "most_frequent", "constant")
CATEGORICAL_STRATEGIES = ("most_frequent", "constant")

# Fill values for the 'constant' strategy.
NUMERIC_FILL_VALUE = 0.0
CATEGORICAL_FILL_VALUE = "missing_value"


@dataclass(frozen=True)
class ColumnState:
    """Fitted preprocessing state for one feature.

    Attributes:
        role: 'categorical' for strings, 'binary' for exactly two distinct numbers, else 'numeric'.
        kept: False if the column was entirely missing in training.
        has_indicator: Whether a 0/1 missing indicator flags the imputed values.
        scale: For numeric columns, the population standard deviation after imputation, or 1 if
            that is 0.
        indicator_scale: The equivalent scale for the missing indicator.
    """

    column_name: str
    role: str
    kept: bool
    fill_number: float | None = None
    fill_text: str | None = None
    has_indicator: bool = False
    scale: float | None = None
    indicator_scale: float | None = None


def fit_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Mapping[str, str],
    add_indicators: bool,
) -> list[ColumnState]:
    """Fit the state of numeric and binary columns, given an imputation strategy for each role."""
    for strategy in strategies.values():
        _check_strategy(strategy, NUMERIC_STRATEGIES)
    if not columns:
        return []
    exprs = double_exprs(columns)
    moments = _compute_moments(df, exprs)
    binary_modes = _find_binary_column_modes(df, exprs, moments)

    states = [
        ColumnState(name, "numeric", False)
        for name in columns
        if not moments[name].present
    ]
    for role, strategy in strategies.items():
        role_cols = [
            name
            for name in columns
            if moments[name].present and (name in binary_modes) == (role == "binary")
        ]
        if (role, strategy) == ("binary", "most_frequent"):
            fill_values = binary_modes
        else:
            fill_values = _compute_fill_values(
                df, {name: exprs[name] for name in role_cols}, strategy, moments
            )
        states += [
            _build_numeric_state(moments[name], role, fill_values[name], add_indicators)
            for name in role_cols
        ]
    return states


def fit_categorical_columns(
    df: DataFrame, exprs: Mapping[str, str], strategy: str
) -> tuple[list[ColumnState], CategoryDictionary]:
    """Fit the state and category dictionary of categorical columns."""
    _check_strategy(strategy, CATEGORICAL_STRATEGIES)
    if strategy == "constant":
        imputed_exprs = {
            name: f"coalesce({expr}, {literal(CATEGORICAL_FILL_VALUE)})"
            for name, expr in exprs.items()
        }
        dictionary = CategoryDictionary.fit(df, imputed_exprs)
        fill_values = dict.fromkeys(exprs, CATEGORICAL_FILL_VALUE)
    else:
        dictionary = CategoryDictionary.fit(df, exprs)
        fill_values = dictionary.modes
    states = [
        ColumnState(
            name, "categorical", dictionary.sizes[name] > 0, fill_text=fill_values[name]
        )
        for name in exprs
    ]
    return states, dictionary


def _check_strategy(strategy: str, choices: Sequence[str]) -> None:
    if strategy not in choices:
        raise ValueError(
            f"Unknown fill strategy {strategy!r}; choose from {', '.join(choices)}."
        )


def _compute_moments(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, Row]:
    agg_exprs = {
        # Exclude the all-null row that aggregate_per_column adds.
        "total": "count(1) - 1",
        "present": "count(value)",
        "low": "min(value)",
        "high": "max(value)",
        "mean": "avg(value)",
        "variance": "var_pop(value)",
    }
    moments_df = aggregate_per_column(
        df, exprs, agg_exprs, then=finite_or_null("value")
    )
    return {row.column_name: row for row in moments_df.collect()}


def _find_binary_column_modes(
    df: DataFrame, exprs: Mapping[str, str], moments: Mapping[str, Row]
) -> dict[str, float]:
    """Return the mode of each binary column, where every observed value is the min or the max."""
    is_max_exprs = {
        name: f"CASE {exprs[name]} "
        f"WHEN {literal(stats.low)} THEN 0 WHEN {literal(stats.high)} THEN 1 END"
        for name, stats in moments.items()
        if _could_be_binary(stats)
    }
    if not is_max_exprs:
        return {}
    counts_df = aggregate_per_column(
        df, is_max_exprs, {"at_ends": "count(value)", "highs": "sum(value)"}
    )
    return {
        name: (
            moments[name].high if 2 * num_at_max > num_at_bounds else moments[name].low
        )
        for name, num_at_bounds, num_at_max in counts_df.collect()
        if num_at_bounds == moments[name].present
    }


def _could_be_binary(moments: Row) -> bool:
    """Screen for binary columns, whose variance reaches the Bhatia-Davis upper bound."""
    if moments.low == moments.high:
        return False
    max_variance = (moments.high - moments.mean) * (moments.mean - moments.low)
    return not moments.variance < max_variance / 2


def _compute_fill_values(
    df: DataFrame, exprs: Mapping[str, str], strategy: str, moments: Mapping[str, Row]
) -> dict[str, float]:
    if strategy == "constant" or not exprs:
        return dict.fromkeys(exprs, NUMERIC_FILL_VALUE)
    if strategy == "mean":
        return {name: moments[name].mean for name in exprs}
    if strategy == "median":
        return medians(df, exprs)
    long_df = to_long(df, [], exprs, "column_name").filter(is_finite("value"))
    counts_df = aggregate(long_df, ["column_name", "value"], {"size": "count(1)"})
    modes_df = aggregate(
        counts_df, ["column_name"], {"mode": "min_by(value, struct(-size, value))"}
    )
    return dict(map(tuple, modes_df.collect()))


def _build_numeric_state(
    moments: Row, role: str, fill_value: float, add_indicators: bool
) -> ColumnState:
    observed_rate = moments.present / moments.total
    missing_rate = (moments.total - moments.present) / moments.total
    has_indicator = add_indicators and missing_rate > 0
    if role == "binary":
        return ColumnState(
            moments.column_name, role, True, fill_value, has_indicator=has_indicator
        )

    # The imputed column is a mixture of the observed values and a constant.
    variance = (
        observed_rate * moments.variance
        + observed_rate * missing_rate * (moments.mean - fill_value) ** 2
    )
    is_constant = moments.low == moments.high and (
        missing_rate == 0 or math.isclose(fill_value, moments.low)
    )
    return ColumnState(
        moments.column_name,
        role,
        True,
        fill_value,
        has_indicator=has_indicator,
        scale=(
            1.0 if is_constant or not 0 < variance < math.inf else math.sqrt(variance)
        ),
        indicator_scale=(
            math.sqrt(observed_rate * missing_rate) if has_indicator else None
        ),
    )
