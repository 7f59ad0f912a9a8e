"""Exact quantiles of many columns without sorting or collecting their values.

Spark's ``percentile`` holds all distinct values of a column in one task. This module finds the
target ranks by iterative histogram refinement instead. The first scan counts values in logarithmic
bins. Each further scan splits only the unresolved bins containing a target rank into 65,536
sub-bins. A bin is resolved when its values are all equal or the rank is its first or last, which
takes at most five scans for any 64-bit values and usually two or three. Only bin counts are
shuffled, and at most two bins per quantile are collected and broadcast.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendloom.functions.scalar import is_finite
from lendloom.functions.sql import array, literal
from lendloom.operators.frames import (
    aggregate,
    with_columns,
    pack_into_array,
    small_frame,
)

_BINS_PER_LOG_UNIT = 64
_SPLIT_PARTS = 1 << 16
_BIN_CONTENT = {"size": "count(1)", "low": "min(value)", "high": "max(value)"}


@dataclass(frozen=True)
class Quantiles:
    """The finite value count and quantiles of a series. Quantiles are None if the count is 0."""

    count: int
    values: tuple[float | None, ...]


def quantiles[K: Hashable](
    df: DataFrame, series: Mapping[K, str], probabilities: Sequence[float]
) -> dict[K, Quantiles]:
    """Compute the quantiles of each series, interpolated linearly at position ``q * (n - 1)``.

    A series is a SQL expression of type double; nulls, NaN and infinities are ignored.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(f"Probabilities must lie between 0 and 1: {probabilities}")
    resolved_bins = _locate(df, list(series.values()), [probabilities] * len(series))
    return {
        name: Quantiles(
            count=bins[0].total if bins else 0,
            values=tuple(
                _interpolate(bins, probability) for probability in probabilities
            ),
        )
        for name, bins in zip(series, resolved_bins)
    }


def medians[K: Hashable](
    df: DataFrame, series: Mapping[K, str]
) -> dict[K, float | None]:
    """Compute the exact median of each series, averaging the middle two values for an even count."""
    return {
        name: result.values[0] for name, result in quantiles(df, series, [0.5]).items()
    }


def lower_quantiles(
    df: DataFrame, series: Sequence[str], probabilities: Sequence[Sequence[float]]
) -> list[list]:
    """Return the values at ``floor(q * (n - 1))`` for each non-empty series and its probabilities.

    Nothing is interpolated, so bigint series keep full precision.
    """
    return [
        [
            _value_at_rank(bins, math.floor(probability * (bins[0].total - 1)))
            for probability in series_probs
        ]
        for bins, series_probs in zip(_locate(df, series, probabilities), probabilities)
    ]


class _Bin(NamedTuple):
    """A histogram bin of ``size`` consecutively ranked values, beginning at rank ``start``."""

    series: int
    total: int
    start: int
    size: int
    low: float
    high: float

    def hides(self, probabilities: Sequence[float]) -> bool:
        """Return whether a quantile needs an interior value not determined by the bin's bounds."""
        positions = [probability * (self.total - 1) for probability in probabilities]
        ranks = [
            round_fn(position)
            for position in positions
            for round_fn in (math.floor, math.ceil)
        ]
        return self.low < self.high and any(
            0 < rank - self.start < self.size - 1 for rank in ranks
        )


def _locate(
    df: DataFrame, series: Sequence[str], probabilities: Sequence[Sequence[float]]
) -> list[list[_Bin]]:
    """Refine the histogram until all target ranks are resolved and return their bins per series."""
    if not series:
        return []
    probabilities_expr = array(
        array(literal(float(q)) for q in row) for row in probabilities
    )
    # A bin is needed if it holds the rank just below or just above the position of a quantile.
    contains_target_rank = (
        f"exists({probabilities_expr}[series], "
        "q -> q * (total - 1) > start - 1 AND q * (total - 1) < start + size)"
    )

    resolved_bins = [[] for _ in series]
    histogram_df = _log_histogram(_values(df, dict(enumerate(series))))
    while True:
        unresolved_bins = []
        for row in (
            histogram_df.filter(contains_target_rank)
            .selectExpr(*_Bin._fields)
            .collect()
        ):
            target_bin = _Bin(*row)
            if target_bin.hides(probabilities[target_bin.series]):
                unresolved_bins.append(target_bin)
            else:
                resolved_bins[target_bin.series].append(target_bin)
        if not unresolved_bins:
            return resolved_bins
        unresolved_series = {
            bin_.series: series[bin_.series] for bin_ in sorted(unresolved_bins)
        }
        histogram_df = _split_bins(_values(df, unresolved_series), unresolved_bins)


def _values(df: DataFrame, series: Mapping[int, str]) -> DataFrame:
    exploded_df = pack_into_array(df, series.values()).selectExpr(
        "posexplode_outer(cells)"
    )
    values_df = exploded_df.selectExpr(
        f"{array(map(str, series))}[pos] AS series", "col AS value"
    )
    return values_df.filter(is_finite("value"))


def _log_histogram(values_df: DataFrame) -> DataFrame:
    binned_df = with_columns(
        values_df,
        {
            "negative": "value < 0",
            "bin": f"floor(ln(abs(double(value))) * {_BINS_PER_LOG_UNIT})",
        },
    )
    return with_columns(
        aggregate(binned_df, ["series", "negative", "bin"], _BIN_CONTENT),
        {
            "start": "sum(size) OVER (PARTITION BY series ORDER BY low) - size",
            "total": "sum(size) OVER (PARTITION BY series)",
        },
    )


def _split_bins(values_df: DataFrame, bins: Sequence[_Bin]) -> DataFrame:
    value_type = dict(values_df.dtypes)["value"]
    parent_bins_df = small_frame(
        values_df.sparkSession,
        [(bin_.series, bin_.total, bin_.start, bin_.low, bin_.high) for bin_ in bins],
        f"series int, total bigint, offset bigint, lowest {value_type}, highest {value_type}",
    )
    in_range_df = values_df.join(broadcast(parent_bins_df), "series").filter(
        "value BETWEEN lowest AND highest"
    )
    sub_bin_expr = f"floor((value - lowest) / (highest - lowest) * {_SPLIT_PARTS})"
    sub_bins_df = aggregate(
        with_columns(in_range_df, {"part": sub_bin_expr}),
        ["series", "total", "offset", "part"],
        _BIN_CONTENT,
    )
    start_expr = (
        "offset + sum(size) OVER (PARTITION BY series, offset ORDER BY low) - size"
    )
    return with_columns(sub_bins_df, {"start": start_expr})


def _value_at_rank(bins: Sequence[_Bin], rank: int) -> float:
    target_bin = next(bin_ for bin_ in bins if 0 <= rank - bin_.start < bin_.size)
    return (
        target_bin.high
        if rank == target_bin.start + target_bin.size - 1
        else target_bin.low
    )


def _interpolate(bins: Sequence[_Bin], probability: float) -> float | None:
    if not bins:
        return None
    position = probability * (bins[0].total - 1)
    lower = _value_at_rank(bins, math.floor(position))
    upper = _value_at_rank(bins, math.ceil(position))
    weight = position - math.floor(position)
    if math.isinf(upper - lower):
        return lower * (1 - weight) + upper * weight
    return lower + (upper - lower) * weight
