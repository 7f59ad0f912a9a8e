"""Summary tables for distribution charts, computed over all rows rather than a sample."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lendloom.functions.sql import literal, quote
from lendloom.operators.frames import (
    aggregate,
    with_columns,
    double_exprs,
    small_frame,
    to_long,
)
from lendloom.operators.quantiles import quantiles

# Whiskers extend up to this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

type Bounds = Mapping[str, tuple[float | None, float | None]]


def quantile_bounds(
    df: DataFrame, columns: Sequence[str], lower: float = 0.01, upper: float = 0.99
) -> Bounds:
    """Compute each column's exact lower and upper quantiles as bounds for trimming outliers."""
    quantiles_by_column = quantiles(df, double_exprs(columns), [lower, upper])
    return {name: result.values for name, result in quantiles_by_column.items()}


def trim_to_bounds(df: DataFrame, bounds: Bounds, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and column, keeping values within the inclusive bounds."""
    bounds_df = small_frame(
        df.sparkSession,
        [(name, *column_bounds) for name, column_bounds in bounds.items()],
        "column_name string, lower_bound double, upper_bound double",
    )
    return _unpivot_in_bounds(df, bounds, keep).join(
        broadcast(bounds_df), "column_name"
    )


def class_histogram(
    df: DataFrame, bounds: Bounds, label_column: str, num_bins: int = 40
) -> DataFrame:
    """Compute equal-width histograms of the trimmed values; densities integrate to 1 per class.

    All classes share the same bin edges, the last bin includes its upper edge, and empty bins are
    included. A column with one distinct value after trimming has zero range and produces no rows.
    """
    values_df = _unpivot_in_bounds(df, bounds, [label_column])
    ranges_df = aggregate(
        values_df,
        ["column_name"],
        {"low": "min(value)", "width": f"(max(value) - min(value)) / {num_bins}"},
    )
    binned_df = with_columns(
        values_df.join(broadcast(ranges_df.filter("width > 0")), "column_name"),
        {"bin": f"int(least({num_bins - 1}, floor((value - low) / width)))"},
    )
    group_keys = ["column_name", label_column, "low", "width"]
    histograms_df = aggregate(
        aggregate(binned_df, [*group_keys, "bin"], {"size": "count(1)"}),
        group_keys,
        {
            "sizes": "map_from_entries(collect_list(struct(bin, size)))",
            "total": "sum(size)",
        },
    )
    count_expr = "coalesce(try_element_at(sizes, bin), 0)"
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {num_bins - 1})) AS bin"
    ).selectExpr(
        "column_name",
        quote(label_column),
        "bin",
        "low + bin * width AS bin_start",
        "width",
        f"{count_expr} AS value_count",
        f"{count_expr} / (total * width) AS density",
    )


def class_box_stats(df: DataFrame, bounds: Bounds, label_column: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of the trimmed values for labels 0 and 1."""
    class_exprs = {
        (name, label): f"if({quote(label_column)} = {label}, {expr}, NULL)"
        for name, expr in _in_bounds_exprs(bounds).items()
        for label in (0, 1)
    }
    quartiles = quantiles(df, class_exprs, [0.25, 0.5, 0.75])
    quartiles_df = small_frame(
        df.sparkSession,
        [(*key, *result.values) for key, result in quartiles.items()],
        f"column_name string, {quote(label_column)} int, q1 double, median double, q3 double",
    )
    max_whisker_length = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    is_inlier = (
        f"(value BETWEEN q1 - {max_whisker_length} AND q3 + {max_whisker_length})"
    )
    return aggregate(
        _unpivot_in_bounds(df, bounds, [label_column]).join(
            broadcast(quartiles_df), ["column_name", label_column]
        ),
        ["column_name", label_column],
        {
            "value_count": "count(1)",
            "q1": "max(q1)",
            "median": "max(median)",
            "q3": "max(q3)",
            "whisker_low": f"min(value) FILTER (WHERE {is_inlier})",
            "whisker_high": f"max(value) FILTER (WHERE {is_inlier})",
            "outliers": f"count_if(NOT {is_inlier})",
        },
    )


def _in_bounds_exprs(bounds: Bounds) -> dict[str, str]:
    return {
        name: f"CASE WHEN double({quote(name)}) BETWEEN {literal(low)} AND {literal(high)} "
        f"THEN double({quote(name)}) END"
        for name, (low, high) in bounds.items()
    }


def _unpivot_in_bounds(df: DataFrame, bounds: Bounds, keep: Sequence[str]) -> DataFrame:
    return to_long(df, keep, _in_bounds_exprs(bounds), "column_name").filter(
        "value IS NOT NULL"
    )
