"""Pairwise-complete Pearson correlations, using the rows where both columns are finite."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from lendloom.functions.aggregates import correlation
from lendloom.functions.scalar import is_finite
from lendloom.functions.sql import array, quote, string_array
from lendloom.operators.frames import aggregate, with_columns, pack_into_array
from lendloom.operators.ranking import abs_desc_order, top_n


def label_correlations(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Return the ``pair_count`` and ``correlation`` with the label for each ``column_name``."""
    index_pairs = [(index, len(columns)) for index in range(len(columns))]
    return _correlate(df, [*columns, label_column], index_pairs).selectExpr(
        "column_a AS column_name", "pair_count", "correlation"
    )


def top_correlations(correlations_df: DataFrame, count: int = 20) -> DataFrame:
    """Return the top ``label_correlations`` rows ranked by absolute value, preserving signs."""
    ranked_df = top_n(
        correlations_df, [abs_desc_order("correlation"), "column_name"], count
    )
    return ranked_df.select("column_name", "rank", "pair_count", "correlation")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full matrix as ``column_a``, ``column_b``, ``pair_count``, ``correlation`` rows."""
    upper_triangle_df = _correlate(
        df, columns, list(combinations_with_replacement(range(len(columns)), 2))
    )
    cell_expr = "struct(column_a, column_b)"
    transposed_expr = "struct(column_b AS column_a, column_a AS column_b)"
    return upper_triangle_df.selectExpr(
        f"explode(array_distinct(array({cell_expr}, {transposed_expr}))) AS cell",
        "pair_count",
        "if(column_a = column_b, signum(correlation), correlation) AS correlation",
    ).select("cell.*", "pair_count", "correlation")


def _correlate(
    df: DataFrame, columns: Sequence[str], index_pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Correlate the given column index pairs in one scan with fixed-size aggregation state."""
    packed_df = pack_into_array(df, [f"double({quote(name)})" for name in columns])
    left_indices, right_indices = (
        array((str(pair[side]) for pair in index_pairs), "int") for side in (0, 1)
    )
    values_df = packed_df.selectExpr(
        "cells", f"posexplode({left_indices}) AS (pair, a)"
    ).selectExpr("pair", "cells[a] AS x", f"cells[{right_indices}[pair]] AS y")
    both_finite = f"{is_finite('x')} AND {is_finite('y')}"
    correlations_df = aggregate(
        with_columns(
            values_df, {side: f"if({both_finite}, {side}, NULL)" for side in "xy"}
        ),
        ["pair"],
        {"pair_count": "count(x)", "correlation": correlation("x", "y")},
    )
    names_expr = string_array(columns)
    return correlations_df.selectExpr(
        f"{names_expr}[{left_indices}[pair]] AS column_a",
        f"{names_expr}[{right_indices}[pair]] AS column_b",
        "pair_count",
        "correlation",
    )
