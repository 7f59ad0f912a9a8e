"""Column profiling. Reports are computed per column, so their size is bounded by the schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from lendloom.functions.aggregates import sample_std
from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import (
    alias_expressions,
    array,
    literal,
    quote,
    struct,
    string_array,
)
from lendloom.operators.frames import (
    aggregate,
    aggregate_per_column,
    with_columns,
    double_exprs,
    finite_value_exprs,
    float_columns,
    small_frame,
    text_columns,
    to_long,
    with_null_row,
)
from lendloom.operators.quantiles import medians, quantiles
from lendloom.operators.ranking import top_n, top_n_per_group

PERCENTILES = {"p1": 0.01, "p5": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
RANGE_AND_PERCENTILES = {"min": 0.0, **PERCENTILES, "max": 1.0}
LOW_CARDINALITY_LIMIT = 20

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14

# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
_KLL_SIZE = 8192
_MERGE_BUCKETS = 256


def overview(frame: DataFrame, label: str) -> DataFrame:
    """Return one row with ``row_count``, ``column_count`` and the label mean (null if absent)."""
    rate_expr = f"avg({quote(label)})" if label in frame.columns else "double(NULL)"
    return frame.selectExpr(
        "count(1) AS row_count",
        f"{len(frame.columns)} AS column_count",
        f"{rate_expr} AS default_rate",
    )


def missing_counts(
    frame: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``missing_count`` (null or NaN) and ``missing_percent`` per group and column."""
    value_exprs = _nan_to_null_exprs(frame, columns)
    counts_df = aggregate(
        frame,
        group_cols,
        {
            "_rows": "count(1)",
            "_present": array(f"count({expr})" for expr in value_exprs.values()),
        },
    )
    counts_df = counts_df.selectExpr(
        *group_cols, "_rows", "posexplode(_present) AS (slot, present)"
    )
    return counts_df.selectExpr(
        *group_cols,
        f"{string_array(columns)}[slot] AS column_name",
        "_rows - present AS missing_count",
        "try_divide(100D * (_rows - present), _rows) AS missing_percent",
    )


def top_missing_columns(counts_df: DataFrame, n: int = 10) -> DataFrame:
    """Rank the ``n`` columns with the most missing values in a ``missing_counts`` report."""
    ranked_df = top_n(counts_df, [desc("missing_count"), "column_name"], n)
    return ranked_df.select("column_name", "rank", "missing_count", "missing_percent")


def column_census(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``distinct_count``, its ``kind`` and that kind's column count."""
    float_cols = set(float_columns(frame))
    value_exprs = {}
    for name, expr in _nan_to_null_exprs(frame, columns).items():
        number_expr, text_expr = (
            (expr, "NULL") if name in float_cols else ("NULL", expr)
        )
        struct_expr = struct(
            {"number": f"double({number_expr})", "text": f"string({text_expr})"}
        )
        value_exprs[name] = f"if({expr} IS NULL, NULL, {struct_expr})"
    kind_expr = f"""CASE
        WHEN array_contains({string_array(text_columns(frame))}, column_name) THEN 'categorical'
        WHEN distinct_count = 2 THEN 'binary'
        WHEN distinct_count BETWEEN 3 AND {LOW_CARDINALITY_LIMIT} THEN 'low_cardinality'
        ELSE 'continuous'
    END"""
    counts_df = aggregate_per_column(
        frame, value_exprs, {"distinct_count": "count(DISTINCT value)"}
    )
    classified_df = counts_df.selectExpr(
        "column_name", f"{kind_expr} AS kind", "distinct_count"
    )
    return with_columns(
        classified_df, {"columns_of_kind": "int(count(1) OVER (PARTITION BY kind))"}
    )


def approx_distinct_counts(frame: DataFrame) -> DataFrame:
    """Return each column's exact ``value_count`` and a HyperLogLog ``distinct_estimate``."""
    hash_exprs = {
        name: f"if({expr} IS NULL, NULL, xxhash64({expr}))"
        for name, expr in _nan_to_null_exprs(frame, frame.columns).items()
    }
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(value, {_HLL_BITS}))"
    return aggregate_per_column(
        frame,
        hash_exprs,
        {
            "value_count": "count(value)",
            "distinct_estimate": f"least({estimate_expr}, count(value))",
        },
    )


def rate_by_category(
    frame: DataFrame, columns: Sequence[str], label: str, n: int = 10
) -> DataFrame:
    """Return each column's top ``n`` categories by label rate, treating null as a category."""
    long_df = to_long(
        frame, [label], {name: quote(name) for name in columns}, "column_name"
    )
    rates_df = aggregate(
        long_df.withColumnRenamed("value", "category"),
        ["column_name", "category"],
        {"applicants": "count(1)", "rate": f"avg({quote(label)})"},
    )
    order_by = [desc("rate"), asc_nulls_last("category")]
    return top_n_per_group(rates_df, order_by, n, ["column_name"]).selectExpr(
        "column_name", "rank", "category", "applicants", "100 * rate AS default_percent"
    )


def approx_percentiles(
    frame: DataFrame, columns: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Approximate ``exact_percentiles`` to 0.1% rank error in one scan, using KLL sketches.

    The count and the quantiles 0 and 1 stay exact.
    """
    sketches_expr = array(
        f"kll_sketch_agg_double({expr}, {_KLL_SIZE})"
        for expr in finite_value_exprs(columns).values()
    )
    # Merge in two stages, by bucket and then by column, so no single task receives all sketches.
    bucketed_df = with_columns(
        with_null_row(frame), {"_lane": f"spark_partition_id() % {_MERGE_BUCKETS}"}
    )
    merged_df = aggregate(
        aggregate(bucketed_df, ["_lane"], {"sketches": sketches_expr}).selectExpr(
            "posexplode(sketches)"
        ),
        ["pos"],
        {"sketch": f"kll_merge_agg_double(col, {_KLL_SIZE})"},
    )
    count_expr = "kll_sketch_get_n_double(sketch)"
    estimate_exprs = {
        name: f"if({count_expr} > 0, kll_sketch_get_quantile_double(sketch, {literal(float(q))}), NULL)"
        for name, q in percentiles.items()
    }
    return merged_df.selectExpr(
        alias_expressions(
            {
                "column_name": f"{string_array(columns)}[pos]",
                "value_count": count_expr,
                **estimate_exprs,
            }
        )
    )


def exact_percentiles(
    frame: DataFrame, columns: Sequence[str], percentiles: Mapping[str, float]
) -> DataFrame:
    """Return the ``value_count`` and the named quantiles of each column's finite values."""
    results = quantiles(frame, double_exprs(columns), list(percentiles.values()))
    fields = ", ".join(f"{quote(name)} double" for name in percentiles)
    return small_frame(
        frame.sparkSession,
        [(name, result.count, *result.values) for name, result in results.items()],
        f"column_name string, value_count bigint, {fields}",
    )


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample std, range and exact percentiles of each column's finite values."""
    agg_exprs = {"mean": "avg(value)", "std": sample_std("value")}
    moments_df = aggregate_per_column(
        frame, double_exprs(columns), agg_exprs, then=finite_or_null("value")
    )
    percentiles_df = exact_percentiles(frame, columns, RANGE_AND_PERCENTILES)
    stats_df = moments_df.join(percentiles_df, "column_name")
    return stats_df.select(
        "column_name", "value_count", "mean", "std", *RANGE_AND_PERCENTILES
    )


def medians_by_class(frame: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each column's exact median for label 0 and for label 1."""
    series = {
        (
            name,
            class_value,
        ): f"if({quote(label)} = {literal(class_value)}, {expr}, NULL)"
        for name, expr in double_exprs(columns).items()
        for class_value in (0, 1)
    }
    class_medians = medians(frame, series)
    return small_frame(
        frame.sparkSession,
        [(name, class_medians[name, 0], class_medians[name, 1]) for name in columns],
        "column_name string, non_default_median double, default_median double",
    )


def audit_join_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return one row of exact join metrics: duplicates, orphans, unmatched parents and key skew."""
    distinct_rows_df = aggregate(child_df, child_df.columns, {"_copies": "count(1)"})
    combined_df = distinct_rows_df.selectExpr(
        quote(key), "_copies", "1 AS _unique", "false AS _known"
    ).union(parent_df.selectExpr(quote(key), "0L", "0", "true"))
    key_stats_df = aggregate(
        combined_df,
        [key],
        {"size": "sum(_copies)", "unique": "sum(_unique)", "known": "any(_known)"},
    )
    return key_stats_df.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "coalesce(sum(size - `unique`), 0) AS repeated_rows",
        "count_if(size > 0) AS key_count",
        "coalesce(sum(if(known, 0, size)), 0) AS orphan_rows",
        "count_if(size = 0) AS parents_without_rows",
        "coalesce(max(size), 0) AS max_rows_per_key",
    )


def _nan_to_null_exprs(frame: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Build SQL expressions that replace NaN with null and normalize -0.0 by adding zero."""
    float_cols = set(float_columns(frame))
    return {
        name: (
            f"(nanvl({quote(name)}, NULL) + 0D)" if name in float_cols else quote(name)
        )
        for name in columns
    }
