"""Aggregations of child rows per parent key.

A rollup has two phases. ``aggregate_totals`` reduces rows to fixed-size totals per key, and
``finalize_features`` derives features from them. Totals are partially aggregated before the
shuffle, so even a heavily skewed key sends only one row per task. The same phases support batch
and streaming aggregations and, with ``merge_totals`` between them, incremental refreshes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

from pyspark.sql import DataFrame

from lendloom.functions.scalar import normalize_status
from lendloom.functions.sql import alias_expressions, literal, quote, string_array
from lendloom.operators.frames import (
    aggregate,
    finite_value_exprs,
    small_frame,
    to_long,
)
from lendloom.operators.ranking import top_n_per_group

ALL_STATISTICS = ("mean", "min", "max", "sum", "std")

# Up to this cardinality, a column's distinct count is computed with a bitmap alongside the totals.
MAX_BITMAP_VALUES = 256


@dataclass(frozen=True)
class StatusPivot:
    """A count and a ratio per status label: ``<prefix>_<label>_count`` and ``_ratio``.

    Ratios are relative to all of the key's non-null statuses, including those not in ``labels``.
    A key with no non-null statuses gets nulls.
    """

    column: str
    prefix: str
    labels: tuple[str, ...] = ()
    case: str = "lower"

    @property
    def label_formula(self) -> str:
        """The SQL expression that normalizes a row's status to its label."""
        return normalize_status(quote(self.column), self.case)

    def feature(self, label: str, statistic: str) -> str:
        """Return the name of a label's ``count`` or ``ratio`` column."""
        return f"{self.prefix}_{label}_{statistic}"

    def with_labels_found_in(
        self, df: DataFrame, max_labels: int | None = None
    ) -> "StatusPivot":
        """Return a copy of this pivot extended with every label that occurs in ``df``.

        Each label becomes two columns, so ``max_labels`` guards against pivoting free text.
        """
        labels_df = df.selectExpr(f"{self.label_formula} AS label").dropna().distinct()
        label_rows = (
            labels_df.collect()
            if max_labels is None
            else labels_df.take(max_labels + 1)
        )
        if max_labels is not None and len(label_rows) > max_labels:
            raise ValueError(f"{self.column} has over {max_labels} statuses to pivot.")
        return replace(
            self, labels=tuple(sorted({*self.labels, *(row[0] for row in label_rows)}))
        )


@dataclass(frozen=True)
class RollupSpec:
    """The features to compute per ``key``, named ``<prefix>_<column>_<statistic>``.

    Attributes:
        measures: Statistics per numeric column, over its finite values. If there are none, the sum
            is 0 and the rest are null. ``std`` is the sample standard deviation.
        flags: 0/1 columns, which get a rate (``mean``) and a count (``sum``).
        distinct: Columns whose distinct non-null values are counted exactly (``nunique``). These
            counts cannot be merged, so only ``roll_up`` on a batch computes them.
        status: A status column to pivot.
        record_count: Whether to count the key's rows.
    """

    key: str
    prefix: str
    measures: Mapping[str, Sequence[str]] = field(default_factory=dict)
    flags: Sequence[str] = ()
    distinct: Sequence[str] = ()
    status: StatusPivot | None = None
    record_count: bool = False


def roll_up(df: DataFrame, spec: RollupSpec, find_labels: bool = False) -> DataFrame:
    """Compute one row of features per key in a single aggregation.

    For distinct counts, a column-pruned scan first collects each column's values, and a bitmap then
    tracks which occur per key. High-cardinality columns fall back to an exact count in a second
    aggregation. With ``find_labels``, statuses that the pivot does not list get columns too.
    """
    known_values = _collect_low_cardinality_values(df, spec.distinct)
    if find_labels and spec.status:
        statuses_df = _get_column_values(df, spec.status.column, known_values)
        spec = replace(spec, status=spec.status.with_labels_found_in(statuses_df))
    bitmap_exprs = {
        f"{name}__distinct": _bitmap_distinct_count_expr(name, values)
        for name, values in known_values.items()
    }
    totals_df = aggregate_totals(df, spec, bitmap_exprs)
    if high_cardinality_cols := [
        name for name in spec.distinct if name not in known_values
    ]:
        count_exprs = {
            f"{name}__distinct": f"count(DISTINCT {quote(name)})"
            for name in high_cardinality_cols
        }
        totals_df = totals_df.join(
            aggregate(df, [spec.key], count_exprs), spec.key, "left"
        )
    return finalize_features(totals_df, spec)


def aggregate_totals(
    df: DataFrame, spec: RollupSpec, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate a batch or a stream into mergeable totals per key, plus any ``extra_aggs``."""
    input_exprs = finite_value_exprs(spec.measures) | {
        name: quote(name) for name in spec.flags
    }
    input_exprs |= {f"{name}__text": f"string({quote(name)})" for name in spec.distinct}
    if spec.status:
        input_exprs["_label"] = spec.status.label_formula

    agg_exprs = _additive_total_exprs(spec) | dict(extra_aggs or {})
    for name in spec.measures:
        column = quote(name)
        agg_exprs |= {
            f"{name}__n": f"count({column})",
            f"{name}__sum": f"coalesce(sum({column}), 0D)",
            f"{name}__min": f"min({column})",
            f"{name}__max": f"max({column})",
            f"{name}__m2": f"coalesce(var_pop({column}) * count({column}), 0D)",
        }
    return aggregate(
        df.selectExpr(quote(spec.key), *alias_expressions(input_exprs)),
        [spec.key],
        agg_exprs,
    )


def merge_totals(
    new_df: DataFrame, old_df: DataFrame, spec: RollupSpec, highest: Sequence[str] = ()
) -> DataFrame:
    """Merge existing totals into those of the keys in ``new_df``.

    Squared deviations merge by the pairwise formula of Chan, Golub and LeVeque, which is numerically
    stable for large values with low variance. Columns in ``highest`` keep the larger value.
    """

    def build_sum_expr(column: str) -> str:
        return f"new.{quote(column)} + coalesce(old.{quote(column)}, 0)"

    merge_exprs = {
        name: f"greatest(new.{quote(name)}, old.{quote(name)})" for name in highest
    }
    merge_exprs |= {name: build_sum_expr(name) for name in _additive_total_exprs(spec)}
    for name in spec.measures:
        n, sum_col, min_col, max_col, _ = _moment_columns(name)
        mean_delta = (
            f"(try_divide(new.{sum_col}, new.{n}) - try_divide(old.{sum_col}, old.{n}))"
        )
        m2_correction = f"try_divide({mean_delta} * {mean_delta} * new.{n} * old.{n}, new.{n} + old.{n})"
        merge_exprs |= {
            f"{name}__n": build_sum_expr(f"{name}__n"),
            f"{name}__sum": build_sum_expr(f"{name}__sum"),
            f"{name}__min": f"least(new.{min_col}, old.{min_col})",
            f"{name}__max": f"greatest(new.{max_col}, old.{max_col})",
            f"{name}__m2": f"{build_sum_expr(f'{name}__m2')} + coalesce({m2_correction}, 0)",
        }
    joined_df = new_df.alias("new").join(old_df.alias("old"), spec.key, "left")
    return joined_df.selectExpr(quote(spec.key), *alias_expressions(merge_exprs))


def finalize_features(
    totals_df: DataFrame, spec: RollupSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive features from totals, passing the columns in ``keep`` through."""
    features = {}
    for name, statistics in spec.measures.items():
        n, sum_col, min_col, max_col, m2 = _moment_columns(name)
        stat_exprs = {
            "mean": f"if({min_col} = {max_col}, {min_col}, try_divide({sum_col}, {n}))",
            "min": min_col,
            "max": max_col,
            "sum": sum_col,
            "std": f"CASE WHEN {n} > 1 THEN if({min_col} = {max_col}, 0D, sqrt({m2} / ({n} - 1))) END",
        }
        features |= {
            f"{spec.prefix}_{name}_{stat}": stat_exprs[stat] for stat in statistics
        }
    for name in spec.flags:
        flag_count = quote(f"{name}__raised")
        features[f"{spec.prefix}_{name}_mean"] = f"{flag_count} / _rows"
        features[f"{spec.prefix}_{name}_sum"] = flag_count
    for name in spec.distinct:
        features[f"{spec.prefix}_{name}_nunique"] = quote(f"{name}__distinct")
    if status := spec.status:
        count_cols = {label: quote(f"_status__{label}") for label in status.labels}
        for label, count_col in count_cols.items():
            features[status.feature(label, "count")] = (
                f"if(_statuses > 0, {count_col}, NULL)"
            )
        for label, count_col in count_cols.items():
            features[status.feature(label, "ratio")] = (
                f"try_divide({count_col}, _statuses)"
            )
    if spec.record_count:
        features[f"{spec.prefix}_record_count"] = "_rows"
    return totals_df.selectExpr(
        *map(quote, [spec.key, *keep]), *alias_expressions(features)
    )


def _collect_low_cardinality_values(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Collect the distinct values of each column whose cardinality fits in a bitmap."""
    if not columns:
        return {}
    string_exprs = {name: f"string({quote(name)})" for name in columns}
    distinct_df = to_long(df, [], string_exprs, "column_name").dropna().distinct()
    values_by_column = {name: [] for name in columns}
    for row in top_n_per_group(
        distinct_df, ["value"], MAX_BITMAP_VALUES + 1, ["column_name"]
    ).collect():
        values_by_column[row.column_name].append(row.value)
    return {
        name: values
        for name, values in values_by_column.items()
        if len(values) <= MAX_BITMAP_VALUES
    }


def _get_column_values(
    df: DataFrame, column: str, known_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return a DataFrame with a column's values, using ``known_values`` to skip a scan if possible."""
    if column not in known_values:
        return df
    rows = [(value,) for value in known_values[column]]
    return small_frame(df.sparkSession, rows, f"{quote(column)} string")


def _bitmap_distinct_count_expr(column: str, values: Sequence[str]) -> str:
    """Build an aggregate counting how many of ``values`` occur. Bit 0 of a word means no match."""
    text_col = quote(f"{column}__text")
    bit_positions = (
        f"int(array_position({string_array(chunk)}, {text_col}))"
        for chunk in batched(values, 63)
    )
    words = (
        f"coalesce(bit_or(shiftleft(1L, {position})), 0L) & -2L"
        for position in bit_positions
    )
    return " + ".join(["0L", *(f"bit_count({word})" for word in words)])


def _additive_total_exprs(spec: RollupSpec) -> dict[str, str]:
    """Build the aggregate expressions for totals that merge by addition."""
    count_exprs = {"_rows": "count(1)"}
    count_exprs |= {
        f"{name}__raised": f"count_if({quote(name)} = 1)" for name in spec.flags
    }
    if spec.status:
        count_exprs["_statuses"] = "count(_label)"
        for label in spec.status.labels:
            count_exprs[f"_status__{label}"] = f"count_if(_label = {literal(label)})"
    return count_exprs


def _moment_columns(measure: str) -> list[str]:
    return [
        quote(f"{measure}__{suffix}") for suffix in ("n", "sum", "min", "max", "m2")
    ]
