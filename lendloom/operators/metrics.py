"""Ranking metrics for scores against binary (0/1) labels.

Scores are neither rounded nor binned unless documented otherwise, and rows without a finite score
are excluded. Rows are pre-aggregated per distinct score, so heavily tied scores do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from lendloom.functions.scalar import finite_or_null
from lendloom.functions.sql import quote
from lendloom.operators.frames import aggregate, with_columns
from lendloom.operators.ranking import RANGE_ID, with_range_id, with_running_sums
from lendloom.runtime import checkpointed

_CLASS_COUNTS = {
    "positives": "count_if(_label = 1)",
    "negatives": "count_if(_label = 0)",
}
_CLASS_TOTALS = {
    "positives": "coalesce(sum(positives), 0)",
    "negatives": "coalesce(sum(negatives), 0)",
}
_PAIR_COUNT_EXPR = "double(sum(positives)) * sum(negatives)"
_BINS_PER_LOG_UNIT = 1024


def roc_auc(
    scored_df: DataFrame,
    label_column: str,
    score_column: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``roc_auc`` per group.

    The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with
    ties counting as half; it is null if either class is absent. Pairs are counted without being
    materialized, first within each score range and then across ranges.
    """
    counts_df = with_columns(
        _counts_per_score(scored_df, label_column, score_column, group_keys),
        {"wins": "positives / 2 * negatives"},
    )
    bucketed_df = with_range_id(counts_df, ["_score"], group_keys)
    range_counts_df = _merge_score_ranges(
        bucketed_df, [*group_keys, RANGE_ID], "_score", wins="sum(wins)"
    )
    return _merge_score_ranges(
        range_counts_df,
        group_keys,
        RANGE_ID,
        roc_auc=f"try_divide(sum(wins), {_PAIR_COUNT_EXPR})",
    )


def approx_roc_auc(
    scored_df: DataFrame,
    label_column: str,
    score_column: str,
    group_keys: Sequence[str] = (),
    tolerance: float = 0.002,
) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` accurate to ``tolerance`` per group.

    A single scan counts rows in narrow logarithmic bins. Only pairs within a bin can be misranked,
    so the same counts give an error bound. If scores are clustered so tightly that the bound
    exceeds the tolerance, the exact AUC is computed instead.
    """
    binned_df = with_columns(
        _labelled_scores(scored_df, label_column, score_column, group_keys),
        {
            "negative": "_score < 0",
            "bin": f"floor(ln(abs(_score)) * {_BINS_PER_LOG_UNIT})",
        },
    )
    bin_counts_df = aggregate(
        binned_df,
        [*group_keys, "negative", "bin"],
        {**_CLASS_COUNTS, "low": "min(_score)", "high": "max(_score)"},
    )
    half_pairs_expr = "positives / 2 * negatives"
    estimates_df = _merge_score_ranges(
        with_columns(
            bin_counts_df,
            {"wins": half_pairs_expr, "doubt": f"if(low < high, {half_pairs_expr}, 0)"},
        ),
        group_keys,
        "low",
        auc_estimate=f"try_divide(sum(wins), {_PAIR_COUNT_EXPR})",
        error_bound=f"try_divide(sum(doubt), {_PAIR_COUNT_EXPR})",
    )
    estimates_df = checkpointed(estimates_df)
    if estimates_df.filter(col("error_bound") > tolerance).isEmpty():
        return estimates_df.drop("error_bound")
    return roc_auc(scored_df, label_column, score_column, group_keys).withColumnRenamed(
        "roc_auc", "auc_estimate"
    )


def threshold_counts(
    scored_df: DataFrame,
    label_column: str,
    score_column: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Count true and false positives at or above each distinct score, for ROC and PR curves."""
    counts_df = _counts_per_score(
        scored_df, label_column, score_column, group_keys
    ).withColumnRenamed("_score", "threshold")
    sum_columns = {"true_positives": "positives", "false_positives": "negatives"}
    return with_running_sums(counts_df, [desc("threshold")], sum_columns, group_keys)


def roc_curve(counts_df: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute true and false positive rates at each threshold from ``threshold_counts``."""
    return counts_df.filter("threshold IS NOT NULL").selectExpr(
        *map(quote, group_keys),
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, true_positives_total) AS tpr",
        "try_divide(false_positives, false_positives_total) AS fpr",
    )


def precision_recall_curve(
    counts_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute precision and recall at each threshold from ``threshold_counts``."""
    return counts_df.filter("threshold IS NOT NULL").selectExpr(
        *map(quote, group_keys),
        "threshold",
        "true_positives + false_positives AS flagged",
        "try_divide(true_positives, true_positives + false_positives) AS precision",
        "try_divide(true_positives, true_positives_total) AS recall",
    )


def average_precision(
    counts_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute non-interpolated average precision from the output of ``threshold_counts``."""
    precision_expr = "try_divide(true_positives, true_positives + false_positives)"
    weighted_mean_expr = (
        f"try_divide(sum(positives * {precision_expr}), sum(positives))"
    )
    return aggregate(
        counts_df,
        group_keys,
        {
            "scored_rows": "coalesce(sum(positives + negatives), 0)",
            "positives": _CLASS_TOTALS["positives"],
            "average_precision": f"if(sum(negatives) > 0, {weighted_mean_expr}, NULL)",
        },
    )


def fold_summary(
    scored_df: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Return ``row_count`` and ``fold_auc`` for each ``fold``, along with overall metrics.

    ``mean_auc`` and ``std_auc`` (population standard deviation) weight all folds equally, and
    ``oof_auc`` is the pooled AUC over all rows.
    """
    # Emit each row twice: once for its own fold and once with a null fold for the pooled AUC.
    exploded_df = scored_df.selectExpr(
        "explode(array(fold, NULL)) AS fold", quote(label_column), quote(score_column)
    )
    fold_filter = "FILTER (WHERE fold IS NOT NULL)"
    fold_struct = (
        "struct(fold, positives + negatives AS row_count, roc_auc AS fold_auc)"
    )
    summary_df = aggregate(
        roc_auc(exploded_df, label_column, score_column, ["fold"]),
        [],
        {
            "folds": f"collect_list({fold_struct}) {fold_filter}",
            "mean_auc": f"avg(roc_auc) {fold_filter}",
            "std_auc": f"stddev_pop(roc_auc) {fold_filter}",
            "oof_auc": "max(roc_auc) FILTER (WHERE fold IS NULL)",
        },
    )
    return summary_df.selectExpr(
        "inline(sort_array(folds))", "mean_auc", "std_auc", "oof_auc"
    )


def _labelled_scores(
    scored_df: DataFrame,
    label_column: str,
    score_column: str,
    group_keys: Sequence[str],
) -> DataFrame:
    """Keep rows without a finite score but null their labels, so every group is still reported."""
    score_expr = finite_or_null(quote(score_column))
    return scored_df.selectExpr(
        *map(quote, group_keys),
        f"{score_expr} AS _score",
        f"if({score_expr} IS NULL, NULL, {quote(label_column)}) AS _label",
    )


def _counts_per_score(
    scored_df: DataFrame,
    label_column: str,
    score_column: str,
    group_keys: Sequence[str],
) -> DataFrame:
    labelled_df = _labelled_scores(scored_df, label_column, score_column, group_keys)
    return aggregate(labelled_df, [*group_keys, "_score"], _CLASS_COUNTS)


def _merge_score_ranges(
    ranges_df: DataFrame, group_keys: Sequence[str], order_by: str, **agg_exprs: str
) -> DataFrame:
    """Merge adjacent score ranges, counting each positive as outranking all lower-range negatives."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quote, group_keys))}" if group_keys else ""
    )
    negatives_below = (
        f"sum(negatives) OVER ({partition_clause} ORDER BY {order_by}) - negatives"
    )
    pair_counts_df = with_columns(
        ranges_df, {"wins": f"wins + double(positives) * ({negatives_below})"}
    )
    return aggregate(pair_counts_df, group_keys, {**_CLASS_TOTALS, **agg_exprs})
