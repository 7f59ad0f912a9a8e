"""Classifier error analysis: identify misclassified rows and compare them with the full dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.functions.scalar import flag
from lendloom.functions.sql import array, literal, quote, struct, string_array
from lendloom.operators.frames import aggregate, with_columns, double_exprs, small_frame
from lendloom.operators.quantiles import medians
from lendloom.operators.ranking import (
    Order,
    abs_desc_order,
    top_n,
    top_n_per_group,
    with_rank,
)

ERROR_GROUPS = ("false_positive", "false_negative")


def with_error_groups(
    scored_df: DataFrame, label_column: str, threshold: float = 0.5
) -> DataFrame:
    """Apply a threshold to ``oof_pred`` and add ``y_true``, ``y_pred`` and ``error_group``.

    Scores at or above the threshold predict 1. Correctly classified rows have a null group. The
    result is the input to the other error analysis functions in this module.
    """
    predictions_df = with_columns(
        scored_df,
        {
            "y_true": quote(label_column),
            "y_pred": flag(f"oof_pred >= {literal(threshold)}"),
        },
    )
    group_expr = """CASE
        WHEN y_true = 0 AND y_pred = 1 THEN 'false_positive'
        WHEN y_true = 1 AND y_pred = 0 THEN 'false_negative'
    END"""
    return with_columns(predictions_df, {"error_group": group_expr})


def error_cases(predictions_df: DataFrame, key: str) -> DataFrame:
    """Return all misclassified rows with their ``rank`` per error group, most confident first."""
    return with_rank(
        _filter_misclassified(predictions_df),
        _error_severity_order(key),
        ["error_group"],
    )


def worst_errors(predictions_df: DataFrame, key: str, count: int = 10) -> DataFrame:
    """Return the most confident misclassifications in each error group, with their ``rank``."""
    return top_n_per_group(
        _filter_misclassified(predictions_df),
        _error_severity_order(key),
        count,
        ["error_group"],
    )


def error_summary(predictions_df: DataFrame) -> DataFrame:
    """Return each error group's size, share of all rows and mean/median score, even if empty."""
    score_exprs = {
        group: f"if(error_group = '{group}', oof_pred, NULL)" for group in ERROR_GROUPS
    }
    median_scores = medians(predictions_df, score_exprs)
    summary_expr = array(
        struct(
            {
                "error_group": literal(group),
                "row_count": f"count({score_expr})",
                "share_of_all_rows": f"try_divide(count({score_expr}), count(1))",
                "mean_oof_pred": f"avg({score_expr})",
                "median_oof_pred": f"double({literal(median_scores[group])})",
            }
        )
        for group, score_expr in score_exprs.items()
    )
    return predictions_df.selectExpr(f"{summary_expr} AS groups").selectExpr(
        "inline(groups)"
    )


def error_profile(predictions_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each numeric column's overall median with its median in each error group.

    Columns are ranked by the absolute difference between the false-negative and overall medians.
    """
    value_exprs = {}
    for name, expr in double_exprs(columns).items():
        value_exprs[name, "overall"] = expr
        for group in ERROR_GROUPS:
            value_exprs[name, group] = f"if(error_group = '{group}', {expr}, NULL)"
    median_values = medians(predictions_df, value_exprs)
    segments = ("overall", *ERROR_GROUPS)
    profile_df = small_frame(
        predictions_df.sparkSession,
        [
            (name, *(median_values[name, segment] for segment in segments))
            for name in columns
        ],
        "column_name string, "
        + ", ".join(f"{segment}_median double" for segment in segments),
    )
    gaps_df = with_columns(
        profile_df,
        {f"{group}_gap": f"{group}_median - overall_median" for group in ERROR_GROUPS},
    )
    ranked_df = top_n(
        gaps_df, [abs_desc_order("false_negative_gap"), "column_name"], len(columns)
    )
    return ranked_df.select("column_name", "rank", *gaps_df.columns[1:])


def map_features_to_inputs(
    ranked_df: DataFrame, input_columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Map ranked ``feature`` names to their input columns and return the top ``count`` columns.

    A prefix such as ``numeric__`` is ignored. Each feature maps to the input column with the same
    name, or else to the first input whose name plus an underscore is a prefix of the feature name.
    Unmatched features are dropped. The result contains each input's ``position`` and
    ``column_name``, plus its highest-ranked feature row.
    """
    names_expr = string_array(input_columns)
    unprefixed_df = with_columns(
        ranked_df, {"_bare": "regexp_replace(feature, '(?s)^.*?__', '')"}
    )
    source_expr = f"""if(
        array_contains({names_expr}, _bare),
        _bare,
        get(filter({names_expr}, name -> startswith(_bare, concat(name, '_'))), 0)
    )"""
    matched_df = with_columns(unprefixed_df, {"column_name": source_expr}).filter(
        "column_name IS NOT NULL"
    )
    best_row_expr = f"min_by(struct({', '.join(map(quote, ranked_df.columns))}), rank)"
    best_matches_df = aggregate(
        matched_df, ["column_name"], {"best": best_row_expr}
    ).select("column_name", "best.*")
    return top_n(best_matches_df, ["rank"], count, "position").select(
        "position", *best_matches_df.columns
    )


def _filter_misclassified(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.filter("error_group IS NOT NULL")


def _error_severity_order(key: str) -> Order:
    return [F.expr("if(y_pred = 1, -oof_pred, oof_pred)"), quote(key)]
