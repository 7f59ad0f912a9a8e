"""Tests for profiling degenerate columns, approximation accuracy and model error analysis."""

import pytest

from lendloom.operators import correlation, distributions, errors, profiling
from lendloom.queries import history_profiles
from lendloom.queries.history_profiles_sql import HISTORY_AMOUNTS
from tests.support import INF, NAN, assert_row_contains, collect_by_key, run_sql, values

SCHEMA = "label int, x double, y double, same double, blank double"
ROWS = [
    (0, 1, 1, 0.1, None),
    (0, 2, 3, 0.1, NAN),
    (1, None, 9, 0.1, None),
    (1, 4, 4, 0.1, INF),
]
COLUMNS = ["x", "y", "same", "blank"]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["few rows", "no rows"])
def test_every_column_is_reported_even_without_values(table, rows):
    df = table(rows, SCHEMA)
    reports = [
        profiling.describe(df, COLUMNS),
        profiling.column_census(df, COLUMNS),
        profiling.missing_counts(df, COLUMNS),
        profiling.medians_by_class(df, COLUMNS, "label"),
        profiling.approx_distinct_counts(df.drop("label")),
        profiling.approx_percentiles(df, COLUMNS, profiling.PERCENTILES),
        correlation.label_correlations(df, COLUMNS, "label"),
    ]
    summary, *other_reports = (
        collect_by_key(report, "column_name") for report in reports
    )
    assert all(set(report) == set(COLUMNS) for report in (summary, *other_reports))
    assert_row_contains(
        summary["blank"], value_count=0, mean=None, std=None, p50=None, max=None
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constants(table):
    matrix = correlation.correlation_matrix(table(ROWS, SCHEMA), COLUMNS).collect()
    stats_by_pair = {(a, b): (count, r) for a, b, count, r in matrix}
    assert len(matrix) == len(stats_by_pair) == 16
    assert (
        stats_by_pair["x", "y"]
        == stats_by_pair["y", "x"]
        == (3, pytest.approx(13 / 14))
    )
    assert stats_by_pair["x", "x"] == (3, 1)
    assert stats_by_pair["same", "y"] == stats_by_pair["same", "same"] == (4, None)
    assert stats_by_pair["blank", "x"] == (0, None)


def test_distinct_count_includes_infinity_excludes_nan_and_merges_signed_zeros(table):
    rows = [(0.0, 2**62), (-0.0, 2**62 + 1), (INF, 2**62 + 2), (NAN, None)]
    df = table(rows, "x double, big bigint")
    column_stats = collect_by_key(
        profiling.column_census(df, ["x", "big"]), "column_name"
    )
    assert_row_contains(column_stats["x"], kind="binary", distinct_count=2)
    assert_row_contains(column_stats["big"], kind="low_cardinality", distinct_count=3)


def test_histograms_and_box_plots_skip_degenerate_columns(table):
    df = table(ROWS, SCHEMA)
    bounds = distributions.quantile_bounds(df, COLUMNS)
    bins = distributions.class_histogram(df, bounds, "label").collect()
    assert {row.column_name for row in bins} == {"y"}
    assert sum(row.density * row.width for row in bins) == pytest.approx(2)
    box_stats = distributions.class_box_stats(df, bounds, "label").collect()
    assert {row.column_name for row in box_stats} == {"x", "y", "same"}


def test_approx_history_quantiles_are_within_rank_error_bound(spark, rough_folder):
    amounts = run_sql(rough_folder, HISTORY_AMOUNTS).to_pandas().dropna()
    groups = amounts.groupby(["source_table", "column_name"]).value
    estimates = history_profiles.approx_history_quantiles(spark, rough_folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        samples = groups.get_group((row.source_table, row.column_name))
        size = len(samples)
        assert (row.value_count, row.min, row.max) == (
            size,
            samples.min(),
            samples.max(),
        )
        for name, probability in profiling.PERCENTILES.items():
            assert (samples < row[name]).sum() <= (probability + 0.001) * size + 1
            assert (samples <= row[name]).sum() >= (probability - 0.001) * size - 1


def test_approx_history_distinct_counts_are_within_tolerance(spark, rough_folder):
    estimates = history_profiles.approx_distinct_counts(spark, rough_folder).toPandas()
    for table_name, table_estimates in estimates.groupby("source_table"):
        history_pdf = run_sql(rough_folder, f"SELECT * FROM {table_name}").to_pandas()
        assert set(table_estimates.column_name) == set(history_pdf.columns)
        for row in table_estimates.itertuples():
            column = history_pdf[row.column_name]
            assert row.value_count == column.count()
            assert row.distinct_estimate == pytest.approx(
                column.nunique(), rel=0.05, abs=2
            )


def test_errors_are_ranked_by_confidence_and_then_by_key(table):
    rows = [
        (1, 1, 0.35),
        (2, 1, 0.4),
        (3, 1, 0.8),
        (4, 0, 0.1),
        (5, 0, 0.5),
        (0, 1, 0.4),
    ]
    classified_df = errors.with_error_groups(
        table(rows, "id int, label int, oof_pred double"), "label"
    )
    error_cases = errors.error_cases(classified_df, "id").collect()
    assert {row.id: (row.error_group, row.rank) for row in error_cases} == {
        5: ("false_positive", 1),
        1: ("false_negative", 1),
        0: ("false_negative", 2),
        2: ("false_negative", 3),
    }
    assert values(errors.worst_errors(classified_df, "id", count=1), "id", "id") == [
        1,
        5,
    ]


def test_empty_error_group_is_still_reported(table):
    df = table(
        [(1, 0.2, 10), (1, 0.4, 20), (0, 0.1, 90)], "label int, oof_pred double, x int"
    )
    classified_df = errors.with_error_groups(df, "label")
    summary = collect_by_key(errors.error_summary(classified_df), "error_group")
    assert_row_contains(
        summary["false_positive"], row_count=0, mean_oof_pred=None, median_oof_pred=None
    )
    assert_row_contains(
        summary["false_negative"], share_of_all_rows=2 / 3, median_oof_pred=0.3
    )
    profile = errors.error_profile(classified_df, ["x"]).first().asDict()
    assert_row_contains(
        profile, overall_median=20, false_negative_gap=-5, false_positive_gap=None
    )


def test_features_map_to_first_matching_input_column(table):
    features = [
        "score_2_3_prod",
        "score_mean",
        "numeric__amt_credit",
        "score_2",
        "amt_credit_x",
    ]
    ranked_df = table(enumerate(features), "rank int, feature string")
    mapped_df = errors.map_features_to_inputs(
        ranked_df, ["amt", "amt_credit", "score_2"]
    )
    assert values(mapped_df, "column_name", "position") == [
        "score_2",
        "amt_credit",
        "amt",
    ]


def test_reports_match_hand_computed_values(table):
    df = table(ROWS, SCHEMA).selectExpr("*", "if(y > 2, 'high', NULL) AS word")
    assert profiling.overview(df, "label").collect() == [(4, 6, 0.5)]
    top_missing_df = profiling.top_missing_columns(
        profiling.missing_counts(df, COLUMNS), 2
    )
    assert top_missing_df.collect() == [("blank", 1, 3, 75), ("x", 2, 1, 25)]
    assert sorted(profiling.rate_by_category(df, ["word"], "label").collect()) == [
        ("word", 1, "high", 3, pytest.approx(200 / 3)),
        ("word", 2, None, 1, 0),
    ]


def test_box_plot_stats_match_hand_computed_values(table):
    df = table([(1, x) for x in (1, 2, 3, 4, 8, 999)], "label int, x double")
    box_stats_df = distributions.class_box_stats(df, {"x": (0.0, 100.0)}, "label")
    assert box_stats_df.collect() == [("x", 1, 5, 2, 3, 4, 1, 4, 1)]
