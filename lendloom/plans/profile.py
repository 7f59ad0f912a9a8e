"""Profiling job: build exploratory reports on the raw, uncleaned applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lendloom.columns import NON_FEATURE_COLUMNS, TARGET
from lendloom.features.cleaning import union_train_test
from lendloom.operators import correlation, distributions, profiling
from lendloom.operators.frames import feature_columns, numeric_columns
from lendloom.operators.joins import join_summaries
from lendloom.runtime import checkpointed, map_concurrently, run_concurrently
from lendloom.sources.store import Store

# Columns covered by the detailed reports.
MAIN_CATEGORICAL_COLUMNS = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "occupation_type",
    "organization_type",
)
MAIN_NUMERIC_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
)

# Number of top predictors included with the main numeric columns in the correlation matrix.
MATRIX_PREDICTOR_COUNT = 12


def dataset_overview(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return the row count, column count and default rate of both application tables."""
    return union_train_test(
        profiling.overview(train_df, TARGET), profiling.overview(test_df, TARGET)
    )


def select_matrix_columns(correlations_df: DataFrame) -> list[str]:
    """Return the target, the main numeric columns and the top predictors, deduplicated."""
    top_predictors = correlation.top_correlations(
        correlations_df, MATRIX_PREDICTOR_COUNT
    ).collect()
    return list(
        dict.fromkeys(
            [
                TARGET,
                *MAIN_NUMERIC_COLUMNS,
                *(row.column_name for row in top_predictors),
            ]
        )
    )


def profile_applications(
    train_df: DataFrame, test_df: DataFrame, store: Store
) -> DataFrame:
    """Publish ten reports and a ``summary`` with one row per feature, and return the summary.

    Each run overwrites the previous reports.
    """
    spark = store.spark
    numeric_cols = numeric_columns(train_df, NON_FEATURE_COLUMNS)
    # These cover all columns and feed both a report and the summary, so they are computed once.
    missing_df, cardinality_df, stats_df, medians_df, correlations_df, bounds = (
        run_concurrently(
            spark,
            lambda: checkpointed(profiling.missing_counts(train_df, train_df.columns)),
            lambda: checkpointed(
                profiling.column_census(
                    train_df, feature_columns(train_df, NON_FEATURE_COLUMNS)
                )
            ),
            lambda: checkpointed(profiling.describe(train_df, numeric_cols)),
            lambda: profiling.medians_by_class(train_df, numeric_cols, TARGET),
            lambda: checkpointed(
                correlation.label_correlations(train_df, numeric_cols, TARGET)
            ),
            lambda: distributions.quantile_bounds(train_df, MAIN_NUMERIC_COLUMNS),
        )
    )
    is_main_numeric = col("column_name").isin(*MAIN_NUMERIC_COLUMNS)
    report_builders = {
        "correlation_matrix": lambda: correlation.correlation_matrix(
            train_df, select_matrix_columns(correlations_df)
        ),
        "class_box_stats": lambda: distributions.class_box_stats(
            train_df, bounds, TARGET
        ),
        "class_histogram": lambda: distributions.class_histogram(
            train_df, bounds, TARGET
        ),
        "default_rate_by_category": lambda: profiling.rate_by_category(
            train_df, MAIN_CATEGORICAL_COLUMNS, TARGET
        ),
        "summary": lambda: _build_summary(
            cardinality_df, [missing_df, stats_df, medians_df, correlations_df]
        ),
        "table_overview": lambda: dataset_overview(train_df, test_df),
        "missing_summary": lambda: profiling.top_missing_columns(missing_df),
        "column_census": lambda: cardinality_df,
        "describe_numeric": lambda: stats_df.filter(is_main_numeric),
        "median_by_target": lambda: medians_df.filter(is_main_numeric),
        "target_correlations": lambda: correlation.top_correlations(correlations_df),
    }
    map_concurrently(
        spark,
        lambda name: store.write_table(name, report_builders[name]()),
        report_builders,
    )
    return store.read_table("summary")


def _build_summary(
    cardinality_df: DataFrame, profile_dfs: Sequence[DataFrame]
) -> DataFrame:
    return join_summaries(
        cardinality_df, map(broadcast, profile_dfs), "column_name"
    ).selectExpr(
        "column_name",
        "kind",
        "missing_count",
        "missing_percent",
        "distinct_count",
        *("mean", "std", "min", "p1", "p50", "p99", "max"),
        "non_default_median",
        "default_median",
        "correlation AS target_correlation",
    )
