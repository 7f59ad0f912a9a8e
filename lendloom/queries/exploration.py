"""Exploratory data analysis reports on the raw, uncleaned applications."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.columns import APPLICANT_ID, NON_FEATURE_COLUMNS, TARGET
from lendloom.operators import correlation, distributions, profiling
from lendloom.operators.frames import feature_columns, numeric_columns
from lendloom.plans import profile
from lendloom.plans.profile import MAIN_CATEGORICAL_COLUMNS, MAIN_NUMERIC_COLUMNS
from lendloom.queries.inputs import (
    read_raw_train,
    create_scratch_store,
    read_repartitioned_train,
)
from lendloom.sources.schemas import APPLICATION_TABLES
from lendloom.sources.tables import repartition_if_small, read_tables


def profile_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Write all of this module's reports and return one summary row per feature."""
    train, test = read_tables(spark, folder, APPLICATION_TABLES).values()
    return profile.profile_applications(
        repartition_if_small(train, APPLICANT_ID), test, create_scratch_store(spark)
    )


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row and column counts of both application tables, and the default rate."""
    return profile.dataset_overview(
        *read_tables(spark, folder, APPLICATION_TABLES).values()
    )


def missing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten columns with the most missing values."""
    train = read_raw_train(spark, folder)
    return profiling.top_missing_columns(profiling.missing_counts(train, train.columns))


def column_census(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each feature as categorical, binary, low-cardinality or continuous."""
    train = read_repartitioned_train(spark, folder)
    return profiling.column_census(train, feature_columns(train, NON_FEATURE_COLUMNS))


def default_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten values with the highest default rate in each main categorical column."""
    return profiling.rate_by_category(
        read_raw_train(spark, folder), MAIN_CATEGORICAL_COLUMNS, TARGET
    )


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics and exact percentiles of the main numeric columns."""
    return profiling.describe(read_raw_train(spark, folder), MAIN_NUMERIC_COLUMNS)


def median_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median of each main numeric column by target class."""
    return profiling.medians_by_class(
        read_raw_train(spark, folder), MAIN_NUMERIC_COLUMNS, TARGET
    )


def trim_to_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each main numeric column's values between its 1st and 99th percentiles."""
    trimmed_df = distributions.trim_to_bounds(
        *_read_train_with_bounds(spark, folder), [APPLICANT_ID, TARGET]
    )
    return trimmed_df.select(
        "column_name", APPLICANT_ID, TARGET, "value", "lower_bound", "upper_bound"
    )


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class density histograms of the main numeric columns after trimming."""
    return distributions.class_histogram(
        *_read_train_with_bounds(spark, folder), TARGET
    )


def class_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class box plot statistics of the main numeric columns after trimming."""
    return distributions.class_box_stats(
        *_read_train_with_bounds(spark, folder), TARGET
    )


def target_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty numeric features most correlated with the target."""
    return correlation.top_correlations(
        _correlate_with_target(read_repartitioned_train(spark, folder))
    )


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations among the target, main numeric columns and top twelve predictors."""
    train = read_repartitioned_train(spark, folder)
    return correlation.correlation_matrix(
        train, profile.select_matrix_columns(_correlate_with_target(train))
    )


def _read_train_with_bounds(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, distributions.Bounds]:
    train = read_raw_train(spark, folder)
    return train, distributions.quantile_bounds(train, MAIN_NUMERIC_COLUMNS)


def _correlate_with_target(train: DataFrame) -> DataFrame:
    return correlation.label_correlations(
        train, numeric_columns(train, NON_FEATURE_COLUMNS), TARGET
    )
